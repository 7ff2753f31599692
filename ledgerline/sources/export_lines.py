"""Exported flat CSV files, stored as one row per physical line, parsed back into records.

Input: ``file_name, line_no, line``. Each file is its lines in ``line_no`` order,
each followed by a line break. Fields are comma-separated; a field that starts
with a double quote runs to the next unescaped quote and may hold commas, line
breaks and ``\\"`` for a quote, so one record can span several lines. The first
record of a file is its header.

Whether a line starts a new record depends on the quote state left by every
earlier line of its file, a running scan over the file. A file may be a large
share of all lines, so the scan is never a window over a whole file:

1. each line gets its *transition*: the quote state at its end if it starts
   outside quotes and if it starts inside (lines without a quote keep the state);
2. lines are cut into blocks of ``block_lines`` consecutive line numbers; a window
   per block composes the transitions for both possible incoming states;
3. each block is summarised to one row; a window over the block summaries of a
   file gives each block its incoming state and the last record start before it;
4. the block summaries join back, and every line knows its state and its record.

Lines that form a whole record on their own (most of them) need no further
shuffle; only lines of records that span lines are grouped by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import null_if_token, strip_whitespace
from ledgerline.operators.scan import block_of
from ledgerline.operators.skew import DEFAULT_HOT_ROWS, key_join
from ledgerline.session import ensure_checkpoint_dir

DEFAULT_BLOCK_LINES = 1 << 16

#: What a quoted field holds: everything up to the next quote that no backslash escapes.
_QUOTED = r'[^"\\]*+(?:\\"?+[^"\\]*+)*+'
#: A field with the comma before it: its quoted part, if it starts with one, and the rest.
_FIELD = f',(?:"({_QUOTED})"?+)?+([^,]*+)'


def ends_inside(line: Column, inside: bool) -> Column:
    """Whether ``line`` ends inside quotes, given whether it starts there.

    Outside quotes, a quote opens a quoted field only as the first character of a
    field; inside, ``\\"`` is an escaped quote and any other quote closes the field.
    Once a letter stands for each closed field, only an open one still starts with a quote.
    """
    started = F.concat(F.lit(',"' if inside else ","), line)
    open_left = F.regexp_replace(started, f',"{_QUOTED}"', ",q").contains(',"')
    return F.when(line.contains('"'), open_left).otherwise(F.lit(inside))


def split_record(text: Column) -> Column:
    """Field texts of one record, without enclosing quotes and with ``\\"`` read as a quote."""
    led = F.concat(F.lit(","), text)
    quoted, rest = (F.regexp_extract_all(led, F.lit(_FIELD), F.lit(i)) for i in (1, 2))
    joined = F.zip_with(quoted, rest, lambda q, r: F.concat(F.replace(q, F.lit('\\"'), F.lit('"')), r))
    return F.when(text.contains('"'), joined).otherwise(F.split(text, ","))


def line_states(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Each line with ``start_state``, ``end_state`` (True = inside quotes) and ``record_no``."""
    e0, e1 = F.col("_e0"), F.col("_e1")
    ends = [ends_inside(F.col("line"), inside).alias(name) for name, inside in (("_e0", False), ("_e1", True))]
    t = lines.select("file_name", "line_no", "line", *ends, block_of("line_no", block_lines).alias("_blk"))
    t = t.withColumn("_neg", (e0 & ~e1).cast("int")).withColumn("_const", F.when(e0 == e1, e0))

    w = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("_cneg", F.sum("_neg").over(incl))
    last_const = F.last(F.when(F.col("_const").isNotNull(), F.struct(F.col("_const").alias("v"), F.col("_cneg").alias("n"))), ignorenulls=True).over(incl)
    t = t.withColumn("_lc", last_const)
    flips_since_const = ((F.col("_cneg") - F.col("_lc.n")) % 2) == 1
    flips_all = (F.col("_cneg") % 2) == 1

    def end_given(incoming: bool) -> Column:
        from_const = F.col("_lc.v") != flips_since_const
        from_incoming = F.lit(incoming) != flips_all
        return F.when(F.col("_lc").isNotNull(), from_const).otherwise(from_incoming)

    t = t.withColumn("_end0", end_given(False)).withColumn("_end1", end_given(True))
    t = t.withColumn("_start0", F.lag("_end0", 1, False).over(w)).withColumn("_start1", F.lag("_end1", 1, True).over(w))
    t = t.withColumn("_lrs0", F.max(F.when(~F.col("_start0"), F.col("line_no"))).over(incl))
    t = t.withColumn("_lrs1", F.max(F.when(~F.col("_start1"), F.col("line_no"))).over(incl))
    t = t.drop("_lc")

    blocks = t.groupBy("file_name", "_blk").agg(
        F.max_by("_end0", "line_no").alias("g0"),
        F.max_by("_end1", "line_no").alias("g1"),
        F.max(F.when(~F.col("_start0"), F.col("line_no"))).alias("r0"),
        F.max(F.when(~F.col("_start1"), F.col("line_no"))).alias("r1"),
    )
    wb = Window.partitionBy("file_name").orderBy("_blk")
    b_incl = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b_prev = wb.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_bneg", (F.col("g0") & ~F.col("g1")).cast("int")).withColumn("_bconst", F.when(F.col("g0") == F.col("g1"), F.col("g0")))
    blocks = blocks.withColumn("_bcneg", F.sum("_bneg").over(b_incl))
    blocks = blocks.withColumn("_bcneg_prev", F.coalesce(F.sum("_bneg").over(b_prev), F.lit(0)))
    prev_const = F.last(F.when(F.col("_bconst").isNotNull(), F.struct(F.col("_bconst").alias("v"), F.col("_bcneg").alias("n"))), ignorenulls=True).over(b_prev)
    blocks = blocks.withColumn("_blc", prev_const)
    s_in = F.when(F.col("_blc").isNotNull(), F.col("_blc.v") != (((F.col("_bcneg_prev") - F.col("_blc.n")) % 2) == 1)).otherwise(((F.col("_bcneg_prev") % 2) == 1))
    blocks = blocks.withColumn("s_in", s_in)
    blocks = blocks.withColumn("_r_eff", F.when(F.col("s_in"), F.col("r1")).otherwise(F.col("r0")))
    blocks = blocks.withColumn("prev_record", F.max("_r_eff").over(b_prev)).select("file_name", "_blk", "s_in", "prev_record")

    j = t.join(blocks, ["file_name", "_blk"], "inner")
    start = F.when(F.col("s_in"), F.col("_start1")).otherwise(F.col("_start0"))
    end = F.when(F.col("s_in"), F.col("_end1")).otherwise(F.col("_end0"))
    rec = F.coalesce(F.when(F.col("s_in"), F.col("_lrs1")).otherwise(F.col("_lrs0")), F.col("prev_record"))
    return j.select("file_name", "line_no", "line", start.alias("start_state"), end.alias("end_state"), rec.alias("record_no"))


def records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row per record: ``file_name, record_no`` (line_no of its first line), ``text``, ``fields``."""
    states = line_states(lines, block_lines)
    single = states.where(~F.col("start_state") & ~F.col("end_state")).select("file_name", "record_no", F.col("line").alias("text"))
    spanning = states.where(F.col("start_state") | F.col("end_state"))
    grouped = spanning.groupBy("file_name", "record_no").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    multi = grouped.select("file_name", "record_no", F.array_join(F.col("_parts.line"), "\n").alias("text"))
    out = single.unionByName(multi)
    return out.withColumn("fields", split_record(F.col("text")))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage.

    The parsed records feed several aggregations and the hot-file count; reading
    them back from a reliable checkpoint parses each line once, and a lost
    executor costs a re-read, not a re-parse.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_names(header: DataFrame) -> DataFrame:
    return header.withColumn("names", F.transform("raw_names", lambda x: strip_whitespace(x)))


def headers(recs: DataFrame) -> DataFrame:
    """Per file: the header record's number, its raw field texts and the stripped names."""
    return _with_names(recs.groupBy("file_name").agg(F.min_by("fields", "record_no").alias("raw_names"), F.min("record_no").alias("header_no")))


def read_headers(lines: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """The same as ``headers``, from each file's first line and the lines that continue it.

    One map-side combined pass finds the first lines. Only files whose header has a
    line break in a quoted name are read again, up to the line that ends the header.
    """
    first = checkpointed(lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("text")))
    unfinished = ends_inside(F.col("text"), False)
    spanning = first.where(unfinished)
    n = spanning.count()
    whole = first.where(~unfinished)
    if n:
        starts = spanning.select(F.col("file_name").alias("_hf"), "header_no")
        later = key_join(lines, starts, "file_name", "_hf", hot_rows=hot_rows, right_rows=n).where(F.col("line_no") > F.col("header_no"))
        last = checkpointed(later.where(~ends_inside(F.col("line"), True)).groupBy("_hf").agg(F.min("line_no").alias("last_no")))
        bounds = starts.join(last, "_hf", "left")
        parts = key_join(lines, bounds, "file_name", "_hf", hot_rows=hot_rows, right_rows=n)
        parts = parts.where(F.col("last_no").isNull() | (F.col("line_no") <= F.col("last_no")))
        joined = parts.groupBy("file_name", "header_no").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
        whole = whole.unionByName(joined.select("file_name", "header_no", F.array_join(F.col("_parts.line"), "\n").alias("text")))
    return _with_names(whole.select("file_name", "header_no", split_record(F.col("text")).alias("raw_names")))


def header_names(lines: DataFrame) -> DataFrame:
    """Per file and header field: position (1-based), raw text and the stripped name."""
    return read_headers(lines).select("file_name", F.posexplode("raw_names").alias("pos", "raw")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw", strip_whitespace(F.col("raw")).alias("name")
    )


def body_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, hot_rows: int | None = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Data records joined to their file's header, and the headers themselves.

    Records carry ``names`` (the stripped header) and ``well_formed`` (field count
    equals the header's). The join to the header goes through ``key_join``, so one
    very large file does not gather in one task.
    """
    recs = checkpointed(records(lines, block_lines))
    h = headers(recs)
    hh = h.select(F.col("file_name").alias("_hf"), "names", "header_no")
    body = key_join(recs, hh, "file_name", "_hf", hot_rows=hot_rows).where(F.col("record_no") > F.col("header_no"))
    body = body.withColumn("well_formed", F.size("fields") == F.size("names")).drop("_hf")
    return body, h


def values_of(fields: Column) -> Column:
    """Field texts with the missing-value tokens read as null."""
    return F.transform(fields, lambda x: null_if_token(x))


def cells(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Well-formed data records as ``file_name, record_no, column_name, value`` (tokens read as null).

    With ``columns``, only those header names are kept, before the explode.
    """
    body, _ = body_records(lines, block_lines)
    zipped = F.arrays_zip(F.col("names").alias("n"), values_of(F.col("fields")).alias("v"))
    if columns is not None:
        zipped = F.filter(zipped, lambda z: z["n"].isin(*columns))
    wf = body.where("well_formed").select("file_name", "record_no", zipped.alias("z"))
    return wf.select("file_name", "record_no", F.inline("z")).select("file_name", "record_no", F.col("n").alias("column_name"), F.col("v").alias("value"))


def malformed_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Data records whose field count differs from their header's, with the raw text."""
    body, _ = body_records(lines, block_lines)
    bad = body.where(~F.col("well_formed"))
    return bad.select("file_name", "record_no", F.size("fields").cast("int").alias("fields"), F.size("names").cast("int").alias("expected"), F.col("text").alias("raw"))
