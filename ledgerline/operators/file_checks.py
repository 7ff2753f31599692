"""Quality checks of exported flat CSV files, per file, in one distributed pass.

The checks are those of the export's test suite: the column contract, at least
one record, required fields, numeric fields, a minimum age and full-row
duplicates, over the well-formed records of each file (field count equal to the
header's). Files are never combined: a record repeated in two files is no
duplicate.

Record-level rules are per-file sums, so they aggregate map-side and a huge file
costs one partial row per task; duplicates group whole records within a file.
Every file, including header-only files, gets its rows through the header table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_blank, to_number
from ledgerline.operators.lineage import NUMERIC_COLUMNS, REQUIRED_COLUMNS, row_digest
from ledgerline.operators.report import count_where, union_all, unpivot
from ledgerline.sources.export_lines import values_of
from ledgerline.spec import FLAT_COLUMNS


def value_at(names: Column, values: Column, column: str) -> Column:
    """The record's value under header name ``column`` (first occurrence), null if absent."""
    pos = F.array_position(names, F.lit(column))
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def columns_report(headers: DataFrame, expected: tuple[str, ...] = FLAT_COLUMNS) -> DataFrame:
    """Per file: positions where the stripped header differs from the expected names."""
    exp = F.array(*[F.lit(n) for n in expected])
    length = F.greatest(F.size("names"), F.lit(len(expected)))
    differs = F.filter(F.sequence(F.lit(1), length), lambda i: ~F.try_element_at(F.col("names"), i).eqNullSafe(F.try_element_at(exp, i)))
    agg = headers.select("file_name", F.size(differs).alias("v"))
    return unpivot(agg, [("columns", "header", "v")], keys=("file_name",))


def record_rules(body: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: not_empty, required, numeric and min over its well-formed records.

    A column missing from the header counts every record of the file for that column.
    """
    wf = body.where("well_formed").select("file_name", "names", values_of(F.col("fields")).alias("vals"))
    exprs = [F.count(F.lit(1)).alias("_records")]
    for c in REQUIRED_COLUMNS:
        v = value_at(F.col("names"), F.col("vals"), c)
        exprs.append(count_where(is_blank(v)).alias(f"req_{c}"))
    for c in NUMERIC_COLUMNS:
        v = value_at(F.col("names"), F.col("vals"), c)
        exprs.append(count_where(to_number(v).isNull()).alias(f"num_{c}"))
    age = value_at(F.col("names"), F.col("vals"), "idade_associado")
    exprs.append(count_where(to_number(age) < 0).alias("min_age"))
    per_file = wf.groupBy(F.col("file_name").alias("_f")).agg(*exprs)

    j = headers.select("file_name", "names").join(per_file, F.col("file_name") == F.col("_f"), "left")
    records = F.coalesce(F.col("_records"), F.lit(0))
    cols = [F.col("file_name"), F.when(records == 0, 1).otherwise(0).alias("not_empty")]
    items = [("not_empty", "rows", "not_empty")]
    for prefix, rule, subjects in (("req", "required", REQUIRED_COLUMNS), ("num", "numeric", NUMERIC_COLUMNS)):
        for c in subjects:
            present = F.array_contains(F.col("names"), c)
            cols.append(F.when(present, F.coalesce(F.col(f"{prefix}_{c}"), F.lit(0))).otherwise(records).alias(f"{prefix}_{c}"))
            items.append((rule, c, f"{prefix}_{c}"))
    cols.append(F.coalesce(F.col("min_age"), F.lit(0)).alias("min_age"))
    items.append(("min", "idade_associado", "min_age"))
    return unpivot(j.select(*cols), items, keys=("file_name",))


def duplicates_report(body: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: records in groups of two or more records equal in every column.

    Records are counted by a digest of 128 bits, so their values are not shuffled.
    """
    # Hashes of arrays pass over nulls, so each value says whether it is one.
    values = F.transform(values_of(F.col("fields")), lambda v: F.struct(v.isNull(), v))
    wf = body.where("well_formed").select(F.col("file_name").alias("_f"), *row_digest(values, F.size(values)))
    groups = wf.groupBy("_f", "_digest_a", "_digest_b").count()
    per_file = groups.groupBy("_f").agg(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).cast("long").alias("v"))
    j = headers.select("file_name").join(per_file, F.col("file_name") == F.col("_f"), "left")
    return unpivot(j.select("file_name", F.coalesce(F.col("v"), F.lit(0)).alias("v")), [("no_duplicates", "rows", "v")], keys=("file_name",))


def quality_suite(body: DataFrame, headers: DataFrame) -> DataFrame:
    """All of the file checks, one row per file, rule and subject."""
    return union_all([columns_report(headers), record_rules(body, headers), duplicates_report(body, headers)])


INT_PATTERN = r"\A-?[0-9]+\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_TYPED = {
    "idade_associado": (INT_PATTERN, "int"),
    "vlr_transacao_movimento": (AMOUNT_PATTERN, "decimal(10,2)"),
    "numero_cartao": (DIGITS_PATTERN, "bigint"),
    "data_movimento": (TIMESTAMP_PATTERN, "timestamp_ntz"),
    "data_criacao_cartao": (TIMESTAMP_PATTERN, "timestamp_ntz"),
    "data_criacao_conta": (TIMESTAMP_PATTERN, "timestamp_ntz"),
}


def conform_types(body: DataFrame, expected: tuple[str, ...] = FLAT_COLUMNS) -> DataFrame:
    """Typed records of files whose header is exactly the expected one; ``bad`` counts nulled values.

    A value conforms when it matches its column's text pattern and converts to the
    declared type (in range, a real date and time); a non-null value that does not
    becomes null and counts in ``bad``.
    """
    exp = F.array(*[F.lit(n) for n in expected])
    wf = body.where(F.col("well_formed") & (F.col("names") == exp))
    vals = values_of(F.col("fields"))
    cols, bad = [], []
    for i, name in enumerate(expected):
        raw = F.try_element_at(vals, F.lit(i + 1))
        if name in _TYPED:
            pattern, dtype = _TYPED[name]
            typed = F.when(raw.rlike(pattern), raw.try_cast(dtype))
            bad.append(F.when(raw.isNotNull() & typed.isNull(), 1).otherwise(0))
            cols.append(typed.alias(name))
        else:
            cols.append(raw.alias(name))
    total = bad[0]
    for b in bad[1:]:
        total = total + b
    return wf.select("file_name", "record_no", *cols, total.cast("int").alias("bad"))
