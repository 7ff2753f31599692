"""Equi-joins that stay balanced when one key holds a large share of the rows.

The many side of a many-to-one join (transactions per card, cards per account)
can be dominated by a few keys: one corporate fleet card may carry a tenth of all
transactions, and the design assumes a key may carry a third. A plain shuffle
join sends every row of such a key to one task.

``key_join`` broadcasts the keyed side when it is small enough, which moves no row of
the many side. Otherwise it finds the *hot* keys of the many side: a sketch of the
key column names the heaviest keys, and those are counted, keeping at most
``max_hot_keys`` keys with at least ``hot_rows`` rows. The join then runs on the key and a salt:

* rows with a hot key are dealt over the salts by a hash of their values, so they
  spread over that many tasks;
* the parents of hot keys are repeated once for each salt (at most ``max_hot_keys``
  keys, and parent keys are primary keys, so few rows are added);
* all other rows have salt 0.

Each row of the many side meets each of its parents once, so the rows are those of
the plain join for every join type in which a left row's fate depends only on its
own key (inner, left outer, left semi, left anti). Both sides are read once.

Adaptive skew-join handling (``configure_session``) stays on as a second line:
it splits oversized shuffle partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_MAX_HOT_KEYS = 1_000
# Parent sides estimated at up to this many bytes are broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Tasks that the rows of one hot key are spread over.
SALTS = 64
# Nominal width of a text value when estimating row sizes.
TEXT_BYTES = 32
# Keys that the search for hot keys keeps count of at once.
TRACKED_KEYS = 20_000
# Size of the bitmap of ``split_by_keys`` per row of its keyed side.
BITS_PER_KEY = 16

JOIN_TYPES = ("inner", "left", "left_outer", "left_semi", "left_anti")


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in one job (for plain scans, from Parquet footers)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.name: r.n for r in union.collect()}


def estimated_row_bytes(schema: T.StructType) -> int:
    """A row's size for broadcast decisions: 4 or 8 bytes per number or time, ``TEXT_BYTES`` per text."""
    size = 16
    for f in schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType, T.BooleanType, T.DateType, T.FloatType)):
            size += 4
        elif isinstance(f.dataType, (T.LongType, T.DoubleType, T.DecimalType, T.TimestampType, T.TimestampNTZType)):
            size += 8
        else:
            size += TEXT_BYTES
    return size


def fits_broadcast(df: DataFrame, rows: int, limit: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is at most ``limit`` bytes large, by its own rows and text lengths.

    ``rows``, its expected number of rows, rules out large sides before any is measured.
    """
    if rows * estimated_row_bytes(df.schema) > limit:
        return False
    long_types = (T.StringType, T.ArrayType, T.StructType)
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)).cast("long") for f in df.schema.fields if isinstance(f.dataType, long_types)]
    found = df.agg(F.count(F.lit(1)).alias("n"), F.sum(sum(texts, F.lit(0).cast("long"))).alias("text")).first()
    return found.n * estimated_row_bytes(df.schema) + (found.text or 0) <= limit


def find_hot_keys(
    df: DataFrame,
    key: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    rows: int | None = None,
) -> list:
    """The heaviest non-null keys with at least ``hot_rows`` rows, at most ``max_hot_keys`` of them.

    A table with fewer than ``hot_rows`` rows (``rows``, counted when not given)
    cannot hold a hot key, which settles it without a grouping.
    """
    if (df.count() if rows is None else rows) < hot_rows:
        return []
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    # The sketch never estimates a key too low, and needs no shuffle of the keys.
    sketch = keys.agg(F.expr(f"approx_top_k(k, {max_hot_keys}, {max(TRACKED_KEYS, max_hot_keys)})").alias("top")).first()
    heavy = [r["item"] for r in sketch.top or [] if r["count"] >= hot_rows]
    if not heavy:
        return []
    counts = keys.where(F.col("k").isin(heavy)).groupBy("k").count()
    top = counts.where(F.col("count") >= hot_rows).orderBy(F.col("count").desc(), F.col("k"))
    return [r.k for r in top.collect()]


def key_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    hot: list | None = None,
    right_rows: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    spread_left: bool = False,
) -> DataFrame:
    """Join ``left`` (many side) to ``right`` (keyed side) on ``left_key = right_key``.

    Column names of the two sides must not clash. ``hot`` gives the hot keys when
    they are already known (for example, counted on a base table); otherwise they
    are counted on ``left``. ``hot_rows=None`` turns the salting off.

    ``right_rows`` is the expected number of rows of ``right``. A right side that fits
    ``broadcast_bytes`` when measured is broadcast; beyond that both sides are shuffled
    and merged, which spills where memory is short and never broadcasts the many side.
    ``spread_left`` spreads an under-partitioned ``left`` (see ``spread``) before a
    broadcast join; a shuffle join spreads it anyway.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unsupported join type {how}")
    if right_rows is not None and fits_broadcast(right, right_rows, broadcast_bytes):
        left, right = spread(left) if spread_left else left, F.broadcast(right)
        return left.join(right, left[left_key] == right[right_key], how)
    if hot is None and hot_rows is not None:
        hot = find_hot_keys(left, left_key, hot_rows, max_hot_keys)
    merged = lambda df: df.hint("merge") if right_rows is not None else df
    if hot_rows is None or not hot:
        right = merged(right)
        return left.join(right, left[left_key] == right[right_key], how)

    by_values = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in left.columns)), F.lit(SALTS)).cast("int")
    left = left.withColumn("_left_salt", F.when(F.col(left_key).isin(hot), by_values).otherwise(0))
    every = F.sequence(F.lit(0), F.lit(SALTS - 1))
    right = merged(right.withColumn("_right_salt", F.explode(F.when(F.col(right_key).isin(hot), every).otherwise(F.array(F.lit(0))))))
    same = (left[left_key] == right[right_key]) & (left["_left_salt"] == right["_right_salt"])
    return left.join(right, same, how).drop("_left_salt", "_right_salt")


def split_by_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_rows: int) -> tuple[DataFrame, DataFrame]:
    """``left`` in two parts: rows whose key may be in ``right``, and rows whose key surely is not.

    For whole-number keys. Where few rows of ``left`` match, only the first part, which has about one in
    ``BITS_PER_KEY`` of the others too, needs a join. A bitmap with a bit for each key of ``right`` is
    broadcast, in pieces of 4 KB and at most ``DEFAULT_BROADCAST_BYTES`` in all.
    """
    bits = min(max(right_rows, 1) * BITS_PER_KEY, DEFAULT_BROADCAST_BYTES * 8)
    place = lambda key: F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bits))
    pieces = right.select(place(right_key).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("_piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("_bits"))
    at = F.bitmap_bit_position(place(left_key))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = left.join(F.broadcast(pieces), F.bitmap_bucket_number(place(left_key)) == F.col("_piece"), "left")
    return marked.where(found).select(*left.columns), marked.where(~found).select(*left.columns)


SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure_session(spark: SparkSession) -> None:
    """Turn on adaptive execution and its skew-join splitting for this session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's parallelism when the input has fewer partitions.

    A small extract can sit in one Parquet row group, which Spark reads in one
    task, and every narrow step after it (joins against broadcast parents,
    rendering) would stay in that task. Large inputs have at least as many
    splits as cores and are left as they are, so this never adds a shuffle there.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
