"""Ordered scans (running aggregates) that never put a whole group in one task.

A running aggregate over an ordered sequence (the latest commit time before each
log position, the quote state at the start of each CSV line) is a window over
the whole sequence, which Spark evaluates in one task per window partition. When
one sequence holds a large share of the data, that task holds it too.

The two-level form splits each sequence into blocks of bounded size by its order
key, scans inside each block with a window partitioned by block, summarises each
block to one row, scans the (much smaller) block summaries, and joins each
block's incoming value back. Every task then sees at most one block of rows or
the block summaries of one sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def block_of(order: Column | str, width: int) -> Column:
    """The block number of an order value: blocks cover ``width`` consecutive values."""
    col = F.col(order) if isinstance(order, str) else order
    return F.floor(col / F.lit(width)).cast("long")


DEFAULT_BLOCK_ROWS = 1 << 20


def in_blocks(df: DataFrame, order: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``df`` with ``_blk``, the number of its block: about ``block_rows`` rows that follow each other by ``order``.

    Blocks hold equal numbers of rows however unevenly the order values lie. The result is
    checkpointed, so every reader sees the same blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    blocks = max(1, -(-df.count() // block_rows))
    return df.repartitionByRange(blocks, order).withColumn("_blk", F.spark_partition_id()).checkpoint()


def prior_max(df: DataFrame, keys: list[str], order: str, value: str, out: str = "prior_max", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows of the same ``keys`` with a lower ``order``.

    ``order`` must be distinct within ``keys`` (aggregate ties first). Null when no
    earlier row exists. Pass only the columns that are needed, as the rows are written once.
    """
    d = in_blocks(df, order, block_rows)
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_prior", F.max(value).over(within))
    blocks = d.groupBy(*keys, "_blk").agg(F.max(value).alias("_blk_max"))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_blk", F.max("_blk_max").over(across).alias("_blk_prior"))
    joined = d.join(blocks, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_in_prior", "_blk_prior")).drop("_blk", "_in_prior", "_blk_prior")
