"""Exact duplicates between a frozen snapshot of documents and a new batch, and within each.

A snapshot's distinct text digests lie in hash buckets, each with a static filter of its
digests. Digests of a new batch meet the filter of their bucket first; only those that
pass are looked up in the bucket, and a hit counts once both texts are equal byte for
byte. Duplicates within the batch are grouped on their own.

Of equal texts, the one with the largest id stays. A null text counts as empty. Rows that
repeat both id and text report the same row to keep and are all marked as kept. Null ids
lose against any other id.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import fuse_filter
from ledgerline.llm.sizes import if_small
from ledgerline.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct digests for each bucket, and so for each filter.
BUCKET_ROWS = 50_000


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def group_digests(digests: DataFrame) -> DataFrame:
    """For each distinct digest: its rows and largest id. Copies are combined before the shuffle."""
    return digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last_id"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.select("digest", "n", "last_id", key.alias("key"), F.pmod(F.shiftright(key, 20), F.lit(buckets)).alias("bucket"))


def build_filters(snapshot: DataFrame) -> DataFrame:
    """One static filter for each bucket of a snapshot's digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["key"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"][:1], "filter": [fuse_filter.build(keys)]})

    return snapshot.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket long, filter binary")


def screen(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The digests of a new batch that the filter of their bucket lets through."""

    def passing(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if found.empty or rows.empty:
            return rows[:0]
        return rows[fuse_filter.might_contain(found["filter"].iloc[0], rows["key"].to_numpy(np.int64).view(np.uint64))]

    return batch.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(passing, batch.schema)


def _texts(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """One text for each wanted (digest, id)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), text.alias(name))
    hit = (found["digest"] == wanted["digest"]) & found["id"].eqNullSafe(wanted["id"])
    return found.join(wanted, hit, "left_semi").drop("id").dropDuplicates(["digest"])


def duplicates(snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of both tables: the row of its text that stays, and the size of its group.

    Returns ``id, keep_id, group_size, kept, digest`` (32 bytes).
    """
    spark = snapshot.sparkSession
    ensure_checkpoint_dir(spark)
    old, new = (
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), F.lit(is_new).alias("is_new")) for docs, is_new in ((snapshot, False), (batch, True))
    )
    rows = old.unionByName(new).checkpoint()
    index, incoming = group_digests(rows.where(~F.col("is_new"))), group_digests(rows.where("is_new"))
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    index, incoming = _bucketed(index, buckets).checkpoint(), _bucketed(incoming, buckets)
    through = screen(incoming, build_filters(index)).select("digest", F.col("n").alias("new_n"), F.col("last_id").alias("new_id"))
    hits = through.join(index, "digest").select("digest", "n", "new_n", F.col("last_id").alias("old_id"), "new_id").checkpoint()
    small = if_small(hits)
    old_text = _texts(snapshot, small.select("digest", F.col("old_id").alias("id")), id_col, text_col, "old_text")
    new_text = _texts(batch, small.select("digest", F.col("new_id").alias("id")), id_col, text_col, "new_text")
    same = old_text.join(new_text, "digest").where("old_text = new_text").select("digest")
    shared = hits.join(same, "digest").select("digest", (F.col("n") + F.col("new_n")).alias("n"), F.greatest("old_id", "new_id").alias("last_id"))
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("is_new")
    across = shared.select("digest", sides, "n", "last_id").checkpoint()
    within = rows.groupBy("digest", "is_new").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last_id")).where("n > 1")
    groups = within.join(across, ["digest", "is_new"], "left_anti").unionByName(across).select("digest", "is_new", "n", "last_id")
    found = rows.join(groups, ["digest", "is_new"], "left")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("last_id"))
    return found.select("id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), keep.eqNullSafe(F.col("id")).alias("kept"), "digest")


def split_in_two(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """One table as a snapshot and a new batch, by a hash of the id."""
    half = F.pmod(F.xxhash64(F.col(id_col)), F.lit(2))
    return docs.where(half == 0), docs.where(half == 1)
