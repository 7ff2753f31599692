"""Connected components of a large graph, by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import HadoopFS, new_work_path

#: A node is a hub if its links are at least this share of all, so there are at most 1 / HUB hubs.
HUB = 0.002
#: Up to so many links, any star fits one task, and no hub is looked for.
STAR_LINKS = 1 << 20


class Rounds:
    """The state of a loop, written to the shared folder each time and read from there.

    A lost executor costs no earlier round, and the plan does not grow. Only the last two
    states stay on disk, as the newest may still be computed from the one before.
    """

    def __init__(self, purpose: str):
        self.purpose, self.paths = purpose, []

    def store(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        self.paths.append(new_work_path(spark, self.purpose))
        df.write.parquet(self.paths[-1])
        if len(self.paths) > 2:
            old = self.paths.pop(0)
            HadoopFS(spark, old).delete(old)
        return spark.read.parquet(self.paths[-1])


def _to_smallest(edges: DataFrame, total: int) -> DataFrame:
    """``a`` linked to ``b``, with the smallest of a's neighbours and itself. ``total``: at least the number of edges.

    The few hubs are broadcast, so the links of a hub stay spread over the tasks that read them. A small
    graph needs one shuffle instead, as the driver keeps threads and memory for every shuffle and broadcast.
    """
    lowest = F.least("a", F.min("b").over(Window.partitionBy("a"))).alias("low")
    if total <= STAR_LINKS:
        return edges.select("a", "b", lowest)
    sizes = edges.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
    hubs = sizes.where(F.col("n") >= HUB * total).select("a", F.least("a", "low").alias("hub_low"))
    found = edges.join(F.broadcast(hubs), "a", "left")
    return found.where("hub_low is not null").select("a", "b", F.col("hub_low").alias("low")).unionByName(found.where("hub_low is null").select("a", "b", lowest))


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links (a, b)``, both long: ``node, root``, root the smallest node it reaches.

    Nodes link to the smallest node in reach, first from their larger neighbours, then from
    their smaller ones, until nothing changes. Every round is written to the shared
    folder, and only counts reach the driver. Links of a node with itself are ignored.
    """
    rounds = Rounds("components")
    edges = rounds.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, 2 * state[0]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _to_smallest(large, 2 * state[0])
        edges = rounds.store(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b"))).distinct())
