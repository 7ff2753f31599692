"""A manifest of a table as Merkle trees: one root for all rows, and a short proof for each.

The rows of a group are the leaves of its tree, in the order of their ids. Each run of 16
neighbours is hashed into a node of the next level until one node is left, the group's
subroot. The subroots, in the order of the groups, are the leaves of a last tree.

A leaf's place is looked up, not sorted for. The ids of a group form a bitmap that stores only
its non-empty words of 64 ids; every task builds its own part, and the parts are merged. A
directory holds the number of rows before each word, so a row's place is that number plus the
set bits below its own. A place names a run and a slot in it, and runs are gathered by this key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

#: log2 of the nodes for each run, and of the words or ranges summed in one window.
RUN_BITS = 4
RANGE_BITS = 16
LEAST = -(1 << 63)


def row_digest(*values: Column) -> Column:
    """The SHA-256 of several values, each as its length in bytes and its text, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _rows_before(words: DataFrame, group: list[str]) -> DataFrame:
    """``before`` for each ``word``: the rows ``n`` of all smaller words of its group.

    Words are summed in ranges, ranges in wider ones, so that no window holds more than 2**16 rows.
    """
    levels = [words.select(*group, F.col("word").alias("at"), "n")]
    for _ in range(3):
        levels.append(levels[-1].groupBy(*group, F.shiftright("at", RANGE_BITS).alias("at")).agg(F.sum("n").alias("n")))
    wider = None
    for level in reversed(levels):
        level = level.withColumn("range", F.shiftright("at", RANGE_BITS) if wider is not None else F.lit(0))
        smaller = Window.partitionBy(*group, "range").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("before", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
        if wider is not None:
            level = level.join(wider.select(*group, F.col("at").alias("range"), F.col("before").alias("more")), [*group, "range"])
            level = level.withColumn("before", F.col("before") + F.col("more"))
        wider = level.select(*group, "at", "before")
    return wider.withColumnRenamed("at", "word")


def _rank(rows: DataFrame, group: list[str], key: str) -> DataFrame:
    """Add to ``place`` the rows of the same group with a smaller ``key``; ``ties`` counts those with an equal one."""
    word, bit = F.shiftright(key, 6).alias("word"), F.col(key).bitwiseAND(F.lit(63)).cast("int")
    keys = rows.groupBy(*group, key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = F.when(F.col("rows") > 1, F.struct(bit.alias("bit"), F.col("rows").alias("rows")))
    words = keys.groupBy(*group, word).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"), F.sum("rows").alias("n"), F.collect_list(repeated).alias("repeated")
    ).checkpoint()
    found = rows.withColumn("word", word).join(words.join(_rows_before(words, group), [*group, "word"]), [*group, "word"])
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    # Keys that several rows share count once in the bitmap; their other rows are listed beside it.
    more = F.aggregate("repeated", F.lit(0).cast("long"), lambda s, r: s + F.when(r["bit"] < bit, r["rows"] - 1).otherwise(0))
    ties = F.aggregate("repeated", F.lit(1).cast("long"), lambda s, r: F.when(r["bit"] == bit, r["rows"]).otherwise(s))
    place = F.col("place") + F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)) + more
    return found.select(*(c for c in rows.columns if c != "place"), place.alias("place"), ties.alias("ties"))


def _places(leaves: DataFrame) -> DataFrame:
    """Each of ``leaves (tree, id, digest, row)`` with its ``place`` in its tree, from 0.

    Rows of equal id lie in the order of their digests, and equal rows in any.
    """
    rest = leaves.withColumn("place", F.lit(0).cast("long")).withColumn("start", F.conv(F.substring("digest", 1, 15), 16, 10).cast("long"))
    rest = rest.withColumn("copy", F.monotonically_increasing_id()).checkpoint()
    columns, group, placed = ["tree", "place", "digest", "row"], ["tree"], []
    for key in ("id", "start", "copy"):
        ranked = _rank(rest, group, key).checkpoint()
        placed.append(ranked.where("ties = 1").select(columns))
        rest, group = ranked.where("ties > 1").drop("ties"), [*group, key]
        if rest.isEmpty():
            break
    for more in placed[1:]:
        placed[0] = placed[0].unionByName(more)
    return placed[0]


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``nodes (tree, place, digest, row)``, as runs: ``tree, run, slots``.

    A tree ends with a run 0 of one slot, which holds its root.
    """
    levels = []
    while True:
        slot = F.struct("place", "digest", "row")
        runs = nodes.groupBy("tree", F.shiftright("place", RUN_BITS).alias("run")).agg(F.sort_array(F.collect_list(slot)).alias("slots"))
        levels.append(runs.withColumn("last", (F.col("run") == 0) & (F.size("slots") == 1)).checkpoint())
        nodes = levels[-1].where("not last").select("tree", F.col("run").alias("place"), F.sha2(F.array_join("slots.digest", ""), 256).alias("digest"), F.lit(None).cast("int").alias("row"))
        if nodes.isEmpty():
            return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = [level.where("last").select("tree", F.col("slots")[0]["digest"].alias("digest")) for level in levels]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return roots[0]


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row, digest, top, path`` of every leaf; ``tops`` has ``tree``, ``top`` and the ``path`` above each tree's root.

    Paths are handed down level by level, each run taking its own from the node it was hashed into.
    """
    above = None
    for level in reversed(levels):
        known = level.where("last").join(tops, "tree")
        if above is not None:
            known = known.unionByName(level.where("not last").join(above.select("tree", F.col("place").alias("run"), "top", "path"), ["tree", "run"]))
        slots = known.select("tree", "last", "top", "path", F.col("slots.digest").alias("digests"), F.posexplode("slots").alias("at", "slot"))
        left, right = F.slice("digests", F.lit(1), F.col("at")), F.slice("digests", F.col("at") + 2, F.lit(1 << RUN_BITS))
        step = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
        path = F.when(F.col("last"), F.col("path")).otherwise(F.concat(step, "path"))
        above = slots.select("tree", "slot.place", "slot.digest", "slot.row", "top", path.alias("path"))
    return above.select("row", "digest", "top", "path")


def _in_order(trees: DataFrame) -> DataFrame:
    """``trees`` numbered by name: sorted, numbered within each partition, and moved by the partitions before."""
    numbered = trees.orderBy("tree").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, total, starts = F.shiftright("at", 33), 0, {}
    for row in numbered.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts[row["part"]], total = total, total + row["count"]
    start = F.create_map(*(F.lit(x) for pair in starts.items() for x in pair))[part] if starts else F.lit(0)
    return numbered.withColumn("place", (start + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).cast("long"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """The SHA-256 of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def prove(rows: DataFrame, group: Column, id_: Column, digest: Column) -> DataFrame:
    """The manifest of ``rows``, whose digests are the leaves: ``row, leaf, subroot, root, path``.

    ``row`` holds all columns of ``rows``, so select narrow ones. ``path`` lists for each level the
    siblings to the left and right, as joined digests; ``fold`` leads from a leaf to the root by it. A
    null group comes first and others in the order of their UTF-8 bytes; a null id counts as the
    smallest. An empty table has no rows and no root.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.coalesce(id_.cast("long"), F.lit(LEAST)).alias("id"), digest.alias("digest"), F.struct(*rows.columns).alias("row"))
    levels = _levels(_places(leaves))
    whole = _levels(_in_order(_roots(levels)).select(F.lit("").alias("tree"), "place", "digest", F.col("tree").alias("row")))
    top = _roots(whole).select("tree", F.col("digest").alias("top"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    subroots = _paths(whole, top).select(F.col("row").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path").checkpoint()
    return _paths(levels, subroots).select("row", F.col("digest").alias("leaf"), "top.subroot", "top.root", "path")
