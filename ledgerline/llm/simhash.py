"""Near duplicates by SimHash fingerprints within a few bits of each other.

All pairs of close fingerprints are found with vantage points. A point splits the
fingerprints into near and far ones; by the triangle inequality, two fingerprints within
``bits`` of each other can lie on different sides only if both lie within ``bits`` of the
border. A first tree, fitted on a bounded sample, deals every fingerprint to a shard, and
those near a border also visit the shards across it. Inside a shard the same rule splits on
until few enough are left to compare.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42
SLICE_SHINGLES = 1 << 18
#: Distinct fingerprints for each shard of the first levels, which spread the work, and of deeper ones:
#: each level copies fingerprints near its borders, so a tree grows deeper only for large shards.
SHARD_ROWS, FIRST_LEVELS = 20_000, 4
LARGE_SHARD_ROWS = 1_000_000
#: The sample that the shards' tree is fitted on.
SAMPLE_ROWS = 20_000
LEAF = 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero without words.

    A-Z count as a-z. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], gaps + 1])[:count].tolist()
    ends = np.concatenate([gaps, [len(data)]])[min(shingle_words, len(words)) - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, count, SLICE_SHINGLES):
        hashes = np.array([digest(data[a:b], HASH_SEED) for a, b in zip(starts[at : at + SLICE_SHINGLES], ends[at : at + SLICE_SHINGLES])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed long."""

    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    prints.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(prints, "long")(text)


def _split(points: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point among ``points`` and the distance that halves them best (-1: none splits)."""
    best, choice = 0.0, (points[0], -1)
    for p in points[:: max(1, len(points) // 5)][:5]:
        d = np.bitwise_count(points ^ p)
        for border in {int(np.median(d)), int(np.median(d)) - 1}:
            near = (d <= border).mean()
            if min(near, 1 - near) > best:
                best, choice = min(near, 1 - near), (p, border)
        if best > 0.4:
            break
    return choice if best > 0.02 else (points[0], -1)


class _Links:
    """Links among fingerprints, kept as a forest: each new link joins two trees or is dropped."""

    def __init__(self, points: np.ndarray):
        self.points, self.parent = points, list(range(len(points)))

    def top(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def compare(self, a: np.ndarray, b: np.ndarray, bits: int) -> None:
        """Link every one of ``a`` to those of ``b`` within ``bits``, a block at a time."""
        step = max(1, (1 << 20) // len(b))
        for at in range(0, len(a), step):
            close = np.bitwise_count(self.points[a[at : at + step], None] ^ self.points[b][None, :]) <= bits
            for i, j in zip(*np.nonzero(close)):
                x, y = self.top(int(a[at + i])), self.top(int(b[j]))
                if x != y:
                    self.parent[max(x, y)] = min(x, y)

    def within(self, a: np.ndarray, bits: int) -> None:
        """Link all close pairs among ``a``."""
        if len(a) <= LEAF:
            return self.compare(a, a, bits) if len(a) > 1 else None
        vantage, border = _split(self.points[a])
        if border < 0:
            return self.compare(a, a, bits)
        d = np.bitwise_count(self.points[a] ^ vantage).astype(int)
        near = d <= border
        self.within(a[near], bits)
        self.within(a[~near], bits)
        return self.between(a[near & (d > border - bits)], a[~near & (d <= border + bits)], bits)

    def between(self, a: np.ndarray, b: np.ndarray, bits: int) -> None:
        """Link all close pairs of one of ``a`` and one of ``b``."""
        if not len(a) or not len(b):
            return None
        if len(a) * len(b) <= LEAF * LEAF:
            return self.compare(a, b, bits)
        vantage, border = _split(self.points[b if len(b) > len(a) else a])
        da, db = (np.bitwise_count(self.points[x] ^ vantage).astype(int) for x in (a, b))
        near = db <= border
        parts = [(a[da <= border + bits], b[near]), (a[da > border - bits], b[~near])]
        if border < 0 or sum(len(x) * len(y) for x, y in parts) > 0.9 * len(a) * len(b):
            return self.compare(a, b, bits)
        for x, y in parts:
            self.between(x, y, bits)
        return None


class ShardTree:
    """Vantage points that deal fingerprints to ``2 ** depth`` shards at most."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.nodes: dict[int, tuple[np.uint64, int]] = {}
        level = [(1, sample)]
        for _ in range(depth):
            below = []
            for node, points in level:
                if len(points) < 8 or (choice := _split(points))[1] < 0:
                    continue
                self.nodes[node] = choice
                near = np.bitwise_count(points ^ choice[0]) <= choice[1]
                below += [(2 * node, points[near]), (2 * node + 1, points[~near])]
            level = below

    def deal(self, points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each place of a point in a shard: the point's index, the shard, and whether it is at home there."""
        out, todo = [], [(1, np.arange(len(points)), np.ones(len(points), bool))]
        while todo:
            node, at, home = todo.pop()
            if node not in self.nodes:
                out.append((at, np.full(len(at), node), home))
                continue
            vantage, border = self.nodes[node]
            d = np.bitwise_count(points[at] ^ vantage).astype(int)
            near = d <= border
            # A point at home on the near side visits the far side; visitors go wherever a partner may be.
            left = np.where(home, near, d <= border + bits)
            right = np.where(home, ~near | (d > border - bits), d > border - bits)
            todo += [(2 * node, at[left], home[left]), (2 * node + 1, at[right], (home & ~near)[right])]
        return tuple(np.concatenate(x) for x in zip(*out))


def _levels(total: int) -> int:
    """The depth of the tree over ``total`` fingerprints."""
    of = lambda rows: int(np.ceil(np.log2(max(1, total / rows))))
    return max(min(FIRST_LEVELS, of(SHARD_ROWS)), of(LARGE_SHARD_ROWS))


def close_links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints of ``prints`` within ``bits`` of each other.

    Links that would only repeat a connection within a shard are left out.
    """
    distinct = prints.select("fingerprint").distinct().checkpoint()
    total = distinct.count()
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).collect()]
    tree = ShardTree(np.array(sample, np.int64).view(np.uint64), _levels(total))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy()
            if len(points):
                at, shard, home = tree.deal(points.view(np.uint64), bits)
                yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int64)), pa.array(points[at]), pa.array(home)], ["shard", "fingerprint", "home"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        points, home = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["home"].to_numpy(bool)
        found, every = _Links(points), np.arange(len(points))
        found.within(every[home], bits)
        found.between(every[~home], every[home], bits)
        top = np.array([found.top(i) for i in range(len(points))], np.int64)
        linked = top != every
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[top[linked]].view(np.int64)})

    return distinct.mapInArrow(deal, "shard long, fingerprint long, home boolean").groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """For every document ``id, fingerprint`` (signed long) and ``component_id``, the smallest id of its group.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and a group is all
    that links reach. Null and wordless texts have fingerprint zero and are linked like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    roots = connected_components(close_links(prints, bits)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")
