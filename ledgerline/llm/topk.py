"""Exact top-k search by inner product, coarse to fine.

Vectors are cut into segments, each known by its mean and standard deviation. The squared
distance of two vectors is at least the sum over segments of (difference of means)^2 +
(difference of deviations)^2 times the segment's length, so their inner product, half of
(both squared lengths less the squared distance), has an upper bound. A few wide segments
rule out candidates, more and narrower ones some of the rest, and only the survivors'
products are computed in full. All three are matrix products over a chunk of queries, so
a candidate goes on if any query of the chunk may still need it.

Queries and candidates meet in blocks of bounded size, each pair of blocks in a task of its
own; the best of all blocks are merged for each query.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENTS = (4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK = 16_384, 8_192
CHUNK = 256


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component as array<long>; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that the product of two rows bounds their vectors' product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1) for f in (np.mean, np.std)], axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest products of each query, ties to the smaller id: the query's row, ids and scores.

    Rows with the query's own id are left out.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # Products of whole numbers are exact in floating point below 2**53, and much faster there.
    largest = vectors.shape[1] * float(np.abs(vectors).max()) * float(np.abs(queries).max())
    exact, asked = (v.astype(float if largest < 1 << 53 else np.int64) for v in (vectors, queries))
    known, wanted = ([summaries(v.astype(float), s) for s in SEGMENTS] for v in (vectors, queries))
    lowest = -np.inf if exact.dtype == float else np.iinfo(np.int64).min
    out: tuple[list, list, list] = ([], [], [])
    for at in range(0, len(queries), CHUNK):
        rows, left, least = slice(at, at + CHUNK), np.arange(len(ids)), None
        for summary, own in zip(known, wanted):
            bound = own[rows] @ summary[left].T
            if least is None:
                # The products of the candidates of highest bound tell what a candidate must reach at least.
                first = np.argpartition(-bound, min(k, len(ids) - 1), axis=1)[:, : k + 1]
                scores = np.where(ids[first] == query_ids[rows, None], lowest, np.einsum("qkd,qd->qk", exact[first], asked[rows]))
                least = np.sort(scores, axis=1)[:, -k].astype(float) if scores.shape[1] >= k else np.full(len(bound), -np.inf)
                least -= 1e-9 * (1 + np.abs(bound).max(axis=1))
            left = left[(bound >= least[:, None]).any(axis=0)]
        scores = np.where(ids[left] == query_ids[rows, None], lowest, asked[rows] @ exact[left].T)
        border = np.partition(scores, -k, axis=1)[:, -k] if len(left) >= k else np.full(len(scores), lowest)
        query, found = np.nonzero((scores >= border[:, None]) & (scores > lowest))
        best = np.lexsort((found, -scores[query, found], query))
        query, found = query[best], found[best]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        out[0].append(query[top] + at)
        out[1].append(ids[left[found[top]]])
        out[2].append(scores[query[top], found[top]].astype(np.int64))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in out)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The best ``k`` candidates of every query: ``query_id, rank, id, score``.

    Both tables hold ``id`` (long) and ``vector`` (array<long>). Null ids and vectors take no
    part, and vectors of different lengths do not meet. A query without candidates has no rows.
    Queries that repeat both id and vector are one; other vectors under the same id are queries of
    their own, each with its ``k`` rows. Candidates that repeat an id are candidates of their own.
    """
    queries, candidates = (t.select("id", "vector", F.size("vector").alias("width")).where("id is not null and vector is not null and width > 0") for t in (queries, candidates))
    queries = queries.dropDuplicates(["id", "vector"])
    query_blocks, blocks = max(1, -(-queries.count() // QUERY_BLOCK)), max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    home = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("id", F.xxhash64("vector").alias("query"), "vector", "width", home(query_blocks).alias("query_block"), every(blocks).alias("block"))
    known = candidates.select("id", "vector", "width", home(blocks).alias("block"), every(query_blocks).alias("query_block"))

    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "query": [], "id": [], "score": []}, dtype="int64")
        row, ids, scores = search(np.stack(q["vector"]), q["id"].to_numpy(), np.stack(c["vector"]), c["id"].to_numpy(), k)
        return pd.DataFrame({"query_id": q["id"].to_numpy()[row], "query": q["query"].to_numpy()[row], "id": ids, "score": scores})

    keys = ["width", "query_block", "block"]
    found = asked.groupBy(keys).cogroup(known.groupBy(keys)).applyInPandas(best, "query_id long, query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
