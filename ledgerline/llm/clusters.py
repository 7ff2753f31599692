"""Centroid clustering of whole-number vectors with 64 components, exact to the last digit.

A number in two's complement is a sum of powers of two, the highest one negative. So bit i of
all 64 components of a vector fits one 64-bit word, its plane i, and the inner product of two
vectors is the sum over all pairs of planes of 2**i * 2**j times the bits that both have set.
Distances follow from three such products. Vectors are packed once and stay packed for all rounds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.topk import whole_numbers
from ledgerline.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 64
#: Components need fewer bits than this, or a squared distance would not fit 64 bits.
MOST_BITS = 28


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of vectors (rows of 64 whole numbers), one uint64 for each plane."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(packed: np.ndarray) -> np.ndarray:
    """The vectors of packed rows."""
    bits = np.unpackbits(np.ascontiguousarray(packed).view(np.uint8).reshape(*packed.shape, 8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, weights(packed.shape[1]), dtype=np.int64)


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts: powers of two, negative for the last."""
    w = np.int64(1) << np.arange(planes, dtype=np.int64)
    w[-1] = -w[-1]
    return w


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all packed rows of ``a`` with those of ``b``."""
    out = np.zeros((len(a), len(b)), np.int64)
    for i, wa in enumerate(weights(a.shape[1])):
        for j, wb in enumerate(weights(b.shape[1])):
            out += wa * wb * np.bitwise_count(a[:, i, None] & b[None, :, j])
    return out


def lengths(a: np.ndarray) -> np.ndarray:
    """The squared length of each packed row."""
    w = weights(a.shape[1])
    return sum(w[i] * w[j] * np.bitwise_count(a[:, i] & a[:, j]) for i in range(len(w)) for j in range(len(w)))


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each packed row, ties to the smaller number, and its squared distance."""
    distance = lengths(centroids)[None, :] - 2 * products(packed, centroids)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best] + lengths(packed)


def _packed_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(batch.num_rows, -1)


def _pack_column(vector: Column, planes: int) -> Column:
    def packed(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
        return pa.array([row.tobytes() for row in pack(values, planes)], pa.binary())

    packed.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(packed, "binary")(vector)


def _means(packed: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """The componentwise floor of the mean of each non-empty cluster. Only sums leave a task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _packed_rows(batch)
                cluster = nearest(rows, centroids)[0]
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, unpack(rows))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = packed.select("planes").mapInArrow(sums, "cluster long, n long, total array<long>")
    exact = lambda c: F.sum(c.cast("decimal(38,0)"))
    rows = parts.groupBy("cluster").agg(exact(F.col("n")).alias("n"), F.array(*(exact(F.col("total")[i]) for i in range(WIDTH))).alias("total")).collect()
    return {r.cluster: [int(t) // int(r.n) for t in r.total] for r in rows}


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every vector: ``id, cluster, distance, cluster_inertia, inertia, centroid``.

    Components x become ``floor(scale * x)``. The first centroids are the ``k`` vectors whose
    ``seed:id`` has the smallest SHA-256, a null id last (fewer vectors: fewer centroids). Each round
    moves every centroid to the mean of its vectors, rounded down; one without vectors stays.
    ``distance`` is squared, and the inertias are its sums over the cluster and over all vectors.

    Vectors that are null, of another length than 64, or hold a null or non-finite component or one of
    2**27 or more after scaling take no part. Rows that repeat an id are vectors of their own.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = vectors.where(F.size(vector_col) == WIDTH).select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"))
    limit = 1 << (MOST_BITS - 1)
    whole = whole.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: (x < limit) & (x >= -limit)))
    # As many planes as the widest component needs, and one for the sign. ~x has the bits of a negative x.
    widest = whole.agg(F.max(F.array_max(F.transform("vector", lambda x: F.greatest(x, F.bitwise_not(x)))))).first()[0]
    planes = int(widest or 0).bit_length() + 1
    # Vectors are packed before anything is filtered or sorted, so the planes are all that is stored.
    packed = whole.select("id", _pack_column(F.col("vector"), planes).alias("planes")).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(k).collect()
    centroids = unpack(np.frombuffer(b"".join(r.planes for r in first), "<u8").reshape(len(first), planes)) if first else np.zeros((1, WIDTH), np.int64)
    for _ in range(rounds if first else 0):
        for number, mean in _means(packed, pack(centroids, planes)).items():
            centroids[number] = mean
    final = pack(centroids, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(_packed_rows(batch), final)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    id_type = packed.schema["id"].dataType.simpleString()
    found = packed.mapInArrow(assign, f"id {id_type}, cluster int, distance long").checkpoint()
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(n, i, sum(inertia.values()), centroids[n].tolist()) for n, i in inertia.items()]
    known = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
