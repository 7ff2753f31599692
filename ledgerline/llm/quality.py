"""A quality classifier for documents: a factorisation machine.

A document is its distinct words (hashed), binned statistics of its structure and its
recorded length. Besides a weight for each feature, the model has a short vector for each,
and every pair of features adds the product of their vectors. The sum over all pairs takes
linear time: half of the squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import groups_of, joined, word_hashes
from ledgerline.llm.held_out import held_out

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents to learn from at most.
SAMPLE_ROWS = 8_000
WORDS = 1 << 15
BINS = 16
STATISTICS = 9
FEATURES = WORDS + (STATISTICS + 4) * BINS
FACTORS = 8
STEPS, STEP_ROWS = 400, 128
GROUP_BYTES = 1 << 20


def _statistics(data: bytes, starts: np.ndarray, hashes: np.ndarray, owner: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Shares and means from 0 to 1, one row for each text."""
    a = np.frombuffer(data + b"\n", np.uint8)
    count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[starts])
    size = np.maximum(np.diff(starts) - 1, 1)
    words = np.bincount(owner, minlength=len(size))
    some = np.maximum(words, 1)
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(size))
    upper, digit = (a >= 65) & (a <= 90), (a >= 48) & (a <= 57)
    sign = (a > 32) & (a < 127) & ~upper & ~digit & ~((a >= 97) & (a <= 122))
    plain = (a == 44) | (a == 46)
    return np.stack([
        count(upper) / size, count(digit) / size, count(sign & ~plain) / size * 2, count(plain) / size * 4, count(a == 10) / some,
        distinct / some, again / some, np.minimum(1, (size - words) / some / 16), np.minimum(1, np.log2(size + 1) / 24),
    ], axis=1)


def features(texts: list[bytes], lengths: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all texts in a row, and the number of each text's features."""
    data, starts = joined(texts)
    hashes, offsets = word_hashes(data)
    owner = np.searchsorted(starts, offsets, "right") - 1
    pair = np.unique(owner * WORDS + (hashes & np.uint64(WORDS - 1)).astype(np.int64))
    distinct = np.bincount(pair // WORDS, minlength=len(texts))
    bins = np.minimum((_statistics(data, starts, hashes, owner, distinct) * BINS).astype(np.int64), BINS - 1)
    recorded = np.array([0 if n is None or n < 0 else 1 + min(int(n).bit_length(), 2 * BINS - 2) for n in lengths], np.int64)
    fixed = np.concatenate([WORDS + np.arange(STATISTICS) * BINS + bins, (WORDS + STATISTICS * BINS + recorded)[:, None]], axis=1)
    row = np.concatenate([pair // WORDS, np.repeat(np.arange(len(texts)), STATISTICS + 1)])
    order = np.argsort(row, kind="stable")
    return np.concatenate([pair % WORDS, fixed.ravel()])[order], np.bincount(row, minlength=len(texts))


def _values(index: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Words share a length of one between them; each statistic has the value one."""
    return np.where(index < WORDS, 1 / np.sqrt(np.repeat(np.maximum(size - STATISTICS - 1, 1), size)), 1.0).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def _sums(self, index: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        value, begin = _values(index, size), np.cumsum(size) - size
        scaled = self.factor[index] * value[:, None]
        total = np.add.reduceat(scaled, begin)
        pairs = 0.5 * (total**2 - np.add.reduceat(scaled**2, begin)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weight[index] * value, begin) + pairs, value, total

    def score(self, index: np.ndarray, size: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(index, size)[0].astype(float), -30, 30)))

    @classmethod
    def learn(cls, index: list[np.ndarray], label: np.ndarray, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
        """Adaptive gradient descent on the logistic loss, in a fixed order."""
        random = np.random.default_rng(0)
        rate_of = min(max(float(label.mean()), 0.01), 0.99) if len(label) else 0.5
        model = cls(float(np.log(rate_of / (1 - rate_of))), np.zeros(FEATURES, np.float32), random.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32))
        seen = np.full((FEATURES, FACTORS + 1), 1e-3, np.float32)
        order = np.concatenate([random.permutation(len(label)) for _ in range(-(-STEPS * STEP_ROWS // len(label)))]) if len(label) else []
        for at in range(0, min(len(order), STEPS * STEP_ROWS), STEP_ROWS):
            part = order[at : at + STEP_ROWS]
            flat, size = np.concatenate([index[i] for i in part]), np.array([len(index[i]) for i in part])
            raw, value, total = model._sums(flat, size)
            error = np.repeat(1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[part], size).astype(np.float32) / len(part)
            slope = np.empty((len(flat), FACTORS + 1), np.float32)
            slope[:, 0] = error * value
            slope[:, 1:] = (error * value)[:, None] * (np.repeat(total, size, axis=0) - model.factor[flat] * value[:, None])
            used, place = np.unique(flat, return_inverse=True)
            step = np.zeros((len(used), FACTORS + 1), np.float32)
            np.add.at(step, place, slope)
            step[:, 0] += decay * model.weight[used]
            step[:, 1:] += decay * model.factor[used]
            seen[used] += step**2
            step *= rate / np.sqrt(seen[used])
            model.weight[used] -= step[:, 0]
            model.factor[used] -= step[:, 1:]
        return model


def _by_group(texts: pa.Array, lengths: pa.Array):
    data = [(t or "").encode() for t in texts.to_pylist()]
    known = lengths.to_pylist()
    for a, b in groups_of(data, GROUP_BYTES):
        yield features(data[a:b], known[a:b])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", label_col: str = "quality") -> FactorisationMachine:
    """Learn from at most ``SAMPLE_ROWS`` labelled documents that are not held out. Without any, all scores are one half."""

    def listed(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        parts = [p for index, size in _by_group(texts, lengths) for p in np.split(index.astype(np.int32), np.cumsum(size)[:-1])]
        return pa.array(parts, pa.list_(pa.int32()))

    listed.__annotations__ = {"texts": pa.Array, "lengths": pa.Array, "return": pa.Array}
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_ROWS))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(length_col).cast("long").alias("length")).join(chosen, "id")
    index = F.arrow_udf(listed, "array<int>")(F.col("text"), F.col("length"))
    rows = found.select("id", "label", index.alias("index")).orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_ROWS).collect()
    return FactorisationMachine.learn([np.array(r["index"], np.int64) for r in rows], np.array([r["label"] for r in rows], float))


def quality_column(model: FactorisationMachine, text: Column, length: Column) -> Column:
    """The score of each document from 0 to 1; higher is likelier of good quality. Null texts count as empty."""

    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        parts = [model.score(*group) for group in _by_group(texts, lengths)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    score.__annotations__ = {"texts": pa.Array, "lengths": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text, length.cast("long"))
