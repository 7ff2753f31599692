"""Language identification with a string kernel.

Two texts are alike by the share of character n-grams (one to three characters) that occur
in both, however often: a blended-spectrum presence kernel, normalised by both counts. A long
text is the mean of its slices, as the n-grams of all of it would fill the hashed space and
leave nothing to tell languages by. A few texts of each language serve as Nystroem landmarks,
and one ridge regression for each language on the kernel values with the landmarks tells it
from the rest. Scoring a batch is a product of its matrix with the landmarks', then one with
the weights.
"""

from __future__ import annotations

import re
import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.held_out import held_out
from ledgerline.llm.sizes import if_small
from ledgerline.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
GRAM_BITS = 13
#: Labelled texts to learn from, and those among them that serve as landmarks; balanced over the languages.
SAMPLE_ROWS = 3_000
LANDMARKS = 160
RIDGE = 1e-2
BATCH = 128
#: Few enough for a slice's n-grams to stay sparse also in scripts of thousands of characters.
SLICE_CHARS = 2_048
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; signs such as ½ are none."""
    return any(m[0].isalpha() for m in _LETTER_OR_NUMBER.finditer(text))


def profile(text: str) -> np.ndarray:
    """Which hashed n-grams occur in a text, as a vector of length one; the product of two is their kernel value.

    Case is ignored and ASCII characters but letters count as blanks. A text of several slices
    has the mean of their vectors, each weighed by its characters other than blanks.
    """
    total, weight = np.zeros(1 << GRAM_BITS, np.float32), 0
    slices = max(1, -(-len(text) // SLICE_CHARS))
    for i in range(slices):
        part = text[max(0, len(text) * i // slices - 2) : len(text) * (i + 1) // slices]
        c = np.frombuffer(part.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        c = np.where((c < 128) & ((c < 97) | (c > 122)), np.uint32(32), c)
        if not (letters := np.count_nonzero(c != 32)):
            continue
        found = np.zeros(1 << GRAM_BITS, bool)
        for gram in (c, c[:-1] * np.uint32(0x10F1) + c[1:], (c[:-2] * np.uint32(0x10F1) + c[1:-1]) * np.uint32(0x10F1) + c[2:]):
            found[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)] = True
        total += found * np.float32(letters / np.sqrt(np.count_nonzero(found)))
        weight += letters
    return total / np.float32(max(1, weight))


@dataclass
class KernelClassifier:
    """``weights`` has one row for each landmark and one column for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(cls, rows: list[bytes], labels: list[str]) -> KernelClassifier:
        """``rows``: the compressed profile of each text, the landmarks first."""
        names = sorted(set(labels))
        unpack = lambda part: np.stack([np.frombuffer(zlib.decompress(r), np.float32) for r in part])
        landmarks = unpack(rows[:LANDMARKS])
        known = np.concatenate([unpack(rows[i : i + BATCH]) @ landmarks.T for i in range(0, len(rows), BATCH)]).astype(float)
        targets = np.where(np.array(labels)[:, None] == np.array(names)[None, :], 1.0, -1.0)
        balance = 1 / np.sqrt((targets > 0).sum(axis=0))[np.argmax(targets, axis=1)][:, None]
        inner = landmarks @ landmarks.T + 1e-6 * np.eye(len(landmarks))
        left = (known * balance).T @ (known * balance) + RIDGE * inner
        return cls(names, landmarks, np.linalg.solve(left, (known * balance).T @ (targets * balance)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        legible = [i for i, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        for at in range(0, len(legible), BATCH):
            part = legible[at : at + BATCH]
            value = np.stack([profile(texts[i]) for i in part]) @ self.landmarks.T @ self.weights
            for i, best, score in zip(part, value.argmax(axis=1), value.max(axis=1)):
                names[i], scores[i] = self.languages[best], min(1.0, max(0.0, (float(score) + 1) / 2))
        return names, scores


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> KernelClassifier:
    """Learn from at most ``SAMPLE_ROWS`` labelled texts that are not held out, the same number of each language.

    Texts are drawn by a hash of the text, so ids may be null or repeated, and a text of many
    copies counts once. Without any labelled text the classifier answers ``und`` to all.
    """

    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(profile(t.as_py()).tobytes(), 1) for t in texts], pa.binary())

    packed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & ~held_out(id_col))
    texts = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("place"), F.col(text_col).alias("text"))
    # The texts of lowest hash are chosen. Screening by each language's size leaves about twice the
    # sample to rank, however many texts a language has.
    sizes = if_small(texts.groupBy("lang").agg(F.approx_count_distinct("place").alias("size")).checkpoint())
    screened = texts.select("lang", "place").join(sizes, "lang").where(F.col("place") / 2.0**64 + 0.5 <= 2 * SAMPLE_ROWS / F.col("size"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    ranked = screened.select("lang", "place").distinct().withColumn("turn", turn).where(F.col("turn") <= SAMPLE_ROWS)
    chosen = F.broadcast(ranked.orderBy("turn", "lang").limit(SAMPLE_ROWS))
    sample = texts.join(chosen, ["lang", "place"]).groupBy("turn", "lang").agg(F.min("text").alias("text"))
    rows = sample.select("turn", "lang", F.arrow_udf(packed, "binary")(F.col("text")).alias("grams")).orderBy("turn", "lang").collect()
    if not rows:
        return KernelClassifier([], np.zeros((0, 1 << GRAM_BITS), np.float32), np.zeros((0, 0), np.float32))
    return KernelClassifier.learn([bytes(r["grams"]) for r in rows], [r["lang"] for r in rows])


def language_column(model: KernelClassifier, text: Column) -> Column:
    """A struct of the predicted language ``lang`` and its ``score``."""

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # A filter on a deterministic function's result is moved below it and scores every text again.
    return F.arrow_udf(predict, "struct<lang: string, score: double>").asNondeterministic()(text)
