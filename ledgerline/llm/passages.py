"""Passages that repeat across documents, removed from all but the first document.

A window is a run of ``window`` words. Documents lie in blocks of rising ids. Those without an
id come last: they look for passages in all others and not in each other, so each distinct
text among them is treated once, in any block beyond the last id's.

1. The hashes of all windows are dealt to buckets, with the block each was seen in. A bucket
   tells every later block which of its windows an earlier block already has; a window that
   is in every document costs one entry for each block and batch, not one for each document.
2. In its block, a document's recurring windows join into passages. The passages of the block
   are compiled into one Aho-Corasick automaton over words, so the corpus has one automaton
   for each block, and all documents of the block stream through it to locate every occurrence.

Windows are told apart by 64-bit hashes of their words, and the automaton by the words' hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import groups_of, joined, mix, word_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 13
#: Documents for each block, and so for each automaton.
BLOCK_ROWS = 2_048
GROUP_BYTES = 1 << 22
_LAST = (1 << 63) - 1


def windows(words: np.ndarray, window: int) -> np.ndarray:
    """The hash of each run of ``window`` word hashes."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(total)]
    return mix(total)


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, and the place where each text's begin (and the end)."""
    hashes, counts = [], []
    for a, b in groups_of(texts, GROUP_BYTES):
        data, starts = joined(texts[a:b])
        found, offsets = word_hashes(data)
        hashes.append(found)
        counts.append(np.diff(np.searchsorted(offsets, starts)))
    ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int64)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), ends


def _inside(begin: np.ndarray, size: int, window: int) -> np.ndarray:
    """For each window over a row of texts, whether it lies in one text."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    return text[: size - window + 1] == text[window - 1 :] if size >= window else np.zeros(0, bool)


def seen_windows(docs: DataFrame, buckets: int, window: int) -> DataFrame:
    """The distinct windows of each batch of ``docs (block, text)``, packed by bucket: ``bucket, windows, blocks``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, blocks = [(t or "").encode() for t in batch.column(1).to_pylist()], batch.column(0).to_numpy().astype(np.uint32)
            for a, b in groups_of(texts, 2 * GROUP_BYTES):
                words, begin = text_words(texts[a:b])
                ok = _inside(begin, len(words), window)
                found, block = windows(words, window)[ok], np.repeat(blocks[a:b], np.diff(begin))[: len(ok)][ok]
                order = np.lexsort((found, block))
                found, block = found[order], block[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (block[1:] != block[:-1])
                found, block = found[new], block[new]
                bucket = (found >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                found, block, bucket = found[order], block[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                parts = list(zip(np.split(found, cuts), np.split(block, cuts))) if len(found) else []
                keys = bucket[np.concatenate([[0], cuts])].astype(np.int64) if len(found) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([w.tobytes() for w, _ in parts], pa.binary()), pa.array([x.tobytes() for _, x in parts], pa.binary())], ["bucket", "windows", "blocks"])

    return docs.select("block", "text").mapInArrow(pack, "bucket long, windows binary, blocks binary")


def recurring_windows(seen: DataFrame, ordered: int) -> DataFrame:
    """For each block, the windows that an earlier one of the first ``ordered`` blocks has: rows of ``block, windows``."""

    def later(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["windows"]])
        block = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["blocks"]])
        order = np.lexsort((block, found))
        found, block = found[order], block[order]
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        first = block[new][np.cumsum(new) - 1]
        again = (block > first) & (first < ordered)
        found, block = found[again], block[again]
        order = np.argsort(block, kind="stable")
        found, block = found[order], block[order]
        cuts = np.flatnonzero(np.diff(block)) + 1
        parts = np.split(found, cuts) if len(found) else []
        return pd.DataFrame({"block": block[np.concatenate([[0], cuts])].astype(np.int64) if parts else np.zeros(0, np.int64), "windows": [np.unique(p).tobytes() for p in parts]})

    return seen.groupBy("bucket").applyInPandas(later, "block long, windows binary")


def _first_in_block(found: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each window the smallest id of a text in the block that has it."""
    order = np.lexsort((owner, found))
    new = np.ones(len(found), bool)
    new[1:] = found[order][1:] != found[order][:-1]
    first = np.empty(len(found), np.int64)
    first[order] = owner[order][new][np.cumsum(new) - 1]
    return first


def repeated_words(ids: np.ndarray, texts: list[bytes], earlier: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text of a block, which of its words lie in a window that a text of smaller id has too.

    ``earlier``: sorted hashes of the windows that earlier blocks have.
    """
    words, begin = text_words(texts)
    ok = _inside(begin, len(words), window)
    owner = np.repeat(ids, np.diff(begin))[: len(ok)]
    found = windows(words, window)
    place = np.minimum(np.searchsorted(earlier, found), max(len(earlier) - 1, 0))
    before = earlier[place] == found if len(earlier) else np.zeros(len(found), bool)
    first = np.full(len(found), _LAST)
    first[ok] = _first_in_block(found[ok], owner[ok])
    first[ok & before] = -_LAST
    recurs = ok & (first < owner)
    symbol = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    phrases: dict[tuple[int, ...], int] = {}
    edge = np.diff(np.concatenate([[0], recurs.astype(np.int8), [0]]))
    for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
        # A run of windows never spans two texts, as the windows across their border are left out.
        phrase, since = tuple(symbol[a : b + window - 1].tolist()), int(first[a:b].max())
        phrases[phrase] = min(since, phrases.get(phrase, _LAST))
    covered = np.zeros(len(words) + 1, np.int64)
    if phrases:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for phrase, since in phrases.items():
            automaton.add_word(phrase, (len(phrase), since))
        automaton.make_automaton()
        for doc_id, a, b in zip(ids.tolist(), begin[:-1].tolist(), begin[1:].tolist()):
            if b - a >= window:
                for end, (size, since) in automaton.iter(tuple(symbol[a:b].tolist())):
                    if since < doc_id:
                        covered[a + end + 1 - size] += 1
                        covered[a + end + 1] -= 1
    return np.split(np.cumsum(covered)[:-1] > 0, begin[1:-1])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word in a window that a document of smaller id has too: ``id, n_words, n_removed, kept``.

    ``kept`` is the rest of the words joined by single spaces. Rows of equal id do not count as
    earlier than each other. A null id counts as larger than any other; a null text has no words.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named, total = rows.agg(F.count("id"), F.count(F.lit(1))).first()
    blocks, more = max(1, -(-named // BLOCK_ROWS)), -(-(total - named) // BLOCK_ROWS)
    borders = np.array(rows.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else [])
    # The largest double below 2^63, as borders are estimated as doubles.
    borders = np.minimum(borders, 2.0**63 - 1024).astype(np.int64)

    def number(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.to_numpy(zero_copy_only=False), "right").astype(np.int64))

    number.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    with_id = rows.where("id is not null") if more else rows
    dealt = with_id.select("id", F.lit(False).alias("no_id"), "text", F.lit(1).cast("long").alias("copies"), F.arrow_udf(number, "long")(F.col("id")).alias("block"))
    if more:
        place = F.lit(blocks) + F.pmod(F.xxhash64("text"), F.lit(more))
        without = rows.where("id is null").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
        dealt = dealt.unionByName(without.select(F.lit(_LAST).alias("id"), F.lit(True).alias("no_id"), "text", "copies", place.cast("long").alias("block")))
    found = recurring_windows(seen_windows(dealt, blocks + more, window), blocks)

    def remove(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        texts = [t.encode() for t in block["text"]]
        earlier = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in known["windows"])]))
        gone = repeated_words(block["id"].to_numpy(np.int64), texts, earlier, window) if texts else []
        kept = [b" ".join([w for w, g in zip(t.split(), drop.tolist()) if not g] if drop.any() else t.split()).decode() for t, drop in zip(texts, gone)]
        return pd.DataFrame({"id": block["id"], "no_id": block["no_id"], "copies": block["copies"], "n_words": [len(g) for g in gone], "n_removed": [int(g.sum()) for g in gone], "kept": kept})

    schema = "id long, no_id boolean, copies long, n_words long, n_removed long, kept string"
    out = dealt.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(remove, schema)
    if more:
        out = out.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return out.select(F.when(~F.col("no_id"), F.col("id")).alias("id"), "n_words", "n_removed", "kept")
