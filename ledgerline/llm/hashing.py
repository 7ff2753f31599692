"""Words of many texts as arrays of hashes, without a Python loop over the words.

A word is a run of bytes other than space, tab and line breaks (0x09-0x0D, 0x20).
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = 0xFF51AFD7ED558CCD


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(_MIX)
    return h ^ (h >> np.uint64(33))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in a byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _slices(data: bytes):
    """Cut ``data`` at separators into slices of about ``SLICE_BYTES``; a longer word stays whole."""
    at = 0
    while len(data) - at > SLICE_BYTES:
        cut = at + SLICE_BYTES
        while cut < len(data) and not (data[cut] == 32 or 9 <= data[cut] <= 13):
            cut += 1
        yield at, data[at:cut]
        at = cut
    yield at, data[at:]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the start offset of each word of ``data``, in order."""
    hashes, offsets = [], []
    for at, part in _slices(data):
        a = np.frombuffer(part, np.uint8)
        start, end = word_spans(a)
        if not len(start):
            continue
        size = end - start
        powers = np.full(int(size.max()) + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        first = np.zeros(int(size.sum()), np.int64)
        begin = np.cumsum(size) - size
        first[begin] = 1
        word = np.cumsum(first) - 1
        place = np.arange(len(word)) - begin[word]
        value = (a[start[word] + place].astype(np.uint64) + np.uint64(1)) * powers[place]
        hashes.append(mix(np.add.reduceat(value, begin)))
        offsets.append(start + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(offsets)


def joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Texts joined by line breaks, and the offset at which each begins (and the end)."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return b"\n".join(texts), starts


def groups_of(texts: list[bytes], size: int):
    """Index ranges of ``texts`` of about ``size`` bytes each (one text at least)."""
    begin = total = 0
    for i, t in enumerate(texts):
        if total and total + len(t) > size:
            yield begin, i
            begin, total = i, 0
        total += len(t)
    if begin < len(texts):
        yield begin, len(texts)
