"""Static binary-fuse filters: one byte for each key, no false negatives, about 0.4% false positives.

Three slots in neighbouring segments are xor-ed to a key's fingerprint. The filter is
built once for a fixed set of keys: keys that own a slot alone are peeled off, layer by
layer, and the slots are filled in reverse order.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle

from ledgerline.llm.hashing import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = 4


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask, step = np.uint64(segment - 1), np.uint64(segment)
    slots = np.stack([first, (first + step) ^ ((h >> np.uint64(18)) & mask), (first + step + step) ^ (h & mask)])
    return slots.astype(np.int64), (mix(h) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of the distinct 64-bit ``keys`` (uint64), as bytes."""
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    spread = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * spread / segment) - 2)
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, segment, segments)
        size = (segments + 2) * segment
        left = np.arange(len(keys))
        layers = []
        while len(left):
            here = slots[:, left]
            count = np.bincount(here.ravel(), minlength=size)
            alone = count[here] == 1
            peeled = alone.any(axis=0)
            if not peeled.any():
                break
            layers.append((left[peeled], np.argmax(alone[:, peeled], axis=0)))
            left = left[~peeled]
        if len(left):
            continue
        table = np.zeros(size, np.uint8)
        for key, own in reversed(layers):
            at = slots[:, key]
            table[at[own, np.arange(len(key))]] = prints[key] ^ table[at[(own + 1) % 3, np.arange(len(key))]] ^ table[at[(own + 2) % 3, np.arange(len(key))]]
        return np.array([seed, segment, segments, len(keys)], np.int64).tobytes() + table.tobytes()
    raise ValueError("no seed separates the keys; they must be distinct")


def might_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether it may be in the set; a key of the set always is."""
    seed, segment, segments, n = np.frombuffer(filter_bytes, np.int64, HEADER)
    if not n:
        return np.zeros(len(keys), bool)
    table = np.frombuffer(filter_bytes, np.uint8, offset=8 * HEADER)
    slots, prints = _slots(keys, int(seed), int(segment), int(segments))
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == prints
