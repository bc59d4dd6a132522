"""Hashed byte n-grams and word stems of whole texts, computed for an Arrow batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each byte's number within a word, the same for both cases of an ASCII letter; 0 for what separates words.
LETTERS = np.array([ord(chr(b).lower()) if chr(b).isalpha() and b < 128 or b >= 128 else 0 for b in range(256)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each text starts and ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_grams(texts: pa.Array, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of ``bits`` bits for every n-gram of ``length`` (up to 8) bytes, and each text's offsets in them.

    N-grams don't cross texts; a shorter text has none.
    """
    data, offsets = text_bytes(texts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    codes = np.ndarray((len(data),), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * length) - 1)
    inside = np.ones(len(data), bool)
    for back in range(1, length):
        ends = offsets[1:] - back
        inside[ends[ends >= offsets[:-1]]] = False
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    hashes = (codes * MULTIPLIER) >> np.uint64(64 - bits)
    return hashes[inside], np.concatenate([[0], np.cumsum(counts)])


def hashed_stems(texts: pa.Array, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of ``bits`` bits for the first ``length`` bytes of every word, and each text's offsets in them.

    Words are runs of letters, whatever their ASCII case; every byte outside ASCII counts as one.
    """
    data, offsets = text_bytes(texts)
    letters = LETTERS[data]
    begins = letters > 0
    begins[1:] &= letters[:-1] == 0
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = letters[heads] > 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    padded = np.concatenate([letters, np.zeros(length, np.uint64)])
    codes, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(length):
        inside &= (padded[starts + k] > 0) & ((k == 0) | ~begins[np.minimum(starts + k, len(data) - 1)])
        codes = codes * np.uint64(257) + padded[starts + k] * inside
    return (codes ^ codes >> np.uint64(32)) * MULTIPLIER >> np.uint64(64 - bits), np.searchsorted(starts, offsets)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring offsets; 0 where there are none."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]
