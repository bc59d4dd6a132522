"""Removing passages of words that an earlier document has, by compressed full-text indexes.

Each shard of segments gets an FM-index: the Burrows-Wheeler transform of its words in a wavelet matrix
of packed bits. Segments stream through it by backward search, which gives the longest match at each place,
as far as a passage's length. Places that reach the length report the interval of all their occurrences.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carestar.llm.grams import text_bytes
from carestar.llm.repeats import HOT_BLOCKS, NO_ID, Scheme, covered, mixed, window_values, without_repeats

PASSAGE_WORDS, GRAM_WORDS = 13, 5
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_CODES = np.where(BLANKS, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64)))


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts in a row, as 32-bit and as 64-bit hashes, and each text's offsets in them."""
    data, offsets = text_bytes(texts)
    blank = BLANKS[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = ~blank[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff([*starts, len(data)])
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    codes = mixed(np.add.reduceat(BYTE_CODES[data[starts[0] :]] * powers[place], starts - starts[0]))
    return (codes >> np.uint64(32)).astype(np.uint32), codes, np.searchsorted(starts, offsets)


class WaveletMatrix:
    """A sequence of numbers from 0 on as one row of packed bits for each binary digit, with running counts."""

    def __init__(self, numbers: np.ndarray):
        self.kinds = int(numbers.max(initial=0)) + 1
        self.rows = []
        for digit in range(max(1, (self.kinds - 1).bit_length()) - 1, -1, -1):
            ones = (numbers >> digit & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.uint32)[:-1]]).astype(np.uint32)
            self.rows.append((digit, words, before, len(ones) - int(ones.sum())))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])
        self.first = self._descend(np.arange(self.kinds), np.zeros(self.kinds, np.int64))

    def _descend(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, words, before, zeros in self.rows:
            word = places >> 6
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
            places = np.where(numbers >> digit & 1, zeros + ones, places - ones)
        return places

    def rank(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each number stands before its place."""
        return self._descend(numbers, places) - self.first[numbers]


class PassageIndex:
    """An FM-index over segments, for matches of up to ``length`` words."""

    def __init__(self, segments: list[np.ndarray], length: int):
        self.length = length
        self.sizes = np.array([len(s) for s in segments], dtype=np.int64)
        self.ends = np.cumsum(self.sizes + 1) - 1
        inner = np.ones(int(self.sizes.sum()) + len(segments), bool)
        inner[self.ends] = False
        # Number 0 ends a segment.
        self.text = np.zeros(len(inner), np.int64)
        self.text[inner] = np.unique(np.concatenate(segments), return_inverse=True)[1] + 1
        self.order = self._sorted_suffixes()
        self.bwt = WaveletMatrix(self.text[self.order - 1])
        self.below = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        # Intervals of suffixes that agree in all words but the last of a full match.
        begins = np.ones(len(self.text) + 1, bool)
        begins[1:-1] = ~self._agree(self.order[1:], self.order[:-1], length - 1)
        bounds = np.flatnonzero(begins)
        self.low = np.repeat(bounds[:-1], np.diff(bounds))
        self.high = np.repeat(bounds[1:], np.diff(bounds))

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffixes in order of at least their first ``length`` words, which is all that a search looks at."""
        rank, depth = self.text, 1
        while True:
            following = np.concatenate([rank[depth:], np.zeros(min(depth, len(rank)), np.int64)])[: len(rank)]
            keys = rank << 32 | following
            order = np.argsort(keys)
            depth *= 2
            if depth >= self.length:
                return order
            keys = keys[order]
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(np.concatenate([[1], keys[1:] != keys[:-1]]))

    def _agree(self, a: np.ndarray, b: np.ndarray, words: int) -> np.ndarray:
        padded = np.concatenate([self.text, np.zeros(words, np.int64)])
        same = np.ones(len(a), bool)
        for k in range(words):
            same &= padded[a + k] == padded[b + k]
        return same

    def occurrences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stream all segments from their ends: the places where a full match begins, and its interval."""
        lanes = np.argsort(-self.sizes, kind="stable")
        low, high = np.zeros(len(lanes), np.int64), np.full(len(lanes), len(self.text))
        found = []
        for step in range(1, int(self.sizes.max(initial=0)) + 1):
            active = int(np.searchsorted(-self.sizes[lanes], -step, "right"))
            places = self.ends[lanes[:active]] - step
            words = self.text[places]
            low = self.below[words] + self.bwt.rank(words, low[:active])
            high = self.below[words] + self.bwt.rank(words, high[:active])
            if step >= self.length:
                found.append((places, low, high))
                low, high = self.low[low], self.high[low]
        return tuple(map(np.concatenate, zip(*found)))


def first_holders(segments: list[np.ndarray], first: np.ndarray, times: np.ndarray, length: int = PASSAGE_WORDS) -> list[np.ndarray]:
    """For every window of each segment, the smallest id of a document that has it."""
    if not segments:
        return []
    index = PassageIndex(segments, length)
    places, low, high = index.occurrences()
    holder = np.append(np.repeat(first, index.sizes + 1)[index.order], NO_ID)
    bounds, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(bounds), np.int64)
    ends[which] = high
    smallest = np.minimum.reduceat(holder, np.stack([bounds, ends], axis=1).ravel())[::2]
    values = np.zeros(len(index.text), np.int64)
    values[places] = smallest[which]
    return [values[end - size : end - length + 1] for end, size in zip(index.ends, index.sizes, strict=True)]


def held_earlier(holders: list[np.ndarray], first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Whether a segment has several holders, or a window that an earlier document has."""
    return (times > 1) | np.array([h.min() < own for h, own in zip(holders, first, strict=True)], dtype=bool)


PASSAGES = Scheme(
    PASSAGE_WORDS, GRAM_WORDS, 1, read_words, first_holders, held_earlier, "uint32", "int64"
)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot_blocks: int = HOT_BLOCKS
) -> DataFrame:
    """Remove passages of 13 words that also begin in a document with a smaller id: one row per row of ``docs``.

    All words of such a passage go; passages are judged on the texts as they are, not on what is left.
    Returns the id (an integer), ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    blanks. A null text has no words. A null id counts as larger than all others; rows with equal ids take
    nothing from each other.
    """
    return _removed(docs, id_col, text_col, hot_blocks, digests=False)


def _removed(docs: DataFrame, id_col: str, text_col: str, hot_blocks: int, digests: bool) -> DataFrame:
    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, words, removed, kept = block["id"], [], [], []
        order = ids.fill_null(NO_ID).to_numpy()
        texts = block["text"].combine_chunks().cast(pa.binary())
        for s, places, holders in window_values(block, answers, PASSAGES):
            rows = np.searchsorted(s.offsets, places, "right") - 1
            gone = covered(places[holders < order[s.first_row + rows]], PASSAGE_WORDS, len(s.units))
            total = np.concatenate([[0], np.cumsum(gone)])
            words.append(np.diff(s.offsets))
            removed.append(total[s.offsets[1:]] - total[s.offsets[:-1]])
            for k, (start, end, some) in enumerate(zip(s.offsets[:-1], s.offsets[1:], removed[-1])):
                found = texts[s.first_row + k].as_py().split()
                if some:
                    found = [found[i] for i in np.flatnonzero(~gone[start:end])]
                joined = b" ".join(found)
                kept.append(hashlib.sha256(joined).hexdigest() if digests else joined.decode())
        return pa.table([ids, np.concatenate(words), np.concatenate(removed), kept], ["id", "n_words", "n_removed", "kept"])

    fields = "id long, n_words long, n_removed long, kept string"
    found = without_repeats(docs, PASSAGES, finish, fields, id_col, text_col, hot_blocks)
    return found.withColumnsRenamed({"id": id_col, "kept": "kept_sha256" if digests else "kept"})


def passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` under ``folder`` without repeated passages, as digests."""
    return _removed(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", HOT_BLOCKS, digests=True)
