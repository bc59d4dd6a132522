"""Removing byte strings that occur more than once in a corpus, by suffix arrays.

Each shard of segments gets a suffix array by Larsson and Sadakane's refinement, in which only groups of
suffixes that still look alike are sorted further. On the way it has the groups that agree in exactly the
bytes that count, so no common prefixes have to be measured afterwards. A shard too large for one array gets several, which are merged by binary search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carestar.llm.grams import text_bytes
from carestar.llm.repeats import HOT_BLOCKS, Scheme, covered, window_values, without_repeats

STRING_BYTES, GRAM_BYTES = 200, 32
# Segments' bytes in one suffix array at most.
ARRAY_BYTES = 16 << 20
# Symbols (a byte, or the end of a segment) in one number.
PACKED, SYMBOL_BITS = 7, 9


def read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, the eight bytes from each place on as a number, and the texts' offsets."""
    data, offsets = text_bytes(texts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return data, np.ndarray((len(data),), "<u8", padded, strides=(1,)).copy(), offsets


class SuffixArray:
    """Sorted suffixes of segments, and where their first ``length`` bytes (7 or more) change."""

    def __init__(self, segments: list[np.ndarray], length: int):
        self.length = length
        self.sizes = np.array([len(s) for s in segments], dtype=np.int64)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        size = int(self.sizes.sum()) + len(segments)
        symbols = np.zeros(size + PACKED, np.uint64)
        inner = np.ones(size, bool)
        inner[self.starts + self.sizes] = False
        # Symbol 0 ends a segment.
        self.bytes = np.zeros(size, np.uint8)
        self.bytes[inner] = np.concatenate(segments)
        symbols[:size][inner] = self.bytes[inner].astype(np.uint64) + np.uint64(1)
        self.codes = symbols[:size].copy()
        for k in range(1, PACKED):
            self.codes = self.codes << np.uint64(SYMBOL_BITS) | symbols[k : k + size]
        self.order, self.heads = self._refined()

    def _refined(self) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the places at which their first ``length`` symbols change."""
        order = np.argsort(self.codes)
        size, places, keys = len(order), np.arange(len(order)), self.codes[order]
        rank = np.zeros(size + 1, np.int64)
        depth, sorted_items, first = PACKED, order, None
        while True:
            # Groups that agree so far are numbered by their first place; only those of several go on.
            begins = np.concatenate([[True], keys[1:] != keys[:-1]])
            heads = np.flatnonzero(begins)
            members = np.diff(heads, append=len(keys))
            rank[sorted_items] = np.repeat(places[heads], members) + 1
            places = places[np.repeat(members > 1, members)]
            if first is None and (depth == self.length or not len(places)):
                changes = np.zeros(size, bool)
                changes[rank[:-1] - 1] = True
                first = np.flatnonzero(changes)
            if not len(places):
                return order, first
            # Groups of exactly ``length`` symbols are met on the way: a step may overlap what is known.
            ahead = self.length - depth if depth < self.length < 2 * depth else depth
            items = order[places]
            keys = rank[items] << 32 | rank[np.minimum(items + ahead, size)]
            sorting = np.argsort(keys)
            keys, sorted_items = keys[sorting], items[sorting]
            order[places] = sorted_items
            depth += ahead

    def counts(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each string of ``length`` bytes occurs, at every place, and a place for each distinct one in order."""
        weight = np.zeros(len(self.order), np.int64)
        for_each = self.sizes - self.length + 1
        places = np.repeat(self.starts - np.cumsum(for_each) + for_each, for_each) + np.arange(for_each.sum())
        weight[places] = np.repeat(times, for_each)
        total = np.add.reduceat(weight[self.order], self.heads)
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.repeat(total, np.diff(self.heads, append=len(self.order)))
        return out, self.order[self.heads[total > 0]]

    def strings(self, places: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self.bytes, self.length)[places]
        return np.ascontiguousarray(windows).view(f"S{self.length}").ravel()


def repeated_places(
    segments: list[np.ndarray], first: np.ndarray, times: np.ndarray, length: int = STRING_BYTES, array_bytes: int = ARRAY_BYTES
) -> list[np.ndarray]:
    """For every window of each segment, whether it occurs more than once among all of them."""
    if not segments:
        return []
    part = np.cumsum([len(s) for s in segments]) // array_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(segments)]
    arrays = [SuffixArray(segments[a:b], length) for a, b in zip(bounds[:-1], bounds[1:])]
    counted = [array.counts(times[a:b]) for array, a, b in zip(arrays, bounds[:-1], bounds[1:])]
    repeated = [total > 1 for total, _ in counted]
    for i in range(len(arrays)):
        for j in range(i):
            _mark_common(arrays[i], arrays[j], counted[i][1], counted[j][1], repeated[i], repeated[j])
    return [flags[s : s + n - length + 1] for array, flags in zip(arrays, repeated) for s, n in zip(array.starts, array.sizes)]


def _mark_common(a: SuffixArray, b: SuffixArray, of_a: np.ndarray, of_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> None:
    """Mark the strings that two suffix arrays share, found by binary search of one's in the other's."""
    sorted_strings = b.strings(of_b)
    for start in range(0, len(of_a), 100_000):
        asked = of_a[start : start + 100_000]
        strings = a.strings(asked)
        at = np.minimum(np.searchsorted(sorted_strings, strings), len(of_b) - 1)
        same = sorted_strings[at] == strings
        # Strings that occur in both arrays but once in each have just this place there.
        in_a[asked[same]] = True
        in_b[of_b[at[same]]] = True


def any_repeated(repeated: list[np.ndarray], first: np.ndarray, times: np.ndarray) -> np.ndarray:
    return np.array([flags.any() for flags in repeated], dtype=bool)


STRINGS = Scheme(
    STRING_BYTES, GRAM_BYTES, 8, read_bytes, repeated_places, any_repeated, "uint8", "bool"
)


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot_blocks: int = HOT_BLOCKS
) -> DataFrame:
    """Remove strings of 200 bytes that begin anywhere else too: one row per row of ``docs``.

    All occurrences go, the first included, in one document or several; strings are judged on the texts as
    they are, and never cross documents. Returns the id (an integer), ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the other bytes. A null text is empty. Repeated rows count as documents.
    """
    return _removed(docs, id_col, text_col, hot_blocks, digests=False)


def _removed(docs: DataFrame, id_col: str, text_col: str, hot_blocks: int, digests: bool) -> DataFrame:
    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        counts, kept = [], []
        for s, places, repeated in window_values(block, answers, STRINGS):
            gone = covered(places[repeated], STRING_BYTES, len(s.units))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = s.offsets[:-1][np.diff(s.offsets) > 0]
            begins[heads] = gone[heads]
            totals = [np.concatenate([[0], np.cumsum(x)])[s.offsets] for x in (gone, begins)]
            counts.append([np.diff(x) for x in (s.offsets, *totals)])
            for start, end in zip(s.offsets[:-1], s.offsets[1:]):
                left = s.units[start:end][~gone[start:end]].tobytes()
                kept.append(hashlib.sha256(left).hexdigest() if digests else left)
        return pa.table([block["id"], *map(np.concatenate, zip(*counts)), kept], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    fields = f"id long, n_bytes long, n_removed long, n_spans long, kept {'string' if digests else 'binary'}"
    found = without_repeats(docs, STRINGS, finish, fields, id_col, text_col, hot_blocks)
    return found.withColumnsRenamed({"id": id_col, "kept": "kept_sha256" if digests else "kept"})


def bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` under ``folder`` without repeated byte strings, as digests."""
    return _removed(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", HOT_BLOCKS, digests=True)
