"""Removal of repeated passages and byte strings, against plain loops over small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from carestar.llm.repeated_bytes import SuffixArray, remove_repeated_bytes, repeated_places
from carestar.llm.repeated_passages import PassageIndex, first_holders, remove_repeated_passages

HOT = [1000, 0]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    words = ["é", "one", "two", "drei", "x", "\x00", "a" * 300] + [f"w{n}" for n in range(300)]
    text = lambda n: " ".join(rng.choices(words[:6] + words[7:], k=n))
    passage, other = text(60), text(90)
    edited = other.replace(other.split()[45], "edited")
    rows = [(1, passage), (2, f"{text(20)} {passage}\n{text(5)}"), (3, other), (4, edited), (5, other)]
    rows += [(10 + n, f"{text(7)}  {passage[n:]} {text(9)}") for n in range(8)]
    # Runs that repeat themselves, an odd blank, repeated rows, repeated ids, and nothing at all.
    rows += [(30, "ab " * 200), (31, "z" * 500), (32, f"\t{passage} "), (33, None), (34, ""), (35, " \n ")]
    return rows + [(5, other), (3, text(30)), (None, passage), (40, words[6] + " " + text(12)), (41, text(5000))]


def frame(spark, rows):
    # The clashing column names must not matter.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, key string")


def passages_left(rows, length=13):
    first = {}
    split = [(i if i is not None else 2**63, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            first[window] = min(first.get(window, i), i)
    out = []
    for (own, _), (i, words) in zip(rows, split, strict=True):
        gone = {k + j for k in range(len(words) - length + 1) if first[tuple(words[k : k + length])] < i for j in range(length)}
        out.append((own, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return Counter(out)


def bytes_left(rows, length=200):
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = {k + j for k in range(len(t) - length + 1) if times[t[k : k + length]] > 1 for j in range(length)}
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, len(t), len(gone), spans, bytes(b for k, b in enumerate(t) if k not in gone)))
    return Counter(out)


@pytest.mark.parametrize("hot_blocks", HOT)
def test_passages_match_plain_loop(spark, hot_blocks):
    rows = made_up_texts()
    found = remove_repeated_passages(frame(spark, rows), hot_blocks=hot_blocks).collect()
    assert Counter(tuple(r) for r in found) == passages_left(rows)


@pytest.mark.parametrize("hot_blocks", HOT)
def test_byte_strings_match_plain_loop(spark, hot_blocks):
    rows = made_up_texts()
    found = remove_repeated_bytes(frame(spark, rows), hot_blocks=hot_blocks).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in found) == bytes_left(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []
    assert remove_repeated_bytes(frame(spark, [])).collect() == []


def small_segments(seed: int, kinds: int, least: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    made = {rng.integers(0, kinds, rng.integers(least, 3 * least)).astype(np.uint8).tobytes() for _ in range(40)}
    return [np.frombuffer(m, np.uint8) for m in sorted(made)]


@pytest.mark.parametrize("seed", range(4))
def test_passage_index_gives_first_holders(seed):
    segments = small_segments(seed, 2, 5)
    ids = np.random.default_rng(seed).permutation(len(segments))
    found = first_holders([s.astype(np.uint32) for s in segments], ids, np.ones(len(ids), np.int64), length=5)
    for segment, values in zip(segments, found, strict=True):
        for k, value in enumerate(values):
            window = segment[k : k + 5].tobytes()
            assert value == min(i for i, s in zip(ids, segments) if window in s.tobytes())


def test_matching_intervals_cover_all_occurrences():
    segments = [s.astype(np.uint32) for s in small_segments(9, 3, 4)]
    index = PassageIndex(segments, 4)
    for place, low, high in zip(*index.occurrences()):
        assert place in index.order[low:high]
        assert len({tuple(index.text[p : p + 4]) for p in index.order[low:high]}) == 1


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("array_bytes", [10**6, 60])
def test_suffix_arrays_find_repeats_in_one_and_in_several(seed, array_bytes):
    segments = small_segments(seed, 2, 9)
    times = np.random.default_rng(seed).integers(1, 3, len(segments))
    total = Counter()
    for s, n in zip(segments, times):
        for k in range(len(s) - 8):
            total[s[k : k + 9].tobytes()] += n
    found = repeated_places(segments, times, times, length=9, array_bytes=array_bytes)
    for segment, flags in zip(segments, found, strict=True):
        assert [total[segment[k : k + 9].tobytes()] > 1 for k in range(len(segment) - 8)] == flags.tolist()


def test_suffixes_are_sorted():
    array = SuffixArray(small_segments(1, 2, 12), 12)
    ends = [array.codes[p:].tolist() for p in array.order]
    assert ends == sorted(ends)


@pytest.mark.parametrize("length", [7, 9, 12, 30])
def test_sorting_finds_where_the_first_symbols_change(length):
    array = SuffixArray(small_segments(2, 2, 12), length)
    symbols = np.concatenate([array.codes >> np.uint64(54), np.zeros(length, np.uint64)])
    begins = [symbols[p : p + length].tolist() for p in array.order]
    assert array.heads.tolist() == [k for k in range(len(begins)) if not k or begins[k] != begins[k - 1]]


def test_digest_job_reads_whole_table(spark, tmp_path):
    from carestar.llm.repeated_passages import passages_job

    frame(spark, made_up_texts()[:5]).write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id: r.kept_sha256 for r in passages_job(spark, str(tmp_path)).collect()}
    assert kept[5] == hashlib.sha256(b"").hexdigest() and len(kept) == 5
