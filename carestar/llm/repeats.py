"""Finding stretches of text that occur more than once in a corpus.

Texts are read as sequences of units (words or bytes), and a window is ``length`` units in a row. Each
window has an anchor, the short gram in it whose hash is smallest, so equal windows have equal anchors.
Consecutive windows with one anchor form a segment. Work goes in four steps:

1. Blocks of documents report the distinct hashes of their anchors; those met twice come back.
2. Blocks cut out the segments with such anchors, each distinct one once.
3. Segments meet in shards by anchor. A shard builds an index that says of each window where else it is.
4. Blocks get the answers for their segments and mark the windows in the texts.

Unique text, most of a corpus, leaves its block only as hashes, about one for every five words or 85 bytes.
A group of copies sends each block's segments once. An anchor that very many blocks hold, such as one at the
edge of a passage that a third of all documents quote, would bring too many segments together. Of its segments
only the windows go on whose own hashes are met twice, in runs that have a second anchor in common as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import stored

BLOCK_BYTES, BUCKET_BYTES, SHARD_BYTES = 8 << 20, 32 << 20, 1 << 20
# Documents are read in slices of about so many bytes.
SLICE_BYTES = 1 << 20
# Blocks with one anchor beyond which only its repeated windows are cut out.
HOT_BLOCKS = 1000
# Windows in one segment at most; only text that repeats itself at once reaches it.
LONGEST = 256
NO_ID = np.iinfo(np.int64).max


def mixed(codes: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, scattered; different ones stay different."""
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(32)


def rolled(codes: np.ndarray, count: int, stride: int) -> np.ndarray:
    """At each place, a hash of ``count`` codes that lie ``stride`` apart."""
    places = max(len(codes) - (count - 1) * stride, 0)
    out = codes[:places]
    for k in range(1, count):
        out = mixed(out) + codes[k * stride : k * stride + places]
    return mixed(out)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    places, span = max(len(values) - width + 1, 0), 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:places], values[width - span : width - span + places])


def window_minimum_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the values lie that are the smallest of some ``width`` in a row, equal ones included."""
    edge = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    largest_minimum = ~window_minimum(np.concatenate([edge, ~window_minimum(values, width), edge]), width)
    return np.flatnonzero(largest_minimum == values)


@dataclass(frozen=True)
class Scheme:
    """What counts as a unit, and how windows are looked up.

    ``read`` returns the units of some texts in a row, a 64-bit code that starts at each unit, and the
    offsets of the texts. A code covers ``stride`` units. ``index`` gets the distinct segments of a shard,
    the smallest id that holds each, and how often each occurs; it returns a value for every window.
    ``telling`` says which segments' values can make a difference to some document.
    """

    length: int
    gram: int
    stride: int
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    index: Callable[[list[np.ndarray], np.ndarray, np.ndarray], list[np.ndarray]]
    telling: Callable[[list[np.ndarray], np.ndarray, np.ndarray], np.ndarray]
    unit: str
    value: str


@dataclass
class Slice:
    """Some documents' units, with the segments in them."""

    first_row: int
    grams: np.ndarray
    units: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    rows: np.ndarray

    def content(self, k: int, length: int) -> bytes:
        return self.units[self.starts[k] : self.starts[k] + self.windows[k] + length - 1].tobytes()

    def only(self, segments: np.ndarray) -> Slice:
        """The slice with some of its segments."""
        parts = {name: getattr(self, name)[segments] for name in ("starts", "windows", "keys", "rows")}
        return replace(self, **parts)

    def window_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each window of the segments begins, and its segment."""
        owner = np.repeat(np.arange(len(self.starts)), self.windows)
        return np.arange(len(owner)) + np.repeat(self.starts - np.cumsum(self.windows) + self.windows, self.windows), owner


def key_of(grams: np.ndarray) -> np.ndarray:
    """An anchor's key: an even number. Smallest hashes are small numbers, so they are scattered anew."""
    return mixed(grams) & ~np.uint64(1)


def slices(texts: pa.Array, scheme: Scheme) -> Iterator[Slice]:
    """The texts, some at a time, cut into segments."""
    sizes = np.cumsum(np.array(pc.binary_length(texts).fill_null(0)))
    row = 0
    while row < len(texts):
        reached = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, reached + SLICE_BYTES, "right")))
        units, codes, offsets = scheme.read(texts.slice(row, end - row))
        counts = np.maximum(np.diff(offsets) - scheme.length + 1, 0)
        owner = np.repeat(np.arange(end - row), counts)
        places = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
        grams = rolled(codes, scheme.gram // scheme.stride, scheme.stride)
        keys = window_minimum(grams, scheme.length - scheme.gram + 1)[places]
        begins = np.ones(len(keys), bool)
        begins[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        runs = np.flatnonzero(begins)
        within = np.arange(len(keys)) - np.repeat(runs, np.diff(runs, append=len(keys)))
        runs = np.flatnonzero(within % LONGEST == 0)
        windows = np.diff(runs, append=len(keys))
        yield Slice(row, grams, units, codes, offsets, places[runs], windows, key_of(keys[runs]), owner[runs])
        row = end


def hash_rows(block: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """The distinct hashes of a block, a row for each bucket; odd numbers are those met several times."""
    values, counts = np.unique(keys, return_counts=True)
    ends = np.searchsorted(values, np.arange(1, buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets))
    parts = np.split(values | (counts > 1), ends)
    return pa.table({"bucket": np.arange(buckets), "block": np.full(buckets, block), "keys": [p.tobytes() for p in parts]})


def anchor_hashes(block: int, texts: pa.Array, scheme: Scheme, buckets: int) -> pa.Table:
    """The anchors of a block."""
    width, keys = scheme.length - scheme.gram + 1, [np.zeros(0, np.uint64)]
    for s in slices(texts, scheme):
        # A segment may hold its anchor more than once, and equal windows with it.
        keys.append(key_of(s.grams[window_minimum_places(s.grams, width)]) if len(s.grams) >= width else keys[0])
    return hash_rows(block, np.concatenate(keys), buckets)


def joined(keys: pa.ChunkedArray) -> np.ndarray:
    """All hashes of some rows, ascending."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k.as_buffer(), np.uint64) for k in keys)]))


def common_anchors(keys: np.ndarray) -> np.ndarray:
    return keys[keys & np.uint64(1) == 1] & ~np.uint64(1)


def window_keys(s: Slice, scheme: Scheme) -> np.ndarray:
    """A hash of the whole window at each place."""
    return key_of(rolled(s.codes, scheme.length // scheme.stride, scheme.stride))


def common_window_hashes(texts: pa.Table, anchors: pa.Table, scheme: Scheme, buckets: int) -> pa.Table:
    """The windows of a block that have very common anchors."""
    common, keys = common_anchors(joined(anchors["keys"])), [np.zeros(0, np.uint64)]
    for s in slices(texts["text"].combine_chunks(), scheme) if len(common) else ():
        keys.append(window_keys(s, scheme)[s.only(np.isin(s.keys, common)).window_places()[0]])
    return hash_rows(texts["block"][0].as_py() if len(texts) else 0, np.concatenate(keys), buckets)


def narrowed(s: Slice, scheme: Scheme, common: np.ndarray, repeated: np.ndarray) -> Slice:
    """The slice with segments of ``common`` anchors cut down to runs of ``repeated`` windows with one second anchor."""
    hot = np.isin(s.keys, common)
    if not hot.any():
        return s
    cut, rest = s.only(hot), s.only(~hot)
    places, owner = cut.window_places()
    known = np.isin(window_keys(s, scheme)[places], repeated)
    places, owner = places[known], owner[known]
    second = window_minimum(mixed(s.grams + np.uint64(1)), scheme.length - scheme.gram + 1)[places]
    begins = np.ones(len(places), bool)
    begins[1:] = (owner[1:] != owner[:-1]) | (places[1:] != places[:-1] + 1) | (second[1:] != second[:-1])
    runs = np.flatnonzero(begins)
    return replace(
        s,
        starts=np.concatenate([rest.starts, places[runs]]),
        windows=np.concatenate([rest.windows, np.diff(runs, append=len(places))]),
        keys=np.concatenate([rest.keys, key_of(cut.keys[owner[runs]] + second[runs])]),
        rows=np.concatenate([rest.rows, cut.rows[owner[runs]]]),
    )


def repeated_hashes(bucket: pa.Table, hot_blocks: int) -> pa.Table:
    """For each block, its hashes that occur elsewhere too; odd numbers are those that very many blocks have."""
    blocks = bucket["block"].to_numpy()
    parts = [np.frombuffer(p.as_buffer(), np.uint64) for p in bucket["keys"]]
    keys, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    even = keys & ~np.uint64(1)
    _, place, counts = np.unique(even, return_inverse=True, return_counts=True)
    met = counts[place]
    kept = (met > 1) | (keys != even)
    answers = np.split((even | (met > hot_blocks))[kept], np.searchsorted(owner[kept], np.arange(1, len(parts))))
    return pa.table({"block": blocks, "keys": [a.tobytes() for a in answers]})


def cut_segments(texts: pa.Table, answers: pa.Table, scheme: Scheme) -> pa.Table:
    """A block's distinct segments with repeated anchors, their smallest id and how often they occur."""
    anchors, repeated = (joined(answers["keys"].filter(answers["windows"].to_numpy() == w)) for w in (False, True))
    ids, common = texts["id"].fill_null(NO_ID).to_numpy(), common_anchors(anchors)
    found: dict[tuple[int, int], list] = {}
    for s in slices(texts["text"].combine_chunks(), scheme) if len(anchors) else ():
        at = np.minimum(np.searchsorted(anchors, s.keys), len(anchors) - 1)
        s = narrowed(s.only(anchors[at] & ~np.uint64(1) == s.keys), scheme, common, repeated)
        for k in range(len(s.keys)):
            owner, content = int(ids[s.first_row + s.rows[k]]), s.content(k, scheme.length)
            name = int(s.keys[k]), xxhash.xxh64_intdigest(content)
            if entry := found.get(name):
                entry[1] = min(entry[1], owner)
                entry[2] += 1
            else:
                found[name] = [content, owner, 1]
    names = np.array(list(found), dtype=np.uint64).reshape(-1, 2).view(np.int64)
    content, first, times = zip(*found.values()) if found else ((), (), ())
    columns = [np.full(len(names), texts["block"][0].as_py() if len(texts) else 0), names[:, 0], names[:, 1]]
    return pa.table([*columns, pa.array(content, pa.binary()), pa.array(first, pa.int64()), pa.array(times, pa.int64())],
                    ["block", "key", "digest", "content", "first", "times"])


def look_up(shard: pa.Table, scheme: Scheme) -> pa.Table:
    """The value of every window in a shard's segments, as far as any document may need it."""
    first, times = shard["first"].to_numpy(), shard["times"].to_numpy()
    values = scheme.index([np.frombuffer(c.as_buffer(), scheme.unit) for c in shard["content"]], first, times)
    columns = {"own_key": shard["key"], "own_digest": shard["digest"], "values": [v.tobytes() for v in values]}
    return pa.table(columns).filter(scheme.telling(values, first, times))


def window_values(texts: pa.Table, answers: pa.Table, scheme: Scheme) -> Iterator[tuple[Slice, np.ndarray, np.ndarray]]:
    """For each slice of a block: the places of windows with a value, and the values.

    Answers without a key list the block's repeated anchors and windows, if some anchors are very common.
    """
    listed, answers = answers.filter(answers["key"].is_null()), answers.filter(answers["key"].is_valid())
    anchors, repeated = (joined(listed["values"].filter(listed["windows"].to_numpy() == w)) for w in (False, True))
    keys, common = answers["key"].to_numpy().view(np.uint64), common_anchors(anchors)
    found = dict(zip(zip(keys.tolist(), answers["digest"].to_numpy().view(np.uint64).tolist()), answers["values"].to_pylist()))
    wanted = np.unique(keys)
    for s in slices(texts["text"].combine_chunks(), scheme):
        s = narrowed(s, scheme, common, repeated)
        places, values = [np.zeros(0, np.int64)], [np.zeros(0, scheme.value)]
        for k in np.flatnonzero(np.isin(s.keys, wanted)).tolist():
            if value := found.get((int(s.keys[k]), xxhash.xxh64_intdigest(s.content(k, scheme.length)))):
                places.append(np.arange(s.starts[k], s.starts[k] + s.windows[k]))
                values.append(np.frombuffer(value, scheme.value))
        yield s, np.concatenate(places), np.concatenate(values)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=size + length + 1) - np.bincount(starts + length, minlength=size + length + 1)
    return np.cumsum(change)[:size] > 0


def without_repeats(
    docs: DataFrame,
    scheme: Scheme,
    finish: Callable[[pa.Table, pa.Table], pa.Table],
    fields: str,
    id_col: str,
    text_col: str,
    hot_blocks: int = HOT_BLOCKS,
) -> DataFrame:
    """Run the four steps over whole texts; ``finish`` makes a block's result from its texts and answers."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, buckets = 1 + size // BLOCK_BYTES, 1 + size // BUCKET_BYTES
    placed = texts.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"), "id", "text").groupBy("block")

    def hashed(block: pa.Table) -> pa.Table:
        return anchor_hashes(block["block"][0].as_py(), block["text"].combine_chunks(), scheme, buckets)

    def met_again(hashes: DataFrame, windows: bool) -> DataFrame:
        # Windows stay even: none is too common.
        common = blocks if windows else hot_blocks
        met = hashes.groupBy("bucket").applyInArrow(lambda bucket: repeated_hashes(bucket, common), "block long, keys binary")
        return met.withColumn("windows", F.lit(windows))

    hash_fields = "bucket long, block long, keys binary"
    repeated = met_again(placed.applyInArrow(hashed, hash_fields), False)
    # No anchor is in more blocks than there are.
    if may_be_common := blocks > hot_blocks:
        repeated = stored(repeated)
        windows = placed.cogroup(repeated.groupBy("block")).applyInArrow(
            lambda block, anchors: common_window_hashes(block, anchors, scheme, buckets), hash_fields
        )
        repeated = stored(repeated.unionByName(met_again(windows, True)))
    cut = placed.cogroup(repeated.groupBy("block")).applyInArrow(
        lambda block, answers: cut_segments(block, answers, scheme),
        "block long, key long, digest long, content binary, first long, times long",
    )
    cut = stored(cut)
    shards = 1 + (cut.agg(F.sum(F.octet_length("content").cast("long"))).first()[0] or 0) // SHARD_BYTES
    sharded = cut.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).repartition("shard")
    # One shuffle serves both groupings: a block has each segment once, so merging before it would save little.
    distinct = sharded.groupBy("shard", "key", "digest").agg(
        F.first("content").alias("content"), F.min("first").alias("first"), F.sum("times").alias("times")
    )
    found = distinct.groupBy("shard").applyInArrow(lambda shard: look_up(shard, scheme), "own_key long, own_digest long, values binary")
    answers = cut.select("block", "key", "digest").join(found, (F.col("key") == F.col("own_key")) & (F.col("digest") == F.col("own_digest")))
    answers = answers.select("block", "key", "digest", "values", F.lit(None).cast("boolean").alias("windows"))
    if may_be_common:
        answers = answers.unionByName(repeated.withColumnRenamed("keys", "values"), allowMissingColumns=True)
    return placed.cogroup(answers.groupBy("block")).applyInArrow(finish, fields)
