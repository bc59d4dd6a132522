"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the number of set bits in each of its short segments. The Manhattan
distance between two embeddings never exceeds the number of differing bits, so it is a lower bound.
Pairs within it are found on a grid: the segments form blocks, a few more than bits may differ, and
near fingerprints agree in the counts of at least ``FIXED_BLOCKS`` whole blocks. Each choice of that
many blocks gives a cell. Fingerprints that share a cell are compared by the bound, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.batches import map_texts
from carestar.llm.linking import connected_components, spanning_links
from carestar.llm.storage import checkpointed

SHINGLE_WORDS, MAX_BITS = 3, 3
SEGMENT_BITS = 2
LOW_DIGITS = np.uint64(0x5555555555555555)
FIXED_BLOCKS = 3
# Fingerprints of one cell that a task compares with each other; fuller cells are split into pairs of parts.
CELL_ROWS = 2000
# Rows that a task compares, about.
TASK_ROWS = 250_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the word shingles' hashes have it.

    ASCII letters count as lower case, and words are what ASCII white space separates. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([digest(s, 42) for s in map(b" ".join, shingles)], dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and the ``bits`` of every whole text's fingerprint, as a signed 64-bit number."""

    def compute(texts: pa.Array) -> dict[str, np.ndarray]:
        values = [fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())]
        return {"bits": np.array(values, dtype=np.uint64).view(np.int64)}

    return map_texts(docs, compute, "bits long", id_col, text_col)


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """The embedding: set bits of each 2-bit segment, in its place, as a unary number.

    0, 1 and 2 are 00, 01 and 11, so that the Manhattan distance is the number of differing digits.
    """
    high = bits >> np.uint64(1)
    return (bits | high) & LOW_DIGITS | ((bits & high) & LOW_DIGITS) << np.uint64(1)


def grid_cells(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """The cells of each fingerprint, one for each choice of blocks, as hashes."""
    blocks = np.array_split(np.arange(64 // SEGMENT_BITS), max_bits + FIXED_BLOCKS)
    masks = [sum(3 << SEGMENT_BITS * int(segment) for segment in block) for block in blocks]
    chosen = np.array([sum(choice) for choice in combinations(masks, FIXED_BLOCKS)], dtype=np.uint64)
    keys = (segment_counts(bits)[:, None] & chosen) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ keys >> np.uint64(31)) * (chosen | np.uint64(1))


def near_links(
    cells: np.ndarray, parts: np.ndarray, bits: np.ndarray, items: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all items of near fingerprints that share a cell.

    Rows with a part other than 0 are compared only with rows of another part.
    """
    order = np.argsort(cells, kind="stable")
    cells, parts, bits, items = cells[order], parts[order], bits[order], items[order]
    counts = segment_counts(bits)
    found = [(items[:0], items[:0])]
    held, at = 0, np.arange(len(cells))
    for shift in range(1, len(cells)):
        at = at[at + shift < len(cells)]
        at = at[cells[at] == cells[at + shift]]
        if not len(at):
            break
        a = at[(parts[at] == 0) | (parts[at] != parts[at + shift])]
        a = a[np.bitwise_count(counts[a] ^ counts[a + shift]) <= max_bits]
        a = a[np.bitwise_count(bits[a] ^ bits[a + shift]) <= max_bits]
        found.append((items[a], items[a + shift]))
        held += len(a)
        if held > 1_000_000:
            found = [spanning_links(*map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
    return spanning_links(*map(np.concatenate, zip(*found)))


def _fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between the items of near fingerprints; ``distinct`` has one ``item`` for each ``bits``."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, item = (batch.column(i).to_numpy() for i in (0, 1))
            cells = grid_cells(bits.view(np.uint64), max_bits)
            columns = [cells.reshape(-1).view(np.int64), *(np.repeat(x, cells.shape[1]) for x in (bits, item))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "bits", "item"])

    cells = distinct.select("bits", "item").mapInArrow(placed, "cell long, bits long, item long")
    sizes = cells.groupBy("cell").count().withColumn("parts", F.ceil(F.col("count") / CELL_ROWS).cast("int"))
    full = sizes.where("parts > 1").select("cell", "parts")
    tasks = 1 + (sizes.agg(F.sum(F.col("count") * F.col("parts"))).first()[0] or 0) // TASK_ROWS
    own = F.pmod(F.xxhash64("bits"), F.coalesce("parts", F.lit(1))).cast("int")
    # A row of a split cell goes to a group for each other part, and to one for its own part.
    spread = cells.join(full, "cell", "left").select(
        "cell", "bits", "item", own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other")
    )
    groups = spread.select(
        F.when(F.col("own") + F.col("other") == 0, F.col("cell"))
        .otherwise(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
        .alias("cell"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("part"),
        "bits",
        "item",
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if rows is not None:
            cell, part, bits, item = (rows.column(i).to_numpy() for i in range(4))
            a, b = near_links(cell, part, bits.view(np.uint64), item, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return groups.repartition(tasks, "cell").mapInArrow(linked, "a long, b long")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and group of every whole text: one row per row of ``docs``.

    Texts whose fingerprints differ in ``max_bits`` bits or fewer are linked. Returns the id (an
    integer), ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id that is
    reachable by links. Null texts and texts without words share fingerprint 0 and are linked like
    any other; rows with a null id join groups but give none its id.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = checkpointed(prints.groupBy("bits").agg(F.min(id_col).cast("long").alias("item")).where("item IS NOT NULL"))
    groups = connected_components(_fingerprint_links(distinct, max_bits)).withColumnRenamed("item", "linked")
    component = F.coalesce("component", "item").cast(docs.schema[id_col].dataType).alias("component_id")
    classes = distinct.join(groups, F.col("item") == F.col("linked"), "left").select(F.col("bits").alias("own"), component)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(classes, F.col("bits") == F.col("own"), "left").select(id_col, digits, "component_id")


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` under ``folder``."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
