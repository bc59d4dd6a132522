"""How far the sources of a corpus differ in the words they use.

Only terms that enough documents of a language hold are compared. They are found by their first bytes: a
prefix that too few documents hold is discarded with all terms that begin with it, the others are extended to
twice their length, until only complete terms remain. So the many rare terms never have to be counted one by one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.storage import stored

MIN_DOCUMENTS = 10
# Bytes of the first prefixes.
FIRST_WIDTH = 8
# Letters of ASCII, and bytes outside it. Runs of them are terms, which begin and end with whole characters.
LETTERS = rb"[A-Za-z\x80-\xff]"
# Counts are passed on after so many bytes of text, which bounds what a task holds.
COUNTED_BYTES = 32 << 20
# Bits of the filter that tasks get of the prefixes or terms still in use, whatever their number.
FILTER_BITS = 1 << 26
# Cells of the table of terms by sources that one task compares, and the sources it compares with the others.
CELLS, SOURCES = 1 << 17, 256
SCALE = 1_000_000_000
TOP_TERMS = 10


class PrefixFilter:
    """Tells byte strings of a language that aren't in a table; a few others may pass for members."""

    def __init__(self, members: DataFrame):
        """``members`` has ``lang`` and ``term`` (binary). Its bits are set by Spark; the driver gets the filter only."""
        bit = F.pmod(F.xxhash64("lang", "term"), F.lit(FILTER_BITS))
        parts = members.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("part"))
        filled = parts.agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect()
        self.parts = {row["part"]: bytes(row["bits"]) for row in filled}
        self.seeds: dict[str, int] = {}

    def may_hold(self, lang: str, term: bytes) -> bool:
        # The same hash as Spark's, which chains its columns by their seeds. Its sign doesn't change the last bits.
        seed = self.seeds.get(lang)
        if seed is None:
            seed = self.seeds[lang] = xxhash.xxh64_intdigest(lang.encode(), 42)
        bit = xxhash.xxh64_intdigest(term, seed) % FILTER_BITS
        part = self.parts.get(bit >> 15)
        return part is not None and part[(bit & 32767) >> 3] >> (bit & 7) & 1 == 1


def _counted(
    docs: DataFrame, group: list[str], keys: Callable[[list[bytes]], object], keep: Callable[[str, bytes], bool], beyond: int = 0
) -> DataFrame:
    """What ``keys`` makes of each document's terms of over ``beyond`` bytes, counted per ``group`` where ``keep`` lets it pass.

    Returns partial counts: the columns of ``group``, ``term`` and ``count``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_in = re.compile(LETTERS + b"{%d,}" % (beyond + 1)).findall
        counts: dict[tuple, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for of, counter in counts.items():
                kept = [(term, n) for term, n in counter.items() if keep(of[0], term)]
                columns = [pa.array([value] * len(kept), pa.string()) for value in of]
                terms, numbers = pa.array([t for t, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, terms, numbers], names=[*group, "term", "count"])
            counts.clear()

        size = 0
        for batch in batches:
            *groups, texts = batch.columns
            for *of, text in zip(*[g.to_pylist() for g in groups], texts):
                text = text.as_py()
                counts[tuple(of)].update(keys(terms_in(text.lower())))
                size += len(text)
                if size >= COUNTED_BYTES:
                    yield from passed_on()
                    size = 0
        yield from passed_on()

    schema = ", ".join(f"{c} string" for c in group) + ", term binary, count long"
    return docs.select(*group, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The terms that at least ``min_documents`` rows of a language hold: ``lang`` and ``term`` (binary)."""
    complete: list[DataFrame] = []
    width, before, live = FIRST_WIDTH, 0, None
    while live is None or live.parts:

        def prefixes(terms: list[bytes], width=width) -> set[bytes]:
            # A complete term ends in a zero byte, which no term holds.
            return {t[:width] if len(t) > width else t + b"\0" for t in set(terms)}

        def extends(lang: str, prefix: bytes, live=live, before=before) -> bool:
            return live is None or live.may_hold(lang, prefix[:before])

        counts = _counted(docs, ["lang"], prefixes, extends, before).groupBy("lang", "term").agg(F.sum("count").alias("documents"))
        kept = stored(counts.where(F.col("documents") >= min_documents).select("lang", "term"))
        ended = F.substring("term", -1, 1) == F.lit(b"\0")
        complete.append(kept.where(ended).select("lang", F.expr("substring(term, 1, length(term) - 1)").alias("term")))
        live = PrefixFilter(kept.where(~ended))
        width, before = 2 * width, width
    found = complete[0]
    for more in complete[1:]:
        found = found.union(more)
    return stored(found)


def _chance(count: Column, total: Column, terms: Column) -> Column:
    """A count as a share of its total in billionths, smoothed and never zero."""
    exact = lambda c: c.cast("decimal(20,0)")
    scaled = (exact(count) + 2) * F.lit(SCALE).cast("decimal(10,0)")
    return (1 + F.call_function("div", scaled, exact(total) + 2 * exact(terms))).cast("long")


def _distance(chance: Column, other: Column) -> Column:
    return F.call_function("div", (chance - other) * (chance - other), chance + other)


def _distances(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """The distances of the ``asked`` sources of a language from all its sources, over one share of its terms."""
    sources = groups["source"].to_pylist()
    asked = np.flatnonzero(groups["asked"].to_numpy())
    place = {source: i for i, source in enumerate(sources)}
    terms = cells["term"].combine_chunks().dictionary_encode()
    chances = np.repeat(groups["unseen"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    if len(terms):
        chances[[place[source] for source in cells["source"].to_pylist()], terms.indices.to_numpy()] = cells["chance"].to_numpy()
    values = [((chances[i] - chances) ** 2 // (chances[i] + chances)).sum(axis=1) for i in asked]
    found = {
        "lang": pa.array([groups["lang"][0].as_py()] * (len(asked) * len(sources)) if sources else [], pa.string()),
        "source": pa.array([sources[i] for i in asked for _ in sources], pa.string()),
        "item": pa.array(sources * len(asked), pa.string()),
        "value": pa.array(np.concatenate(values) if values else [], pa.int64()),
    }
    return pa.table(found)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language lies from the others, and by which terms it stands out.

    For each ``lang`` and ``source``, rows of ``part`` "pair" give every other source of the language and rows of part
    "term" the terms that the source uses more than its language, at most ``top_terms``. ``value`` is the squared
    difference of a term's chances over their sum, added up over all kept terms for a pair; ``rank`` orders the
    values, ties by ``item``. A missing text, lang or source counts as an empty one, and each row as a document.

    The table of sources by sources is part of the result, so its cost grows with the square of a language's
    sources; no task compares more than ``SOURCES`` of them with the others.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = frequent_terms(filled, min_documents)
    known = PrefixFilter(kept)
    counts = _counted(filled, ["lang", "source"], list, known.may_hold).groupBy("lang", "source", "term")
    cells = stored(counts.agg(F.sum("count").alias("count")).join(kept, ["lang", "term"], "left_semi"))

    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    lang = Window.partitionBy("lang")
    groups = (
        filled.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumns({"lang_total": F.sum("total").over(lang), "sources": F.count("*").over(lang)})
    )
    unseen = F.when(F.col("terms") > 0, _chance(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    shares = F.ceil(F.greatest(F.col("terms"), F.lit(1)) * F.col("sources") / CELLS)
    blocks = F.ceil(F.col("sources") / SOURCES)
    groups = stored(groups.withColumns({"unseen": unseen.cast("long"), "shares": shares, "blocks": blocks}))

    in_lang = F.sum("count").over(Window.partitionBy("lang", "term"))
    chances = cells.withColumn("in_lang", in_lang).join(groups, ["lang", "source"])
    chances = chances.withColumn("chance", _chance(F.col("count"), F.col("total"), F.col("terms")))

    usual = _chance(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    telling = chances.withColumn("usual", usual).where(F.col("chance") > F.col("usual"))
    telling = telling.select(
        "lang", "source", F.col("term").cast("string").alias("item"), _distance(F.col("chance"), F.col("usual")).alias("value")
    )

    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    share = F.pmod(F.xxhash64("term"), F.col("shares")).cast("int")
    compared = chances.select("lang", share.alias("share"), every("blocks").alias("block"), "source", "term", "chance")
    asking = groups.select("lang", "source", "unseen", "blocks", every("shares").alias("share"))
    asking = asking.select("*", every("blocks").alias("block"))
    asked = F.pmod(F.xxhash64("source"), F.col("blocks")) == F.col("block")
    asking = asking.select("lang", "share", "block", "source", "unseen", asked.alias("asked"))
    key = ["lang", "share", "block"]
    pairs = compared.groupBy(*key).cogroup(asking.groupBy(*key))
    pairs = pairs.applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda table, part: table.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(telling, "term").where(F.col("rank") <= top_terms))


def divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all ``documents`` under ``folder`` differ."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
