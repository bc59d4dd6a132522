"""Recognising languages with filters that answer for all languages at once.

Typical n-grams of each language are entered into Bloom filters that are stored bit-sliced: a place
holds one bit per language, so one look-up per hash returns a mask of all languages that have an
n-gram. A text's language is the one with the largest share of hits, after taking off the share that
its filter would answer by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.batches import map_texts
from carestar.llm.grams import hashed_grams, sums_between
from carestar.llm.storage import checkpointed

GRAM, HASH_BITS = 4, 48
# Look-ups per n-gram and places of each filter.
HASHES, PLACE_BITS = 3, 16
# Documents of each language that its filter is filled from, about; of a rarer one, all.
SAMPLE_ROWS = 6000
# An n-gram is typical of a language if this share of its sampled texts holds it.
TYPICAL = 0.1
UNDETERMINED = "und"


def _places(grams: np.ndarray) -> list[np.ndarray]:
    """The place of each n-gram in each of the filter's slices."""
    mask = np.uint64((1 << PLACE_BITS) - 1)
    return [(grams >> np.uint64(PLACE_BITS * k)) & mask for k in range(HASHES)]


@dataclass
class LanguageFilters:
    """For 64 languages at a time, ``masks[plane][hash][place]`` has a bit for each language."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def of(cls, typical: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(typical)
        masks = np.zeros(((len(languages) + 63) // 64, HASHES, 1 << PLACE_BITS), np.uint64)
        for i, language in enumerate(languages):
            for k, places in enumerate(_places(typical[language])):
                masks[i // 64, k, places] |= np.uint64(1 << i % 64)
        return cls(languages, masks)

    def shares(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's share of n-grams per language, corrected for false positives."""
        counts = np.maximum(np.diff(offsets), 1)
        places, out = _places(grams), []
        for plane in range(len(self.masks)):
            found = np.bitwise_and.reduce([self.masks[plane, k, p] for k, p in enumerate(places)])
            for bit in range(min(64, len(self.languages) - 64 * plane)):
                one = np.uint64(bit)
                false = np.prod([((m >> one) & np.uint64(1)).mean() for m in self.masks[plane]])
                hits = sums_between((found >> one) & np.uint64(1), offsets) / counts
                out.append(np.maximum(hits - false, 0) / max(1 - false, 1e-9))
        return np.array(out).T.reshape(len(counts), len(self.languages))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hashed_grams(pc.utf8_lower(texts), GRAM, HASH_BITS)


def learn_languages(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> LanguageFilters:
    """Fill the filters from documents with a known language, about ``sample_rows`` of each.

    A language with fewer documents is learned from all of them, however large the table is. Rows with a
    null text or language teach nothing. N-grams are counted by Spark; only the typical ones of each
    language come back.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    known = known.dropna(subset=["lang", "text"])
    # A hash picks the same documents each time. It includes the text, as ids may be missing.
    all_rows = checkpointed(known.groupBy("lang").agg(F.count("*").alias("all_rows")))
    picked = F.pmod(F.xxhash64("id", "text"), F.col("all_rows")) < sample_rows
    sample = known.join(F.broadcast(all_rows), "lang").where(picked).select("lang", "text")

    def extract(texts: pa.Array) -> dict[str, list]:
        grams, offsets = _grams(texts)
        return {"grams": [np.unique(grams[a:b]).astype(np.int64) for a, b in zip(offsets[:-1], offsets[1:])]}

    texts = map_texts(sample, extract, "grams array<long>", "lang", "text")
    share = F.count("*") / F.first("texts")
    sizes = sample.groupBy("lang").agg(F.count("*").alias("texts"))
    typical = (
        texts.select("lang", F.explode("grams").alias("gram"))
        # A row per language, so the many n-grams stay where they are.
        .join(F.broadcast(sizes), "lang")
        .groupBy("lang", "gram")
        .agg(share.alias("share"))
        .where(F.col("share") >= TYPICAL)
        .toPandas()
    )
    return LanguageFilters.of({lang: rows["gram"].to_numpy().astype(np.uint64) for lang, rows in typical.groupby("lang")})


def detect_languages(
    docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text: one row per row of ``docs``, no shuffle.

    Returns the id, ``lang_pred`` and ``score`` (the language's part of all languages' shares, 0 to
    1). A null text or one without letters is undetermined, with score 0. A text of which no n-gram
    is known gets the first language in order, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.masks))

    def detect(texts: pa.Array) -> dict[str, object]:
        filters = LanguageFilters(*shared.value)
        languages = filters.languages
        if not languages:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        shares = filters.shares(*_grams(texts))
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        best = np.array(languages, dtype=object)[shares.argmax(axis=1)]
        score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
        return {"lang_pred": np.where(lettered, best, UNDETERMINED), "score": np.where(lettered, score, 0.0)}

    return map_texts(docs, detect, "lang_pred string, score double", id_col, text_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning, for measuring: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents`` under ``folder``, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = detect_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
