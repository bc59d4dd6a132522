"""Grading documents with an ordinal regression, to select those worth training on.

A cumulative-link model has one weight per hashed text feature, shared by all grades, and an ordered
threshold between each grade and the next. It gives every document the probability of each grade or
better, and from these an expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.batches import BATCH_ROWS, map_texts
from carestar.llm.grams import hashed_grams, hashed_stems, sums_between

GRAM, STEM, BITS = 5, 4, 18
# Word stems have as many buckets as n-grams and follow them: a single word can decide about a long text.
STEMS = 1 << BITS
# The last buckets say how little of a text repeats, in tenths.
VARIETY = 2 << BITS
FEATURES = VARIETY + 11
# Rated documents that the model is fitted on at most, chosen by a hash of their ids.
SAMPLE_ROWS = 6000
# On ratings held out from fitting, good texts hardly ever fall below it, and most toxic ones do.
KEEP_PROBABILITY = 0.7
# Standard deviations by which a feature must stand out to get a weight, and how many n-grams and stems get one.
# With tens of thousands of weights the model fits its sample better, but lets through several times as many toxic texts.
TELLING = 5.0
CHOSEN_GRAMS, CHOSEN_STEMS = 300, 60


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, one text after the other, and each text's offsets in them."""
    grams, gram_offsets = hashed_grams(texts, GRAM, BITS)
    stems, stem_offsets = hashed_stems(texts, STEM, BITS)
    counts, width = np.diff(gram_offsets), np.uint64(BITS + 1)
    rows = [np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(o)) for o in (gram_offsets, stem_offsets)]
    keys = np.sort(np.concatenate([rows[0] << width | grams, rows[1] << width | stems + np.uint64(STEMS)]))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    owner = (keys >> width).astype(np.int64)
    distinct = np.bincount(owner, minlength=len(texts))
    distinct_grams = np.bincount(owner[keys & np.uint64(STEMS) == 0], minlength=len(texts))
    variety = VARIETY + distinct_grams * 10 // np.maximum(counts, 1)
    offsets = np.concatenate([[0], np.cumsum(distinct + 1)])
    out = np.empty(offsets[-1], np.int32)
    last = offsets[1:] - 1
    inner = np.ones(len(out), bool)
    inner[last] = False
    out[inner] = keys & np.uint64((1 << BITS + 1) - 1)
    out[last] = variety
    return out, offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Feature weights and increasing thresholds; grade k or better has probability sigmoid(score - thresholds[k - 1])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the probability of grade 1 or better, 2 or better, and so on."""
        return _sigmoid(sums_between(self.weights[features], offsets)[:, None] - self.thresholds)


def _in_parts(features: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of some texts at a time, each with its text's row."""
    for start in range(0, len(offsets) - 1, BATCH_ROWS):
        part = offsets[start : start + BATCH_ROWS + 1]
        yield features[part[0] : part[-1]], np.repeat(np.arange(start, start + len(part) - 1), np.diff(part))


def telling_features(features: np.ndarray, offsets: np.ndarray, grades: np.ndarray, least: float = TELLING) -> np.ndarray:
    """The features whose texts reach some grade much more or less often than all texts do.

    They differ by ``least`` deviations or more. N-grams of poor texts stand out most and would take all
    places, so stems are chosen apart from them.
    """
    levels = range(1, int(grades.max(initial=0)) + 1)
    texts_with, with_grade = np.zeros(FEATURES), np.zeros((len(levels) + 1, FEATURES))
    for found, rows in _in_parts(features, offsets):
        texts_with += np.bincount(found, minlength=FEATURES)
        for k in levels:
            with_grade[k] += np.bincount(found[grades[rows] >= k], minlength=FEATURES)
    deviations = np.zeros(FEATURES)
    for k in levels:
        share = (grades >= k).mean()
        spread = np.sqrt(np.maximum(texts_with * share * (1 - share), 1e-9))
        deviations = np.maximum(deviations, np.abs(with_grade[k] - texts_with * share) / spread)
    deviations[texts_with < 3] = 0
    order = np.argsort(-deviations, kind="stable")
    chosen = np.concatenate([order[order < STEMS][:CHOSEN_GRAMS], order[order >= STEMS][:CHOSEN_STEMS]])
    return np.sort(chosen[deviations[chosen] >= least])


def fit_ordinal(
    features: np.ndarray, offsets: np.ndarray, grades: np.ndarray, steps: int = 400, decay: float = 1e-4
) -> OrdinalModel:
    """Fit a cumulative-link model by accelerated gradient descent on the telling features.

    Each weight's step is as long as keeps the descent stable; ``decay`` draws weights to zero.
    Without grades above 0 or without rows, every text gets the same probabilities.
    """
    levels, count = int(grades.max(initial=0)), max(len(grades), 1)
    chosen = telling_features(features, offsets, grades)
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    held = [(place[found[known]], rows[known]) for found, rows in _in_parts(features, offsets) for known in [place[found] >= 0]]
    features, rows = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*held) if held else ((), ())))
    offsets = np.searchsorted(rows, np.arange(len(grades) + 1))
    share = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, levels + 1)]).clip(0.01, 0.99)
    thresholds = -np.log(share / (1 - share))
    # Weights and thresholds descend together; a text counts all its features and its two thresholds.
    point = np.concatenate([np.zeros(len(chosen)), thresholds])
    load = np.diff(offsets) + 2.0
    curvature = np.bincount(features, weights=load[rows], minlength=len(chosen))
    step = 2 * count / np.concatenate([np.maximum(curvature, 1), np.full(levels, load.sum() + 1)])
    ahead, at = point.copy(), np.arange(len(grades))
    for n in range(steps if levels else 0):
        tails = _sigmoid(sums_between(ahead[features], offsets)[:, None] - ahead[len(chosen) :])
        padded = np.hstack([np.ones((len(grades), 1)), tails, np.zeros((len(grades), 1))])
        # Between two thresholds, the log-likelihood rises with the score by 1 - tail(k) - tail(k + 1).
        low, high = padded[at, grades], padded[at, grades + 1]
        gradient = np.bincount(features, weights=(low + high - 1)[rows], minlength=len(chosen)) / count
        width = np.maximum(low - high, 1e-9)
        moves = [
            (low * (1 - low) / width)[grades == k].sum() - (high * (1 - high) / width)[grades == k - 1].sum()
            for k in range(1, levels + 1)
        ]
        slope = np.concatenate([gradient, np.array(moves) / count])
        slope[: len(chosen)] += decay * ahead[: len(chosen)]
        reached = ahead - step * slope
        reached[len(chosen) :] = np.maximum.accumulate(reached[len(chosen) :])
        ahead, point = reached + n / (n + 3) * (reached - point), reached
    weights = np.zeros(FEATURES, np.float32)
    weights[chosen] = point[: len(chosen)]
    return OrdinalModel(weights, point[len(chosen) :])


def fit_on_ratings(
    docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> OrdinalModel:
    """Fit the model on rated documents, ``sample_rows`` of them at most.

    ``ratings`` holds the id and an integer ``grade`` from 0 (worst); null ids or grades are left out.
    """
    rated = ratings.select(F.col(id_col).alias("rated_id"), "grade").dropna()
    sample = rated.orderBy(F.xxhash64("rated_id"), "rated_id", "grade").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    texts = texts.join(sample, F.col("own_id") == F.col("rated_id")).select(F.struct("rated_id", "grade").alias("id"), "text")

    def extract(batch: pa.Array) -> dict[str, list]:
        features, offsets = text_features(batch)
        return {"features": [features[a:b] for a, b in zip(offsets[:-1], offsets[1:])]}

    found = map_texts(texts, extract, "features array<int>", "id", "text").select("id.*", "features").toArrow()
    found = found.sort_by([("rated_id", "ascending"), ("grade", "ascending")]).combine_chunks()
    lists = found["features"].combine_chunks()
    lengths = np.array([len(x) for x in lists], dtype=np.int64)
    features = lists.flatten().to_numpy() if len(lists) else np.zeros(0, np.int32)
    return fit_ordinal(features, np.concatenate([[0], np.cumsum(lengths)]), found["grade"].to_numpy().astype(np.int64))


def grade_documents(
    docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text", keep: float = KEEP_PROBABILITY
) -> DataFrame:
    """Grade every whole text: one row per row of ``docs``, no shuffle.

    Returns the id, ``expected_grade``, ``top_probability`` (of the best grade) and ``kept`` (that
    probability is at least ``keep``). A null or empty text is graded by the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def grade(texts: pa.Array) -> dict[str, np.ndarray]:
        tails = OrdinalModel(*shared.value).tails(*text_features(texts))
        top = tails[:, -1] if tails.shape[1] else np.ones(len(texts))
        return {"expected_grade": tails.sum(axis=1), "top_probability": top, "kept": top >= keep}

    return map_texts(docs, grade, "expected_grade double, top_probability double, kept boolean", id_col, text_col)


def select_documents(docs: DataFrame, model: OrdinalModel, text_col: str = "text", keep: float = KEEP_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` whose text has the best grade with a probability of ``keep`` or more; no shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @F.pandas_udf("double")
    def top_probability(texts):
        fitted, values = OrdinalModel(*shared.value), pa.array(texts.fillna(""), type=pa.string())
        parts = [fitted.tails(*text_features(values.slice(i, BATCH_ROWS))) for i in range(0, len(values), BATCH_ROWS)]
        return pd.Series(np.concatenate([t[:, -1] if t.shape[1] else np.ones(len(t)) for t in parts]))

    return docs.where(top_probability(F.col(text_col)) >= keep)


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 for poor text, 1 for toxic text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all ``documents`` under ``folder``, learned from its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return grade_documents(docs, fit_on_ratings(docs, document_ratings(spark.read.parquet(f"{folder}/labels.parquet"))))
