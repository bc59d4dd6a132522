"""Turning a table of documents into token ids for training, in five stages.

Each stage takes (spark, documents, tables folder) and returns a table that the next one reads.
``run`` applies them in order; every stage's result is written under the session's shared folder, so
a failure repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.mixing import mixed_documents
from carestar.llm.piece_codec import encode_documents
from carestar.llm.quality import document_ratings, fit_on_ratings, select_documents
from carestar.llm.secret_scan import redact_secrets
from carestar.llm.simhash import simhash_groups
from carestar.llm.storage import stored
from carestar.session import work_root


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model keeps; it learns from the rated ones among them."""
    model = fit_on_ratings(docs, document_ratings(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return select_documents(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Each row gets a key of its own, as ids may be missing or stand for several texts. A document without
    an id stays if none of its near copies has one.
    """
    key = "row_key"
    while key in [c.lower() for c in docs.columns]:
        key += "_"
    # Written once, as keys given anew could differ.
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = simhash_groups(keyed, id_col=key).join(keyed.select(key, "doc_id"), key)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{key}")
    return keyed.join(first, key, "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its share of the words."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", select_quality),
    ("simhash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("sentencepiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents under ``sf_dir`` that pass all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
