"""A manifest of a corpus: one hash for all documents, and for each the proof that it belongs to it.

Hashes form a tree. Documents are the leaves, every 16 consecutive nodes of a source have a parent, and the
sources' top nodes have parents of their own up to the root. Each node carries the interval of leaf ranks
that it covers. A parent's interval contains its children's, so nodes find their ancestors by joining on
the bucket of the parent's level that an interval starts in; a parent's interval less a node's own is what its
siblings cover, to the left and to the right.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.storage import stored
from carestar.operators.numbering import number_rows

# Children of a node, and the characters of a hash.
FAN_OUT, HASH_CHARS = 16, 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One document in so many is altered to try the proofs.
TRIED = 5


def hashed(*parts: Column) -> Column:
    """SHA-256 of the parts joined, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row: each field with its length in bytes before it, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return hashed(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, one table for each level above the leaves.

    ``leaves`` has ``tree``, ``low`` (rank in its tree, from 0), ``high``, ``size`` (leaves of the tree) and ``hash``. A
    node covers the ranks from ``low`` up to, but not including, ``high``; ``below`` joins its children's hashes.
    """
    levels, nodes, width = [], leaves, 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        # Trees that have a single node left are complete.
        open_ones = nodes.where(F.col("size") > width)
        width *= FAN_OUT
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("low", "hash"))), lambda c: c["hash"]), "")
        parents = open_ones.groupBy("tree", "size", F.expr(f"low div {width}").alias("bucket"))
        parents = parents.agg(F.min("low").alias("low"), F.max("high").alias("high"), joined.alias("below"))
        nodes = stored(parents.withColumn("hash", hashed(F.col("below"))))
        levels.append(nodes)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The highest node of each tree: ``tree`` and ``top``, its hash."""
    whole = [n.where(F.col("low") == 0).where(F.col("high") == F.col("size")) for n in (leaves, *levels)]
    found = [n.select("tree", F.col("hash").alias("top")) for n in whole]
    return reduce(DataFrame.union, found)


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with their ``path``: what lies before and after them, and after that each ancestor, in its parent.

    ``above`` has the ``top`` of each tree and the path on which the top itself goes on. Both come down
    from level to level, so that a leaf meets one table only, which has a row for every 16 leaves.
    """
    width = FAN_OUT ** len(levels)
    paths = above
    for depth, nodes in enumerate(reversed([leaves, *levels])):
        whole = nodes.where(F.col("size") <= width).join(above, "tree")
        if not depth:
            paths = whole
        else:
            parents = paths.select(
                F.col("tree").alias("of"), "bucket", F.col("low").alias("first"), F.col("high").alias("last"), "below", "path", "top"
            )
            inside = (F.col("tree") == F.col("of")) & (F.expr(f"low div {width * FAN_OUT}") == F.col("bucket"))
            inside &= (F.col("first") <= F.col("low")) & (F.col("high") <= F.col("last"))
            own = nodes.where(F.col("size") > width).withColumnRenamed("bucket", "own_bucket").withColumnRenamed("below", "own_below")
            # The parent's interval less the node's own: so many hashes before it, the rest after it.
            before = F.expr(f"cast((low - first) div {width} * {HASH_CHARS} as int)")
            rest = F.substring("below", before + HASH_CHARS + 1, F.lit(FAN_OUT * HASH_CHARS))
            step = F.struct(F.substring("below", F.lit(1), before).alias("before"), rest.alias("after"))
            found = own.join(parents, inside).withColumn("path", F.concat(F.array(step), "path"))
            found = found.drop("of", "bucket", "first", "last", "below")
            found = found.withColumnRenamed("own_bucket", "bucket").withColumnRenamed("own_below", "below")
            paths = found.select(*whole.columns).union(whole)
        width //= FAN_OUT
    return paths


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf's hash and its path lead to."""
    return F.aggregate(path, start, lambda below, step: hashed(step["before"], below, step["after"]))


def proof_hash(path: Column) -> Column:
    """One hash of all siblings on a path."""
    return hashed(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def corpus_manifest(docs: DataFrame, altered: Column | None = None) -> DataFrame:
    """The place of every row of ``docs`` in the tree of its corpus.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``path`` and ``tried``, the hash of the row with
    ``altered`` for its text where that isn't null, otherwise ``leaf``. Sources are ordered by their bytes, null
    first, and rows within one by ``doc_id``, null last, then by their hashes. Equal rows are leaves of their own.
    """
    fields = [F.col(c) for c in FIELDS]
    altered = F.lit(None).cast("string") if altered is None else altered
    tried = F.when(altered.isNotNull(), leaf_hash(*fields[:-1], altered))
    rows = stored(docs.select("doc_id", "source", leaf_hash(*fields).alias("hash"), tried.alias("tried")))
    ranked = stored(number_rows(rows, ["source", "doc_id", "hash"], "rank"))
    sources = ranked.groupBy("source").agg(F.min("rank").alias("start"), F.count("*").alias("size"))
    sources = stored(sources.withColumn("named", F.col("source").isNotNull()))
    sources = stored(number_rows(sources, ["named", "source"], "tree")).withColumnRenamed("source", "of_source")
    placed = ranked.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
    low = F.col("rank") - F.col("start")
    leaves = placed.select("tree", low.alias("low"), (low + 1).alias("high"), "size", "hash", "doc_id", "tried")

    levels = _levels(leaves)
    subroots = stored(_tops(leaves, levels))
    place = F.col("tree") - 1
    tops = subroots.select(F.lit(0).alias("tree"), place.alias("low"), (place + 1).alias("high"), F.lit(subroots.count()).alias("size"), F.col("top").alias("hash"))
    top_levels = _levels(tops)
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    root = stored(_tops(tops, top_levels).withColumn("path", nothing))
    above = stored(_with_paths(tops, top_levels, root).select((F.col("low") + 1).alias("tree"), F.col("hash").alias("top"), "path"))
    found = _with_paths(leaves, levels, above)
    return found.select(
        "doc_id",
        F.col("hash").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root.agg(F.first("top")).first()[0]).alias("root"),
        "path",
        F.coalesce("tried", "hash").alias("tried"),
    )


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all ``documents`` under ``folder``, with every proof tried.

    For one document in five, by a checksum of its id, the text is put in lower case first: its proof
    has to fail if that changes the text, and all others have to lead to the root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string")) % TRIED == 0
    found = corpus_manifest(docs, F.when(chosen, lower))
    reached = found.withColumn("folded_root", folded(F.col("tried"), F.col("path")))
    return reached.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_hash(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
