"""Mixing documents of several sources so that each source gets its share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.storage import stored

# No document is taken more often than this on average, however small its source.
MAX_REPEATS = 3.0
# Draws that are compared for each source.
SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets share the total size by weight. A target stops at ``max_repeats`` times its source's
    size, and what is left over is shared by weight among the others until none is above. So every
    target is the lesser of its limit and one common level times its weight. The level is found by
    walking the sources in the order in which a rising level fills them.
    """
    everything = Window.partitionBy()
    rising = everything.orderBy("fills_at", "source")
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(max_repeats)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return (
        sources.withColumn("limit", limit)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", left / open_weight)
        .withColumn("step", F.row_number().over(rising))
        # The first source that the level reached so far doesn't fill sets the level for all that follow.
        .withColumn("reached", F.when(F.col("fills_at") >= F.col("level"), F.struct("step", "level")))
        .withColumn("level", F.min("reached").over(everything)["level"])
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .drop("limit", "fills_at", "step", "reached", "level")
    )


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for sources in code point order with null last."""
    order = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """Whole repetitions of a rate, and one more with a probability equal to its fraction.

    The chance comes from a hash of ``key`` and ``seed``, so reruns and repeated rows agree.
    """
    chance = F.pmod(F.xxhash64(key, seed), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def source_rates(sized: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``weight``, ``target``, ``rate`` and ``seed``.

    ``sized`` has ``key``, ``source`` and ``size`` of each document. The rate says how often a document
    of the source is taken on average. Of ``SEEDS`` seeds for the chances, a source gets the one that
    takes nearest to its target, as a few long documents may otherwise carry it far off. There is a
    row per source name, so the table stays small however many documents there are.
    """
    sources = cycling_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = stored(source_targets(sources, max_repeats).withColumn("rate", rate))
    drawn = sized.join(rates.select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of")))
    sums = [F.sum(F.col("size") * copies(F.col("rate"), F.col("key"), F.lit(n))).alias(f"taken{n}") for n in range(SEEDS)]
    taken = drawn.groupBy(F.col("source").alias("of")).agg(*sums)
    misses = [F.struct(F.abs(F.col(f"taken{n}") - F.col("target")).alias("miss"), F.lit(n).alias("seed")) for n in range(SEEDS)]
    joined = rates.join(taken, F.col("source").eqNullSafe(F.col("of")))
    return stored(joined.select(*rates.columns, F.array_min(F.array(*misses))["seed"].alias("seed")))


def _sized(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    size = word_count(docs[text_col]).alias("size")
    return stored(docs.select(docs[id_col].alias("key"), docs[source_col].alias("source"), size))


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """How much of each document the mix takes: one row per row of ``docs``.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken`` (words
    taken, repeats counted). Null texts have size 0; null is a source of its own.
    """
    sized = _sized(docs, id_col, source_col, text_col)
    rates = source_rates(sized).withColumnRenamed("source", "of")
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("of")))
    taken = (F.col("size") * copies(F.col("rate"), F.col("key"), F.col("seed"))).alias("taken")
    return joined.select(F.col("key").alias(id_col), "size", "source_size", "target", taken)


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as many times as it is taken."""
    rates = source_rates(_sized(docs, id_col, source_col, text_col))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(rates, F.col("row")[source_col].eqNullSafe(F.col("source")))
    times = copies(F.col("rate"), F.col("row")[id_col], F.col("seed")).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mixing plan of all ``documents`` under ``folder``."""
    return mixing_plan(spark.read.parquet(f"{folder}/documents.parquet"))
