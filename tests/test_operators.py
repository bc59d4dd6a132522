"""Custom operators against brute-force Python versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T
from carestar.operators.numbering import number_rows
from carestar.operators.ranking import first_per_group, rank_desc_overall

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_numbering_is_dense_ordered_and_repeatable(spark):
    values = random.Random(7).sample(range(10**6), 5000)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    first = {r["v"]: r["k"] for r in number_rows(df, ["v"], "k", partitions=5).collect()}
    second = {r["v"]: r["k"] for r in number_rows(df, ["v"], "k", partitions=3).collect()}
    assert sorted(first.values()) == list(range(1, 5001))
    assert first == second
    assert [first[v] for v in sorted(values)] == list(range(1, 5001))


def test_numbering_by_several_columns_with_nulls_last(spark):
    rows = [(a, b, i) for i, (a, b) in enumerate([(None, None), ("b", None), ("b", 2), ("a", 7), (None, 1), ("é", 1), ("a", -1)])]
    df = spark.createDataFrame(rows, "a string, b int, i int")
    numbered = number_rows(df, ["a", "b"], "k", partitions=4, keys=df.select("b", "a")).collect()
    assert [r["i"] for r in sorted(numbered, key=lambda r: r["k"])] == [6, 3, 2, 1, 5, 4, 0]


def test_numbering_moves_rows_once_and_leaves_other_columns_out_of_its_counts(spark):
    df = spark.range(3000).selectExpr("id", "id * 2 AS other")
    plan = number_rows(df, ["id"], "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


def test_numbering_finds_parts_in_compiled_code(spark):
    df = spark.range(3000).selectExpr("pmod(hash(id), 100) AS v", "nullif(id % 7, 3) AS w")
    numbered = number_rows(df, ["w", "v"], "k", partitions=6)
    assert "lambda" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    rows = sorted(numbered.collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(1, 3001))
    assert [(r["w"] is None, r["w"] or 0, r["v"]) for r in rows] == sorted((r["w"] is None, r["w"] or 0, r["v"]) for r in rows)


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "v long")
    assert number_rows(df, ["v"], "k").collect() == []


def test_first_per_group_puts_undated_rows_last(spark):
    rows = [(1, None, 5, 40), (1, dt.date(2020, 1, 2), 7, 30), (1, dt.date(2020, 1, 2), 6, 20), (None, None, 9, 1)]
    df = spark.createDataFrame(rows, "p long, d date, id long, age int")
    got = first_per_group(df, ["p"], [F.col("d").isNull(), F.col("d"), F.col("id")], ["age"])
    assert {r["p"]: r["age"] for r in got.collect()} == {1: 20, None: 1}


stays = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 80),
        st.integers(-2, 20),
    ),
    min_size=1,
    max_size=40,
)


def brute_next(rows, window):
    out = {}
    for aid, (p, start, dis) in rows.items():
        best = None
        for bid, (q, bstart, _) in rows.items():
            if bid != aid and q == p and dis <= bstart <= dis + window:
                cand = (bstart, bid)
                best = cand if best is None or cand < best else best
        if best:
            out[aid] = best
    return out


members = st.lists(
    st.tuples(
        st.sampled_from(["ann", "bo"]),
        st.sampled_from(["m", "f", "x", None]),
        st.sampled_from(["a", "b", "o", None]),
    ),
    min_size=1,
    max_size=30,
)


def brute_groups(rows):
    parent = {i: i for i in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(rows)
    for i in ids:
        for j in ids:
            a, b = rows[i], rows[j]
            if i < j and a[0] == b[0] and all(x is None or y is None or x == y for x, y in zip(a[1:], b[1:])):
                parent[find(j)] = find(i)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=60), st.integers(1, 6))
def test_overall_rank_matches_brute_force(spark, values, partitions):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, m int").repartition(3)
    got = {r["id"]: r["rk"] for r in rank_desc_overall(df, "m", "rk", partitions=partitions).collect()}

    def above(v):
        # Nulls rank first; a number is beaten by every null and every larger number.
        if v is None:
            return 0
        return sum(1 for u in values if u is None or u > v)

    assert got == {i: 1 + above(v) for i, v in rows}


def test_overall_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "id long, m int")
    assert rank_desc_overall(df, "m", "rk").collect() == []
