"""Nearest neighbours and near-duplicate vectors against full comparisons of made-up vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from carestar.llm.neighbours import nearest_neighbours
from carestar.llm.small_world import SmallWorld, audited_beam, link_counts, near_duplicate_vectors, shard_links, with_graph

ODD = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15), (9004, [float("inf")] * 16)]


def made_up_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((count // 10, 16))
    return np.round(centres[rng.integers(0, len(centres), count)] + 0.2 * rng.standard_normal((count, 16)), 3)


def frame(spark, vectors, names):
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)] + ODD
    return spark.createDataFrame([(*r, "k") for r in rows], f"{names[0]} long, {names[1]} array<double>, vector_norm string")


def test_neighbours_are_exact_and_nearly_all_found(spark):
    vectors = made_up_vectors(3000)
    vectors[7] = vectors[9] = vectors[11]
    items = frame(spark, vectors, ("item", "vector"))
    found = nearest_neighbours(items, items.where("item % 50 = 0 OR item = 7"), 10).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows, gaps = rows.sort_values("rank"), np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert rows["rank"].tolist() == list(range(1, 11)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, gaps[rows.vec_id], rtol=0, atol=1e-12)
        assert list(zip(rows.score, rows.vec_id)) == sorted(zip(rows.score, rows.vec_id))
        best = [i for i in np.lexsort((np.arange(3000), gaps)) if i != query][:10]
        hits += len(set(best) & set(rows.vec_id))
    assert found.query_id.nunique() == 61 and hits >= 0.9 * 610
    assert found[(found.query_id == 7)].sort_values("rank").vec_id.tolist()[:2] == [9, 11]


def test_groups_of_near_vectors(spark):
    vectors = made_up_vectors(2000)
    vectors[1500:1900] = vectors[3]
    found = near_duplicate_vectors(frame(spark, vectors, ("vec_id", "embedding"))).toPandas().set_index("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links, group = near.sum(axis=1) - 1, np.arange(2000)
    while (smaller := np.where(near, group, 2000).min(axis=1)).tolist() != group.tolist():
        group = smaller
    mine = found.loc[range(2000)]
    assert (mine.n_links <= links).all() and mine.n_links.sum() >= 0.98 * links.sum()
    assert (mine.component_id == group).mean() > 0.98
    odd = found.loc[[i for i, _ in ODD]]
    assert (odd.n_links == 0).all() and (odd.component_id == odd.index).all() and odd.kept.all()


@pytest.mark.parametrize("crowd", [0, 1000])
def test_single_partners_in_another_shard_are_found(crowd):
    # Vectors without any structure are hard to search for, and a crowd beside them is easy to find.
    rng = np.random.default_rng(3)
    stored = rng.standard_normal((8000, 256))
    asked = stored[:2000] + 0.45 * rng.standard_normal((2000, 256))
    centre = rng.standard_normal(256)
    stored, asked = (np.vstack([v, centre + 0.05 * rng.standard_normal((crowd, 256))]) for v in (stored, asked))
    table = lambda first, v: pa.table({"item": np.arange(first, first + len(v)), "vector": list(v), "copies": np.ones(len(v), np.int64), "home": np.full(len(v), first, np.int32)})
    found = shard_links(with_graph(table(0, stored), 0.9), table(10000, asked), 0.9)
    unit = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in (asked[:2000], stored)]
    paired = 10000 + np.flatnonzero((unit[0] @ unit[1].T >= 0.9).any(axis=1))
    assert len(paired) > 1500 and np.isin(paired, found["a"].to_numpy()).mean() >= 0.97


def test_a_full_shard_fits_into_a_task():
    vectors = np.random.default_rng(3).standard_normal((12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    graph = SmallWorld(vectors)
    audited_beam(graph, 0.9)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # What doesn't grow with the shard, and what a row takes.
    assert used < 150e6 + 12_000 * 1500
    back = SmallWorld.restored(vectors, np.argsort(graph.rows), graph.links_of_rows())
    assert (back.rows == graph.rows).all() and all((a == b).all() for a, b in zip(back.layers, graph.layers, strict=True))


def test_links_count_at_both_ends(spark, monkeypatch):
    # Of three equal directions each search finds only the next one, and the last finds nothing.
    def one_way(self, queries, least, beam):
        yield np.array([0, 1]), np.array([1, 2]), False

    monkeypatch.setattr(SmallWorld, "within", one_way)
    vectors = [[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]]
    table = pa.table({"item": [1, 2, 3], "vector": vectors, "copies": [1, 1, 5], "home": pa.array([0, 0, 0], pa.int32())})
    found = spark.createDataFrame(shard_links(with_graph(table, 0.9), table, 0.9).to_pylist(), "a long, b long, home int, links long")
    assert {r.counted: r.links for r in link_counts(found.union(found)).collect()} == {1: 1, 2: 6, 3: 1}
    # A full comparison with a shard stands for all links into it, and only into that one.
    compared = spark.createDataFrame([(2, None, 0, 7), (2, 9, 1, 1)], found.schema)
    assert {r.counted: r.links for r in link_counts(found.union(compared)).collect()} == {1: 1, 2: 8, 3: 1}


def test_vectors_of_other_lengths_are_apart(spark):
    # Three short vectors could be read as two longer ones.
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [1.0])]
    items = spark.createDataFrame(rows, "item long, vector array<double>")
    near = nearest_neighbours(items, items, 1).select("query_id", "vec_id").collect()
    assert sorted(map(tuple, near)) == [(1, 2), (2, 1), (3, 2), (4, 5), (5, 4)]
    groups = near_duplicate_vectors(items, "item", "vector").collect()
    assert sorted((r.item, r.n_links, r.component_id) for r in groups) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)]


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item long, vector array<double>")
    assert nearest_neighbours(items, items).count() == 0
    assert near_duplicate_vectors(items, "item", "vector").count() == 0
