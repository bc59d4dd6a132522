"""Near-duplicate vectors by navigable small-world graphs.

Each shard of the vectors gets a graph of several layers, each a sample of the one below. A search
descends through them and follows links towards the query, holding a beam of the best vectors seen.
All vectors search the graphs of all shards. Each graph is audited with a few searches that have something to
find, vectors moved just as far from stored ones as a link may reach, and the beam widens until they find what a
full comparison does. If the widest beam misses too much, the task compares its vectors fully.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.linking import connected_components, spanning_links
from carestar.llm.storage import checkpointed, stored
from carestar.llm.vectors import matrix, part_of, parts_for, search_shards, usable

MIN_COSINE = 0.9
# Links per vector, beam while building and at first when searching.
LINKS, BUILD_BEAM, BEAM = 24, 32, 24
# With a wider beam, searching a shard takes longer than comparing all of it.
WIDEST_BEAM = 96
# Audited searches of each graph, and the share of its near vectors that one has to find on average.
AUDITED, RECALL = 256, 0.99
SHARD_ROWS, QUERY_ROWS = 65536, 8192
# Rows that enter a graph at once at most: they are all compared with each other.
INSERTED = 1024
# Searches that run side by side.
TOGETHER = 512
# Vectors that are compared with a whole shard at once.
COMPARED = 64
# Graphs hold single precision; cosines this near to the limit are decided in double precision.
ROUNDING = 1e-5
ABSENT = -1


class SmallWorld:
    """A layered graph over the rows of a matrix of unit vectors.

    Rows are kept in order of their highest layer, so that each layer holds the first rows.
    """

    def __init__(self, vectors: np.ndarray):
        count, rng = len(vectors), np.random.default_rng(7)
        heights = np.floor(-np.log(1 - rng.random(count)) / np.log(LINKS)).astype(int)
        self.rows = np.argsort(-heights, kind="stable")
        self.exact, self.vectors = vectors, vectors[self.rows].astype(np.float32)
        sizes = [int((heights >= h).sum()) for h in range(heights.max(initial=0), -1, -1)]
        self.layers: list[np.ndarray] = []
        for size in sizes:
            self._add_layer(size)

    def links_of_rows(self) -> pa.ListArray:
        """Each vector's links on all its layers, the lowest first; rows are numbered as in ``rows``."""
        held = sum((np.arange(len(self.rows)) < len(layer)).astype(np.int64) for layer in self.layers)
        begins = np.cumsum(held) - held
        links = np.zeros((int(held.sum()), LINKS), np.int32)
        for height, layer in enumerate(reversed(self.layers)):
            links[begins[: len(layer)] + height] = layer
        in_order = pa.ListArray.from_arrays(pa.array(np.append(begins, held.sum()) * LINKS, pa.int32()), pa.array(links.ravel()))
        return in_order.take(pa.array(np.argsort(self.rows)))

    @classmethod
    def restored(cls, vectors: np.ndarray, places: np.ndarray, links: pa.ListArray) -> SmallWorld:
        """The graph over these vectors that ``links_of_rows`` describes; ``places`` are theirs in ``rows``."""
        graph = cls.__new__(cls)
        graph.rows = np.argsort(places)
        graph.exact, graph.vectors = vectors, vectors[graph.rows].astype(np.float32)
        links = links.take(pa.array(graph.rows))
        held = np.diff(links.offsets.to_numpy()) // LINKS
        begins, flat = np.cumsum(held) - held, links.flatten().to_numpy().reshape(-1, LINKS)
        sizes = [int((held > height).sum()) for height in range(held.max(initial=0))]
        graph.layers = [flat[begins[:size] + height] for height, size in reversed(list(enumerate(sizes)))]
        return graph

    def _add_layer(self, size: int) -> None:
        """Insert the first ``size`` rows into a new lowest layer, in batches that grow with it."""
        links = np.full((size, LINKS), ABSENT, np.int32)
        entries = self._descend(self.vectors[:size])
        start = 0
        while start < size:
            end = min(size, start + max(32, min(start // 4, INSERTED)))
            new = np.arange(start, end)
            # Rows of a batch meet each other directly, and earlier ones by searching.
            near = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(near, -np.inf)
            best = np.argsort(-near, axis=1)[:, : min(LINKS, len(new) - 1)]
            candidates, scores = start + best, np.take_along_axis(near, best, axis=1)
            if start:
                first = np.where(entries[start:end] < start, entries[start:end], 0)
                earlier, earlier_scores = self._walk(links[:start], self.vectors[new], first, BUILD_BEAM)
                candidates, scores = np.hstack([earlier, candidates]), np.hstack([earlier_scores, scores])
            links[new] = self._spread_out(candidates, scores)
            self._link_back(links, new)
            start = end
        self.layers.append(links)

    def _spread_out(self, candidates: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The links to keep of each row's candidates: those nearer to it than to better ones first, then the best."""
        out = np.full((len(candidates), LINKS), ABSENT, np.int32)
        for part in range(0, len(candidates), 512):
            order = np.argsort(-scores[part : part + 512], axis=1)
            ids = np.take_along_axis(candidates[part : part + 512], order, axis=1)
            own = np.take_along_axis(scores[part : part + 512], order, axis=1)
            chosen = self.vectors[ids]
            mutual = chosen @ chosen.transpose(0, 2, 1)
            kept = np.zeros(ids.shape, bool)
            for k in range(ids.shape[1]):
                kept[:, k] = ~(kept[:, :k] & (mutual[:, k, :k] > own[:, k, None])).any(axis=1)
            first = np.argsort(~kept & np.isfinite(own) | np.where(np.isfinite(own), 0, 2), axis=1, kind="stable")[:, :LINKS]
            ids = np.where(np.isfinite(own), ids, ABSENT)
            out[part : part + 512, : first.shape[1]] = np.take_along_axis(ids, first, axis=1)
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Link the targets of new rows back to them, as far as their places go."""
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target != ABSENT], target[target != ABSENT]
        scores = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-scores, target))
        source, target = source[order], target[order]
        targets, starts = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(starts, np.diff([*starts, len(target)]))
        incoming = np.full((len(targets), LINKS), ABSENT, np.int32)
        fits = place < LINKS
        incoming[np.searchsorted(targets, target[fits]), place[fits]] = source[fits]
        incoming[(incoming[:, :, None] == links[targets][:, None, :]).any(axis=2)] = ABSENT
        for part in range(0, len(targets), 512):
            at = targets[part : part + 512]
            joined = np.hstack([links[at], incoming[part : part + 512]])
            scores = np.einsum("ijk,ik->ij", self.vectors[joined], self.vectors[at])
            links[at] = self._spread_out(joined, np.where(joined == ABSENT, -np.inf, scores))

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Each query's nearest row found in the layers so far."""
        entries = np.zeros(len(queries), np.int64)
        for links in self.layers:
            entries = self._walk(links, queries, entries, 4)[0][:, 0]
        return entries

    def _walk(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best rows found from the entries, best first, with their cosines (-inf: none)."""
        parts = [
            self._walk_together(links, queries[i : i + TOGETHER], entries[i : i + TOGETHER], beam)
            for i in range(0, len(queries), TOGETHER)
        ]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _walk_together(self, links, queries, entries, beam):
        queries, count = queries.astype(np.float32), len(queries)
        seen = np.zeros((count, len(links) + 1), bool)
        seen[:, ABSENT] = True
        seen[np.arange(count), entries] = True
        ids = np.zeros((count, beam), np.int64)
        scores = np.full((count, beam), -np.inf, np.float32)
        ids[:, 0] = entries
        scores[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entries])
        fresh = np.isfinite(scores)
        active = np.arange(count)
        step = min(beam, 4)
        while len(active):
            # Follow the links of the best rows in the beam that weren't followed yet.
            ahead = np.where(fresh[active], scores[active], -np.inf)
            picked = np.argpartition(-ahead, step - 1, axis=1)[:, :step]
            real = np.take_along_axis(fresh[active], picked, axis=1)
            fresh[active[:, None], picked] = False
            found = np.where(real[:, :, None], links[ids[active[:, None], picked]], ABSENT).reshape(len(active), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = ABSENT
            found[seen[active[:, None], found]] = ABSENT
            seen[active[:, None], found] = True
            near = np.einsum("ijk,ik->ij", self.vectors[found], queries[active])
            near[found == ABSENT] = -np.inf
            every = np.hstack([scores[active], near])
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(np.hstack([ids[active], found]), best, axis=1)
            scores[active] = np.take_along_axis(every, best, axis=1)
            new = np.hstack([fresh[active], np.isfinite(near)])
            fresh[active] = np.take_along_axis(new, best, axis=1) & np.isfinite(scores[active])
            active = active[fresh[active].any(axis=1)]
        order = np.argsort(-scores, axis=1)
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)

    def within(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Pairs (query, row) of unit vectors with a cosine of ``least`` or more, in pieces of bounded size.

        A beam that is full of them widens once. What fills that too has so many near vectors that a
        full comparison is the shorter way. So it is for all queries if the beam is over ``WIDEST_BEAM`` or
        the graph isn't larger than that. Each piece says whether it comes from full comparisons.
        """
        walking = len(queries) if beam <= WIDEST_BEAM < len(self.rows) else 0
        crowded = [np.arange(walking, len(queries))]
        for start in range(0, walking, TOGETHER):
            asked = np.arange(start, min(start + TOGETHER, walking))
            entries = self._descend(queries[asked])
            for width in sorted({beam, WIDEST_BEAM}):
                ids, scores = self._walk(self.layers[-1], queries[asked], entries, width)
                full = scores[:, -1] >= least - ROUNDING
                at, place = np.nonzero((scores >= least - ROUNDING) & ~full[:, None])
                a, b = asked[at], self.rows[ids[at, place]]
                exact = np.einsum("ij,ij->i", queries[a], self.exact[b]) >= least
                yield a[exact], b[exact], False
                asked, entries = asked[full], entries[full]
                if not len(asked):
                    break
            crowded.append(asked)
        crowded = np.concatenate(crowded)
        for start in range(0, len(crowded), COMPARED):
            asked = crowded[start : start + COMPARED]
            at, rows = np.nonzero(queries[asked] @ self.exact.T >= least)
            yield asked[at], rows, True


def moved(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors in random directions from the given ones, each at this cosine from its own."""
    aside = np.random.default_rng(7).standard_normal(vectors.shape)
    aside -= np.einsum("ij,ij->i", aside, vectors)[:, None] * vectors
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    # With a single dimension there is nowhere to go.
    aside = np.divide(aside, length, out=np.zeros_like(aside), where=length > 1e-9)
    out = cosine * vectors + np.sqrt(1 - cosine**2) * aside
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def audited_beam(graph: SmallWorld, least: float) -> int:
    """A beam with which searches for vectors near the limit find what a full comparison finds."""
    drawn = np.random.default_rng(7).permutation(len(graph.exact))[:AUDITED]
    queries = moved(graph.exact[drawn], least + (1 - least) / 50)
    near = np.concatenate([(queries[i : i + COMPARED] @ graph.exact.T >= least).sum(axis=1) for i in range(0, len(queries), COMPARED)])
    beam = BEAM
    while beam <= WIDEST_BEAM:
        found, walked = np.zeros(len(queries)), near > 0
        for a, _, compared in graph.within(queries, least, beam):
            found += np.bincount(a, minlength=len(queries))
            if compared:
                walked[a] = False
        # Each search counts alike, however much it finds, and only those that rely on the graph.
        if not walked.any() or (found[walked] / near[walked]).mean() >= RECALL:
            break
        beam *= 2
    return beam


def unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = matrix(vectors)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_graph(shard: pa.Table, least: float) -> pa.Table:
    """The rows of a shard with their places and links in its graph, and the beam to search it with."""
    graph = SmallWorld(unit_vectors(shard["vector"]))
    columns = {"place": np.argsort(graph.rows), "links": graph.links_of_rows(), "beam": np.full(len(shard), audited_beam(graph, least))}
    for name, column in columns.items():
        shard = shard.append_column(name, pa.array(column))
    return shard


def shard_links(shard: pa.Table, block: pa.Table, least: float) -> pa.Table:
    """What a block of vectors finds in a shard with its graph: links that connect the groups, and what counts as linked.

    A row without ``links`` connects two items. One with them says how many rows of the shard ``home`` the
    item ``a`` is linked to: those equal to ``b``, or without ``b`` all that there are. What the graph finds is
    given for both ends, as the other end's search may have missed it. ``home`` of both tables is the
    shard that holds an item.
    """
    ids, others = block["item"].to_numpy(), shard["item"].to_numpy()
    counted, left, right = np.zeros(len(ids), np.int64), others[:0], others[:0]
    pairs = [(left, right, np.zeros(0, np.int32), np.zeros(0, np.int64))]
    if len(shard) and len(ids):
        copies, homes = ([t[c].to_numpy() for t in (block, shard)] for c in ("copies", "home"))
        graph = SmallWorld.restored(unit_vectors(shard["vector"]), shard["place"].to_numpy(), shard["links"].combine_chunks())
        for a, b, compared in graph.within(unit_vectors(block["vector"]), least, shard["beam"][0].as_py()):
            a, b = a[ids[a] != others[b]], b[ids[a] != others[b]]
            if compared:
                counted += np.bincount(a, weights=copies[1][b], minlength=len(ids)).astype(np.int64)
            else:
                pairs.append((ids[a], others[b], homes[1][b], copies[1][b]))
                pairs.append((others[b], ids[a], homes[0][a], copies[0][a]))
            left, right = spanning_links(np.concatenate([left, ids[a]]), np.concatenate([right, others[b]]))
    some = np.flatnonzero(counted)
    home = np.full(len(some), shard["home"][0].as_py() if len(some) else 0, np.int32)
    table = lambda *columns: pa.table(list(columns), ["a", "b", "home", "links"])
    links = table(left, right, pa.nulls(len(left), pa.int32()), pa.nulls(len(left), pa.int64()))
    counts = table(ids[some], pa.nulls(len(some), pa.int64()), home, counted[some])
    return pa.concat_tables([links, counts, table(*map(np.concatenate, zip(*pairs)))])


def link_counts(found: DataFrame) -> DataFrame:
    """How many rows each item is linked to, from either end: columns ``counted`` and ``links``.

    ``found`` is what ``shard_links`` returns. A full comparison with a shard knows all links into it.
    """
    once = found.where("links IS NOT NULL").groupBy("a", "home", "b").agg(F.max("links").alias("links"))
    complete, single = F.max(F.when(F.col("b").isNull(), F.col("links"))), F.sum("links")
    homes = once.groupBy("a", "home").agg(F.coalesce(complete, single).alias("links"))
    return homes.groupBy(F.col("a").alias("counted")).agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Groups of vectors with a cosine of ``min_cosine`` or more: one row per row of ``embeddings``.

    Returns the id (an integer), ``n_links`` (other rows linked directly), ``component_id`` (smallest
    id reachable by links) and ``kept`` (the row has that id). Equal vectors are searched once. Vectors
    that are null, zero or hold null or non-finite components link with nothing, nor do vectors of
    different lengths.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    distinct = rows.where(usable("vector") & F.col("id").isNotNull()).groupBy("vector")
    distinct = checkpointed(distinct.agg(F.min("id").alias("item"), F.count("*").alias("copies")))
    items = distinct.withColumn("home", part_of("shard", parts_for(distinct, SHARD_ROWS)))
    graph = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema) + ", place long, links array<int>, beam long"
    graphs = stored(items.groupBy("home", F.size("vector")).applyInArrow(lambda shard: with_graph(shard, min_cosine), graph))

    search = partial(shard_links, least=min_cosine)
    found = checkpointed(search_shards(graphs, items, search, "a long, b long, home int, links long", SHARD_ROWS, QUERY_ROWS))
    links = link_counts(found)
    groups = connected_components(found.where("links IS NULL").select("a", "b"))
    classes = (
        distinct.join(links, F.col("item") == F.col("counted"), "left")
        .join(groups.withColumnRenamed("item", "linked"), F.col("item") == F.col("linked"), "left")
        .select(
            F.col("vector").alias("own"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
            F.coalesce("component", "item").alias("component"),
        )
    )
    joined = rows.join(classes, F.col("vector") == F.col("own"), "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` under ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
