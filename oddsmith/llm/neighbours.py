"""Approximate nearest neighbours by inner product, over a pruned graph per shard.

Distinct vectors are dealt to shards. In each shard vectors enter a directed
graph in growing batches: a greedy search from the entry point proposes
neighbours, and pruning keeps one only if no closer neighbour already kept
lies much nearer to it, which leaves short and long edges in all directions.
A query walks each shard's graph with a beam of best candidates, and the best
of all shards are its neighbours.

Inner products become distances by one more coordinate that gives every vector
of a shard the same length; queries have zero there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.llm.common import runs_of, stored


@dataclass(frozen=True)
class GraphSettings:
    """`degree`: edges kept per vector; `beam` and `search_beam`: candidates kept
    while building and, in shards of up to 8,000 vectors, querying; `relax`: how
    much nearer a kept neighbour must be to rule out another."""

    degree: int = 32
    beam: int = 64
    search_beam: int = 128
    relax: float = 1.2
    expand: int = 4

    def query_beam(self, vectors: int) -> int:
        """Candidates kept while querying a shard of so many vectors.

        A fixed beam finds fewer of the neighbours the larger the shard is;
        this growth keeps the recall on random unit vectors, the hardest case.
        """
        return round(self.search_beam * max(1.0, vectors / 8000) ** 0.75)


def shard_count(vectors: int) -> int:
    """Shards for so many vectors: their number and their size both grow with the
    square root, which balances the walks per query against the longest build."""
    return max(1, round(math.sqrt(vectors) / 40))


def beam_search(base: np.ndarray, graph: np.ndarray, queries: np.ndarray, entry: int, beam: int,
                expand: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nearest found of each query, nearest first: positions and squared distances.

    Each step follows the edges of the `expand` nearest candidates not yet
    followed, until all candidates in the beam are. Missing ones are -1.
    """
    count = len(queries)
    lengths, own = (base * base).sum(1), (queries * queries).sum(1)
    rows = np.arange(count)
    ids = np.full((count, beam), -1, np.int32)
    gaps = np.full((count, beam), np.inf, np.float32)
    done = np.ones((count, beam), bool)
    seen = np.zeros((count, len(base) + 1), bool)  # the last column stands for missing edges
    seen[:, -1] = True
    ids[:, 0], done[:, 0], seen[:, entry] = entry, False, True
    gaps[:, 0] = lengths[entry] + own - 2 * (queries @ base[entry])
    while len(rows):
        order = np.argsort(np.where(done[rows], np.inf, gaps[rows]), axis=1)[:, :expand]
        picked = np.take_along_axis(ids[rows], order, 1)
        picked = np.where(np.take_along_axis(done[rows], order, 1), -1, picked)
        done[rows[:, None], order] = True
        new = graph[picked].reshape(len(rows), -1)
        new[np.repeat(picked < 0, graph.shape[1], axis=1)] = -1
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows[:, None], new]] = -1
        seen[rows[:, None], new] = True
        far = lengths[new] + own[rows, None] - 2 * np.matmul(base[new], queries[rows, :, None])[:, :, 0]
        far[new < 0] = np.inf
        all_gaps = np.concatenate([gaps[rows], far], 1)
        best = np.argpartition(all_gaps, beam - 1, axis=1)[:, :beam]
        gaps[rows] = np.take_along_axis(all_gaps, best, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], new], 1), best, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], new < 0], 1), best, 1)
        rows = rows[~done[rows].all(1)]
    order = np.argsort(gaps, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(gaps, order, 1)


def robust_prune(base: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int,
                 relax: float) -> np.ndarray:
    """Up to `degree` of each row's `candidates` (-1 for none) for each of `points`.

    Candidates are taken nearest first; each rules out those that are nearer to
    it by the factor `relax` than to the point.
    """
    candidates = np.sort(candidates, axis=1)
    repeated = np.zeros(candidates.shape, bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    gone = repeated | (candidates < 0) | (candidates == points[:, None])
    vectors = base[candidates]
    gaps = ((vectors - base[points][:, None]) ** 2).sum(2)
    gaps[gone] = np.inf
    lengths = (vectors * vectors).sum(2)
    kept = np.full((len(points), degree), -1, np.int32)
    rows = np.arange(len(points))
    for n in range(degree):
        pick = gaps.argmin(1)
        ok = np.isfinite(gaps[rows, pick])
        if not ok.any():
            break
        kept[ok, n] = candidates[rows[ok], pick[ok]]
        chosen = vectors[rows, pick]
        between = lengths + lengths[rows, pick][:, None] - 2 * np.matmul(vectors, chosen[:, :, None])[:, :, 0]
        gaps[relax * relax * between <= gaps] = np.inf
        gaps[rows, pick] = np.inf
    return kept


def build_graph(base: np.ndarray, settings: GraphSettings) -> tuple[np.ndarray, int]:
    """The edges (-1 for none) of each vector of `base`, and the entry point.

    Vectors must be in random order. Each batch searches the graph of those
    before it; edges back to the batch are added to the vectors they reach,
    which are pruned again where they have too many.
    """
    s, total = settings, len(base)
    graph = np.full((total + 1, s.degree), -1, np.int32)  # the last row stands for missing vectors
    entry = int(((base - base.mean(0)) ** 2).sum(1).argmin())
    order = np.concatenate([[entry], np.delete(np.arange(total), entry)]).astype(np.int32)
    start = 1
    while start < total:
        size = min(start, 1024, total - start, max(64, (256 << 20) // total))
        batch = order[start:start + size]
        found, _ = beam_search(base, graph, base[batch], entry, s.beam, s.expand)
        graph[batch] = robust_prune(base, batch, found, s.degree, s.relax)
        source = np.repeat(batch, s.degree)
        target = graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        turn = np.argsort(target, kind="stable")
        source, target = source[turn], target[turn]
        reached, first, times = np.unique(target, return_index=True, return_counts=True)
        # Vectors that gain similar numbers of edges are pruned together, so the arrays stay dense.
        level = np.ceil(np.log2(np.maximum(times, 8))).astype(int)
        for group in (np.flatnonzero(level == n) for n in np.unique(level)):
            width = np.arange(times[group].max())
            for part in np.split(group, range(1024, len(group), 1024)):
                places = np.minimum(first[part][:, None] + width, len(source) - 1)
                gained = np.where(width < times[part][:, None], source[places], -1)
                points = reached[part]
                graph[points] = robust_prune(base, points, np.concatenate([graph[points], gained], 1), s.degree, s.relax)
        start += size
    return graph[:total], entry


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with the coordinate that gives all of them the same length."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]).astype(np.float32)


def _build_shards(settings: GraphSettings) -> Callable:
    """Add `edges` to the rows of each shard, whose vectors come together in random order."""

    def with_edges(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        graph, entry = build_graph(_level(_matrix(rows.column("vector"))), settings)
        edges = pa.ListArray.from_arrays(np.arange(len(graph) + 1, dtype=np.int32) * settings.degree, graph.ravel())
        return pa.RecordBatch.from_arrays(
            [rows.column("shard"), pa.array(np.arange(len(graph))), rows.column("vector"), rows.column("ids"), edges,
             pa.array(np.arange(len(graph)) == entry)], names=["shard", "place", "vector", "ids", "edges", "entry"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, "shard"):
            built = with_edges(list(group))
            for start in range(0, len(built), 10_000):
                yield built.slice(start, 10_000)

    return run


def _search_shards(k: int, settings: GraphSettings) -> Callable:
    """Search the graph that comes first in each group for the queries that follow it."""

    def nearest(queries: pa.RecordBatch, base, graph, vectors, ids, entry) -> pa.RecordBatch:
        own = _matrix(queries.column("vector"))
        walk = np.column_stack([own, np.zeros(len(own))]).astype(np.float32)
        beam = max(settings.query_beam(len(base)), 2 * k + 2)
        # Wider beams follow more candidates per step, for fewer queries at a time, so memory stays the same.
        found = np.concatenate([
            beam_search(base, graph, part, entry, beam, max(settings.expand, beam // 32))[0][:, :2 * k + 2]
            for part in np.array_split(walk, math.ceil(len(walk) * beam / (1 << 16)))])
        scores = (vectors[found].astype(np.float64) * own.astype(np.float64)[:, None]).sum(2)
        out = []
        for query, places, values in zip(queries.column("query_id").to_pylist(), found, scores):
            best, hits = np.lexsort((places, -values)), []
            for n in best[places[best] >= 0]:
                if len(hits) >= k and values[n] < hits[k - 1][0]:
                    break
                hits += [(values[n], i) for i in ids[places[n]].as_py() if i != query]
                hits.sort(key=lambda h: (-h[0], h[1]))
            out += [(query, i, score) for score, i in hits[:k]]
        columns = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                          names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, "task"):
            nodes, index = [], None
            for part in group:
                is_query = part.column("query_id").is_valid().to_numpy(zero_copy_only=False)
                split = int(np.argmax(is_query)) if is_query.any() else len(part)
                if split:
                    nodes.append(part.slice(0, split))
                for start in range(split, len(part), 512):
                    if index is None:
                        rows = pa.Table.from_batches(nodes).combine_chunks().to_batches()[0]
                        vectors = _matrix(rows.column("vector"))
                        graph = np.vstack([_matrix(rows.column("edges")), np.full((1, settings.degree), -1, np.int32)])
                        entry = int(np.argmax(rows.column("entry").to_numpy(zero_copy_only=False)))
                        index = (_level(vectors), graph, vectors, rows.column("ids"), entry)
                        nodes = []
                    yield nearest(part.slice(start, min(512, len(part) - start)), *index)

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, settings: GraphSettings = GraphSettings(),
                       shards: int | None = None, query_block: int = 200_000) -> DataFrame:
    """The `k` rows found with the largest inner product for each row that `is_query` marks.

    `vectors` has `vec_id` and `embedding`. The result has `query_id`, `rank`
    (from 1), `vec_id` and `score`, the inner product in double precision;
    ties go to the smaller `vec_id`, and a row is never its own neighbour.
    Rows with a null id or embedding, null or non-finite components, only
    zeros, or another length than the commonest take no part. Equal vectors
    are one vector in the graph with the `k + 1` least ids, more than which no
    query can need. Each task searches one shard for at most `query_block`
    queries.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"),
                            is_query.alias("is_query")).filter(
        "vec_id IS NOT NULL AND forall(vector, x -> coalesce(abs(x) < float('inf'), false)) AND exists(vector, x -> x <> 0)")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"))
    common = sizes.orderBy(F.desc("rows"), "size").first()
    if common is None or not common["queries"]:
        return usable.filter("false").select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                                             F.lit(0.0).alias("score"))
    usable = usable.filter(F.size("vector") == common["size"])
    shards = shards or shard_count(common["rows"])
    blocks = math.ceil(common["queries"] / query_block)

    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (usable.select("vector", "vec_id").withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                .withColumn("hash", F.xxhash64("vector"))
                .select(F.pmod("hash", F.lit(shards)).cast("int").alias("shard"), "hash", "vector", "ids"))
    nodes = stored(distinct.repartitionById(shards, "shard").sortWithinPartitions("shard", "hash")
                   .select("shard", "vector", "ids")
                   .mapInArrow(_build_shards(settings), "shard int, place long, vector array<float>, ids array<bigint>, "
                                                        "edges array<int>, entry boolean"), "neighbour_graph")
    tasks = F.col("shard") * blocks
    nodes = nodes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        (tasks + F.col("block")).cast("int").alias("task"), F.lit(None).cast("long").alias("query_id"),
        "place", "vector", "ids", "edges", "entry")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    queries = usable.filter("is_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "vector").select(
        (tasks + block).cast("int").alias("task"), F.col("vec_id").alias("query_id"), "vector")
    found = (nodes.unionByName(queries, allowMissingColumns=True)
             .repartitionById(shards * blocks, "task").sortWithinPartitions("task", F.col("query_id").asc_nulls_first(), "place")
             .mapInArrow(_search_shards(k, settings), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
