"""Nearest neighbours from layered small-world graphs, one per shard of the vectors.

A graph is stored as flat arrays of neighbours. The upper layers hold ever fewer vectors and lead a search
close to its target; the bottom layer holds all of them. Every query searches every shard, and the nearest
finds of all shards are its answer. Queries stay in a task, which builds the graphs of its shards one after
another and lets all its queries search each of them, so that no graph has to travel. Equal vectors stand in a graph once, with as many of their ids as an answer
can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.session import kept
from churnlens.llm.vectors import comparable, matrix

SHARD_ROWS = 4096
NEIGHBOURS = 16
BEAM = 160
QUERY_BLOCK = 512
#: Blocks of queries that a task holds. Each such number of blocks builds the graphs again.
BLOCKS_PER_COPY = 512
#: Groups of shards, each searched by one task for one copy of the queries; groups grow with the table.
GROUPS = 64


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
                    k: int = 10, shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of every row that ``is_query`` picks.

    Returns query_id, rank (from 1; ties to the smaller id), vec_id and score (the distance in double
    precision). Fewer vectors than ``k`` are all returned. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id; vectors have one length. Other columns
    are ignored. More beam gives more recall.
    """
    kind = "array<float>" if vectors.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    rows = vectors.where(F.col(id_col).isNotNull() & comparable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    # A vector's own id may be among the smallest, so one more than k.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = kept(rows.select("id", "vector").withColumn("place", place).where(F.col("place") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    shards = -(-distinct.count() // shard_rows) or 1
    copies = -(-rows.where("asks").count() // (QUERY_BLOCK * BLOCKS_PER_COPY)) or 1
    groups = min(shards, GROUPS)
    shard = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards))
    members = distinct.withColumns({"shard": shard, "group": shard % groups, "copy": F.explode(_numbers(copies))})
    queries = rows.where("asks").select(
        F.array("id").alias("ids"), "vector", F.lit(-1).cast("long").alias("shard"),  # before all shards
        F.explode(_numbers(groups)).alias("group"), F.pmod(F.xxhash64("id"), F.lit(copies)).alias("copy"))
    place = (F.col("group") * copies + F.col("copy")).alias("place")
    found = (
        queries.select(place, "shard", "ids", "vector").union(members.select(place, "shard", "ids", "vector"))
        .repartition("place").sortWithinPartitions("place", "shard")
        .mapInArrow(_searched(k, beam), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def layered_graph(points: np.ndarray, neighbours: int = NEIGHBOURS) -> list[np.ndarray]:
    """Neighbour arrays from the top layer down; a layer holds the first rows of ``points``.

    A vector is tied to near vectors in different directions: one that lies closer to a chosen neighbour
    than to the vector itself comes only after all others. Ties are made in both directions, and one more ties
    each vector to the next row.
    """
    sizes = [len(points)]
    while sizes[0] > 4 * neighbours:
        sizes.insert(0, sizes[0] // neighbours)
    return [_layer(points[:size], neighbours) for size in sizes]


def _layer(points: np.ndarray, neighbours: int) -> np.ndarray:
    count, squares = len(points), (points**2).sum(1)
    pool = min(3 * neighbours, count - 1)
    out = np.full((count, 3 * neighbours), -1, np.int32)
    for at in range(0, count, 512):
        own = np.arange(at, min(at + 512, count))
        far = squares[own, None] + squares - 2 * points[own] @ points.T
        far[np.arange(len(own)), own] = np.inf
        near = np.argpartition(far, pool - 1, axis=1)[:, :pool] if 0 < pool < count - 1 else np.argsort(far, 1)[:, :pool]
        near = np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(1), 1)
        gaps = np.take_along_axis(far, near, 1)
        sets = points[near]
        between = ((sets**2).sum(2)[:, :, None] + (sets**2).sum(2)[:, None, :] - 2 * sets @ sets.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        for c in range(pool):
            chosen[:, c] = ~(chosen[:, :c] & (between[:, c, :c] < gaps[:, c, None])).any(1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :neighbours]
        out[own, : order.shape[1]] = np.take_along_axis(near, order, 1)
    sources, targets = np.repeat(np.arange(count), neighbours), out[:, :neighbours].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.lexsort((np.random.default_rng(0).random(len(targets)), targets))
    sources, targets = sources[order], targets[order]
    place = np.arange(len(targets)) - np.searchsorted(targets, targets)
    room = place < 2 * neighbours - 1
    out[targets[room], neighbours + place[room]] = sources[room]
    out[:, -1] = np.roll(np.arange(count), -1)  # a ring: from every vector a walk can reach all others
    return out


def search(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` nearest rows of ``points`` that a walk through the layers finds (-1: none)."""
    entry = np.zeros((len(queries), 1), np.int64)
    for layer in layers[:-1]:
        entry = _walk(points, layer, queries, entry, 16)[:, :4]
    return _walk(points, layers[-1], queries, entry, beam)


def _walk(points: np.ndarray, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(layer) + 1), bool)
    seen[:, -1] = True  # where missing neighbours (-1) point
    found, far = np.full((len(queries), beam), -1), np.full((len(queries), beam), np.inf)
    done = np.ones(found.shape, bool)
    new = entry
    while True:
        gaps = np.full(new.shape, np.inf)
        query, place = np.nonzero(~seen[rows, new])
        apart = points[new[query, place]]
        apart -= queries[query]
        gaps[query, place] = np.einsum("ij,ij->i", apart, apart)
        seen[rows, new] = True
        far, found = np.concatenate([far, gaps], 1), np.concatenate([found, new], 1)
        done = np.concatenate([done, np.isinf(gaps)], 1)
        order = far.argsort(1, kind="stable")[:, :beam]
        far, found, done = (np.take_along_axis(x, order, 1) for x in (far, found, done))
        if done.all():
            return np.where(np.isinf(far), -1, found)
        turn = np.argsort(done, 1, kind="stable")[:, :4]
        new = np.where(np.take_along_axis(done, turn, 1)[:, :, None], -1, layer[np.take_along_axis(found, turn, 1)])
        np.put_along_axis(done, turn, True, 1)
        new = np.sort(new.reshape(len(queries), -1), 1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """The rows of each place and shard together."""
    def slices():
        for batch in batches:
            keys = np.column_stack([batch.column("place").to_numpy(), batch.column("shard").to_numpy()])
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))).tolist()
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                yield tuple(keys[start].tolist()), batch.slice(start, end - start)

    for (place, shard), parts in groupby(slices(), itemgetter(0)):
        yield place, shard, pa.concat_batches([part for _, part in parts])


def _searched(k: int, beam: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, blocks = None, []
        for place, shard, rows in _shards(batches):
            if shard < 0:
                yield from (block.result() for block in blocks)
                names, queries = rows.column("ids").flatten().to_numpy(), matrix(rows.column("vector"))
                here, blocks = place, [_Queries(names[at : at + QUERY_BLOCK], queries[at : at + QUERY_BLOCK], k)
                                       for at in range(0, len(names), QUERY_BLOCK)]
            elif place == here:
                ids, points = rows.column("ids"), matrix(rows.column("vector"))
                first = ids.flatten().to_numpy()[np.cumsum(ids.value_lengths()) - ids.value_lengths()]
                order = np.random.default_rng(0).permutation(np.argsort(first))
                ids, points = ids.take(pa.array(order)), points[order]
                layers = layered_graph(points)
                for block in blocks:
                    block.search(ids.flatten().to_numpy(), ids.value_lengths().to_numpy(), points, layers, beam)
        yield from (block.result() for block in blocks)
    return run


class _Queries:
    """A block of queries and the ``k`` nearest that each has found so far."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.names, self.vectors, self.k = names, vectors, k
        self.rows, self.near, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def search(self, ids: np.ndarray, counts: np.ndarray, points: np.ndarray, layers: list[np.ndarray], beam: int) -> None:
        """Search one graph; ``counts`` says how many of the ``ids`` each of its vectors has."""
        starts = np.cumsum(counts) - counts
        found = search(points, layers, self.vectors, max(beam, self.k + 1))
        rows = np.repeat(np.arange(len(self.names)), found.shape[1])
        found = found.ravel()
        rows, found = rows[found >= 0], found[found >= 0]
        score = np.sqrt(((points[found] - self.vectors[rows]) ** 2).sum(1))
        # Each vector but the query's own gives an id at least, so k + 1 vectors are enough.
        keep = _first(rows, score, ids[starts[found]], self.k + 1)
        rows, found, score = rows[keep], found[keep], score[keep]
        copies = counts[found]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        near = ids[np.repeat(starts[found], copies) + within]
        rows, score = np.repeat(rows, copies), np.repeat(score, copies)
        other = near != self.names[rows]
        rows, near, score = (np.append(old, new[other]) for old, new in (
            (self.rows, rows), (self.near, near), (self.score, score)))
        keep = _first(rows, score, near, self.k)
        self.rows, self.near, self.score = rows[keep], near[keep], score[keep]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.names[self.rows]), pa.array(self.near), pa.array(self.score)], ["query_id", "vec_id", "score"])


def _first(rows: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` smallest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, score, rows))
    return order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count]
