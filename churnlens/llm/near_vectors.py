"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the centred unit vectors again and again by a random hyperplane, and vectors close to the
plane go to both sides. Vectors are compared within leaves only; many trees make it very unlikely that a
similar pair never shares a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.grouping import block_pairs, similar_roots
from churnlens.llm.session import kept
from churnlens.llm.vectors import comparable, matrix

TREES = 5
LEAF_ROWS = 400
#: How far from a plane, on either side, a unit vector still goes to both halves.
OVERLAP = 0.02
BLOCK_ROWS = 4096
_PLANES = 1024


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, cosine: float = 0.95,
                 trees: int = TREES, leaf_rows: int = LEAF_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between vectors of one length whose cosine, in double precision, is at least ``cosine``.

    Returns one row per input row: id, n_links (other vectors linked directly), component_id (smallest id
    reachable by links) and kept (id = component_id). Vectors that are null, zero or hold null or
    non-finite components link with nothing. Rows without an id are left out. Other columns are ignored.

    Equal vectors are reduced to one with a count first. The depth of the trees follows the number of
    vectors; a leaf larger than a block, such as a large group of near copies, is compared block by block.
    A link found in several leaves counts in the first one only, so links are never listed pair by pair.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.when(comparable(vector_col), F.col(vector_col)).alias("vector"))
    classes = kept(rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")))
    leaves = _leaves(classes, trees, leaf_rows)
    found = kept(_compared(leaves, cosine, block_rows))
    merged = components(found, "id", "root")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = kept(classes.join(counts, "id", "left").join(merged, "id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _leaves(classes: DataFrame, trees: int, leaf_rows: int) -> DataFrame:
    """``classes`` with the sorted numbers of all leaves that each vector falls in."""
    means: dict[int, np.ndarray] = {}
    total = 0
    # One row per vector length: sums of all unit vectors.
    for size, count, sums in classes.select("vector").mapInArrow(_sums, "size int, n long, sums array<double>").groupBy(
            "size").agg(F.sum("n"), F.expr("aggregate(collect_list(sums), array_repeat(0D, size), "
                                           "(a, b) -> zip_with(a, b, (x, y) -> x + y))")).collect():
        means[size] = np.array(sums) / count
        total += count
    depth = max(0, math.ceil(math.log(max(1, total) / leaf_rows) / math.log(1.75)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {size: np.random.default_rng(size).standard_normal((_PLANES, size)) for size in means}
        for size, normals in planes.items():
            normals /= np.linalg.norm(normals, axis=1, keepdims=True)
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            leaves: list[list[int]] = [[] for _ in sizes]
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                points = matrix(lists.take(pa.array(own)))
                points = points / np.linalg.norm(points, axis=1, keepdims=True) - means[size]
                sides = points @ planes[size].T
                for tree in range(trees):
                    row, node = np.arange(len(own)), np.full(len(own), (size * trees + tree) * 2 + 1)
                    for _ in range(depth):
                        side = sides[row, (node * 2654435761 >> 7) % _PLANES]
                        left, right = side < OVERLAP, side > -OVERLAP
                        row, node = np.concatenate([row[left], row[right]]), np.concatenate(
                            [node[left] * 2, node[right] * 2 + 1])
                    for r, leaf in zip(row.tolist(), node.tolist()):
                        leaves[own[r]].append(leaf)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([sorted(x) for x in leaves], pa.list_(pa.int64()))],
                [*batch.schema.names, "leaves"])

    kind = classes.schema["vector"].dataType.simpleString()
    return kept(classes.mapInArrow(place, f"vector {kind}, id long, copies long, leaves array<long>"))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            points = matrix(lists.take(pa.array(np.flatnonzero(sizes == size))))
            sums = (points / np.linalg.norm(points, axis=1, keepdims=True)).sum(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), pa.array([len(points)], pa.int64()),
                 pa.array([sums.tolist()], pa.list_(pa.float64()))], ["size", "n", "sums"])


def _compared(placed: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """(id, links, root) for every vector of a leaf that is linked there."""
    members = placed.select("*", F.explode("leaves").alias("leaf"))
    blocks = kept(placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (
        members.join(blocks, "leaf")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("part", F.explode(block_pairs(F.col("id"), F.col("blocks"))))
        .groupBy("leaf", "part").agg(F.collect_list(F.struct("id", "copies", "block", "vector", "leaves")).alias("members"))
        .select("leaf", F.expr("part.i = part.j").alias("inside"), "members")
        .mapInArrow(_linked(cosine), "id long, links long, root long"))


def _linked(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                leaf, inside = batch.column("leaf")[at].as_py(), batch.column("inside")[at].as_py()
                members = batch.column("members")[at].values
                ids, copies, blocks = (members.field(k).to_numpy() for k in range(3))
                points = matrix(members.field(3))
                points /= np.linalg.norm(points, axis=1, keepdims=True)
                near = points @ points.T >= cosine
                np.fill_diagonal(near, False)
                if not inside:
                    near &= blocks[:, None] != blocks
                own = np.flatnonzero(near.any(1))
                if not own.size:
                    continue
                near = near[np.ix_(own, own)]
                roots = ids[own][similar_roots(len(own), lambda i, rest, near=near: near[i, rest])]
                new = near & ~_met_before(members.field(4).take(pa.array(own)), leaf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array(new @ copies[own]), pa.array(roots)], ["id", "links", "root"])
    return run


def _met_before(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """Which pairs share a leaf of a smaller number."""
    rows = np.repeat(np.arange(len(leaves)), np.diff(leaves.offsets.to_numpy()))
    values = leaves.flatten().to_numpy()
    rows, values = rows[values < leaf], values[values < leaf]
    names, column = np.unique(values, return_inverse=True)
    table = np.zeros((len(leaves), len(names)), np.float32)
    table[rows, column] = 1
    return table @ table.T > 0
