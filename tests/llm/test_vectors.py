"""Vector operators against brute force, on small rows that the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import nearest
from churnlens.llm.near_vectors import near_vectors
from churnlens.llm.nearest import nearest_vectors

ODD = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    rng = np.random.default_rng(5)
    far = rng.standard_normal((500, 16))
    near = np.repeat(far[:5], 40, 0) + 0.12 * rng.standard_normal((200, 16))
    return np.concatenate([far, near, far[:30], 2 * far[30:40]])


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = [(i, x, "a") for i, x in enumerate([*points.tolist(), *ODD])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string").repartition(4)


@pytest.mark.parametrize("block", [4096, 50])
def test_links_equal_all_pairs(vectors, points, block):
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = np.arange(len(points))
    for _ in range(50):
        root = np.minimum(root, np.where(near, root, len(root)).min(1))
    rows = near_vectors(vectors, leaf_rows=100, trees=12, block_rows=block).collect()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    want = {i: (int(n), int(c), i == c) for i, (n, c) in enumerate(zip(near.sum(1), root))}
    want |= {len(points) + i: (0, len(points) + i, True) for i in range(len(ODD))}
    assert found == want


def test_nearest_reach_the_recall(vectors, points):
    found: dict[int, list] = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 10 == 0, shard_rows=300, beam=60).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for query in range(0, len(points), 10):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        rows = found.pop(query)
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(r.vec_id != query and abs(r.score - far[r.vec_id]) < 1e-12 for r in rows)
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        far[query] = np.inf
        hits += len({r.vec_id for r in rows} & set(np.argsort(far, kind="stable")[:10].tolist()))
    assert not found
    assert hits >= 0.95 * 10 * -(-len(points) // 10)


def test_many_equal_vectors_give_their_smallest_ids(spark, points):
    rng = np.random.default_rng(2)
    equal = rng.permutation(1500)[:500]
    rows = rng.standard_normal((1500, 16))
    rows[equal] = points[0]
    asked = [*np.sort(equal)[[0, 5, 300]].tolist(), 1500]
    rows = np.concatenate([rows, points[:1] + 0.001])
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, F.col("vec_id").isin(asked), shard_rows=800, beam=60).collect()
    for query in asked:
        want = [i for i in np.sort(equal).tolist() if i != query][:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_blocks_of_queries_share_graphs(vectors, monkeypatch):
    asks = F.col("vec_id") % 5 == 0
    want = sorted(nearest_vectors(vectors, asks, shard_rows=300).collect())
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nearest, "BLOCKS_PER_COPY", 3)
    assert sorted(nearest_vectors(vectors, asks, shard_rows=300).collect()) == want


def test_graphs_do_not_travel(vectors, capsys):
    found = nearest_vectors(vectors, F.col("vec_id") % 5 == 0, shard_rows=300)
    found.collect()
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Join" not in plan


def test_few_and_no_vectors(vectors):
    few = nearest_vectors(vectors.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2, 3}
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == near_vectors(vectors.limit(0)).count() == 0
