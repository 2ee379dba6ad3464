"""Hard negatives against comparing every two rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import hard_negatives as module
from churnlens.llm.hard_negatives import hard_negatives, read_until


def compared(rows, positives: int = 5, negatives: int = 5) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[anchor]
        same = np.flatnonzero((labels == labels[anchor]) & (ids != ids[anchor]))
        for positive in same[np.lexsort((ids[same], -scores[same]))][:positives]:
            fits = np.flatnonzero((labels != labels[anchor]) & (80 * scores[positive] <= 100 * scores)
                                  & (scores <= scores[positive]))
            for rank, other in enumerate(fits[np.lexsort((ids[fits], -scores[fits]))][:negatives], 1):
                out.append(tuple(map(int, (ids[anchor], ids[positive], rank, ids[other], scores[positive], scores[other]))))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 12))
    points = centres[rng.integers(0, 6, 600)] + 0.4 * rng.standard_normal((600, 12))
    points[100:300] = points[100]  # a large group of equal vectors with several labels
    points[5], points[20] = 0, 0
    return list(zip(range(600), points.tolist(), rng.integers(0, 4, 600).tolist()))


@pytest.mark.parametrize("shard_rows", [8192, 90])
def test_negatives_equal_all_pairs(spark, rows, shard_rows):
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None, 1), (1010, [nan] + [1.0] * 11, 1), (1020, [inf] * 12, 1), (1030, [1.0] * 12, None), (1040, [], 1),
           (None, [1.0] * 12, 1), (1050, [None] + [1.0] * 11, 1), (1060, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame([(*row, "x", 0) for row in rows + odd],
                                    "vec_id long, embedding array<double>, label int, shard string, rank int").repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, shard_rows=shard_rows)
    assert sorted(map(tuple, found.collect())) == compared(rows)


def test_repeated_and_missing_rows(spark, rows):
    vectors = spark.createDataFrame(rows[:50] + rows[:50], "vec_id long, embedding array<double>, label int")
    anchors = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, hard_negatives(vectors, anchors).collect())) == compared(rows[:50])
    assert hard_negatives(vectors.limit(0), anchors).count() == hard_negatives(vectors, F.lit(None)).count() == 0


def test_no_table_goes_through_the_driver(spark, rows, capsys):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    found.collect()
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan


def test_anchors_in_blocks(spark, rows, monkeypatch):
    for name, most in {"ANCHOR_BLOCK": 25, "TOGETHER": 7, "ROWS_TOGETHER": 10}.items():
        monkeypatch.setattr(module, name, most)
    large = [(i, [1000.0 * x for x in point], label) for i, point, label in rows]  # scores that 32 bits can't hold
    vectors = spark.createDataFrame(large, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == compared(large)


def test_reading_stops_before_the_end():
    points = np.random.default_rng(1).integers(-100, 100, (20000, 3))
    lists, anchor, read, best = points.argsort(0).T, np.array([5, -3, 1]), [], []

    def done(rows, scores, bound):
        read.extend(rows.tolist())
        best[:] = sorted([*best, *scores.tolist()])[-5:]
        return best[0] > bound

    read_until(points, lists, anchor, done)
    assert best == np.sort(points @ anchor)[-5:].tolist() and len(read) < 10000
