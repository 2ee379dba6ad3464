"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Rows are compared by Fagin's threshold algorithm. A batch of rows has one sorted list per dimension. A block of anchors
reads all lists together, from both ends, scores each new row on its whole vector, and stops once no row between
the places it has read can score high enough. Anchors stay in a task while its share of the rows streams past them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.session import kept

#: Rows that stream through one task, at most; a copy of the anchors goes to each such shard.
SHARD_ROWS = 1 << 19
#: Small tables are cut into this many shards all the same, to keep many cores busy.
SHARDS = 32
#: Anchors that a task holds; the rows are read once for each such block.
ANCHOR_BLOCK = 1 << 18
#: Labels are dealt into this many groups, so that an anchor looks for its positives in one of them only.
LABEL_GROUPS = 16
#: Anchors and rows that are multiplied at once, few enough for their scores to stay in a processor's cache.
TOGETHER = 1024
ROWS_TOGETHER = 1024
#: Scaled components stay below this, so that sums of up to 2048 products are exact in 64 bits.
LARGEST = 1 << 26
_LOWEST = -np.iinfo(np.int64).max
_FOUND = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", *, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For the anchors that ``is_anchor`` picks: near rows of their label, and for each the hard negatives.

    Each component x counts as floor(scale * x), and the score of a row is its inner product with the anchor.
    The positives of an anchor are the ``positives`` highest of the other rows of its label, its negatives for a
    positive the ``negatives`` highest of the rows of other labels that score ``low`` to ``high`` percent of it. Ties
    go to the smaller id. Fewer rows are all taken.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows without id,
    label or vector take no part, nor do vectors that are empty or hold null, non-finite or scaled components of
    2^26 and more. Vectors are compared with those of their length. Of rows that repeat an id the smallest by
    label and vector counts. Other columns are ignored.
    """
    point = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    whole = F.forall("point", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size("point") > 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), point.alias("point"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
    floors = F.transform("point", lambda x: F.floor(x).cast("int")).alias("point")
    rows = kept(rows.groupBy("id").agg(F.min(F.struct("label", floors, "asks")).alias("row")).select(
        "id", "row.*").withColumn("size", F.size("point")))
    shards = max(SHARDS, -(-rows.count() // shard_rows))
    blocks = -(-rows.where("asks").count() // ANCHOR_BLOCK) or 1

    def meet(anchors: DataFrame, groups: int, shards: int, search: Callable) -> DataFrame:
        """What ``search`` finds for the anchors in every shard of their group of labels."""
        each = (lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        group = F.pmod(F.xxhash64("label"), F.lit(groups))
        place = (group * shards + F.col("shard")) * blocks + F.col("block")
        columns = ["size", place.alias("place"), "streams", "id", "label", "point", "goals"]
        asked = anchors.withColumns({"streams": F.lit(False), "block": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))})
        read = rows.withColumns({"streams": F.lit(True), "shard": F.pmod(F.xxhash64("id"), F.lit(shards)), "goals": no_goal})
        return (
            asked.withColumn("shard", each(shards)).select(columns)
            .union(read.withColumn("block", each(blocks)).select(columns))
            .repartition("size", "place").sortWithinPartitions("size", "place", "streams", "id")
            .mapInArrow(_met(search), ", ".join(f"{name} long" for name in _FOUND)))

    def first(found: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
        return found.withColumn("rank", place).where(F.col("rank") <= most)

    anchors = rows.where("asks")
    no_goal = F.array().cast("array<struct<positive_id: long, positive_score: long>>")
    near = kept(first(
        meet(anchors.withColumn("goals", no_goal), LABEL_GROUPS, -(-shards // 2), lambda *block: _SameLabel(positives, *block)),
        ["anchor_id"], "positive_score", "positive_id", positives))
    goals = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("goals"))
    found = meet(anchors.join(goals.hint("merge"), "id"), 1, shards,
                 lambda *block: _OtherLabels(negatives, low, high, *block))
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def read_until(points: np.ndarray, lists: np.ndarray, anchors: np.ndarray, done: Callable, step: int = 32) -> None:
    """Score rows in the order of the sorted lists until ``done(rows, scores, bound)`` is true or all are read.

    ``anchors`` is one vector or has one in each column; so have the scores. ``bound`` is the highest score that a
    row not read yet can have.
    """
    new, count, at = np.ones(len(points), bool), len(points), 0
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    exact = np.int64 if points.dtype.kind == "i" else np.float64
    each = np.arange(len(lists))
    while new.any():
        end = min(at + step, count)
        rows = np.zeros(count, bool)
        rows[lists[:, at:end]] = rows[lists[:, max(count - end, 0) : count - at]] = True
        rows = np.flatnonzero(rows & new)
        new[rows] = False
        for _ in range(0, len(rows) - ROWS_TOGETHER, ROWS_TOGETHER):
            some, rows = rows[:ROWS_TOGETHER], rows[ROWS_TOGETHER:]
            done(some, points[some] @ anchors, np.full(anchors.shape[1:], -_LOWEST))
        bound = np.full(anchors.shape[1:], _LOWEST)
        if new.any():
            least, most = (points[lists[:, place], each].astype(exact) for place in (end, count - 1 - end))
            bound = most @ up.astype(exact) + least @ down.astype(exact)
        if len(rows) and done(rows, points[rows] @ anchors, bound):
            return
        at, step = end, 2 * step


class _Best:
    """For each of many searches the finds of highest score so far, ties to the smaller id."""

    def __init__(self, searches: int, most: int) -> None:
        self.ids = np.full((searches, most), -1)
        self.scores = np.full((searches, most), _LOWEST)

    def add(self, searches: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        most, touched = self.ids.shape[1], np.unique(searches)
        searches = np.concatenate([np.repeat(touched, most), searches])
        ids, scores = np.append(self.ids[touched], ids), np.append(self.scores[touched], scores)
        order = np.lexsort((ids, -scores, searches))
        searches = searches[order]
        place = np.arange(len(order)) - np.searchsorted(searches, searches)
        order, searches, place = (x[place < most] for x in (order, searches, place))
        self.ids[searches, place], self.scores[searches, place] = ids[order], scores[order]

    def finds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        searches, places = np.nonzero(self.scores > _LOWEST)
        return searches, self.ids[searches, places], self.scores[searches, places]


class _SameLabel:
    """The highest of the other rows of each anchor's label."""

    same = True

    def __init__(self, most: int, names: np.ndarray, goals: pa.ListArray) -> None:
        self.names, self.most, self.best = names, most, _Best(len(names), most)
        self.before = self.best.scores[:, -1].copy()

    def next_batch(self) -> None:
        """Later rows have larger ids, so from now on a tie with the last place does not count."""
        self.before = self.best.scores[:, -1].copy()

    def limits(self, own: slice) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that can still change what these anchors have found."""
        least = np.maximum(self.best.scores[own, -1], self.before[own] + 1)
        return least, np.full(len(least), -_LOWEST)

    def add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.names[anchors]
        self.best.add(anchors[other], ids[other], scores[other])

    def result(self) -> list[pa.Array]:
        anchors, ids, scores = self.best.finds()
        none = pa.nulls(len(ids), pa.int64())
        return [pa.array(self.names[anchors]), pa.array(ids), pa.array(scores), none, none]


class _OtherLabels:
    """For each positive of each anchor the highest rows of other labels within a share of its score."""

    same = False

    def __init__(self, most: int, low: int, high: int, names: np.ndarray, goals: pa.ListArray) -> None:
        counts = goals.value_lengths().to_numpy()
        self.names, self.most = names, most
        self.of = np.repeat(np.arange(len(names)), counts)
        positives = goals.flatten()
        self.positives, self.scores = (positives.field(i).to_numpy() for i in (0, 1))
        self.starts, self.counts = np.cumsum(counts) - counts, counts
        self.least, self.highest = -(-low * self.scores // 100), high * self.scores // 100
        self.best = _Best(len(self.of), most)
        self.top = np.maximum.reduceat(self.highest, self.starts)
        self.next_batch()

    def next_batch(self) -> None:
        """Later rows have larger ids, so from now on a tie with the last place does not count."""
        self.before = self.best.scores[:, -1].copy()

    def _floors(self, goals: slice | np.ndarray) -> np.ndarray:
        floors = np.maximum(np.maximum(self.best.scores[goals, -1], self.before[goals] + 1), self.least[goals])
        return np.where(floors > self.highest[goals], np.iinfo(np.int64).max, floors)

    def limits(self, own: slice) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that can still change what these anchors have found."""
        starts = self.starts[own]
        goals = slice(starts[0], starts[-1] + self.counts[own][-1])
        return np.minimum.reduceat(self._floors(goals), starts - starts[0]), self.top[own]

    def add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        counts = self.counts[anchors]
        finds = np.repeat(np.arange(len(anchors)), counts)
        goals = np.arange(len(finds)) - np.repeat(np.cumsum(counts) - counts, counts) + self.starts[anchors][finds]
        fits = (scores[finds] >= self._floors(goals)) & (scores[finds] <= self.highest[goals])
        self.best.add(goals[fits], ids[finds[fits]], scores[finds[fits]])

    def result(self) -> list[pa.Array]:
        goals, ids, scores = self.best.finds()
        return [pa.array(x) for x in (self.names[self.of[goals]], self.positives[goals], self.scores[goals], ids, scores)]


class _Anchors:
    """The anchors of one task and what they have found; ``read`` takes the rows batch by batch, by ascending id."""

    def __init__(self, parts: list[pa.RecordBatch], search: Callable) -> None:
        anchors = pa.concat_batches(parts)
        self.codes: dict[str, int] = {}
        self.labels, self.points = self._coded(anchors.column("label")), _points(anchors.column("point"))
        self.search = search(anchors.column("id").to_numpy(), anchors.column("goals"))
        self.norm = _norm(self.points)
        self.typed = self.points[:0]
        self.first = True

    def _coded(self, labels: pa.Array) -> np.ndarray:
        labels = labels.dictionary_encode()
        codes = [self.codes.setdefault(label, len(self.codes)) for label in labels.dictionary.to_pylist()]
        return np.array(codes, np.int32)[labels.indices.to_numpy()]

    def read(self, batch: pa.RecordBatch) -> None:
        ids, labels, points = batch.column("id").to_numpy(), self._coded(batch.column("label")), _points(batch.column("point"))
        # Of equal rows the first ids are enough: as many as an answer holds, and the anchor itself.
        equal = np.column_stack([labels, points]).view(f"V{4 * (points.shape[1] + 1)}").ravel()
        equal = np.unique(equal, return_inverse=True)[1]
        order = np.argsort(equal, kind="stable")
        place = np.arange(len(order)) - np.searchsorted(equal[order], equal[order])
        keep = np.sort(order[place <= self.search.most])
        ids, labels, points = ids[keep], labels[keep], points[keep]
        kind = _exact_type(self.norm * _norm(points), points.shape[1])
        if self.typed.dtype != kind or not len(self.typed):
            self.typed = self.points.astype(kind)
        lists, points = points.argsort(0, kind="stable").T, points.astype(kind)
        self.search.next_batch()
        for at in range(0, len(self.typed), TOGETHER):
            self._read_block(slice(at, min(at + TOGETHER, len(self.typed))), ids, labels, points, lists)
        self.first = False

    def _read_block(self, own: slice, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, lists: np.ndarray) -> None:
        def done(rows, scores, bound):
            least, most = self.search.limits(own)
            live = np.flatnonzero(scores.max(0) >= least.astype(scores.dtype))  # most anchors find nothing new
            if len(live):
                scores = scores[:, live]
                fits = (scores >= least[live].astype(scores.dtype)) & (scores <= most[live].astype(scores.dtype))
                fits &= (labels[rows, None] == self.labels[own][live]) == self.search.same
                at, anchor = np.divmod(np.flatnonzero(fits), len(live))
                if len(at):
                    self.search.add(live[anchor] + own.start, ids[rows[at]], scores[at, anchor].astype(np.int64))
                    least, _ = self.search.limits(own)
            return (bound < least).all()

        read_until(points, lists, self.typed[own].T, done, 1 if self.first else 32)


def _points(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _norm(points: np.ndarray) -> float:
    return float(np.sqrt((points.astype(np.float64) ** 2).sum(1).max()))


def _exact_type(largest: float, dimensions: int) -> type:
    """The fastest type whose sums of whole products are exact up to ``largest``."""
    return np.float32 if largest < 1 << 23 else np.float64 if largest * dimensions < 1 << 52 else np.int64


def _met(search: Callable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, anchors = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("size", "place", "streams")])
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))).tolist()
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if key != tuple(keys[start, :2]):
                    if anchors:
                        yield pa.RecordBatch.from_arrays(anchors.search.result(), _FOUND)
                    key, parts, anchors = tuple(keys[start, :2]), [], None
                part = batch.slice(start, end - start)
                if not keys[start, 2]:
                    parts.append(part)
                elif parts:
                    anchors = anchors or _Anchors(parts, search)
                    anchors.read(part)
        if anchors:
            yield pa.RecordBatch.from_arrays(anchors.search.result(), _FOUND)
    return run
