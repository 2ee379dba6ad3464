"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Best fit sees only how long a piece is, so it runs on counts per length: at most one count for every
length up to the capacity, however large the corpus. Documents then take the planned places by their
rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.session import kept
from churnlens.llm.token_files import END_ID
from churnlens.llm.tokens import text_encoder, vocabulary_file

CAPACITY = 1024
_PIECES = "id long, piece int, start long, length int, crc32 long"


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, capacity: int = CAPACITY,
                   vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Places every document, encoded and closed with ``end_id``, in sequences of at most ``capacity`` ids.

    Returns one row per piece: id, piece, start (ids of the document before the piece), length, crc32 (of
    its ids as little-endian 32-bit integers), sequence_id and offset (its place there; a sequence has no
    gaps). Only documents longer than a sequence are cut: every piece but the first fills a sequence. A
    null text counts as empty. Rows without an id are left out; rows that repeat an id are separate
    documents. Other columns are ignored. An empty table gives no pieces.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # Ranks are counted within each task here, and across tasks below, so no length meets in one task.
    # A piece is a few numbers, so they are written as one file per core and not one per part of the texts.
    pieces = kept(texts.mapInArrow(
        _cutter(vocabulary_file(vocabulary), capacity, end_id), f"{_PIECES}, task int, nth long"
    ).repartition(docs.sparkSession.sparkContext.defaultParallelism))
    counts = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    # At most ``capacity`` rows.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    ranked = pieces.join(bases, ["length", "task"]).select(
        "id", "piece", "start", "length", "crc32", (F.col("base") + F.col("nth")).alias("rank"))
    placed = ranked.mapInArrow(
        _placer(best_fit_plan(histogram, capacity)), f"{_PIECES}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def best_fit_plan(histogram: Mapping[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Places of all pieces by length, the longest first, each in the sequence with the least room that fits.

    The rows of a length are (first rank, first sequence, offset, pieces per sequence): from the first rank
    on, pieces fill one sequence after another with that many pieces each. Sequences that are equally full
    stay together as a range of numbers, so the plan depends on the capacity, not on the number of pieces.
    """
    plan, opened = {}, 0
    room: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    for length in sorted(histogram, reverse=True):
        rank, left, rows = 0, histogram[length], []
        while left:
            space = min((r for r, ranges in room.items() if r >= length and ranges), default=capacity)
            each = space // length
            if room[space]:
                first, many = room[space].pop()
            else:
                first, many = opened, -(-left // each)
                opened += many
            rows.append((rank, first, capacity - space, each))
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            for start, count, used in ((first, full, each), (first + full, int(rest > 0), rest)):
                if count and space > used * length:
                    room[space - used * length].append((start, count))
            if many > full + (rest > 0):
                room[space].append((first + full + (rest > 0), many - full - (rest > 0)))
            rank += full * each + rest
            left -= full * each + rest
        plan[length] = np.array(rows, np.int64)
    return plan


def _cutter(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = text_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    ids += end
                    size = len(ids) // 4
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                    ["id", "piece", "start", "length", "crc32", "task", "nth"])
    return run


def _placer(plan: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                rows = plan[length]
                first, start, begin, each = rows[np.searchsorted(rows[:, 0], ranks[own], "right") - 1].T
                nth = ranks[own] - first
                sequence[own], offset[own] = start + nth // each, begin + nth % each * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                ["id", "piece", "start", "length", "crc32", "sequence_id", "offset"])
    return run
