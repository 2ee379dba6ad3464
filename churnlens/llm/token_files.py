"""Token ids of a corpus as ORC files in document order.

Ids are stored as integer columns, which ORC writes in run lengths. A row index and a Bloom filter on the
document id let a reader skip stripes and row groups, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.tokens import text_encoder, vocabulary_file

END_ID = 2
LAYOUT = {
    "compression": "none",  # packed run lengths of token ids hardly shrink further
    "orc.bloom.filter.columns": "id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
}


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", *,
                      vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to a new ``folder`` by ascending id.

    The texts, not their ids, are shuffled into ranges of ids; each range becomes one file. A null text
    counts as empty and gives the end id alone. Rows without an id are left out; rows that repeat an id
    stay separate documents next to each other. Other columns are ignored. ``folder`` must not exist yet.
    """
    ordered = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text"))
    ordered.mapInArrow(
        _encoder(vocabulary_file(vocabulary), end_id), "id long, file int, begin long, n int, ids array<int>"
    ).write.options(**LAYOUT).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: id, start (ids of all documents before it), n and ids."""
    stored = spark.read.schema("id long, file int, begin long, n int, ids array<int>").orc(folder)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, numbered in document order: no more rows than the write had tasks, so they are
    # sent to every reader and the ids stay where they are read.
    files = stored.groupBy("file").agg(F.sum("n").alias("size")).select(
        "file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return stored.join(F.broadcast(files), "file").select("id", (F.col("base") + F.col("begin")).alias("start"), "n", "ids")


def with_checksums(stored: DataFrame) -> DataFrame:
    """(id, start, n, crc32): the unsigned CRC-32 of each document's ids as little-endian 32-bit integers."""
    return stored.mapInArrow(_checksums, "id long, start long, n long, crc32 long")


def _encoder(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, begin = text_encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [x + end for x in encoder.encode(part.column("text").to_pylist())]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.full(len(ids), file, np.int32)), pa.array(begin + ends[:-1]),
                     pa.array(np.diff(ends).astype(np.int32)),
                     pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))],
                    ["id", "file", "begin", "n", "ids"])
                begin += int(ends[-1])
    return run


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends = lists.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(), "<i4")).cast("B")
        ends = ((ends - ends[0]) * 4).tolist()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("start"), batch.column("n").cast(pa.int64()), pa.array(sums, pa.int64())],
            ["id", "start", "n", "crc32"])
