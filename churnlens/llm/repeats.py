"""Passages that repeat across documents, found by doubling the length of repeated windows.

The first level looks for repeated windows of half the wanted length. Only where such windows repeat are
the windows of twice that length formed and compared, so the bulk of a corpus is left after one level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.session import kept
from churnlens.llm.words import each_text, run_hashes, small_batches, split_words, word_hashes

WINDOW = 50
#: The first level starts at the wanted length halved until it is at most this many words.
FIRST_LEVEL = 25
#: A row is known by its id and the hash of its text, as ids may repeat; equal rows are cut alike.
_ROW = ["id", "key"]
_WINDOWS = "id long, key long, same binary, hashes array<long>, starts array<int>"
_WORD = r"[^ \t-\r]+"
#: Stands for all windows of a document.
_ALL = -1


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   window: int = WINDOW) -> DataFrame:
    """``docs`` with every repeated passage taken out of the text of all documents but the first.

    A window of ``window`` consecutive words is taken out if the same words also start somewhere in a
    document with a smaller id. All windows are judged on the input. The text keeps its form if nothing is
    removed; otherwise its kept words are joined by single spaces. n_words and n_removed count words of the
    input. A null text stays null and has no words. Rows without an id are left out; rows that repeat an id
    are compared with smaller ids only. Existing columns n_words and n_removed are replaced.
    """
    docs = docs.where(F.col(id_col).isNotNull()).drop("n_words", "n_removed")
    text = F.col(text_col).cast("string")
    row = F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("key")
    texts = docs.select(*row, text.alias("text"))
    lengths = [window]
    while lengths[0] > FIRST_LEVEL:
        lengths.insert(0, -(-lengths[0] // 2))
    found = kept(texts.mapInArrow(_level(None, lengths[0], window), _WINDOWS))
    copies = _later_copies(found)
    found = found.join(copies, _ROW, "left_anti")
    for previous, length in pairwise(lengths):
        places = _repeated(found, later=False).groupBy(_ROW).agg(F.collect_set("start").alias("places"))
        found = kept(texts.join(places, _ROW).mapInArrow(_level(previous, length, window), _WINDOWS))
    spans = _repeated(found, later=True).groupBy(_ROW).agg(F.collect_set("start").alias("places")).unionByName(
        copies.select(*_ROW, F.array(F.lit(_ALL)).alias("places")))
    # The row travels as one column, so that its names cannot clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), *row)
    # Texts without a repeated passage don't leave the JVM.
    text, repeats = F.col("row").getField(text_col).cast("string"), F.col("places").isNotNull()
    cut = rows.join(spans, _ROW, "left").withColumn("cut", _cut(window)(F.when(repeats, text), F.col("places")))
    words = F.when(repeats, F.col("cut.n_words")).otherwise(F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)))
    return cut.select(
        *(F.when(repeats, F.col("cut.text")).otherwise(text).alias(name) if name == text_col else F.col(f"row.`{name}`")
          for name in docs.columns), words.cast("long").alias("n_words"), "cut.n_removed")


def _later_copies(found: DataFrame) -> DataFrame:
    """Rows of documents with the same words as one of a smaller id: all their windows repeat."""
    first = kept(found.where("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                 .where("first < last").select("same", "first"))
    return kept(found.select(*_ROW, "same").join(first, "same").where("id > first").select(_ROW).distinct())


def _repeated(found: DataFrame, later: bool) -> DataFrame:
    """(id, key, start) of the windows that more documents hold; ``later``: only those that a smaller id holds."""
    windows = found.select(*_ROW, F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select(
        *_ROW, F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start"))
    shared = kept(windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .where("first < last").select("hash", "first"))
    both = windows.join(shared, "hash")
    return (both.where("id > first") if later else both).select(*_ROW, "start")


def _level(previous: int | None, length: int, window: int):
    """Windows of ``length`` words that speak for the wanted windows still in question.

    A wanted window is spoken for by the smallest hash among the shorter windows inside it. Equal ones choose
    alike, so a repeated one has a repeated speaker; the others leave after the level before, whose repeated
    windows come as ``places``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            same, hashes, starts = [], [], []
            repeated = batch.column("places").to_pylist() if previous else [None] * batch.num_rows
            for text, places in zip(each_text(batch.column("text")), repeated):
                words = word_hashes(split_words(text))
                values = run_hashes(words, length)
                chosen = _speakers(values, window - length + 1)
                if previous:
                    before = _speakers(run_hashes(words, previous), window - previous + 1)
                    chosen = chosen[np.isin(before, places)]
                chosen = np.unique(chosen)
                same.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) >= window else None)
                hashes.append(values[chosen].view(np.int64))
                starts.append(chosen.astype(np.int32))
            yield _windows([batch.column(name) for name in _ROW], same, hashes, starts)
    return run


def _speakers(values: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest value, the first of equal ones, in each run of ``span`` values."""
    best, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        size += step
    return best


def _covered(places: np.ndarray, count: int, back: int) -> np.ndarray:
    """Which of the starts 0..count-1 lie at most ``back`` before one of the places."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.clip(places - back, 0, count), 1)
    np.add.at(change, np.clip(places + 1, 0, count), -1)
    return np.cumsum(change[:-1]) > 0


def _windows(row: list[pa.Array], same: list[bytes | None], hashes: list[np.ndarray],
             starts: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, hashes)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [*row, pa.array(same, pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate([*hashes, np.empty(0, np.int64)])),
         pa.ListArray.from_arrays(ends, np.concatenate([*starts, np.empty(0, np.int32)]))],
        [*_ROW, "same", "hashes", "starts"])


def _cut(window: int):
    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            out, counts, removed = [], [], []
            for text, starts in zip(each_text(texts), places.to_pylist()):
                words = split_words(text)
                gone = np.zeros(len(words), bool)
                if starts:
                    gone = _covered(np.array(starts) + window - 1, len(words), window - 1) | (starts[0] == _ALL)
                    text = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode("utf-8", "surrogatepass")
                out.append(text)
                counts.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.StructArray.from_arrays(
                [pa.array(out, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["text", "n_words", "n_removed"])
    return cut
