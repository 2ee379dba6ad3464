"""Collocations: phrases whose words stand together more often than their own frequencies suggest.

Documents are gathered into shards of one language. Each shard is indexed by the Burrows-Wheeler transform of its
word ids. A phrase is an interval of the sorted suffixes: the words before the suffixes of an interval extend it to
the left, and the longer interval lies within that of its first words, which extends those to the right. So one
pass over the transform turns all intervals of one length into those of the next. Counts are summed over shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.session import kept
from churnlens.llm.words import stir, word_hashes

LONGEST = 3
SHARD_WORDS = 1 << 22
#: A longer text goes on in the next shard after a mark that ends a piece.
TEXT_BYTES = 1 << 24
#: Size of the filter of frequent phrases that every task gets: 16 MB. A full filter costs time, not results.
FILTER_BITS = 1 << 27
_BITMAP = 32768
#: Counts in one batch.
_ROWS = 1 << 16

#: Marks and line ends split a text into pieces; all become full stops, and A-Z become a-z.
_PLAIN = bytes.maketrans(b",;:!?\n\v\f\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b".........abcdefghijklmnopqrstuvwxyz")
#: ``words`` are joined by spaces; they and the word ids of ``transform`` are compressed.
_INDEX = "lang string, words binary, transform binary"
#: Words are hashes of 8 bytes; ``word`` is the text of a phrase of one word. No first word: a count of all words.
#: ``part`` splits the phrases of a frequent first word.
_COUNTS = "lang string, first binary, part int, rest binary, word string, n long"


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *, longest: int = LONGEST,
                 least: int = 10, absorbed: int = 50, top: int = 2000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language (null: ``und``), best first.

    A text is lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends, and these into words at spaces
    and tabs. A phrase must occur ``least`` times within pieces, overlaps included. Cut into two parts that occur l
    and r times, one that occurs a times scores floor(1000000 * a * a / (l * r)); the cut of the lowest score
    counts, the first of equal ones. A phrase is left out if a longer one around it occurs in at least
    ``absorbed`` percent of its places.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score; ties go to the larger a, then to the
    phrase that sorts first. Null and empty texts hold no words; repeated rows count each time; other columns are
    ignored. Counts may reach 10^15.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text")).where("text is not null")
    shards = kept(texts.mapInArrow(_indexed(shard_words, longest), _INDEX))
    found = _frequent(shards.mapInArrow(_counts(1, None), _COUNTS), least)
    last = found.where("phrase is not null")
    for length in range(2, longest + 1):
        last = _frequent(shards.mapInArrow(_counts(length, _phrase_filter(last)), _COUNTS), least)
        found = found.unionByName(last)
    phrases = found.where("phrase is not null").select("lang", "phrase", "n")
    scored = _scored(phrases).join(_absorbed(phrases, absorbed), ["lang", "phrase"], "left_anti")
    # Ties at the end stay until the words are there to settle them.
    close = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = _spelled(scored.withColumn("place", close).where(F.col("place") <= top).drop("place"),
                    found.where("word is not null").select("lang", F.col("phrase").alias("part"), "word"), longest)
    totals = found.where("phrase is null").select("lang", "n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _frequent(counts: DataFrame, least: int) -> DataFrame:
    """Counts summed over shards, without rare phrases."""
    # A shard gives each phrase once, so there is nothing to sum before the shuffle. Its phrases come sorted, and
    # those of one first word compress better side by side.
    summed = counts.repartition("lang", "first", "part").groupBy("lang", "first", "part", "rest", "word").agg(
        F.sum("n").alias("n"))
    return kept(summed.where(F.col("first").isNull() | (F.col("n") >= least)).select(
        "lang", F.concat("first", "rest").alias("phrase"), "word", "n"))


def _scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of all phrases of two or more words, by their weakest cut."""
    def product(*names: str) -> str:
        return " * ".join(f"cast({name} as decimal(15, 0))" for name in names)

    cuts = phrases.where("octet_length(phrase) > 8").select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, int(octet_length(phrase) / 8) - 1)")).alias("cut"))
    left = phrases.select(F.col("lang").alias("left_lang"), F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = phrases.select(F.col("lang").alias("right_lang"), F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = f"({product('a', 'a')} * 1000000) div ({product('l', 'r')})"
    return (
        cuts.join(left, F.expr("lang = left_lang and substring(phrase, 1, 8 * cut) = first"))
        .join(right, F.expr("lang = right_lang and substring(phrase, 8 * cut + 1) = rest"))
        .withColumn("score", F.expr(score).cast("long"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))


def _absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that mostly occur inside one that is a word longer; a still longer one holds that one as well."""
    inner = phrases.where("octet_length(phrase) > 16").select(
        "lang", "n", F.explode(F.expr("array(substring(phrase, 9), substring(phrase, 1, octet_length(phrase) - 8))")
                               ).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    return phrases.join(inner, ["lang", "phrase"]).where(100 * F.col("around") >= percent * F.col("n")).select("lang", "phrase")


def _spelled(phrases: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """The phrases as text, their words joined by spaces."""
    for nth in range(longest):
        word = words.withColumnRenamed("word", f"word{nth}")
        phrases = phrases.withColumn("part", F.expr(f"substring(phrase, {8 * nth + 1}, 8)")).join(
            word, ["lang", "part"], "left").drop("part")
    names = [f"word{nth}" for nth in range(longest)]
    return phrases.withColumn("phrase", F.concat_ws(" ", *names)).drop(*names)


def _positions(phrases: np.ndarray) -> np.ndarray:
    """The place in the filter of each phrase, given as a row of word hashes."""
    mixed = np.zeros(len(phrases), np.uint64)
    for word in phrases.T:
        mixed = stir(mixed + word)
    return (mixed % np.uint64(FILTER_BITS)).astype(np.int64)


def _phrase_filter(phrases: DataFrame):
    """A bitmap of fixed size, sent to all tasks, in which the phrases are marked; others may be marked by chance."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(_positions(data))], ["place"])

    maps = phrases.select("phrase").mapInArrow(places, "place long").groupBy(
        F.expr(f"place div {_BITMAP}").alias("part")).agg(F.bitmap_construct_agg(F.col("place") % _BITMAP).alias("bits"))
    marks = np.zeros((FILTER_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for part, bits in maps.toLocalIterator():
        marks[part] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(marks.ravel())


def _segments(text: str) -> Iterator[bytes]:
    data, at = text.encode("utf-8", "surrogatepass").translate(_PLAIN), 0
    while len(data) - at > TEXT_BYTES:
        end = data.rfind(b".", at, at + TEXT_BYTES)
        end = end if end > at else data.find(b".", at + TEXT_BYTES)
        if end < 0:
            break
        yield data[at:end]
        at = end
    yield data[at:]


class _Vocabulary(dict):
    """Ids of words as they turn up; 0 stands between pieces."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = len(self)
        return value


def _indexed(shard_words: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shards: dict[str, tuple[_Vocabulary, list[np.ndarray]]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                for data in _segments(text.as_py()):
                    vocabulary, parts = open_shards.setdefault(lang.as_py(), (_Vocabulary({b".": 0}), []))
                    words = [*data.replace(b".", b" . ").split(), b"."]
                    parts.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
                    size += len(words)
                    if size >= shard_words:
                        yield from _closed(open_shards, longest)
                        size = 0
        yield from _closed(open_shards, longest)
    return run


def _closed(shards: dict, longest: int) -> Iterator[pa.RecordBatch]:
    while shards:
        lang, (vocabulary, parts) = shards.popitem()
        transform = word_transform(np.concatenate(parts), longest)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), *(pa.array([zstandard.compress(data, 1)]) for data in (b" ".join(vocabulary), transform.tobytes()))],
            ["lang", "words", "transform"])


def word_transform(ids: np.ndarray, depth: int) -> np.ndarray:
    """The id before each suffix, with suffixes sorted by their first ``depth`` ids."""
    order = np.lexsort([np.roll(ids, -shift) for shift in reversed(range(depth))])
    return ids[order - 1]


def phrase_intervals(transform: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... ``length`` words: the interval of each suffix (-1: none), that of the suffix one word
    later among those of phrases a word shorter, and the word ids of each interval.

    The suffixes that start with a word are those before which it stands, in the same order; so their place in
    ``transform`` tells the interval of what follows the word.
    """
    follow = np.argsort(transform, kind="stable").astype(np.int32)
    first = transform[follow]
    interval, phrases = np.zeros(len(first), np.int32), np.empty((1, 0), first.dtype)
    for _ in range(length):
        rest = interval[follow]
        inside = (first > 0) & (rest >= 0)
        starts = inside.copy()
        starts[1:] &= (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
        interval = np.cumsum(starts, dtype=np.int32) - 1
        interval[~inside] = -1
        phrases = np.column_stack([first[starts], phrases[rest[starts]]])
        yield interval, rest, phrases


def _counts(length: int, known):
    """Counts of the phrases of ``length`` words in each shard.

    Single words come with their text, and with the number of all words. Longer phrases are counted only if both
    phrases inside that are a word shorter may be frequent, as ``known`` tells.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                lang, words, transform = (batch.column(name)[at] for name in ("lang", "words", "transform"))
                words = zstandard.decompress(words.as_buffer()).split(b" ")
                transform = np.frombuffer(zstandard.decompress(transform.as_buffer()), np.int32)
                hashes, words = word_hashes(words), pa.array(words if length == 1 else [], pa.binary())
                if length == 1:
                    yield _count_rows(lang, None, np.array([np.count_nonzero(transform)]), None)
                shorter, parts = None, None
                for interval, rest, phrases in phrase_intervals(transform, length):
                    if phrases.shape[1] < length:
                        shorter, parts = interval, phrases
                keep = interval >= 0
                if length > 1:
                    place = _positions(hashes[parts])
                    frequent = np.append(known.value[place >> 3] >> (place & 7).astype(np.uint8) & 1, 0).astype(bool)
                    keep &= frequent[shorter] & frequent[rest]
                counts = np.bincount(interval[keep], minlength=len(phrases))
                found = np.flatnonzero(counts)
                for start in range(0, len(found), _ROWS):
                    some = found[start : start + _ROWS]
                    text = words.take(pa.array(phrases[some, 0])).cast(pa.string()) if length == 1 else None
                    yield _count_rows(lang, hashes[phrases[some]], counts[some], text)
    return run


def _count_rows(lang: pa.Scalar, phrases: np.ndarray | None, counts: np.ndarray, words: pa.Array | None) -> pa.RecordBatch:
    size = len(counts)
    first, part, rest = pa.nulls(size, pa.binary()), pa.nulls(size, pa.int32()), pa.nulls(size, pa.binary())
    if phrases is not None:
        first, part, rest = _binary(phrases[:, :1]), pa.array((phrases[:, -1] >> np.uint64(61)).astype(np.int32)), _binary(phrases[:, 1:])
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, size), first, part, rest, pa.nulls(size, pa.string()) if words is None else words,
         pa.array(counts.astype(np.int64))], ["lang", "first", "part", "rest", "word", "n"])


def _binary(hashes: np.ndarray) -> pa.Array:
    """The rows of word hashes as bytes."""
    size, width = hashes.shape
    ends = np.arange(size + 1, dtype=np.int32) * (8 * width)
    return pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(hashes))])
