"""Patterns of free error texts that no known cause covers.

Texts with equally many words, most of them the same at the same place, become one pattern; words that differ become '*'.
Spark groups the texts; Python only compares the words of a batch of texts or patterns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L

#: Stands for a variable word while patterns are compared, as a text may hold the word '*'.
_ANY = "\0"


def unknown_errors(sessions: DataFrame) -> DataFrame:
    """The error texts of failed sessions that have no known cause."""
    return sessions.where(f"{L.zero_play('playingunixtimems')} AND {L.classify_error('errorlist')} = 'other'").select("errorlist")


def error_patterns(texts: DataFrame) -> DataFrame:
    """One row per distinct ``errorlist``: its pattern and how often it occurs.

    Each '*' of a pattern stands for at least two different words, and a pattern keeps more than half of its words.
    No two patterns of one length share more than half of their words. A text unlike all others is its own pattern.
    Texts are merged batch by batch first; only the patterns that remain meet, those of one length in one task.
    """
    # What a batch merges depends on its texts and their order. Both are fixed, as the batches are computed for either
    # side of the join and again when an executor is lost. Partitions by a hash of its own are never coalesced.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = texts.groupBy("errorlist").agg(F.count("*").alias("failures")).repartition(
        parts, F.xxhash64("errorlist")).sortWithinPartitions("errorlist")
    local = counted.mapInArrow(_batch_patterns, "errorlist string, failures long, local string")
    names = local.select("local").distinct()
    final = names.groupBy(F.size(F.split("local", " "))).agg(F.sort_array(F.collect_list("local")).alias("patterns")).select(
        "patterns").mapInArrow(_merged_patterns, "local string, pattern string")
    return local.join(final, "local").select("errorlist", F.translate("pattern", _ANY, "*").alias("pattern"), "failures")


def _batch_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [tuple(word for word in text.split(" ") if word) for text in batch.column("errorlist").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, _joined(merged(texts))], ["errorlist", "failures", "local"])


def _merged_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for patterns in batch.column("patterns"):
            names = patterns.values
            yield pa.RecordBatch.from_arrays(
                [names, _joined(merged([tuple(name.split(" ")) for name in names.to_pylist()]))], ["local", "pattern"])


def _joined(patterns: list[tuple[str, ...]]) -> pa.Array:
    return pa.array([" ".join(pattern) for pattern in patterns], pa.string())


def merged(patterns: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """For each pattern the one that it ends up in once no two share more than half of their words."""
    parent: dict[tuple[str, ...], tuple[str, ...]] = {}
    known: dict[tuple, dict[tuple[str, ...], None]] = defaultdict(dict)
    for pattern in dict.fromkeys(patterns):
        while pattern not in parent:
            other = next((q for key in _keys(pattern) for q in known.get(key, ()) if _alike(pattern, q)), None)
            if other is None:
                parent[pattern] = pattern
                for key in _keys(pattern):
                    known[key][pattern] = None
                break
            for key in _keys(other):
                del known[key][other]
            both = tuple(a if a == b else _ANY for a, b in zip(pattern, other))
            if both == other:  # the pattern fits one that is there
                parent[pattern] = other
                for key in _keys(other):
                    known[key][other] = None
                break
            parent[other] = both
            if both != pattern:
                parent[pattern] = both
            pattern = both
    return [_end(parent, pattern) for pattern in patterns]


def _keys(pattern: tuple[str, ...]) -> Iterator[tuple]:
    """Places of two patterns that share more than half of their words: a pair of neighbours, or the last of an odd number."""
    for at in range(0, len(pattern), 2):
        words = pattern[at : at + 2]
        if _ANY not in words:
            yield len(pattern), at, *words


def _alike(a: tuple[str, ...], b: tuple[str, ...]) -> bool:
    return 2 * sum(x == y != _ANY for x, y in zip(a, b)) > len(a)


def _end(parent: dict, pattern: tuple[str, ...]) -> tuple[str, ...]:
    while parent[pattern] != pattern:
        pattern = parent[pattern]
    return pattern
