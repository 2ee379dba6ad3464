"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int, lang_pred int, n_words string, n_removed int, `a.b` string"
WORDS = {"en": "the house and of was that with this from have", "de": "das haus und der war mit dieser von haben nicht"}


def document(doc_id, words, lang="en"):
    text = " ".join(words) if words is not None else None
    return doc_id, text, lang, 7, 8, "w", 9, "x"


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(1)
    return lambda lang, count: [rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "e", "en", "ing", "er"]) for _ in range(count)]


def run(stage, spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, "")
    assert found.dtypes == docs.dtypes
    return {row.doc_id: tuple(row) for row in found.collect()}


def test_unknown_languages_go(spark, prose):
    rows = [document(n, prose(lang, 80), lang) for n, lang in enumerate(["en", "de"] * 30)]
    odd = [document(100, None), document(101, []), document(102, ["123", "..."])]
    found = run(corpus_pipeline.known_language, spark, rows + odd + [document(None, prose("en", 80))])
    assert found.keys() == {*range(60), None}
    assert all(found[row[0]] == row for row in rows)


def test_the_smallest_id_of_near_copies_stays(spark, prose):
    text = prose("en", 200)
    rows = [document(5, text), document(3, [*text, "end"]), document(9, text), document(4, prose("en", 200)), document(6, None),
            document(7, None), document(8, []), document(None, text)]
    found = run(corpus_pipeline.one_of_each_group, spark, rows)
    assert found.keys() == {3, 4, 6, 7, 8, None} and found[3] == rows[1]


def test_repeated_passages_go_from_later_documents(spark, prose):
    passage, own, other = prose("en", 60), prose("de", 30), prose("de", 40)
    rows = [document(1, own + passage), document(2, passage + other), document(3, passage), document(4, None), document(5, []),
            document(6, passage[:49]), document(None, passage)]
    found = run(corpus_pipeline.without_repeats, spark, rows)
    kept = " ".join(other)
    assert found == {row[0]: row for row in rows if row[0] not in (2, 3)} | {2: (2, kept, "en", len(kept), 8, "w", 9, "x")}


def test_every_document_with_an_id_is_packed(spark, prose):
    rows = [document(1, prose("en", 50)), document(2, None), document(3, []), document(4, prose("de", 3000)), document(None, ["a"])]
    found = corpus_pipeline.packed(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {row.doc_id for row in found} == {1, 2, 3, 4} and max(row.length for row in found) == 1024


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_no_documents(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
