"""Document operators against brute force, on small rows that the tests build.

The texts are made up: random words, copies with a few changed words, shared passages, odd white space.
"""

from __future__ import annotations

import random
import textwrap
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnlens.llm.bpe import BytePairs, decode_documents, encode_documents
from churnlens.llm.language import fit_languages, identify_language
from churnlens.llm.licenses import TEMPLATES, find_licenses
from churnlens.llm.near_text import near_duplicates
from churnlens.llm.packing import pack_documents
from churnlens.llm.repeats import remove_repeats
from churnlens.llm.sharding import ring_arcs, ring_shards
from churnlens.llm.token_files import read_token_files, with_checksums, write_token_files
from churnlens.llm.tokens import TextEncoder, vocabulary_file

SCHEMA = "doc_id long, text string, id string, places int, same string"  # names that operators use inside
ODD = [None, "", "  \n ", "one", "one two", " lead", "trail ", "a  b\n \n c", "<|endoftext|> x", "é日本 😀" * 30, "x" * 9000]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeinrst", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    plain = [" ".join(rng.choices(words, k=rng.randint(20, 160))) for _ in range(40)]
    near = []
    for text in plain[:15]:
        for share in (0.0, 0.03, 0.1, 0.2):
            near.append(" ".join(rng.choice(words) if rng.random() < share else w for w in text.split()))
    shared = [f"{a} {passage} {b}" for a, b in zip(plain[20:26], plain[26:32])]
    return [*ODD, *plain, *near, *shared]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, text, "x", 1, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "block"), [(2, 4096), (5, 4096), (2, 3)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, block):
    sets = [shingles(text, size) for text in texts]
    root = list(range(len(sets)))

    def find(x: int) -> int:
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    found = near_duplicates(docs, shingle_words=size, list_block=block, set_block=300 if block == 3 else 10**6)
    assert {tuple(r) for r in found.collect()} == {
        (3 * i, len(s), 3 * find(i), find(i) == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("window", [8, 50, 60])
def test_removed_passages_equal_all_windows(docs, texts, window):
    split = [(text or "").encode().split() for text in texts]
    first: dict[tuple[bytes, ...], int] = {}
    for i, words in enumerate(split):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    want = {}
    for i, words in enumerate(split):
        gone = {k for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i
                for k in range(at, at + window)}
        want[3 * i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    found = remove_repeats(docs, window=window)
    assert set(docs.columns) < set(found.columns)
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in found.collect()} == want
    untouched = {r.doc_id: r.text for r in found.where("n_removed = 0").collect()}
    assert all(texts[i // 3] == text for i, text in untouched.items())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file())


def ids_of(library: Tokenizer, text: str | None) -> bytes:
    return array("I", library.encode(text or "", add_special_tokens=False).ids).tobytes()


def test_encoders_equal_the_library_on_random_white_space(library):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\xa0", "a", "the", "'s", "'re", "1", ".", "<|endoftext|>", "é", "日", "😀", "-"]
    encoder, pairs = TextEncoder(vocabulary_file()), BytePairs(vocabulary_file())
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert encoder.encode([text])[0] == pairs.encode(text) == ids_of(library, text)


@pytest.mark.parametrize("letters", ["a", "ab", "thein", "-=_", "日本é"])
def test_long_runs_are_encoded_piece_by_piece(library, letters):
    pairs, rng = BytePairs(vocabulary_file()), random.Random(1)
    text = "".join(rng.choices(letters, k=5000))
    assert pairs.encode(text) == ids_of(library, text)


def test_round_trip(docs, texts, library):
    for row in decode_documents(encode_documents(docs)).collect():
        assert row.text == (texts[row.id // 3] or "")
        assert bytes(row.ids) == ids_of(library, row.text)


def test_token_files_are_read_back_in_order(spark, docs, texts, library, scratch):
    write_token_files(docs, f"{scratch}/tokens")
    found = {r.id: (r.start, r.n, r.crc32) for r in with_checksums(read_token_files(spark, f"{scratch}/tokens")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = ids_of(library, text) + b"\2\0\0\0"
        assert found.pop(3 * i) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert not found


def test_packing_covers_every_id_once(docs, texts, library):
    rows = [r.asDict() for r in pack_documents(docs, capacity=128).collect()]
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = ids_of(library, text) + b"\2\0\0\0"
        pieces = sorted(by_doc[3 * i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 512)))
        assert all(r["crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])]) for r in pieces)
        assert sum(r["length"] for r in pieces) == len(ids) // 4
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 128 * 1.05 + 1


def test_shards_are_level_and_gapless(docs, texts):
    shards: dict[int, list[int]] = {}
    for r in ring_shards(docs, shards=5, virtual_nodes=8).collect():
        data = (texts[r.doc_id // 3] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        shards.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sum(map(len, shards.values())) == len(texts)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_rows_leave_their_shard_only_when_it_is_full(spark):
    ids, shards = range(0, 9000, 3), 5
    docs = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.shard for r in ring_shards(docs.repartition(7), shards=shards).collect()}
    arcs = ring_arcs(shards, 64)
    own = {i: next((shard for start, shard in reversed(arcs) if start <= zlib.crc32(str(i).encode())), arcs[-1][1]) for i in ids}
    for shard in range(shards):
        mine = [i for i in ids if own[i] == shard]
        assert sum(found[i] == shard for i in mine) == min(len(mine), len(ids) // shards)
    # Which rows leave hardly depends on how the table is stored.
    again = {r.doc_id: r.shard for r in ring_shards(docs.orderBy(F.desc("text"), F.hash("doc_id")).repartition(3), shards=shards).collect()}
    assert sum(found[i] != again[i] for i in ids) < len(ids) // 200


def test_more_shards_leave_the_ring_in_place():
    assert set(ring_arcs(4, 16)) < set(ring_arcs(5, 16))


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_language(docs.where("doc_id % 3 = 1"), fit_languages(docs.where("doc_id % 3 <> 1")))
    right, rows = found.selectExpr("avg(double(lang = lang_pred))", "count(*)").first()
    assert rows > 300 and right > 0.93


def test_language_of_odd_texts(spark, docs):
    nothing = fit_languages(docs.selectExpr("doc_id", "text", "string(null) lang"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    one = fit_languages(docs.selectExpr("doc_id", "text", "'en' lang"))
    found = identify_language(spark.createDataFrame([(None,), ("",), ("12 !",), ("one two",)], "text string"), one)
    assert [(r.lang_pred, r.lang_score > 0) for r in found.collect()] == [("und", False)] * 3 + [("en", True)]


def test_license_notices_are_found_where_they_stand(spark, texts):
    rows, want = [], set()
    for i, (name, notice) in enumerate(TEMPLATES.items()):
        before = " ".join(str(texts[20]).split()[: 3 * i])
        rows.append((i, f"{before} {notice.upper() if i % 2 else notice} {texts[21]}"))
        want.add((i, name, len(before.split()), len(notice.split())))
    rows += [(100 + i, text) for i, text in enumerate(texts)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert want <= {(r.doc_id, r.license, r.start_word, r.n_words) for r in found}
    assert all(r.doc_id < 100 for r in found)


@pytest.mark.parametrize("sign", ["#", "*", "//", "--"])
def test_license_notices_are_found_in_comments(spark, sign):
    rows, want = [], set()
    for i, name in enumerate(["Apache-2.0 notice", "MIT text", "GPL notice", "ISC text"]):
        lines = [f"{sign} {line}" for line in textwrap.wrap(TEMPLATES[name], 72)]
        rows.append((i, "\n".join(["import os", sign, *lines, sign, "x = 1"])))
        want.add((i, name, 4, len(" ".join(lines).split()) - 1, 1.0))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert want <= {tuple(r) for r in found}


@pytest.mark.parametrize(("text", "license"), [
    ("This project is licensed under the MIT License - see LICENSE", "MIT"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
     "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
     "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
     "with the distribution.", "BSD"),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", "MPL"),
    ("the GNU Lesser General Public License", "LGPL"),
    ("the GNU Affero General Public License", "AGPL"),
    ("under a Creative Commons Attribution 4.0 International License", "CC-BY"),
    ("Text is available under CC BY-SA 3.0", "CC-BY-SA"),
    ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0-only"),
    ("This is free software, released under the Unlicense.", "Unlicense"),
])
def test_common_licenses_are_known(spark, text, license):
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert license in {r.license.split()[0] for r in found}


def test_versions_of_a_notice_are_told_apart(spark):
    names = ["GPL-2.0 notice", "LGPL-2.1 notice", "LGPL-3.0 notice", "AGPL-3.0 notice"]
    rows = [(i, f"you can modify it {TEMPLATES[name]}, or (at your option) any later version.") for i, name in enumerate(names)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("license like '%notice'").collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(names))


def test_templates_that_share_all_windows_are_all_found(spark, texts):
    words = str(texts[20]).split() * 3
    templates = {"long": " ".join(words[:14]), "start": " ".join(words[:10]), "same": " ".join(words[:14])}
    found = find_licenses(spark.createDataFrame([(1, " ".join(words[:14]))], "doc_id long, text string"), templates=templates)
    assert {(r.license, r.n_words) for r in found.collect()} == {("long", 14), ("start", 10), ("same", 14)}


def test_short_templates_occur_whole(spark):
    templates = {"all": "All rights reserved.", "also": "all rights reserved", "one": "Copyleft", "none": "--"}
    texts = ["(c) X. All rights -- reserved. all RIGHTS reserved", "all rights", "reserved copyleft", None, "all rights reserve"]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), templates=templates)
    assert sorted(map(tuple, found.collect())) == [
        (0, "all", 2, 4, 1.0), (0, "all", 6, 3, 1.0), (0, "also", 2, 4, 1.0), (0, "also", 6, 3, 1.0), (2, "one", 1, 1, 1.0)]


def test_rows_that_repeat_an_id_are_cut_by_their_own_text(spark, texts):
    words = " ".join(filter(None, texts[len(ODD) : len(ODD) + 12])).split()
    copied, own, more = (" ".join(words[at : at + 80]) for at in (0, 100, 200))
    rows = [(1, copied), (2, copied), (2, own), (2, f"{more} {copied}"), (2, own)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found) == sorted(
        [(1, copied, 0), (2, "", 80), (2, own, 0), (2, more, 80), (2, own, 0)])


def test_pipeline_refuses_repeated_ids(spark, docs, scratch):
    docs.union(docs.limit(1)).write.parquet(f"{scratch}/documents.parquet")
    with pytest.raises(ValueError, match="occurs 2 times"):
        corpus_pipeline.run(spark, scratch)


def test_pipeline_stages_read_what_the_one_before_wrote(spark, docs, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    some = ("some", lambda spark, docs, tables: docs.where("doc_id > 30"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [some, ("same", lambda spark, docs, tables: docs)])
    found = corpus_pipeline.run(spark, scratch)
    assert found.inputFiles() and not any(scratch in file for file in found.inputFiles())
    assert found.count() == docs.where("doc_id > 30").count()


def test_empty_tables_and_repeated_rows(spark, docs, scratch):
    empty = docs.limit(0)
    assert near_duplicates(empty).count() == remove_repeats(empty).count() == pack_documents(empty).count() == 0
    assert ring_shards(empty).count() == find_licenses(empty).count() == encode_documents(empty).count() == 0
    write_token_files(empty, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    twice = docs.union(docs).union(spark.createDataFrame([(None, "no id", "", 0, "")], SCHEMA))
    assert near_duplicates(twice).count() == remove_repeats(twice).count() == 2 * docs.count()
    assert ring_shards(twice).count() == 2 * docs.count() + 1


