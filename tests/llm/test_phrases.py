"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlens.llm import phrases
from churnlens.llm.phrases import collocations, phrase_intervals, word_transform


def counted(rows, longest: int, least: int, absorbed: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(piece[i : i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if 100 * a >= absorbed * f[p[i : i + size]]}
        rows = []
        for p, a in found.items():
            if p not in inner:
                score, cut = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, n, p.decode(), -a, left, right, words[lang], -score)
                for n, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["new", "york", "city", "of", "the", "É", "x\x00y", " ", "Ab"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", " ", ". ", "\n", "  "]) for _ in range(rng.randrange(60)))
             for _ in range(300)]
    odd = [(None, "one two"), ("en", None), ("en", ""), ("en", " .,\r\n"), ("fr", "la la la la la la"), ("", "a b")]
    return [(rng.choice(["en", "de", None]), text) for text in texts] + odd * 2


@pytest.mark.parametrize("longest,least,top,shard", [(3, 10, 2000, 1 << 22), (4, 3, 50, 100), (2, 1, 7, 1000)])
def test_phrases_equal_a_plain_count(spark, rows, longest, least, top, shard):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int")
    found = collocations(docs, longest=longest, least=least, top=top, shard_words=shard)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == counted(rows, longest, least, 50, top)


def test_long_texts_are_cut_between_pieces_only(spark, rows, monkeypatch):
    whole = ". ".join(text or "" for _, text in rows)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 100)
    parts = list(phrases._segments(whole))
    assert len(parts) > 50 and b"".join(parts) == whole.encode().translate(phrases._PLAIN)
    assert all(part.startswith(b".") for part in parts[1:])


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_intervals_hold_every_run_once():
    ids = np.array([1, 2, 1, 2, 3, 0, 2, 1, 2, 0], np.int32)
    for size, (interval, _, found) in enumerate(phrase_intervals(word_transform(ids, 3), 3), 1):
        runs = Counter(tuple(ids[i : i + size].tolist()) for i in range(len(ids)) if len(ids[i : i + size]) == size)
        want = {run: n for run, n in runs.items() if 0 not in run}
        counts = np.bincount(interval[interval >= 0], minlength=len(found))
        assert dict(zip(map(tuple, found.tolist()), counts.tolist())) == want
