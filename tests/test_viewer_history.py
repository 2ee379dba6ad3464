"""Terms, failures in order, segments and exports, on small rows that the tests build."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.operators import failure_history, reach, terms
from churnlens.operators.error_patterns import error_patterns, merged
from churnlens.operators.export_changes import export_changes
from churnlens.operators.segments import SEGMENT, segment_rates

START = dt.datetime(2026, 3, 1)


def plan_of(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("bucket_days", [1, 7, 500])
def test_covering_equals_a_plain_range_join(spark, capsys, bucket_days):
    rng = random.Random(1)
    day = lambda n: dt.date(1969, 12, 1) + dt.timedelta(days=n)  # both sides of the first numbered day
    points = [(rng.choice("abc"), day(rng.randrange(90))) for _ in range(200)]
    spans = [(rng.choice("abd"), day(a), day(a + rng.randrange(-3, 40))) for a in (rng.randrange(80) for _ in range(50))]
    joined = terms.covering(
        spark.createDataFrame(points, "k string, at date"),
        spark.createDataFrame(spans + [("a", None, day(5)), ("a", day(5), None)], "k string, lo date, hi date"), "k", "at", "lo", "hi",
        bucket_days)
    want = Counter((k, at, lo, hi) for k, at in points for key, lo, hi in spans if key == k and lo <= at <= hi)
    assert Counter(map(tuple, joined.select("k", "at", "lo", "hi").collect())) == want
    assert "NestedLoop" not in plan_of(joined, capsys) and "Cartesian" not in plan_of(joined, capsys)


@pytest.fixture(scope="module")
def log(spark):
    """Sessions of a few viewers over several days; the error texts are made up for the test."""
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "c", "", "null"]), START + dt.timedelta(hours=rng.randrange(200)), "1", rng.choice([None, 0, -5, 7, 9]),
             rng.choice(["x", "y", "", None]), rng.choice(["east", "west"]), rng.choice(["E1", "E2"])) for _ in range(400)]
    rows += [("good", START, "1", 5, "x", "east", None), ("bad", START, "1", 0, "x", "east", None), ("bad", START, "1", 0, "x", "east", None)]
    frame = spark.createDataFrame(
        rows, "viewerId string, startdate timestamp_ntz, asset_id string, playingunixtimems long, deviceos string, cdn string, errorlist string")
    return rows, frame


def test_changes_are_told_from_the_last_good_session(log):
    rows, frame = log
    named = [(v, t, p is None or p <= 0, d or "Unknown", c) for v, t, _, p, d, c, _ in rows if v not in ("", "null")]
    want = Counter()
    for viewer, at, failed, device, edge in named:
        if failed:
            good = [r for r in named if r[0] == viewer and r[1] < at and not r[2]]
            last = max((r[1] for r in good), default=None)
            there = [r for r in good if r[1] == last]
            want[viewer, at, device, edge, last, device not in {r[3] for r in there} if there else None,
                 edge not in {r[4] for r in there} if there else None] += 1
    assert Counter(map(tuple, failure_history.failure_change(frame).collect())) == want
    assert want["bad", START, "x", "east", None, None, None] == 2


def test_runs_equal_a_plain_loop(log):
    rows, frame = log
    want, run = set(), []
    for viewer in {row[0] for row in rows} - {"", "null"}:
        sessions = sorted({row for row in rows if row[0] == viewer}, key=lambda r: (r[1], r[3] is not None and r[3] > 0))
        for at, works in [(row[1], row[3] is not None and row[3] > 0) for row in sessions] + [(None, True)]:
            if works and run:
                wait = (at - run[0]).total_seconds() / 60 if at else None
                want.add((viewer, run[0], run[-1], len(run), at, wait))
            run = [] if works else [*run, at]
    assert set(map(tuple, failure_history.failure_runs(frame).collect())) == want


def test_every_subtotal_equals_its_own_query(spark):
    rng = random.Random(3)
    rows = [(1, f"c{rng.randrange(40)}", rng.choice([" spain", "Spain ", None, "", "côte d'ivoire"]), rng.choice(["card", None, "Unknown"]),
             rng.choice(["gold", ""])) for _ in range(120)]
    cohort = spark.createDataFrame(rows + rows[:9], "period_id long, cid string, country string, payment_method string, offer_type string")
    status = spark.createDataFrame([(1, f"c{n}", n % 3 == 0, n % 6 == 0) for n in range(40)],
                                   "period_id long, cid string, no_viewing boolean, tried boolean")
    named = [(r[1], (r[2] or "").strip().title() or "Unknown", r[3] or "Unknown", r[4] or "Unknown") for r in rows]
    want = {}
    for level in range(8):
        groups = {}
        for cid, *names in named:
            groups.setdefault(tuple(name if level >> n & 1 else None for n, name in enumerate(names)), set()).add(int(cid[1:]))
        want |= {key: (len(ids), sum(n % 3 == 0 for n in ids), sum(n % 6 == 0 for n in ids)) for key, ids in groups.items()}
    found = segment_rates(cohort, status).collect()
    assert len(found) == len(want)
    assert {tuple(r[name] for name in SEGMENT): (r.churned, r.no_viewing, r.tried) for r in found} == want
    share = {tuple(r[name] for name in SEGMENT): r.no_viewing_share for r in found}
    assert all(r.times_average == pytest.approx(r.no_viewing_share / share[None, None, None]) for r in found)


def test_changes_lead_from_the_old_export_to_the_new(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (3, "c"), (3, "c")], "id long, `x.y` string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d"), (3, "c"), (3, "c"), (3, "c")], "id long, `x.y` string")
    rows = {name: export_changes(new, old).where(F.col("change") == name).select(
        "id", "`x.y`", F.explode(F.expr("sequence(1, copies)")).alias("n")).drop("n") for name in ("kept", "added", "removed")}
    assert sorted(rows["kept"].collect()) == sorted(old.intersectAll(new).collect())
    for a, b in ((rows["removed"], old.exceptAll(new)), (rows["added"], new.exceptAll(old)),
                 (old.exceptAll(rows["removed"]).unionAll(rows["added"]), new)):
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_summaries_stay_near_the_true_number(spark, capsys):
    viewers = spark.range(60000).selectExpr(
        "string(id % 40000) AS viewerId", "'1' AS asset_id", "1L AS playingunixtimems", "if(id % 3 = 0, 'Spain', 'italy') AS country",
        "timestamp_ntz'2026-03-01 10:00:00' + make_dt_interval(int(id % 10)) AS startdate")
    few = spark.createDataFrame([(str(n), "1", 1, "malta", START) for n in range(19)], viewers.schema)
    daily = reach.daily_reach(viewers.unionAll(few))
    periods = spark.createDataFrame([(1, START.date(), dt.date(2026, 3, 31)), (2, dt.date(2026, 3, 2), dt.date(2026, 3, 2)),
                                     (3, dt.date(2020, 1, 1), dt.date(2020, 1, 2))], "period_id long, period_start date, period_end date")
    found = {(r.period_id, r.country): r.viewers for r in reach.viewer_reach(daily, periods).collect()}
    assert found.pop((1, "malta")) == 19 and found.pop((3, "all")) == 0
    true = {(1, "all"): 40000, (1, "spain"): 20000, (1, "italy"): 40000, (2, "all"): 4000, (2, "spain"): 2000, (2, "italy"): 4000}
    exact = {(k, c): viewers.where(F.lower("country").isin(c) | (F.lit(c) == "all")).where(
        "date(startdate) = date'2026-03-02'" if k == 2 else "true").select("viewerId").distinct().count() for k, c in true}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= 0.05 * n for key, n in exact.items())


def laws_hold(rows: list[tuple[str, str]]) -> bool:
    groups = {}
    for text, pattern in rows:
        groups.setdefault(tuple(pattern.split(" ")), []).append([w for w in text.split(" ") if w])
    for pattern, texts in groups.items():
        stars = [n for n, word in enumerate(pattern) if word == "*"]
        assert all(len({text[n] for text in texts}) > 1 for n in stars)
        assert not stars or 2 * (len(pattern) - len(stars)) > len(pattern)
        assert all(word in ("*", text[n]) for text in texts for n, word in enumerate(pattern))
        assert not any(p != pattern and len(p) == len(pattern) and 2 * sum(a == b != "*" for a, b in zip(p, pattern)) > len(p) for p in groups)
    return True


def test_planted_error_patterns_are_found(spark):
    rng = random.Random(5)  # texts made up for the test
    texts = [f"Player {rng.randrange(10**6)} lost buffer at {rng.random()}" for _ in range(300)]
    texts += [f"segment  {n} timed out" for n in range(50)] + ["one of a kind", "odd", "odd ", "  spaces  here "] + ["segment 1 timed out"] * 3
    rows = error_patterns(spark.createDataFrame([(t,) for t in texts], "errorlist string").repartition(5)).collect()
    assert Counter(texts) == {r.errorlist: r.failures for r in rows}
    assert {r.pattern for r in rows} == {"Player * lost buffer at *", "segment * timed out", "one of a kind", "odd", "spaces here"}
    assert laws_hold([(r.errorlist, r.pattern) for r in rows])


@pytest.mark.parametrize("words", [2, 3, 5])
def test_patterns_of_random_texts_keep_the_laws(words):
    rng = random.Random(words)
    texts = list({tuple(rng.choice("abcdef"[: words + 1]) for _ in range(rng.randrange(1, 9))) for _ in range(400)})
    assert laws_hold([(" ".join(text), " ".join(p).replace("\0", "*")) for text, p in zip(texts, merged(texts))])


def test_error_patterns_do_not_depend_on_the_order_of_rows(spark):
    # Made-up texts that can be grouped in several ways, so that the order of merging decides.
    rng = random.Random(4)
    texts = [(" ".join(rng.choice("abc") for _ in range(5)),) for _ in range(400)]
    found = []
    for parts in (1, 7):
        rng.shuffle(texts)
        rows = error_patterns(spark.createDataFrame(texts, "errorlist string").repartition(parts)).collect()
        assert len(rows) == len(set(texts))
        found.append(sorted(rows))
    assert found[0] == found[1]
