"""Hand-built rows that exercise each tricky rule of the report, with results worked out by hand.

All customers, sessions and error texts here are made up for the test.
Period 2024-01-01..2024-01-31, 90-day grace; all flags 0 and status 'churned' unless noted.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.params import ReportParams
from churnlens.plans.report import ChurnReport
from churnlens.sources.sessions import SESSION_SCHEMA, source_filter
from churnlens.sources.subscriptions import subscription_schema

D = dt.date
TS = dt.datetime

# cid, sid, sub_start, churn date, last login, country, method, promo
SUBSCRIPTIONS = [
    ("c1", 1, D(2024, 1, 10), D(2024, 1, 31), D(2024, 1, 30), "Egypt", "iOS", 0),        # end day inclusive
    ("c2", 2, D(2024, 1, 10), D(2024, 1, 1), D(2024, 1, 24), "Egypt", "web", 0),         # start day inclusive
    ("c3", 3, D(2024, 1, 1), D(2024, 1, 15), D(2024, 1, 1), "Iraq", "Partner_A", 0),     # two start dates
    ("c3", 4, D(2024, 1, 20), D(2024, 1, 16), D(2024, 1, 1), "Iraq", "Partner_A", 0),
    ("c4", 5, None, D(2024, 1, 15), D(2023, 12, 31), None, None, 0),                     # null start date
    ("c5", 6, D(2023, 12, 2), D(2024, 1, 15), None, "Kuwait", "Partner_B", 0),           # never logged in
    ("c6", 7, D(2024, 1, 15), D(2024, 1, 15), D(2024, 1, 20), "Iraq", "web", 0),         # negative play time
    ("c7", 8, D(2024, 1, 24), D(2024, 1, 15), D(2024, 2, 5), "Oman", "iOS", 0),          # login after the end
    ("c8", 9, D(2023, 1, 30), D(2024, 1, 15), D(2023, 8, 1), "Oman", "Partner_A", 0),    # tried, no failure
    ("c9", 10, D(2024, 1, 10), D(2024, 1, 15), D(2024, 1, 20), "Oman", "iOS", None),     # null flag: excluded
    ("c1 ", 11, D(2024, 1, 10), D(2024, 1, 15), D(2024, 1, 20), "Egypt", "iOS", 0),      # trailing space: own id
    ("c11", 12, D(2024, 1, 10), D(2024, 2, 1), D(2024, 1, 20), "Egypt", "iOS", 0),       # churned after the end
    ("null", 13, D(2024, 1, 10), D(2024, 1, 15), D(2024, 1, 20), "Egypt", "iOS", 0),     # id text 'null'
    ("c13", 14, D(2024, 2, 10), D(2024, 1, 15), D(2024, 1, 30), "Egypt", "iOS", 0),      # starts after the end
    ("c13", 15, D(2024, 2, 10), D(2024, 1, 15), None, None, "web", 0),
]

# viewer, day, asset, play ms, error text, start-up flag
SESSIONS = [
    ("c1", D(2024, 1, 12), "1", 600000, None, 0),
    ("c1", D(2024, 2, 2), "1", 600000, None, 0),                                  # after the end: ignored
    ("c2", D(2024, 1, 5), "1", 60000, None, 0),
    ("c3", D(2024, 1, 10), "1", 300000, None, 0),
    ("c4", D(2024, 1, 10), "1", 900000, None, 0),
    ("c6", D(2024, 1, 2), "1", -300000, None, 0),
    ("c7", D(2024, 1, 25), "1", 0, "NSURLErrorDomain -1102", 1),
    ("c7", D(2024, 1, 25), "1", 0, "nsurlerrordomain -1102", 1),
    ("c7", D(2024, 1, 26), "1", None, "Failed to load DASH manifest: 403", None),
    ("c7", D(2024, 1, 26), "1", 0, "HTTP 403", 0),
    ("c8", D(2024, 1, 11), "", 120000, None, 0),
]


@pytest.fixture(scope="module")
def report(spark):
    subs_rows = []
    for cid, sid, start, churn, login, country, method, promo in SUBSCRIPTIONS:
        start_ts = dt.datetime.combine(start, dt.time(9, 30)) if start else None
        login_ts = dt.datetime.combine(login, dt.time(23, 59)) if login else None
        subs_rows.append((cid, sid, start_ts, 0, 0, promo, "churned", churn, login_ts, country, method,
                          "Monthly", "Direct"))
    schema = subscription_schema([90])
    subs = spark.createDataFrame(subs_rows, schema)
    sess = spark.createDataFrame(
        [(v, TS(d.year, d.month, d.day, 20, 0), a, ms, "egypt", err, su, None, None)
         for v, d, a, ms, err, su in SESSIONS],
        SESSION_SCHEMA,
    )
    countries = spark.createDataFrame([("egypt",)], T.StructType([T.StructField("country", T.StringType())]))
    params = ReportParams("2024-01-01", "2024-01-31", 90, "2022-01-01")
    loaded = source_filter(sess, countries, params.period_end, params.history_start)
    causes = spark.createDataFrame(
        [("entitlement", 1, "Tried, not entitled", "r1", "k1"), ("drm", 2, "Tried, licence failed", "r2", "k2"),
         ("cdn", 3, "Tried, stream not delivered", "r3", "k3"), ("ios", 4, "Tried, iOS network error", "r4", "k4"),
         ("silent", 5, "Tried, no error reported", "r5", "k5"), ("other", 6, "Tried, other errors", "r6", "k6")],
        "cause string, priority int, label string, root_cause string, first_check string")
    methods = spark.createDataFrame([("iOS", "app", None), ("web", "app", None), ("Partner_A", "partner", "Iraq")],
                                    "method string, channel string, country_hint string")
    r = ChurnReport(subs, loaded, [params.period], methods, causes)
    yield r
    r.release()


def one(df):
    rows = df.drop("period_id").collect()
    assert len(rows) == 1
    return rows[0].asDict()


def by_label(df, label, value):
    return {r[label]: r[value] for r in df.collect()}


def test_cohort_size(report):
    assert one(report.cohort_size) == {"customers": 10, "subscription_rows": 12, "distinct_subscriptions": 12,
                                       "multi_start_customers": 1}


def test_window_split_per_customer(report):
    ms = {r["cid"]: (r["win_ms"], r["out_ms"]) for r in report.activity.collect()}
    assert ms["c1"] == (600000, 0)
    assert ms["c2"] == (0, 60000)
    assert ms["c3"] == (300000, 300000)
    assert ms["c6"] == (0, -300000)
    for cid in ["c1 ", "c13", "c4", "c5", "c7", "c8"]:
        assert ms[cid] == (0, 0)


def test_window_split_pairs_agree_with_customer_sums(report):
    pairs = report.window_split.groupBy("cid").agg(F.sum("win_ms").alias("w"), F.sum("out_ms").alias("o"))
    got = {r["cid"]: (r["w"], r["o"]) for r in pairs.collect()}
    want = {r["cid"]: (r["win_ms"], r["out_ms"]) for r in report.activity.collect()}
    assert got == want


def test_buckets_and_patterns(report):
    b = {r["bucket"]: (r["win_customers"], r["any_customers"]) for r in report.viewing_buckets.collect()}
    assert b == {"No viewing": (8, 7), "0-1 min": (0, 1), "1-10 min": (2, 2), ">10 min": (0, 0)}
    p = by_label(report.viewing_patterns, "pattern", "customers")
    assert p == {"Sub window only": 1, "Outside window only": 1, "Both": 2, "No viewing": 6}


def test_no_viewing_group_and_raw_sessions(report):
    nv = {r["cid"] for r in report.no_viewing.collect()}
    assert nv == {"c1 ", "c13", "c4", "c5", "c7", "c8"}
    raw = one(report.raw_session_totals)
    assert raw == {"sessions": 6, "viewers": 3, "zero_play": 4, "missing_asset": 1, "missing_asset_viewers": 1,
                   "missing_asset_mins": 2.0}
    z = one(report.zero_split)
    assert (z["total"], z["zero"], z["failed"], z["nosess"]) == (10, 7, 3, 4)
    anti = {r["cid"] for r in report.status.where("no_viewing and attempts = 0").collect()}
    assert anti == {"c1 ", "c5", "c13"}


def test_row_level_sessions_match_aggregates(report):
    rows = report.no_viewing_sessions.collect()
    assert len(rows) == 6
    assert sum(r["zero_play"] for r in rows) == 4


def test_login_age_country(report):
    assert by_label(report.login_recency, "bucket", "customers") == {
        "Within 7 days": 2, "8-30 days": 1, "31-90 days": 1, "180+ days": 1, "Never logged in": 2}
    assert by_label(report.subscription_age, "bucket", "customers") == {
        "0-7 days": 1, "8-30 days": 1, "31-90 days": 1, "365+ days": 1}
    assert by_label(report.no_viewing_by_country, "country", "customers") == {
        "Egypt": 2, "Oman": 2, "Unknown": 2, "Kuwait": 1}


def test_retry_startup_and_primary_cause(report):
    assert by_label(report.retry_buckets, "bucket", "customers") == {"1 attempt": 2, "4-10": 1}
    assert by_label(report.startup_flags, "flag", "sessions") == {"1": 2, "0": 1, "NULL": 1}
    prim = {r["cid"]: (r["primary"], r["failed_sessions"]) for r in report.primary_cause.collect()}
    assert prim == {"c7": ("cdn", 4), "c4": ("other", 0), "c8": ("other", 0)}


def test_reconciliation_reports_failures(report):
    checks = {r["check_id"]: (r["actual"], r["expected"], r["ok"]) for r in report.reconciliation.collect()}
    assert checks[4] == (8, 7, False)
    assert checks[5] == (7, 7, True)
    assert all(checks[i][2] for i in (1, 2, 3, 6, 7))
