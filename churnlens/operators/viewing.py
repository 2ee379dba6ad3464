"""Viewing of churned customers: usable sessions, daily session facts, in/out-of-window play time.

Design for scale: the session log is the big table, and one shared viewer can hold a large share of
it. Sessions are therefore reduced to one row per (viewer, day, flags) with map-side partial
aggregation before any shuffle; a hot viewer collapses to at most one row per day and flag
combination. Only that compact table is joined to cohort customers, once, and every per-customer
figure is an aggregate of the join. Play time is summed as integer milliseconds, so bucket edges at
exactly 1 and 10 minutes are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.functions import vocab
from churnlens.operators.cohort import PERIOD_KEYS
from churnlens.params import as_date


#: Up to some millions of customers few other viewers pass; beyond, the filter lets more through but stays as small.
FILTER_BITS = 1 << 24


def day_after(day) -> str:
    """Midnight after ``day`` as a zone-less timestamp literal (a sargable upper bound)."""
    return f"TIMESTAMP_NTZ'{(as_date(day) + dt.timedelta(days=1)).isoformat()} 00:00:00'"


def cut_off(sessions: DataFrame, period_end) -> DataFrame:
    """Sessions whose start date is on or before ``period_end``."""
    return sessions.where(f"startdate < {day_after(period_end)}")


def usable_sessions(loaded: DataFrame, period_end) -> DataFrame:
    """Loaded sessions up to ``period_end`` that carry both a viewer id and an asset id.

    Columns: viewerId, session_date, play_ms (nulls and negatives kept), mins = play_ms / 60000.
    """
    return cut_off(loaded, period_end).where(
        f"NOT {L.missing_text('asset_id')} AND NOT {L.missing_text('viewerId')}"
    ).selectExpr(
        "viewerId",
        "to_date(startdate) AS session_date",
        "playingunixtimems AS play_ms",
        "playingunixtimems / 60000.0D AS mins",
    )


def sessions_of(loaded: DataFrame, customers: DataFrame) -> DataFrame:
    """Sessions whose viewer is among ``customers`` (cid), and the few others that share a mark with one.

    Each customer sets one bit of a bitmap, a Bloom filter with one hash. It has at most ``FILTER_BITS`` / 64 rows
    however many customers there are, so it can always be broadcast, and the log is cut down where it is read. An exact
    join must follow.
    """
    place = f"pmod(xxhash64({{}}), {FILTER_BITS})"
    marks = customers.selectExpr(f"{place.format('cid')} AS place").groupBy(F.expr("place div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64))) AS marks"))
    return loaded.join(F.broadcast(marks), F.expr(f"{place.format('viewerId')} div 64 = word")).where(
        f"getbit(marks, int({place.format('viewerId')} % 64)) = 1").drop("word", "marks")


def session_day_facts(loaded: DataFrame) -> DataFrame:
    """One row per (viewerId, day, zero_play, missing_asset, startup_flag, cause).

    ``startup_flag`` and ``cause`` are filled for zero-play rows only (the only rows that use them),
    which keeps the number of groups per viewer-day small. ``sessions`` counts rows, ``play_ms`` sums
    play time with nulls ignored (null when every row is null).
    """
    zp = L.zero_play("playingunixtimems")
    return loaded.selectExpr(
        "viewerId",
        "to_date(startdate) AS day",
        f"{zp} AS zero_play",
        f"{L.missing_text('asset_id')} AS missing_asset",
        f"CASE WHEN {zp} THEN {L.startup_flag('startuperror')} END AS startup_flag",
        f"CASE WHEN {zp} THEN {L.classify_error('errorlist')} END AS cause",
        "playingunixtimems",
    ).groupBy("viewerId", "day", "zero_play", "missing_asset", "startup_flag", "cause").agg(
        F.expr("count(1) AS sessions"), F.expr("sum(playingunixtimems) AS play_ms"))


def customer_session_join(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Every cohort customer of every period with their session facts up to that period's end.

    Left join: customers without sessions keep one row with null fact columns. ``win_ms`` and
    ``out_ms`` weight a usable fact's play time by the number of the customer's start dates on or
    before / after its day, which equals summing it once per (customer, start date) pair.
    """
    j = customers.join(facts, F.expr("cid = viewerId AND day <= period_end"), "left")
    return j.selectExpr(
        *PERIOD_KEYS, "cid", "min_country", "day", "zero_play", "missing_asset", "startup_flag", "cause",
        "sessions", "play_ms",
        "CASE WHEN NOT missing_asset THEN play_ms * size(filter(starts, s -> s <= day)) END AS win_ms",
        "CASE WHEN NOT missing_asset THEN play_ms * size(filter(starts, s -> s > day)) END AS out_ms",
    )


def customer_flags(joined: DataFrame) -> DataFrame:
    """Per (period, customer, zero_play, missing_asset, startup_flag, cause): sessions and play time.

    The one aggregate of the customer-session join that every later figure reads, so the join runs
    once per report. A customer has few flag combinations (start-up flag and cause are set on
    zero-play rows only), so this stays within a few rows per customer however much they played.
    ``min_country`` is one value per (period, customer) and rides along as a grouping key.
    """
    return joined.groupBy(*PERIOD_KEYS, "cid", "min_country", "zero_play", "missing_asset", "startup_flag",
                          "cause").agg(
        F.expr("sum(win_ms) AS win_ms"),
        F.expr("sum(out_ms) AS out_ms"),
        F.expr("sum(sessions) AS sessions"),
        F.expr("sum(play_ms) AS play_ms"),
    )


def customer_activity(flags: DataFrame) -> DataFrame:
    """Per (period, customer): win_ms, out_ms, any_ms and session counts up to the period end."""
    return flags.groupBy(*PERIOD_KEYS, "cid", "min_country").agg(
        F.expr(f"{L.zero_if_null('sum(win_ms)')} AS win_ms"),
        F.expr(f"{L.zero_if_null('sum(out_ms)')} AS out_ms"),
        F.expr(f"{L.zero_if_null('sum(sessions)')} AS sessions"),
        F.expr(f"{L.zero_if_null('sum(CASE WHEN zero_play THEN sessions END)')} AS zero_play_sessions"),
        F.expr(f"{L.zero_if_null('sum(CASE WHEN missing_asset THEN sessions END)')} AS missing_sessions"),
        F.expr("sum(CASE WHEN missing_asset THEN play_ms END) AS missing_ms"),
    ).selectExpr("*", "win_ms + out_ms AS any_ms")


def customer_viewing(activity: DataFrame) -> DataFrame:
    """Per customer: minutes in and before the churned subscription, buckets and pattern."""
    return activity.selectExpr(
        *PERIOD_KEYS,
        "cid",
        "win_ms / 60000.0D AS win_mins",
        "out_ms / 60000.0D AS out_mins",
        "any_ms / 60000.0D AS any_mins",
        f"{L.viewing_bucket('win_ms')} AS win_bucket",
        f"{L.viewing_bucket('any_ms')} AS any_bucket",
        f"{L.viewing_pattern('win_ms', 'out_ms')} AS wtype",
    )


def window_split(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Per (period, customer, start date): play time inside [sub_start, period_end] and before sub_start.

    A null start date is a pair of its own with both sums 0.
    """
    pairs = cohort.select(*PERIOD_KEYS, "cid", "sub_start").distinct()
    usable = facts.where("NOT missing_asset")
    j = pairs.join(usable, F.expr("cid = viewerId AND day <= period_end"), "left")
    return j.groupBy(*PERIOD_KEYS, "cid", "sub_start").agg(
        F.expr(f"{L.zero_if_null('sum(CASE WHEN day >= sub_start THEN play_ms END)')} AS win_ms"),
        F.expr(f"{L.zero_if_null('sum(CASE WHEN day < sub_start THEN play_ms END)')} AS out_ms"),
    )


def labelled_rows(periods: DataFrame, counts: DataFrame, rows: list[str]) -> DataFrame:
    """Per period one output row per entry of ``rows`` (struct expressions over ``counts``)."""
    return periods.select("period_id").join(counts, "period_id", "left").selectExpr(
        "period_id", f"inline(array({', '.join(rows)}))")


def viewing_buckets(viewing: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period exactly four rows (ord, bucket, win_customers, any_customers), zero-filled.

    One aggregation counts both bucket columns at once.
    """
    counts = viewing.groupBy("period_id").agg(*[
        F.expr(f"count_if({col} = {L.sql_text(b)}) AS {col}_{i}")
        for col in ("win_bucket", "any_bucket") for i, b in enumerate(vocab.VIEWING_BUCKETS, 1)
    ])
    rows = [
        f"named_struct('ord', {i}, 'bucket', {L.sql_text(b)}, "
        f"'win_customers', {L.zero_if_null(f'win_bucket_{i}')}, 'any_customers', {L.zero_if_null(f'any_bucket_{i}')})"
        for i, b in enumerate(vocab.VIEWING_BUCKETS, 1)
    ]
    return labelled_rows(periods, counts, rows)


def viewing_patterns(viewing: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period exactly four rows (ord, pattern, customers), zero-filled."""
    counts = viewing.groupBy("period_id").agg(*[
        F.expr(f"count_if(wtype = {L.sql_text(p)}) AS wtype_{i}") for i, p in enumerate(vocab.VIEWING_PATTERNS, 1)
    ])
    rows = [
        f"named_struct('ord', {i}, 'pattern', {L.sql_text(p)}, 'customers', {L.zero_if_null(f'wtype_{i}')})"
        for i, p in enumerate(vocab.VIEWING_PATTERNS, 1)
    ]
    return labelled_rows(periods, counts, rows)
