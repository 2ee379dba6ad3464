"""Figures around the churn date, on hand-built rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from churnlens.operators import followup

CHURN = dt.date(2026, 10, 10)


def day(offset: int) -> dt.date:
    return CHURN + dt.timedelta(days=offset)


def test_winback_counts_each_customer_by_first_return(spark):
    cohort = spark.createDataFrame(
        [("a", 1, CHURN, "card", None), ("a", 1, CHURN, "card", None), ("b", 2, CHURN, "card", "Unknown"),
         ("c", 3, CHURN, "card", ""), ("d", 4, CHURN, None, "gold"), ("e", 5, CHURN, "card", "gold")],
        "cid string, subscription_id long, churn_date date, payment_method string, offer_type string")
    subscriptions = spark.createDataFrame(
        [("a", 1, day(-300)), ("a", 11, day(30)), ("a", 12, day(80)), ("b", 21, day(31)), ("c", 3, day(5)),
         ("c", 31, day(0)), ("c", 32, day(91)), ("d", 41, None), ("e", 51, day(90)), ("e ", 52, day(1))],
        "Customer_External_ID string, Subscription_ID long, Subscription_start_date date")
    found = {tuple(r) for r in followup.winback(cohort, subscriptions).collect()}
    assert found == {("card", "Unknown", 3, 1, 2, 2, 100 * 2 / 3), ("Unknown", "gold", 1, 0, 0, 0, 0.0),
                     ("card", "gold", 1, 0, 0, 1, 100.0)}


def test_viewing_decay_puts_days_in_weeks(spark):
    cohort = spark.createDataFrame([("a", CHURN, 1), ("a", CHURN, 2), ("b", CHURN, 1)], "cid string, churn_date date, n int")
    usable = spark.createDataFrame(
        [("a", day(0), 5), ("a", day(-1), 60000), ("a", day(-7), 60000), ("a", day(-7), -30000), ("a", day(-8), 7),
         ("a", day(-84), 9), ("a", day(-85), 11), ("a", day(-20), None), ("c", day(-1), 1)],
        "viewerId string, session_date date, play_ms long")
    rows = followup.viewing_decay(cohort, usable).collect()
    assert len(rows) == 24 and {r.week for r in rows} == set(range(1, 13))
    assert {(r.cid, r.week): (r.play_ms, r.mins) for r in rows if r.play_ms} == {
        ("a", 1): (90000, 1.5), ("a", 2): (7, 7 / 60000), ("a", 12): (9, 9 / 60000)}


def test_failure_devices_counts_sessions_and_customers(spark):
    # The error texts are made up for the test.
    loaded = spark.createDataFrame(
        [("a", day(-1), 0, "iOS 17.4", "east", "DRM license error"), ("a", day(-1), 0, "iOS 17.4", "east", "DRM license error"),
         ("b", day(-1), None, "iOS 17.4", "east", None), ("b", day(-1), 0, "", None, None), ("b", day(1), 0, "", None, None),
         ("a", day(-1), 5, "iOS 17.4", "east", None), ("z", day(-1), 0, "iOS 17.4", "east", None)],
        "viewerId string, startdate date, playingunixtimems long, deviceos string, cdn string, errorlist string")
    group = spark.createDataFrame([("a", CHURN), ("b", CHURN)], "cid string, period_end date")
    found = {tuple(r) for r in followup.failure_devices(loaded, group).collect()}
    assert found == {("iOS 17.4", "east", 3, 2, 0, 2, 0), ("Unknown", "Unknown", 1, 1, 0, 0, 0)}
