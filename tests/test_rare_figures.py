"""Figures that need large groups, on hand-built groups at and around their limits."""

from __future__ import annotations

from churnlens.operators.derived import payment_tried_rate, repeat_hotspots, small_sample_outlier

METHODS = "period_id int, method string, channel string, customers long, tried_rate double"


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_tried_rate_ranks_methods_of_a_hundred_customers(spark):
    total = spark.createDataFrame([
        (1, "web", "app", 100, 40.0), (1, "card", "app", 250, 40.0), (1, "telco", "partner", 300, 55.5),
        (1, "voucher", "partner", 99, 90.0), (2, "web", "app", 100, 10.0)], METHODS)
    zero = spark.createDataFrame([(1, 300, 1200), (2, 0, 0)], "period_id int, failed long, zero long")
    assert rows(payment_tried_rate(total, zero), "period_id", "rank", "method", "overall_rate") == [
        (1, 1, "telco", 25.0), (1, 2, "card", 25.0), (1, 3, "web", 25.0), (2, 1, "web", 0.0)]


def test_outliers_are_small_methods_above_the_app_rate(spark):
    total = spark.createDataFrame([
        (1, "a", "partner", 20, 60.0), (1, "b", "partner", 99, 60.0), (1, "c", "partner", 50, 31.0),
        (1, "equal", "partner", 50, 30.0), (1, "tiny", "partner", 19, 99.0), (1, "large", "partner", 100, 99.0)], METHODS)
    channels = spark.createDataFrame(
        [(1, "app", 30.0), (1, "partner", 0.0)], "period_id int, channel string, tried_rate double")
    assert rows(small_sample_outlier(total, channels), "method", "is_max") == [("a", True), ("b", False), ("c", False)]


def test_hotspots_need_fifty_sessions_and_ten_per_customer(spark):
    by_country = spark.createDataFrame([
        (1, "cdn", "iraq", 5, 50), (1, "drm", "oman", 4, 60), (1, "silent", "egypt", 4, 60), (1, "cdn", "qatar", 4, 49),
        (1, "cdn", "kuwait", 6, 59), (1, "other", "iraq", 1, 500), (1, "ios", "iraq", 0, 80)],
        "period_id int, primary string, country string, customers long, sessions long")
    assert rows(repeat_hotspots(by_country), "primary", "country", "per_customer", "is_top") == [
        ("cdn", "iraq", 10.0, False), ("drm", "oman", 15.0, True), ("silent", "egypt", 15.0, False)]
