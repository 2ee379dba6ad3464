"""Titles, retention and churn risk on hand-built rows, and jobs over tables that the caller has loaded."""

from __future__ import annotations

import dataclasses
import datetime as dt
import posixpath

import pytest

from churnlens import entrypoints
from churnlens.operators import content, retention
from churnlens.params import LATEST_MONTH, ReportParams
from churnlens.plans import jobs
from churnlens.sources.sessions import read_sessions
from churnlens.sources.tables import TablePaths, read_table
from churnlens.streaming import update_playback_health
from compare import spark_rows

EXPORT = ("Customer_External_ID string, Subscription_ID long, Subscription_start_date date, non_commercial int, "
          "daily_weekly_flag int, promo int, Subscription_type_gp_90 string, Subscription_calender_date_gp_90 date, "
          "Payment_method string")


def term(cid: str, number: int, decided: dt.date, status: str | None, method: str = "card") -> tuple:
    return cid, number, decided - dt.timedelta(days=200), 0, 0, 0, status, decided, method


def test_last_titles_counts_every_title_of_the_last_moment(spark):
    moments = [dt.datetime(2026, 10, 1, hour) for hour in range(4)]
    cohort = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "cid string")
    loaded = spark.createDataFrame(
        [("a", moments[0], "1", 5), ("a", moments[2], "2", 5), ("a", moments[2], "3", 5), ("a", moments[3], "3", 0),
         ("b", moments[1], "1", 5), ("b", moments[1], "1", 5), ("b", moments[2], "9", 5), ("z", moments[3], "2", 5)],
        "viewerId string, startdate timestamp, asset_id string, playingunixtimems long")
    catalogue = spark.createDataFrame(
        [("1", 10, "B"), ("2", 10, "A"), ("3", 30, None)], "asset_id string, title_id long, title string")
    found = {tuple(r) for r in content.last_titles(cohort, loaded, catalogue).collect()}
    assert found == {(10, "A", 2, 2, 100.0), (30, None, 1, 1, 100.0)}


def test_churn_risk_learns_only_from_outcomes_known_before(spark):
    early, late = dt.date(2026, 5, 1), dt.date(2026, 10, 5)
    learnt = [term(f"l{n}", n, early, "churned" if n % 4 else "active") for n in range(400)]
    scored = [term("a", 1000, late, "churned"), term("a", 1000, late, "active"), term("b", 1001, late, None, "new")]
    unknown_then = [term(f"u{n}", 2000 + n, dt.date(2026, 8, 1), "active") for n in range(400)]
    sessions = spark.createDataFrame([("a", dt.date(2026, 10, 1), 5)], "viewerId string, session_date date, play_ms long")

    def risks(rows):
        found = retention.churn_risk(spark.createDataFrame(rows, EXPORT), sessions, LATEST_MONTH).collect()
        return {(r.cid, r.subscription_id, r.term_end): round(r.risk, 9) for r in found}

    end = late - dt.timedelta(days=90)
    assert risks(learnt + scored) == {("a", 1000, end): 0.75, ("b", 1001, end): 0.75}
    assert risks(learnt + scored + unknown_then) == risks(learnt + scored)
    assert set(risks(scored).values()) == {0.5}
    assert risks([]) == {}


def test_report_change_swaps_with_its_periods(spark, sf001, scratch):
    paths = TablePaths.from_folder(sf001)
    september, october = ReportParams("2026-09-01", "2026-09-30", 90), LATEST_MONTH
    there = jobs.report_change(spark, paths, september, october, scratch)
    back = jobs.report_change(spark, paths, october, september, scratch)
    assert spark_rows(there) == spark_rows(back.selectExpr(
        "section", "key1", "key2", "measure", "later AS earlier", "earlier AS later", "-change AS change"))
    keys = ["section", "key1", "key2", "measure"]
    for params, side in ((september, "earlier"), (october, "later")):
        alone = spark_rows(jobs.churn_report(spark, paths, params, scratch).where("value IS NOT NULL"))
        assert spark_rows(there.where(f"{side} IS NOT NULL").select(*keys, side)) == alone
    with pytest.raises(ValueError, match="nothing to report"):
        jobs.report_change(spark, paths, ReportParams("2031-01-01", "2031-01-31", 90), october, scratch)


def test_jobs_take_loaded_tables(spark, sf001, scratch):
    paths = TablePaths.from_folder(sf001)
    loaded = dataclasses.replace(
        paths, subscriptions=read_table(spark, paths.subscriptions), viewer_sessions=read_sessions(spark, paths.viewer_sessions))
    other = dataclasses.replace(loaded, subscriptions=loaded.subscriptions.where("Subscription_ID % 2 = 0"))
    assert len({tuple(x.names()) for x in (paths, loaded, other)}) == 3
    assert spark_rows(jobs.churn_report(spark, loaded, ReportParams(), scratch)) == spark_rows(
        jobs.churn_report(spark, paths, ReportParams(), scratch))


def test_playback_health_restarts_without_loss_or_repeats(spark, sf001, scratch):
    paths = TablePaths.from_folder(sf001)
    source, table, progress = (posixpath.join(scratch, x) for x in ("sessions", "health", "progress"))
    rows = read_sessions(spark, paths.viewer_sessions).repartition(3)
    countries = read_table(spark, paths.view_countries)

    def update():
        return update_playback_health(spark, source, countries, table, progress, max_files_per_trigger=2)

    rows.limit(0).write.parquet(source)
    assert update().count() == 0
    rows.write.mode("append").parquet(source)
    once = spark_rows(update())
    assert once == spark_rows(entrypoints.playback_health(spark, sf001, None, scratch)) == spark_rows(update())
    rows.write.mode("append").parquet(source)
    twice = spark_rows(update())
    assert [(r[:3], r[3] // 2, r[4] // 2, r[5]) for r in twice] == [(r[:3], *r[3:6]) for r in once]
