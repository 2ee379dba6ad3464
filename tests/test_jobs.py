"""Report jobs: each equals the figures computed alone, guards fail early, reruns replace output,
and the streaming session load equals one batch load after a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnlens import entrypoints
from churnlens.operators.viewing import sessions_of
from churnlens.params import ReportParams, ReportPeriod
from churnlens.plans import jobs
from churnlens.plans.outputs import METRIC_COLUMNS, REPORT_SECTIONS, metric_rows
from churnlens.plans.report import ChurnReport
from churnlens.sources.sessions import read_sessions, source_filter
from churnlens.sources.tables import TablePaths, read_table
from churnlens.streaming import load_sessions_stream
from compare import diff, spark_rows

SEPT = ReportParams("2026-09-01", "2026-09-30", 90)
AUG60 = ReportParams("2026-08-01", "2026-08-31", 60)
EMPTY = ReportPeriod(99, "2031-01-01", "2031-01-31", 90)


@pytest.fixture(scope="module")
def paths(sf001):
    return TablePaths.from_folder(sf001)


def figures_alone(spark, paths, params) -> list[tuple]:
    """Metric rows of each report figure, each from its own report."""
    out = []
    for figure, section in REPORT_SECTIONS:
        r = ChurnReport.single(spark, paths, params)
        out += spark_rows(metric_rows(getattr(r, figure), figure, section).select(*METRIC_COLUMNS))
        r.release()
    return sorted(out, key=repr)


def test_churn_report_equals_figures_alone_and_rerun_replaces(spark, paths, scratch):
    first = spark_rows(jobs.churn_report(spark, paths, SEPT, scratch))
    want = figures_alone(spark, paths, SEPT)
    assert first == want, diff(first, want)
    again = spark_rows(jobs.churn_report(spark, paths, SEPT, scratch))
    assert again == first


def test_churn_report_guards(spark, paths, scratch):
    with pytest.raises(ValueError):
        ReportParams("2026-09-30", "2026-09-01", 90)
    with pytest.raises(ValueError, match="it has the grace lengths"):
        jobs.churn_report(spark, paths, ReportParams("2026-09-01", "2026-09-30", 45), scratch)
    with pytest.raises(ValueError, match="nothing to report"):
        jobs.churn_report(spark, paths, ReportParams("2031-01-01", "2031-01-31", 90), scratch)
    assert not os.path.exists(os.path.join(scratch, "metrics"))


def test_multi_period_report_equals_single_runs(spark, paths, scratch):
    periods = [SEPT.period, ReportPeriod(2, AUG60.period_start, AUG60.period_end, 60), EMPTY]
    got = jobs.multi_period_report(spark, paths, periods, output_dir=scratch)
    assert got.where(F.col("period_id") == EMPTY.period_id).isEmpty()
    for pid, params in [(1, SEPT), (2, AUG60)]:
        mine = spark_rows(got.where(F.col("period_id") == pid).drop("period_id"))
        alone = spark_rows(jobs.churn_report(spark, paths, params, scratch))
        assert mine == alone, diff(mine, alone)
    (run,) = os.listdir(os.path.join(scratch, "metrics_by_period"))
    files = sorted(os.listdir(os.path.join(scratch, "metrics_by_period", run)))
    assert [f for f in files if f.startswith("period_id=")] == ["period_id=1", "period_id=2"]


def test_period_that_becomes_empty_leaves_no_old_rows(spark, paths, scratch):
    assert not jobs.multi_period_report(spark, paths, [SEPT.period, AUG60.period], output_dir=scratch).isEmpty()
    got = jobs.multi_period_report(spark, paths, [ReportPeriod(1, EMPTY.start, EMPTY.end, 90)], output_dir=scratch)
    assert got.columns == ["period_id", *METRIC_COLUMNS] and got.isEmpty()


def test_runs_over_other_tables_keep_their_own_output(spark, paths, odd, scratch):
    first = jobs.customer_facts(spark, paths, SEPT, scratch)
    rows = first.count()
    jobs.customer_facts(spark, TablePaths.from_folder(odd), SEPT, scratch)
    assert first.count() == rows


def test_trend_takes_a_table_of_any_number_of_periods(spark, paths):
    periods = spark.range(1, 12_001).selectExpr(
        "id AS period_id", "date_add(DATE'2026-09-01', int(id % 60)) AS period_start",
        "date_add(DATE'2026-09-01', int(id % 60)) AS period_end", "90 AS grace_days")
    got = {r["period_id"]: r["total"] for r in jobs.period_trend(spark, paths, periods).collect()}
    day = ChurnReport.single(spark, paths, ReportParams("2026-09-02", "2026-09-02", 90)).zero_split.first()["total"]
    assert len(got) == 12_000 and got[1] == got[61] == day


def test_multi_grace_report_equals_each_grace(spark, paths):
    got = {r["grace_days"]: r.asDict() for r in jobs.multi_grace_report(spark, paths, SEPT).collect()}
    assert sorted(got) == [30, 60, 90]
    for g in (30, 60, 90):
        r = ChurnReport.single(spark, paths, ReportParams(SEPT.period_start, SEPT.period_end, g))
        size = r.cohort_size.first()
        zero = r.zero_split.first()
        buckets = {b["bucket"]: b["win_customers"] for b in r.viewing_buckets.collect()}
        want = {"grace_days": g, "customers": size["customers"], "subscription_rows": size["subscription_rows"],
                "zero": zero["zero"], "failed": zero["failed"], "nosess": zero["nosess"],
                "win_none": buckets["No viewing"], "win_over_10": buckets[">10 min"]}
        assert got[g] == want
        r.release()


def test_period_trend_equals_single_runs_and_keeps_empty_periods(spark, paths):
    periods = [SEPT.period, EMPTY]
    got = {r["period_id"]: r.asDict() for r in jobs.period_trend(spark, paths, periods).collect()}
    r = ChurnReport.single(spark, paths, SEPT)
    z = r.zero_split.first()
    assert got[1]["total"] == z["total"] and got[1]["zero"] == z["zero"] and got[1]["nosess"] == z["nosess"]
    assert got[1]["any_over_10"] == r.viewing_rollup.first()["any_over_10"]
    assert got[1]["over_90"] == r.login_rollup.first()["over_90"]
    assert got[1]["zero_share"] == pytest.approx(100.0 * z["zero"] / z["total"])
    r.release()
    assert got[99] == {"period_id": 99, "total": 0, "zero": 0, "failed": 0, "nosess": 0, "any_over_10": 0,
                       "over_90": 0, "zero_share": 0.0}


def test_customer_facts_counts_agree(spark, paths, scratch):
    facts = jobs.customer_facts(spark, paths, SEPT, scratch)
    r = ChurnReport.single(spark, paths, SEPT)
    z = r.zero_split.first()
    assert facts.count() == facts.select("cid").distinct().count() == z["total"]
    assert facts.where("no_viewing").count() == r.no_viewing.count()
    assert facts.where("tried").count() == z["failed"]
    assert facts.where("NOT tried AND (primary IS NOT NULL OR failed_sessions IS NOT NULL)").isEmpty()
    r.release()
    assert jobs.customer_facts(spark, paths, SEPT, scratch).count() == z["total"]


def test_stream_load_survives_restart(spark, odd, scratch):
    src = os.path.join(scratch, "incoming")
    sessions = read_sessions(spark, os.path.join(odd, "viewer_sessions.parquet"))
    countries = read_table(spark, os.path.join(odd, "view_countries.parquet"))
    halves = sessions.randomSplit([0.5, 0.5], seed=7)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    halves[0].write.parquet(os.path.join(src, "batch=1"))
    first = load_sessions_stream(spark, src, countries, table, checkpoint).count()
    # New files arrive after a stop; the restart must add only them.
    halves[1].write.parquet(os.path.join(src, "batch=2"))
    final = load_sessions_stream(spark, src, countries, table, checkpoint)
    want = spark_rows(source_filter(sessions, countries, None))
    got = spark_rows(final.select(*source_filter(sessions, countries, None).columns))
    assert got == want, diff(got, want)
    assert first <= len(want)
    assert load_sessions_stream(spark, src, countries, table, checkpoint).count() == len(want)


def persisted(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_nothing_is_left_behind(spark, paths, scratch):
    entrypoints.release_figures()
    before, folder = persisted(spark), spark.sparkContext.getCheckpointDir().removeprefix("file:")
    jobs.churn_report(spark, paths, SEPT, scratch)
    jobs.period_trend(spark, paths, [SEPT.period], output_dir=scratch)
    jobs.multi_grace_report(spark, paths, SEPT, scratch)
    with pytest.raises(ValueError):
        jobs.churn_report(spark, paths, ReportParams("2031-01-01", "2031-01-31", 90), scratch)
    assert persisted(spark) == before
    assert not [name for name in os.listdir(folder) if name.startswith("report-")]


def test_a_figure_is_released_after_use(spark, sf001):
    entrypoints.release_figures()
    before = persisted(spark)
    figure = entrypoints.zero_split(spark, sf001, SEPT)
    rows = figure.collect()
    entrypoints.release_figures()
    assert persisted(spark) > before and figure.collect() == rows
    del figure
    entrypoints.release_figures()
    assert persisted(spark) == before


def test_log_is_cut_to_the_cohort_before_the_shuffle(spark, paths, capsys):
    report = ChurnReport.single(spark, paths, SEPT, cache=False)
    capsys.readouterr()
    report.flags.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet [viewerid") == 1
    log = plan[: plan.index("FileScan parquet [viewerid")]
    assert log.rindex("BroadcastHashJoin") > log.rindex("Exchange hashpartitioning(viewerId")
    customers = report.customers.select("cid")
    kept = sessions_of(report.loaded, customers)
    mine = (F.col("viewerId") == F.col("cid"))
    assert kept.join(customers, mine, "left_semi").count() == report.loaded.join(customers, mine, "left_semi").count()
    assert kept.count() < report.loaded.count() / 2
