"""Report jobs: the whole report for one period, many periods or grace lengths in one job, trends,
the customer fact table and the period labels."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import labels
from churnlens.operators import reach, terms
from churnlens.operators.export_check import affected_rows, issue_counts
from churnlens.operators.viewing import usable_sessions
from churnlens.params import DEFAULT_HISTORY_START, ReportParams, ReportPeriod
from churnlens.plans.outputs import METRIC_COLUMNS, REPORT_SECTIONS, metric_rows
from churnlens.plans.report import ChurnReport
from churnlens.plans.storage import inputs_tag, output_root, write_replacing
from churnlens.sources.sessions import scan_sessions
from churnlens.sources.subscriptions import available_graces, scan_subscribers
from churnlens.sources.tables import TablePaths, read_report_periods, read_table


#: Grace lengths that the comparison of one period covers.
COMPARED_GRACES = (30, 60, 90)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_metric_rows(report: ChurnReport) -> DataFrame:
    """Every report figure of every period as long metric rows, one union (one job when written)."""
    return _union([metric_rows(getattr(report, figure), figure, section) for figure, section in REPORT_SECTIONS])


def _run_name(report: ChurnReport) -> str:
    """Names the periods and the grace length of a report, for the folder of its output."""
    rows = period_dim(report.periods).orderBy("period_id").collect()  # one or two
    return f"{'-'.join(row.file_tag for row in rows)}_{rows[0].grace_label}"


def _check_reportable(report: ChurnReport) -> None:
    """Fail when a period has no churned customers, or none who tried to watch and failed."""
    for row in report.periods.join(report.zero_split, "period_id").collect():
        span = f"{row.period_start} to {row.period_end} with {row.grace_days} days of grace"
        if not row.total:
            raise ValueError(f"nothing to report: no customer churned from {span}")
        if not row.failed:
            raise ValueError(f"no failures to report: of those without viewing, none tried to play ({span})")


def churn_report(
    spark: SparkSession,
    paths: TablePaths,
    params: ReportParams,
    output_dir: str | None = None,
) -> DataFrame:
    """The whole report for one period and grace length, written once as long metric rows.

    Fails (before writing) when the period is inverted, the grace columns are missing, the cohort
    is empty, or nobody tried and failed. Failed reconciliation checks are reported as rows with
    value 0, never raised. The metrics file of the period is replaced on a rerun.
    """
    with ChurnReport.single(spark, paths, params, durable=True) as report:
        _check_reportable(report)
        path = posixpath.join(output_root(spark, output_dir), "metrics", inputs_tag(paths.names(), params.history_start),
                              _run_name(report))
        written = write_replacing(all_metric_rows(report).drop("period_id").repartition(1), path)
    return written.select(*METRIC_COLUMNS)


def report_change(spark: SparkSession, paths: TablePaths, earlier: ReportParams, later: ReportParams,
                  output_dir: str | None = None) -> DataFrame:
    """Every figure of the reports of two periods side by side, from one load of the tables.

    A figure that only one report has is null on the other side. Grace length and history start are those of
    ``later``. Fails like :func:`churn_report` when one of the two reports would. Replaced on a rerun.
    """
    periods = [ReportPeriod(n, p.period_start, p.period_end, later.grace_days) for n, p in enumerate((earlier, later))]
    with ChurnReport.from_tables(spark, paths, periods, later.history_start, durable=True) as report:
        _check_reportable(report)
        sides = (F.max(F.when(F.col("period_id") == n, F.col("value"))).alias(side)
                 for n, side in enumerate(("earlier", "later")))
        rows = all_metric_rows(report).groupBy("section", "key1", "key2", "measure").agg(*sides)
        path = posixpath.join(output_root(spark, output_dir), "changes", inputs_tag(paths.names(), later.history_start),
                              _run_name(report))
        return write_replacing(rows.withColumn("change", F.col("later") - F.col("earlier")).coalesce(1), path)


def export_check(spark: SparkSession, paths: TablePaths, grace_days: int, output_dir: str | None = None) -> DataFrame:
    """Issues of a subscription export; the affected rows are written to a quarantine table."""
    export = read_table(spark, paths.subscriptions)
    path = posixpath.join(output_root(spark, output_dir), "quarantine", inputs_tag(paths.names()), f"grace{grace_days}")
    return issue_counts(write_replacing(affected_rows(export, grace_days), path), export)


def silent_subscribers(spark: SparkSession, paths: TablePaths, params: ReportParams, output_dir: str | None = None) -> DataFrame:
    """Write the contact list of the period's last day (replaced on a rerun) and return it."""
    day = params.period_end
    usable = usable_sessions(scan_sessions(spark, paths.viewer_sessions, read_table(spark, paths.view_countries), day,
                                           params.history_start), day)
    path = posixpath.join(output_root(spark, output_dir), "silent_subscribers", inputs_tag(paths.names(), params.history_start),
                          f"{day:%Y%m%d}")
    return write_replacing(terms.silent_subscribers(scan_subscribers(spark, paths.subscriptions), usable, day), path)


def viewer_reach(spark: SparkSession, paths: TablePaths, history_start=DEFAULT_HISTORY_START, output_dir: str | None = None,
                 since: dt.date | str | None = None) -> DataFrame:
    """Store a summary of each day's viewers up to the latest period end, and answer all periods from the summaries.

    ``since`` leaves the summaries of earlier days as they are and reads no earlier session.
    """
    periods = read_report_periods(spark, paths.report_periods)
    last = periods.agg(F.max("period_end")).first()[0]
    if last is None:
        raise ValueError("At least one report period is needed")
    loaded = scan_sessions(spark, paths.viewer_sessions, read_table(spark, paths.view_countries), last, since or history_start)
    path = posixpath.join(output_root(spark, output_dir), "daily_reach", inputs_tag(paths.names(), history_start))
    reach.daily_reach(loaded).repartition(spark.sparkContext.defaultParallelism, "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if since else "static").partitionBy("day").parquet(path)
    return reach.viewer_reach(spark.read.schema(reach.DAILY_REACH).parquet(path), periods)


def multi_period_report(
    spark: SparkSession,
    paths: TablePaths,
    periods: Sequence[ReportPeriod] | None = None,
    history_start=DEFAULT_HISTORY_START,
    output_dir: str | None = None,
) -> DataFrame:
    """The report of every period in one job over one load of the sessions (up to the latest end).

    ``periods`` defaults to the rows of the report-periods table. Periods with an empty cohort or
    with nobody who tried and failed give no rows. One partition per period; a rerun over the same tables
    replaces all of them, so a period that has become empty leaves no old rows.
    """
    if periods is None:
        periods = read_report_periods(spark, paths.report_periods)
    with ChurnReport.from_tables(spark, paths, periods, history_start, durable=True) as report:
        usable = report.zero_split.where((F.col("total") > 0) & (F.col("failed") > 0)).select("period_id")
        rows = all_metric_rows(report).join(usable, "period_id", "left_semi")
        path = posixpath.join(output_root(spark, output_dir), "metrics_by_period", inputs_tag(paths.names(), history_start))
        written = write_replacing(rows.repartition("period_id"), path, partition_by="period_id")
    return written.select(
        F.col("period_id").cast("bigint").alias("period_id"), *METRIC_COLUMNS)


def _comparison(report: ChurnReport, rows: DataFrame, name: str, output_dir: str | None, *inputs: object) -> DataFrame:
    """Write a comparison of few rows, so that the report behind it can be released. Replaced on a rerun."""
    path = posixpath.join(output_root(report.spark, output_dir), name, inputs_tag(*inputs))
    return write_replacing(rows.coalesce(1), path)


def multi_grace_report(spark: SparkSession, paths: TablePaths, params: ReportParams, output_dir: str | None = None) -> DataFrame:
    """Cohort and viewing figures of one period under the 30, 60 and 90-day grace lengths, as far as present, in one job."""
    graces = [g for g in available_graces(scan_subscribers(spark, paths.subscriptions).columns) if g in COMPARED_GRACES]
    periods = [ReportPeriod(g, params.period_start, params.period_end, g) for g in graces]
    with ChurnReport.from_tables(spark, paths, periods, params.history_start, durable=True) as report:
        win = report.viewing_buckets.groupBy("period_id").agg(
            F.sum(F.when(F.col("bucket") == "No viewing", F.col("win_customers"))).cast("bigint").alias("win_none"),
            F.sum(F.when(F.col("bucket") == ">10 min", F.col("win_customers"))).cast("bigint").alias("win_over_10"))
        rows = report.cohort_size.join(report.zero_split, "period_id").join(win, "period_id").select(
            F.col("period_id").cast("int").alias("grace_days"), "customers", "subscription_rows", "zero", "failed", "nosess",
            "win_none", "win_over_10")
        return _comparison(report, rows, "graces", output_dir, paths.names(), params)


def period_trend(
    spark: SparkSession,
    paths: TablePaths,
    periods: Sequence[ReportPeriod] | None = None,
    history_start=DEFAULT_HISTORY_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Headline figures of every report period side by side (a period with an empty cohort gives zeros)."""
    if periods is None:
        periods = read_report_periods(spark, paths.report_periods)
    run = periods.semanticHash() if isinstance(periods, DataFrame) else periods
    with ChurnReport.from_tables(spark, paths, periods, history_start, durable=True) as report:
        rows = report.zero_split.join(report.viewing_rollup.select("period_id", "any_over_10"), "period_id").join(
            report.login_rollup.select("period_id", "over_90"), "period_id").select(
            "period_id", "total", "zero", "failed", "nosess", "any_over_10", "over_90", "zero_share")
        return _comparison(report, rows, "trend", output_dir, paths.names(), history_start, run)


CUSTOMER_FACT_COLUMNS = ["cid", "win_mins", "any_mins", "any_bucket", "wtype", "no_viewing", "tried", "attempts",
                         "primary", "failed_sessions"]


def customer_fact_frame(report: ChurnReport) -> DataFrame:
    """One row per (period, cohort customer): viewing, no-viewing status, tries and main cause."""
    return report.status.select(
        "period_id", "cid",
        (F.col("win_ms") / F.lit(60000.0)).alias("win_mins"),
        (F.col("any_ms") / F.lit(60000.0)).alias("any_mins"),
        labels.expr(labels.viewing_bucket("any_ms")).alias("any_bucket"),
        labels.expr(labels.viewing_pattern("win_ms", "out_ms")).alias("wtype"),
        "no_viewing", "tried", "attempts", "primary",
        F.col("failed_sessions").cast("bigint").alias("failed_sessions"))


def customer_facts(spark: SparkSession, paths: TablePaths, params: ReportParams, output_dir: str | None = None
                   ) -> DataFrame:
    """Write the customer fact table of one period (replaced on rerun) and return it."""
    with ChurnReport.single(spark, paths, params, durable=True) as report:
        path = posixpath.join(output_root(spark, output_dir), "customer_facts",
                              inputs_tag(paths.names(), params.history_start), _run_name(report))
        return write_replacing(customer_fact_frame(report).select(*CUSTOMER_FACT_COLUMNS), path)


def period_dim(report_periods: DataFrame) -> DataFrame:
    """Labels of each report period. A period that ends before it starts fails the job."""
    s, e = F.col("period_start"), F.col("period_end")
    full = (F.dayofmonth(s) == 1) & (e == F.last_day(e)) & (F.trunc(s, "month") == F.trunc(e, "month"))
    span = F.concat_ws(" to ", F.date_format(s, "d MMM yyyy"), F.date_format(e, "d MMM yyyy"))
    checked = F.when(e < s, F.raise_error(F.lit("period_end is before period_start"))).otherwise(F.lit(True))
    return report_periods.where(checked).select(
        F.col("period_id").cast("bigint").alias("period_id"),
        full.alias("full_month"),
        F.when(full, F.date_format(e, "MMMM yyyy")).otherwise(span).alias("long_label"),
        F.when(full, F.date_format(e, "MMM yyyy")).otherwise(span).alias("short_label"),
        F.when(full, F.date_format(e, "MMMyyyy")).otherwise(
            F.concat_ws("-", F.date_format(s, "yyyyMMdd"), F.date_format(e, "yyyyMMdd"))).alias("file_tag"),
        F.date_format(e, "d MMM").alias("cut_label"),
        F.concat(F.col("grace_days").cast("string"), F.lit("-day")).alias("grace_label"),
    )


__all__ = [
    "all_metric_rows", "churn_report", "report_change", "export_check", "multi_period_report",
    "multi_grace_report", "period_trend", "customer_facts", "customer_fact_frame", "period_dim",
]
