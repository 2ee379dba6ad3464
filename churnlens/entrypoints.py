"""Ready-to-run jobs over a folder of input tables: one function per report figure or job.

Every function takes ``(spark, tables_dir)`` and optional ``ReportParams``; ``tables_dir`` holds
``subscriptions.parquet``, ``viewer_sessions.parquet``, ``view_countries.parquet``,
``payment_methods.parquet``, ``error_causes.parquet`` and ``report_periods.parquet``. Without
parameters the example run is used (see :class:`churnlens.params.ReportParams`). Each returns a
lazy DataFrame, except the jobs that write files (report, facts, stream), which return the
written table.
"""

from __future__ import annotations

import posixpath
import weakref
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import content, failure_history, followup, retention, terms
from churnlens.operators import error_patterns as patterns
from churnlens.operators import loss_factors as factors
from churnlens.operators import noview as noview_ops
from churnlens.operators import viewing as viewing_ops
from churnlens.operators.export_changes import export_changes as changed_rows
from churnlens.operators.parallel_streams import parallel_streams as streams_at_once
from churnlens.operators.segments import segment_rates as rates_by_segment
from churnlens.params import DEFAULT_HISTORY_START, LATEST_MONTH, ReportParams
from churnlens.plans import jobs
from churnlens.plans.outputs import for_one_period
from churnlens.plans.report import ChurnReport
from churnlens.plans.storage import inputs_tag, output_root
from churnlens.sources import sessions as src_sessions
from churnlens.sources import subscriptions as src_subs
from churnlens.sources.tables import TablePaths, read_table
from churnlens.streaming import load_sessions_stream, start_outage_alerts, update_playback_health
from churnlens.streaming import outage_alerts as current_alerts


def _paths(tables_dir: str) -> TablePaths:
    return TablePaths.from_folder(tables_dir)


def _subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src_subs.scan_subscribers(spark, _paths(tables_dir).subscriptions)


#: Reports whose figure is no longer in use.
_unused: list[ChurnReport] = []


def _of_report(spark: SparkSession, tables_dir: str, params: ReportParams | None,
               figure: Callable[[ChurnReport], DataFrame]) -> DataFrame:
    """One figure of a report that reads the session log once.

    The report keeps what it persisted for as long as the caller keeps the figure; it is released before the next one.
    """
    release_figures()
    report = ChurnReport.single(spark, _paths(tables_dir), params or ReportParams())
    frame = figure(report)
    weakref.finalize(frame, _unused.append, report).atexit = False
    return frame


def release_figures() -> None:
    """Drop what was persisted for figures that are no longer in use."""
    while _unused:
        _unused.pop().release()


def _figure(spark, tables_dir, params, figure: str, attr: str | None = None) -> DataFrame:
    return _of_report(spark, tables_dir, params, lambda report: for_one_period(getattr(report, attr or figure), figure))


# ---- sources ------------------------------------------------------------------------------------
def scan_subscribers(spark: SparkSession, tables_dir: str, params: ReportParams | None = None) -> DataFrame:
    """The subscription export with declared types; fails early when the grace columns are missing."""
    p = params or ReportParams()
    return src_subs.scan_subscribers(spark, _paths(tables_dir).subscriptions, p.grace_days)


def scan_sessions(spark: SparkSession, tables_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Sessions of the history range up to the period end that pass the source filter."""
    p = params or ReportParams()
    paths = _paths(tables_dir)
    return src_sessions.scan_sessions(spark, paths.viewer_sessions, read_table(spark, paths.view_countries),
                                      p.period_end, p.history_start)


def grace_unpivot(spark: SparkSession, tables_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Status and churn date of every grace length as long rows."""
    return src_subs.grace_unpivot(src_subs.scan_subscribers(spark, _paths(tables_dir).subscriptions))


def sessions_stream_load(spark: SparkSession, tables_dir: str, params: ReportParams | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Load the session log incrementally into a session table; reruns pick up only new files."""
    paths = _paths(tables_dir)
    root = output_root(spark, output_dir)
    history = params.history_start if params else DEFAULT_HISTORY_START
    tag = inputs_tag(paths.viewer_sessions, history)
    return load_sessions_stream(
        spark, paths.viewer_sessions, read_table(spark, paths.view_countries),
        posixpath.join(root, "session_table", tag), posixpath.join(root, "session_table_checkpoint", tag),
        history)


# ---- cohort and viewing -------------------------------------------------------------------------
def churn_cohort(spark, tables_dir, params=None):
    """Churned subscription rows of the period."""
    return _figure(spark, tables_dir, params, "churn_cohort", "cohort")


def cohort_size(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "cohort_size")


def usable_sessions(spark, tables_dir, params=None):
    """Loaded sessions up to the period end with a viewer and an asset id, play time in minutes."""
    p = params or ReportParams()
    return viewing_ops.usable_sessions(scan_sessions(spark, tables_dir, p), p.period_end)


def window_split(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "window_split")


def customer_viewing(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "viewing")


def viewing_buckets(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "viewing_buckets")


def viewing_patterns(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "viewing_patterns")


def viewing_rollup(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "viewing_rollup")


def zero_split(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "zero_split")


# ---- no-viewing group ---------------------------------------------------------------------------
def no_viewing_customers(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "no_viewing")


def no_session_customers(spark, tables_dir, params=None):
    return _of_report(spark, tables_dir, params, lambda report: for_one_period(
        noview_ops.no_session_customers(report.status), "no_viewing"))


def no_viewing_sessions(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "no_viewing_sessions")


def no_viewing_subscriptions(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "nvd")


def raw_session_totals(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "raw_session_totals")


def login_recency(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "login_recency")


def login_rollup(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "login_rollup")


def no_viewing_by_country(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "no_viewing_by_country")


def country_normalised(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "country_normalised")


def country_top_n_other(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "country_top_n_other")


def country_concentration(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "country_concentration")


def payment_by_tried(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "payment_by_tried")


def payment_total(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "payment_total")


def payment_top_n(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "payment_top_n")


def top_partners(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "top_partners")


def channel_rates(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "channel_rates")


def payment_tried_rate(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "payment_tried_rate")


def small_sample_outlier(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "small_sample_outlier")


def payment_overlap(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "payment_overlap")


def offer_mix(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "offer_mix")


def direct_indirect(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "direct_indirect")


def subscription_age(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "subscription_age")


def age_peak(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "age_peak")


# ---- failures -----------------------------------------------------------------------------------
def error_classifier(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "error_classifier")


def retry_buckets(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "retry_buckets")


def retry_rollup(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "retry_rollup")


def startup_flags(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "startup_flags")


def cause_counts(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "cause_counts")


def primary_cause(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "primary_cause")


def cause_by_country(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "cause_by_country")


def cause_summary(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "cause_summary")


def cause_top_countries(spark, tables_dir, params=None, k: int = 4):
    return _of_report(spark, tables_dir, params, lambda report: for_one_period(
        report.cause_top_countries(k), "cause_top_countries"))


def repeat_hotspots(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "repeat_hotspots")


def root_cause_table(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "root_cause_table")


def segment_summary(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "segment_summary")


def action_triggers(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "action_triggers")


def narrative_flags(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "narrative_flags")


def reconciliation(spark, tables_dir, params=None):
    return _figure(spark, tables_dir, params, "reconciliation")


# ---- around the churn date ----------------------------------------------------------------------
def winback(spark, tables_dir, params=None):
    """Churned customers who came back, by payment method and offer (October 2026 by default)."""
    return _of_report(
        spark, tables_dir, params or LATEST_MONTH,
        lambda report: followup.winback(report.cohort, report.subscriptions))


def viewing_decay(spark, tables_dir, params=None):
    """Weekly play time of churned customers before they left (October 2026 by default)."""
    p = params or LATEST_MONTH
    return _of_report(spark, tables_dir, p, lambda report: followup.viewing_decay(
        report.cohort, usable_sessions(spark, tables_dir, p)))


def failure_devices(spark, tables_dir, params=None):
    """Failed sessions of the no-viewing group by device and delivery edge (October 2026 by default)."""
    return _of_report(
        spark, tables_dir, params or LATEST_MONTH,
        lambda report: followup.failure_devices(report.loaded, report.no_viewing))


def plan_switch(spark, tables_dir, params=None):
    """Offers and payment methods that churned customers move to when they come back."""
    return _of_report(
        spark, tables_dir, params or LATEST_MONTH,
        lambda report: followup.plan_switch(report.cohort, report.subscriptions))


def segment_rates(spark, tables_dir, params=None):
    """Share of churned customers who never watched, by country, payment method and offer with all subtotals."""
    return _of_report(
        spark, tables_dir, params or LATEST_MONTH,
        lambda report: rates_by_segment(report.cohort, report.status).drop("period_id"))


# ---- subscription terms (October 2026 by default) -------------------------------------------------
def term_viewing(spark, tables_dir, params=None):
    """Play time and active days of every subscription term."""
    p = params or LATEST_MONTH
    return terms.term_viewing(_subscriptions(spark, tables_dir), usable_sessions(spark, tables_dir, p), p.period_end)


def viewer_match(spark, tables_dir, params=None):
    """Subscribers without a session and viewers without a subscription, month by month."""
    p = params or LATEST_MONTH
    return terms.viewer_match(_subscriptions(spark, tables_dir), usable_sessions(spark, tables_dir, p), p.history_start,
                              p.period_end)


def silent_subscribers(spark, tables_dir, params=None, output_dir=None):
    """The contact list of the period's last day: subscribers who have not logged in for two weeks."""
    return jobs.silent_subscribers(spark, _paths(tables_dir), params or LATEST_MONTH, output_dir)


def export_changes(spark, tables_dir, params=None):
    """Rows that the subscription export added, removed or kept against the one before."""
    return changed_rows(_subscriptions(spark, tables_dir), src_subs.scan_subscribers(
        spark, _paths(tables_dir).subscriptions_before))


# ---- playback of all viewers (October 2026 by default) --------------------------------------------
def failure_change(spark, tables_dir, params=None):
    """For each failed session, whether device or delivery edge had changed since playback last worked."""
    return failure_history.failure_change(scan_sessions(spark, tables_dir, params or LATEST_MONTH))


def failure_runs(spark, tables_dir, params=None):
    """Failed sessions in a row and the time until playback worked again."""
    return failure_history.failure_runs(scan_sessions(spark, tables_dir, params or LATEST_MONTH))


def error_patterns(spark, tables_dir, params=None):
    """Patterns of the playback errors that no known cause covers, from the session log and the stream log."""
    sessions = scan_sessions(spark, tables_dir, params or LATEST_MONTH)
    return patterns.error_patterns(patterns.unknown_errors(sessions).unionAll(
        patterns.unknown_errors(read_table(spark, _paths(tables_dir).stream_log))))


def parallel_streams(spark, tables_dir, params=None):
    """Streams that each viewer runs at the same time, and whether the viewer churned."""
    return _of_report(
        spark, tables_dir, params or LATEST_MONTH,
        lambda report: streams_at_once(read_table(spark, _paths(tables_dir).stream_log), report.cohort))


def viewer_reach(spark, tables_dir, params=None, output_dir=None, since=None):
    """Distinct viewers of each report period by country, from stored daily summaries."""
    history = params.history_start if params else DEFAULT_HISTORY_START
    return jobs.viewer_reach(spark, _paths(tables_dir), history, output_dir, since)


def outage_alerts(spark, tables_dir, params=None, output_dir=None):
    """Bring the alert table up to date with new files of the stream log and return the alerts that hold."""
    paths, root = _paths(tables_dir), output_root(spark, output_dir)
    tag = inputs_tag(paths.stream_log)
    table = posixpath.join(root, "outage_alerts", tag)
    start_outage_alerts(spark, paths.stream_log, table, posixpath.join(root, "outage_alerts_checkpoint", tag)).awaitTermination()
    return current_alerts(spark, table)


# ---- content and retention (October 2026 by default) ---------------------------------------------
def genre_viewing(spark, tables_dir, params=None):
    """Play time by genre of churned customers against all other viewers."""
    return _of_report(
        spark, tables_dir, params or LATEST_MONTH,
        lambda report: content.genre_viewing(
            report.cohort, report.loaded, read_table(spark, _paths(tables_dir).catalogue)))


def last_titles(spark, tables_dir, params=None):
    """The titles after which churned customers watched nothing more."""
    return _of_report(
        spark, tables_dir, params or LATEST_MONTH,
        lambda report: content.last_titles(
            report.cohort, report.loaded, read_table(spark, _paths(tables_dir).catalogue)))


def signup_retention(spark, tables_dir, params=None):
    """Share of each month's new customers who still watch in later months."""
    p = params or LATEST_MONTH
    subscriptions = src_subs.scan_subscribers(spark, _paths(tables_dir).subscriptions)
    return retention.signup_retention(subscriptions, usable_sessions(spark, tables_dir, p), p)


def churn_risk(spark, tables_dir, params=None):
    """Risk that each subscription whose term is ending churns."""
    p = params or LATEST_MONTH
    subscriptions = src_subs.scan_subscribers(spark, _paths(tables_dir).subscriptions, p.grace_days)
    return retention.churn_risk(subscriptions, usable_sessions(spark, tables_dir, p), p)


def loss_factors(spark, tables_dir, params=None):
    """Warning signs that customers who left showed more often than similar ones who stayed."""
    p = params or LATEST_MONTH
    return factors.loss_factors(_subscriptions(spark, tables_dir), scan_sessions(spark, tables_dir, p), p)


def playback_health(spark, tables_dir, params=None, output_dir=None):
    """Bring the daily table of failed playback up to date with new session files."""
    paths, root = _paths(tables_dir), output_root(spark, output_dir)
    history = params.history_start if params else DEFAULT_HISTORY_START
    tag = inputs_tag(paths.viewer_sessions, history)
    return update_playback_health(
        spark, paths.viewer_sessions, read_table(spark, paths.view_countries),
        posixpath.join(root, "playback_health", tag), posixpath.join(root, "playback_health_checkpoint", tag), history)


# ---- whole jobs ---------------------------------------------------------------------------------
def churn_report(spark, tables_dir, params=None, output_dir=None):
    """Run the whole report for one period and write its metric rows."""
    return jobs.churn_report(spark, _paths(tables_dir), params or ReportParams(), output_dir)


def report_change(spark, tables_dir, earlier=None, later=None, output_dir=None):
    """Every report figure of two periods side by side (September and October 2026 by default)."""
    return jobs.report_change(spark, _paths(tables_dir), earlier or ReportParams("2026-09-01", "2026-09-30", 90),
                              later or LATEST_MONTH, output_dir)


def export_check(spark, tables_dir, params=None, output_dir=None):
    """Rows of the subscription export that would drop out of a report or distort it, by issue."""
    return jobs.export_check(spark, _paths(tables_dir), (params or ReportParams()).grace_days, output_dir)


def multi_period_report(spark, tables_dir, params=None, output_dir=None):
    """Run the report for every row of the report-periods table in one job."""
    history = params.history_start if params else DEFAULT_HISTORY_START
    return jobs.multi_period_report(spark, _paths(tables_dir), None, history, output_dir)


def multi_grace_report(spark, tables_dir, params=None):
    return jobs.multi_grace_report(spark, _paths(tables_dir), params or ReportParams())


def period_trend(spark, tables_dir, params=None):
    history = params.history_start if params else DEFAULT_HISTORY_START
    return jobs.period_trend(spark, _paths(tables_dir), None, history)


def period_dim(spark, tables_dir, params=None):
    return jobs.period_dim(read_table(spark, _paths(tables_dir).report_periods))


def customer_facts(spark, tables_dir, params=None, output_dir=None):
    return jobs.customer_facts(spark, _paths(tables_dir), params or ReportParams(), output_dir)
