"""The report plan: every intermediate frame of a churn report, for one or many periods at once.

``ChurnReport`` wires the operators together lazily. Nothing is executed until a caller runs an
action on one of its frames. All frames carry ``period_id`` (and most ``period_end``), so a set of
report periods is computed by one job over one load of the sessions.

Data flow::

    subscriptions --(flags, status, churn date per period)--> cohort --> customers (period, cid)
    sessions --(source filter up to the latest period end)--> loaded
        --(filter of cohort customers)--(map-side pre-aggregation)--> facts (viewer, day, flags)
    customers LEFT JOIN facts ON cid = viewer AND day <= period_end --> joined
        --> flags (period, cid, session flags) --> activity (period, cid)
        --> no-viewing / tried / primary cause --> status
    cohort JOIN status(no_viewing) --> nvd (profile rows)
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import cohort as co
from churnlens.operators import derived as dv
from churnlens.operators import failures as fl
from churnlens.operators import noview as nvw
from churnlens.operators import viewing as vw
from churnlens.params import DEFAULT_HISTORY_START, ReportParams, ReportPeriod
from churnlens.plans.storage import remove_table, write_replacing
from churnlens.sources.sessions import scan_sessions
from churnlens.sources.subscriptions import scan_subscribers
from churnlens.sources.tables import TablePaths, read_table


class ChurnReport:
    """All frames of the churn report for ``periods``.

    ``loaded_sessions`` must be the sessions that passed the source filter up to (at least) the
    latest period end; each period only uses sessions dated on or before its own end.
    """

    def __init__(
        self,
        subscriptions: DataFrame,
        loaded_sessions: DataFrame,
        periods: Sequence[ReportPeriod] | DataFrame,
        payment_methods: DataFrame,
        error_causes: DataFrame,
        cache: bool = True,
        durable: bool = False,
    ) -> None:
        if not isinstance(periods, DataFrame) and not periods:
            raise ValueError("At least one report period is needed")
        self.spark: SparkSession = subscriptions.sparkSession
        self.subscriptions = subscriptions
        self.loaded = loaded_sessions
        self._periods = periods
        self.payment_methods = payment_methods
        self.error_causes = error_causes
        self._cache = cache
        self._durable = durable
        self._kept: list[DataFrame] = []
        self._written: list[str] = []

    def _keep(self, df: DataFrame, durable: bool = False) -> DataFrame:
        """Persist a compact frame that many figures share (memory, spilling to disk).

        Persisting is lazy: the first action fills it. Later figures see it as a leaf, which keeps
        their plans small; a lost executor's blocks are recomputed from lineage. For a report built
        with ``durable=True``, frames marked ``durable`` (those whose lineage reaches back to the
        whole session log) are instead written at once as a parquet table into this application's
        folder under the cluster's checkpoint folder, when the session has one, and read back from
        there, so losing an executor never rescans the log.
        """
        if durable and self._durable:
            folder = self.spark.sparkContext.getCheckpointDir()
            if folder:
                self._written.append(posixpath.join(folder, f"report-{uuid.uuid4().hex}"))
                return write_replacing(df, self._written[-1])
        if self._cache:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept.append(df)
        return df

    def release(self) -> None:
        """Drop the frames this report persisted and delete the tables it wrote for itself.

        Figures of a durable report must have been written or collected by then.
        """
        while self._kept:
            self._kept.pop().unpersist()
        while self._written:
            remove_table(self.spark, self._written.pop())

    def __enter__(self) -> "ChurnReport":
        return self

    def __exit__(self, *failure) -> None:
        self.release()

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        paths: TablePaths,
        periods: Sequence[ReportPeriod] | DataFrame,
        history_start=DEFAULT_HISTORY_START,
        durable: bool = False,
        cache: bool = True,
    ) -> "ChurnReport":
        """Read the input tables; the sessions are loaded once for the latest period end."""
        if isinstance(periods, DataFrame):
            bounds = co.period_bounds(periods)
            graces, ends = sorted(bounds), [hi for _, hi in bounds.values()]
        else:
            graces, ends = sorted({p.grace_days for p in periods}), [p.end for p in periods]
        if not ends:
            raise ValueError("At least one report period is needed")
        subs, last_end = scan_subscribers(spark, paths.subscriptions, graces), max(ends)
        loaded = scan_sessions(spark, paths.viewer_sessions, read_table(spark, paths.view_countries), last_end,
                               history_start)
        return cls(subs, loaded, periods, read_table(spark, paths.payment_methods),
                   read_table(spark, paths.error_causes), cache=cache, durable=durable)

    @classmethod
    def single(cls, spark: SparkSession, paths: TablePaths, params: ReportParams,
               durable: bool = False, cache: bool = True) -> "ChurnReport":
        return cls.from_tables(spark, paths, [params.period], params.history_start, durable, cache)

    # ---- cohort ------------------------------------------------------------------------------
    @cached_property
    def periods(self) -> DataFrame:
        if isinstance(self._periods, DataFrame):
            return self._periods
        return co.periods_frame(self.spark, self._periods)

    @cached_property
    def cohort(self) -> DataFrame:
        return self._keep(co.churn_cohort(self.subscriptions, self._periods))

    @cached_property
    def customers(self) -> DataFrame:
        return co.cohort_customers(self.cohort)

    @cached_property
    def cohort_size(self) -> DataFrame:
        return co.cohort_size(self.cohort, self.customers, self.periods)

    # ---- viewing -----------------------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        return vw.session_day_facts(vw.sessions_of(self.loaded, self.customers))

    @cached_property
    def joined(self) -> DataFrame:
        return vw.customer_session_join(self.customers, self.facts)

    @cached_property
    def flags(self) -> DataFrame:
        return self._keep(vw.customer_flags(self.joined), durable=True)

    @cached_property
    def activity(self) -> DataFrame:
        return self._keep(vw.customer_activity(self.flags))

    @cached_property
    def viewing(self) -> DataFrame:
        return vw.customer_viewing(self.activity)

    @cached_property
    def window_split(self) -> DataFrame:
        return vw.window_split(self.cohort, self.facts)

    @cached_property
    def viewing_buckets(self) -> DataFrame:
        return vw.viewing_buckets(self.viewing, self.periods)

    @cached_property
    def viewing_patterns(self) -> DataFrame:
        return vw.viewing_patterns(self.viewing, self.periods)

    # ---- no viewing --------------------------------------------------------------------------
    @cached_property
    def no_viewing(self) -> DataFrame:
        return nvw.no_viewing_customers(self.activity)

    @cached_property
    def cause_counts(self) -> DataFrame:
        return self._keep(fl.cause_counts(self.flags, self.no_viewing, self.error_causes))

    @cached_property
    def status(self) -> DataFrame:
        return self._keep(nvw.customer_status(self.activity, fl.primary_of(self.cause_counts)))

    @cached_property
    def nvd(self) -> DataFrame:
        return nvw.no_viewing_subscriptions(self.cohort, self.status)

    @cached_property
    def no_viewing_sessions(self) -> DataFrame:
        return nvw.no_viewing_sessions(vw.sessions_of(self.loaded, self.no_viewing), self.no_viewing)

    @cached_property
    def zero_split(self) -> DataFrame:
        return nvw.zero_split(self.status, self.periods)

    @cached_property
    def raw_session_totals(self) -> DataFrame:
        return nvw.raw_session_totals(self.status, self.periods)

    @cached_property
    def login_recency(self) -> DataFrame:
        return nvw.login_recency(self.nvd, self.periods)

    @cached_property
    def no_viewing_by_country(self) -> DataFrame:
        return nvw.no_viewing_by_country(self.nvd, self.zero_split)

    @cached_property
    def country_normalised(self) -> DataFrame:
        return nvw.country_normalised(self.no_viewing_by_country, self.zero_split)

    @cached_property
    def payment_by_tried(self) -> DataFrame:
        return nvw.payment_by_tried(self.nvd)

    @cached_property
    def payment_total(self) -> DataFrame:
        return nvw.payment_total(self.payment_by_tried, self.payment_methods)

    @cached_property
    def offer_mix(self) -> DataFrame:
        return nvw.offer_mix(self.nvd)

    @cached_property
    def subscription_age(self) -> DataFrame:
        return nvw.subscription_age(self.nvd, self.periods)

    # ---- failures ----------------------------------------------------------------------------
    @cached_property
    def error_classifier(self) -> DataFrame:
        return fl.error_classifier(self.no_viewing_sessions)

    @cached_property
    def retry_buckets(self) -> DataFrame:
        return fl.retry_buckets(self.status, self.periods)

    @cached_property
    def startup_per_customer(self) -> DataFrame:
        return self._keep(fl.startup_per_customer(self.flags, self.no_viewing))

    @cached_property
    def startup_flags(self) -> DataFrame:
        return fl.startup_flags(self.startup_per_customer)

    @cached_property
    def primary_cause(self) -> DataFrame:
        return fl.primary_cause(self.status)

    @cached_property
    def cause_by_country(self) -> DataFrame:
        return fl.cause_by_country(self.primary_cause)

    @cached_property
    def cause_summary(self) -> DataFrame:
        return fl.cause_summary(self.cause_by_country, self.error_causes)

    def cause_top_countries(self, k: int = 4) -> DataFrame:
        return fl.cause_top_countries(self.cause_summary, k)

    # ---- derived figures ---------------------------------------------------------------------
    @cached_property
    def viewing_rollup(self) -> DataFrame:
        return dv.viewing_rollup(self.viewing_buckets, self.viewing_patterns, self.zero_split, self.periods)

    @cached_property
    def login_rollup(self) -> DataFrame:
        return dv.login_rollup(self.login_recency, self.zero_split, self.periods)

    @cached_property
    def retry_rollup(self) -> DataFrame:
        return dv.retry_rollup(self.retry_buckets, self.raw_session_totals, self.zero_split, self.periods)

    @cached_property
    def channel_rates(self) -> DataFrame:
        return dv.channel_rates(self.payment_total, self.periods)

    @cached_property
    def payment_tried_rate(self) -> DataFrame:
        return dv.payment_tried_rate(self.payment_total, self.zero_split)

    @cached_property
    def small_sample_outlier(self) -> DataFrame:
        return dv.small_sample_outlier(self.payment_total, self.channel_rates)

    @cached_property
    def payment_overlap(self) -> DataFrame:
        return dv.payment_overlap(self.payment_by_tried, self.zero_split, self.periods)

    @cached_property
    def country_top_n_other(self) -> DataFrame:
        return dv.country_top_n_other(self.country_normalised, self.zero_split)

    @cached_property
    def country_concentration(self) -> DataFrame:
        return dv.country_concentration(self.country_normalised, self.zero_split, self.periods)

    @cached_property
    def payment_top_n(self) -> DataFrame:
        return dv.payment_top_n(self.payment_total, self.payment_by_tried)

    @cached_property
    def top_partners(self) -> DataFrame:
        return dv.top_partners(self.payment_total, self.zero_split)

    @cached_property
    def age_peak(self) -> DataFrame:
        return dv.age_peak(self.subscription_age, self.zero_split, self.periods)

    @cached_property
    def direct_indirect(self) -> DataFrame:
        return dv.direct_indirect(self.offer_mix, self.periods)

    @cached_property
    def repeat_hotspots(self) -> DataFrame:
        return dv.repeat_hotspots(self.cause_by_country)

    @cached_property
    def root_cause_table(self) -> DataFrame:
        return dv.root_cause_table(self.cause_summary, self.error_causes, self.periods)

    @cached_property
    def segment_summary(self) -> DataFrame:
        return dv.segment_summary(self.cause_summary, self.zero_split)

    @cached_property
    def action_triggers(self) -> DataFrame:
        return dv.action_triggers(self.cause_summary, self.error_causes, self.periods)

    @cached_property
    def narrative_flags(self) -> DataFrame:
        return dv.narrative_flags(self.cohort_size, self.zero_split, self.login_rollup, self.channel_rates,
                                  self.age_peak, self.direct_indirect, self.retry_rollup, self.raw_session_totals)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return dv.reconciliation(self.viewing_buckets, self.viewing_patterns, self.zero_split, self.login_recency,
                                 self.cause_summary, self.retry_buckets, self.periods)
