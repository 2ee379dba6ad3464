"""The no-viewing group: who never played, who tried and failed, and the profile of their subscriptions.

A customer is in the no-viewing group when the total play time is exactly zero. Customers count
once in each group any of their churned subscription rows falls in, so group counts may add up to
more than the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.functions import vocab
from churnlens.operators.cohort import COHORT_COLUMNS, PERIOD_KEYS


def ordered_rows(periods: DataFrame, name: str, values: list[str]) -> DataFrame:
    """Per period one row per label with its 1-based order: (period_id, ord, <name>)."""
    structs = ", ".join(f"named_struct('ord', {i}, {L.sql_text(name)}, {L.sql_text(v)})"
                        for i, v in enumerate(values, 1))
    return periods.selectExpr("period_id", f"inline(array({structs}))")


def no_viewing_customers(activity: DataFrame) -> DataFrame:
    """Customers whose total play time is exactly 0 (a negative total is not included)."""
    return activity.where("any_ms = 0").select(*PERIOD_KEYS, "cid")


def customer_status(activity: DataFrame, primary: DataFrame) -> DataFrame:
    """Per (period, customer): viewing totals plus no_viewing, tried, attempts, primary, failed_sessions."""
    a = activity.join(primary.select("period_id", "cid", "primary"), ["period_id", "cid"], "left")
    return a.selectExpr(
        *PERIOD_KEYS, "cid", "win_ms", "out_ms", "any_ms", "min_country",
        "any_ms = 0 AS no_viewing",
        "any_ms = 0 AND sessions > 0 AS tried",
        "CAST(CASE WHEN any_ms = 0 THEN sessions ELSE 0 END AS BIGINT) AS attempts",
        "CASE WHEN any_ms = 0 AND sessions > 0 THEN coalesce(primary, 'other') END AS primary",
        "CASE WHEN any_ms = 0 AND sessions > 0 THEN zero_play_sessions END AS failed_sessions",
        "CASE WHEN any_ms = 0 THEN missing_sessions END AS missing_sessions",
        "CASE WHEN any_ms = 0 THEN missing_ms END AS missing_ms",
    )


def no_viewing_subscriptions(cohort: DataFrame, status: DataFrame) -> DataFrame:
    """Cohort rows of no-viewing customers with ``tried`` 1/0 (same value on all rows of a customer)."""
    nv = status.where("no_viewing").selectExpr("period_id", "cid", "CAST(tried AS INT) AS tried")
    return cohort.join(nv, ["period_id", "cid"], "inner").select(*PERIOD_KEYS, *COHORT_COLUMNS, "tried")


def no_viewing_sessions(loaded: DataFrame, nv: DataFrame) -> DataFrame:
    """Row-level loaded sessions (up to each period's end) of the no-viewing customers, with flags.

    The join key is the viewer id; the no-viewing side is an aggregate whose size the adaptive
    planner measures at run time before choosing a broadcast or a shuffle join.
    """
    n = nv.selectExpr("cid AS nv_cid", "period_id", "period_end AS nv_end")
    j = loaded.join(n, F.expr("viewerId = nv_cid AND to_date(startdate) <= nv_end"), "inner")
    return j.selectExpr(
        "period_id", "viewerId", "startdate", "asset_id", "playingunixtimems", "country", "errorlist",
        "startuperror",
        f"{L.zero_play('playingunixtimems')} AS zero_play",
        f"{L.missing_text('asset_id')} AS missing_asset",
    )


def no_session_customers(status: DataFrame) -> DataFrame:
    """No-viewing customers with no loaded session at all up to the period end (a true anti join)."""
    return status.where("no_viewing AND attempts = 0").select(*PERIOD_KEYS, "cid")


def zero_split(status: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period: total, zero (any bucket 'No viewing'), failed, nosess = zero - failed, watched, shares."""
    agg = status.groupBy("period_id").agg(
        F.expr("count(1) AS total"), F.expr("count_if(any_ms <= 0) AS zero"), F.expr("count_if(tried) AS failed"))
    return periods.select("period_id").join(agg, "period_id", "left").selectExpr(
        "period_id", *[f"{L.zero_if_null(c)} AS {c}" for c in ["total", "zero", "failed"]]
    ).selectExpr(
        "period_id", "total", "zero", "failed", "zero - failed AS nosess", "total - zero AS watched",
        f"{L.share('zero', 'total')} AS zero_share",
        f"{L.share('zero - failed', 'total')} AS nosess_share",
        f"{L.share('failed', 'total')} AS failed_share",
    )


def raw_session_totals(status: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period, over the no-viewing customers' loaded sessions: sessions, viewers, zero_play,
    missing_asset, missing_asset_viewers, missing_asset_mins (0 when none)."""
    agg = status.where("no_viewing").groupBy("period_id").agg(
        F.expr("sum(attempts) AS sessions"),
        F.expr("count_if(attempts > 0) AS viewers"),
        F.expr("sum(failed_sessions) AS zero_play"),
        F.expr("sum(missing_sessions) AS missing_asset"),
        F.expr("count_if(missing_sessions > 0) AS missing_asset_viewers"),
        F.expr("sum(missing_ms) AS missing_ms"),
    )
    counts = ["sessions", "viewers", "zero_play", "missing_asset", "missing_asset_viewers"]
    return periods.select("period_id").join(agg, "period_id", "left").selectExpr(
        "period_id", *[f"{L.zero_if_null(c)} AS {c}" for c in counts],
        "coalesce(missing_ms / 60000.0D, 0.0D) AS missing_asset_mins")


def distinct_customers(nvd: DataFrame, keys: list[str]) -> DataFrame:
    """Per period and label: number of distinct customers with a row carrying that label."""
    return nvd.groupBy("period_id", *keys).agg(F.expr("count(DISTINCT cid) AS customers"))


def login_recency(nvd: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period and login label with customers: (ord, bucket, customers); empty labels omitted."""
    labelled = nvd.selectExpr("period_id", "cid", f"{L.login_bucket('period_end', 'last_login')} AS bucket")
    counts = distinct_customers(labelled, ["bucket"])
    return ordered_rows(periods, "bucket", vocab.LOGIN_BUCKETS).join(counts, ["period_id", "bucket"], "inner") \
        .selectExpr("period_id", "ord", "bucket", "CAST(customers AS BIGINT) AS customers")


def no_viewing_by_country(nvd: DataFrame, zero: DataFrame) -> DataFrame:
    """Per period and recorded country name (null and '' are 'Unknown'): customers and share of zero."""
    labelled = nvd.selectExpr("period_id", "cid", f"{L.unknown_if_blank('country')} AS country")
    counts = distinct_customers(labelled, ["country"])
    return counts.join(zero.select("period_id", "zero"), "period_id").selectExpr(
        "period_id", "country", "CAST(customers AS BIGINT) AS customers", f"{L.share('customers', 'zero')} AS share")


def country_normalised(by_country: DataFrame, zero: DataFrame) -> DataFrame:
    """Country names title-cased (except 'Unknown' and 'Others'); names that become equal are summed."""
    merged = by_country.selectExpr("period_id", f"{L.country_display('country')} AS country", "customers") \
        .groupBy("period_id", "country").agg(F.expr("CAST(sum(customers) AS BIGINT) AS customers"))
    return merged.join(zero.select("period_id", "zero"), "period_id").selectExpr(
        "period_id", "country", "customers", f"{L.share('customers', 'zero')} AS share")


def payment_by_tried(nvd: DataFrame) -> DataFrame:
    """Per period and payment method (null and '' are 'Unknown'): no_session and tried customers."""
    per = nvd.selectExpr("period_id", f"{L.unknown_if_blank('payment_method')} AS method", "cid", "tried").distinct()
    return per.groupBy("period_id", "method").agg(
        F.expr("count_if(tried = 0) AS no_session"), F.expr("count_if(tried = 1) AS tried"))


def payment_total(by_tried: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Per method: customers, tried, channel ('app' only when listed as app), country_hint, tried_rate."""
    pm = payment_methods.selectExpr("method AS pm_method", "channel AS pm_channel", "country_hint")
    j = by_tried.join(pm, F.expr("method = pm_method"), "left")
    return j.selectExpr(
        "period_id", "method", "CAST(no_session + tried AS BIGINT) AS customers", "tried",
        "CASE WHEN pm_channel = 'app' THEN 'app' ELSE 'partner' END AS channel",
        "country_hint",
        f"{L.share('tried', 'no_session + tried')} AS tried_rate",
    )


def offer_mix(nvd: DataFrame) -> DataFrame:
    """Per (offer_type, dir_indir) pair (null and '' are 'Unknown'): customers and rank."""
    labelled = nvd.selectExpr("period_id", "cid", f"{L.unknown_if_blank('offer_type')} AS offer_type",
                              f"{L.unknown_if_blank('dir_indir')} AS dir_indir")
    return distinct_customers(labelled, ["offer_type", "dir_indir"]).selectExpr(
        "period_id", "offer_type", "dir_indir", "CAST(customers AS BIGINT) AS customers",
        "CAST(row_number() OVER (PARTITION BY period_id "
        "ORDER BY customers DESC, offer_type ASC, dir_indir ASC) AS INT) AS rank")


def subscription_age(nvd: DataFrame, periods: DataFrame) -> DataFrame:
    """Per age bucket with customers: (ord, bucket, lo, hi, customers). Rows in no bucket are dropped."""
    labelled = nvd.selectExpr("period_id", "cid", f"{L.age_bucket_index('period_end', 'sub_start')} AS ord") \
        .where("ord IS NOT NULL")
    counts = distinct_customers(labelled, ["ord"])
    structs = ", ".join(f"named_struct('ord', {i}, 'bucket', {L.sql_text(b)}, 'lo', {lo}, 'hi', {hi})"
                        for i, (b, lo, hi) in enumerate(vocab.AGE_BUCKETS, 1))
    dim = periods.selectExpr("period_id", f"inline(array({structs}))")
    return dim.join(counts, ["period_id", "ord"], "inner").selectExpr(
        "period_id", "ord", "bucket", "lo", "hi", "CAST(customers AS BIGINT) AS customers")
