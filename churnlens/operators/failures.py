"""Customers who tried and failed: retries, start-up flags, error causes and the main cause per customer.

Cause counts come from the compact per-(viewer, day) session facts, where each zero-play session was
classified once, map-side, before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.functions import vocab


def error_classifier(nv_sessions: DataFrame) -> DataFrame:
    """Cause of each zero-play session of the no-viewing group (row level, repeated rows kept)."""
    return nv_sessions.where("zero_play").selectExpr(
        "period_id", "viewerId", "startdate", "errorlist", "startuperror", f"{L.classify_error('errorlist')} AS cause")


def cause_counts(flags: DataFrame, nv: DataFrame, error_causes: DataFrame) -> DataFrame:
    """Per (period, no-viewing customer, cause): failed sessions and the cause's tie-break priority."""
    counts = (
        flags.where("zero_play")
        .groupBy("period_id", "cid", "cause")
        .agg(F.expr("CAST(sum(sessions) AS BIGINT) AS sessions"))
        .join(nv.select("period_id", "cid"), ["period_id", "cid"], "left_semi")
    )
    prio = error_causes.selectExpr("cause", "CAST(priority AS INT) AS priority")
    return counts.join(prio, "cause", "left").select("period_id", "cid", "cause", "sessions", "priority")


def primary_of(counts: DataFrame) -> DataFrame:
    """Per (period, customer): the cause with most failed sessions, ties to the lowest priority number.

    ``min_by`` over (-sessions, priority, cause) is a total order, so the result is deterministic and
    needs no window sort.
    """
    return counts.groupBy("period_id", "cid").agg(
        F.expr("min_by(cause, struct(-sessions, priority, cause)) AS primary"))


def primary_cause(status: DataFrame) -> DataFrame:
    """Per customer who tried: primary cause ('other' without a failed session), failed_sessions and
    country (smallest Country over all the customer's cohort rows, 'Unknown' when none)."""
    return status.where("tried").selectExpr(
        "period_id", "cid", "primary", "CAST(failed_sessions AS BIGINT) AS failed_sessions",
        f"coalesce(min_country, {L.sql_text(vocab.UNKNOWN)}) AS country")


def retry_buckets(status: DataFrame, periods: DataFrame) -> DataFrame:
    """Per attempts bucket with customers: customers, sessions, failed, failed_share."""
    agg = status.where("tried").selectExpr("period_id", f"{L.retry_bucket('attempts')} AS bucket", "attempts",
                                           "failed_sessions") \
        .groupBy("period_id", "bucket").agg(
            F.expr("count(1) AS customers"), F.expr("CAST(sum(attempts) AS BIGINT) AS sessions"),
            F.expr("CAST(sum(failed_sessions) AS BIGINT) AS failed"))
    structs = ", ".join(f"named_struct('ord', {i}, 'bucket', {L.sql_text(b)})"
                        for i, b in enumerate(vocab.RETRY_BUCKETS, 1))
    dim = periods.selectExpr("period_id", f"inline(array({structs}))")
    return dim.join(agg, ["period_id", "bucket"], "inner").selectExpr(
        "period_id", "ord", "bucket", "customers", "sessions", "failed",
        f"{L.share('failed', 'sessions')} AS failed_share")


def startup_per_customer(flags: DataFrame, nv: DataFrame) -> DataFrame:
    """Per (period, no-viewing customer, start-up flag): zero-play sessions."""
    return (
        flags.where("zero_play")
        .groupBy("period_id", "cid", "startup_flag")
        .agg(F.expr("sum(sessions) AS sessions"))
        .join(nv.select("period_id", "cid"), ["period_id", "cid"], "left_semi")
    )


def startup_flags(per_customer: DataFrame) -> DataFrame:
    """Per start-up flag ('1', '0', 'NULL', ...) over zero-play sessions: sessions and distinct customers."""
    return per_customer.groupBy("period_id", F.col("startup_flag").alias("flag")).agg(
        F.expr("CAST(sum(sessions) AS BIGINT) AS sessions"), F.expr("count(1) AS customers"))


def cause_by_country(primary: DataFrame) -> DataFrame:
    """Per (primary, country): customers and the failed sessions of those customers (all causes)."""
    return primary.groupBy("period_id", "primary", "country").agg(
        F.expr("count(1) AS customers"), F.expr("CAST(sum(failed_sessions) AS BIGINT) AS sessions"))


COUNTRY_ORDER = (
    "(l, r) -> CASE WHEN l.customers > r.customers THEN -1 WHEN l.customers < r.customers THEN 1 "
    "WHEN l.country < r.country THEN -1 WHEN l.country > r.country THEN 1 ELSE 0 END"
)


def cause_summary(by_country: DataFrame, error_causes: DataFrame) -> DataFrame:
    """Per primary cause: customers, sessions, label, root_cause, named_rank and the country list.

    The country list of a cause is bounded by the number of countries; it is sorted by customers
    descending, ties by country ascending.
    """
    agg = by_country.groupBy("period_id", "primary").agg(
        F.expr("CAST(sum(customers) AS BIGINT) AS customers"),
        F.expr("CAST(sum(sessions) AS BIGINT) AS sessions"),
        F.expr(f"array_sort(collect_list(struct(country, customers, sessions)), {COUNTRY_ORDER}) AS countries"),
    )
    ec = error_causes.selectExpr("cause", "label", "root_cause", "CAST(priority AS INT) AS priority")
    return agg.join(ec, F.expr("primary = cause"), "left").selectExpr(
        "period_id", "primary", "customers", "sessions", "label", "root_cause",
        "CASE WHEN primary != 'other' THEN CAST(row_number() OVER (PARTITION BY period_id, primary != 'other' "
        "ORDER BY customers DESC, priority ASC, primary ASC) AS INT) END AS named_rank",
        "countries", "priority")


def cause_top_countries(summary: DataFrame, k: int = vocab.CAUSE_TOP_COUNTRIES) -> DataFrame:
    """Per cause, the first ``k`` entries of its country list: (primary, rank, country, customers, sessions)."""
    return summary.selectExpr("period_id", "primary", f"posexplode(slice(countries, 1, {int(k)})) AS (pos, c)") \
        .selectExpr("period_id", "primary", "CAST(pos + 1 AS INT) AS rank", "c.country AS country",
                    "c.customers AS customers", "c.sessions AS sessions")
