"""The churn cohort: churned subscription rows of each report period, and its size figures."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.params import ReportPeriod
from churnlens.sources.subscriptions import check_grace_columns, grace_columns

COHORT_COLUMNS = ["cid", "subscription_id", "sub_start", "churn_date", "last_login", "country",
                  "payment_method", "offer_type", "dir_indir"]
PERIOD_KEYS = ["period_id", "period_end"]
HAS_CUSTOMER = "Customer_External_ID IS NOT NULL AND trim(Customer_External_ID) NOT IN ('', 'null')"
#: Subscriptions that reports are about: no exclusion flag set or unknown, and a customer id.
ELIGIBLE = f"non_commercial != 1 AND daily_weekly_flag != 1 AND promo != 1 AND {HAS_CUSTOMER}"


def periods_frame(spark: SparkSession, periods: Sequence[ReportPeriod]) -> DataFrame:
    """The report periods as a small literal relation (parameters, not data)."""
    rows = ", ".join(
        f"(CAST({p.period_id} AS BIGINT), DATE'{p.start.isoformat()}', DATE'{p.end.isoformat()}', {p.grace_days})"
        for p in periods)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS periods(period_id, period_start, period_end, grace_days)")


def period_bounds(periods: DataFrame) -> dict[int, tuple[dt.date, dt.date]]:
    """First start and last end per grace length: one row for each of the few grace lengths."""
    rows = periods.groupBy("grace_days").agg(F.min("period_start").alias("lo"), F.max("period_end").alias("hi")).collect()
    return {r["grace_days"]: (r["lo"], r["hi"]) for r in rows}


def _eligible_filter(status_col: str, date_col: str, lo, hi) -> str:
    return (
        f"{ELIGIBLE} AND {status_col} = 'churned' "
        f"AND {date_col} >= DATE'{lo.isoformat()}' AND {date_col} <= DATE'{hi.isoformat()}'"
    )


def _cohort_exprs(date_col: str) -> list[str]:
    return [
        "Customer_External_ID AS cid",
        "Subscription_ID AS subscription_id",
        "to_date(Subscription_start_date) AS sub_start",
        f"{date_col} AS churn_date",
        "to_date(Last_login_date) AS last_login",
        "Country AS country",
        "Payment_method AS payment_method",
        "Offer_type AS offer_type",
        "Dir_indir AS dir_indir",
    ]


def churn_cohort(subscriptions: DataFrame, periods: Sequence[ReportPeriod] | DataFrame) -> DataFrame:
    """Churned subscription rows per period: ``period_id, period_end`` + COHORT_COLUMNS.

    A row qualifies when all three exclusion flags are non-null and not 1 (a null flag drops it),
    the status of the period's grace length is exactly 'churned', its churn date lies in the period,
    and the customer id is not null and not '' or 'null' after trimming spaces. The id itself is
    kept untrimmed. Repeated rows stay repeated.

    Filters on the churn-date column are pushed to the scan. One period alone becomes literal columns;
    a list or table of periods, of any number, is matched by an equi-join on the churn day against their expanded days (a small table of sum-of-period-lengths
    rows), so no range join is needed.
    """
    columns = subscriptions.columns
    single = periods[0] if not isinstance(periods, DataFrame) and len(periods) == 1 else None
    if not isinstance(periods, DataFrame):
        for p in periods:
            check_grace_columns(columns, p.grace_days)
        periods = periods_frame(subscriptions.sparkSession, periods)
    bounds = {single.grace_days: (single.start, single.end)} if single else period_bounds(periods)

    parts = []
    for g, (lo, hi) in sorted(bounds.items()):
        check_grace_columns(columns, g)
        status_col, date_col = grace_columns(g)
        rows = subscriptions.where(_eligible_filter(status_col, date_col, lo, hi)).selectExpr(*_cohort_exprs(date_col))
        if single:
            parts.append(rows.selectExpr(f"CAST({single.period_id} AS BIGINT) AS period_id",
                                         f"DATE'{single.end.isoformat()}' AS period_end", *COHORT_COLUMNS))
        else:
            days = periods.where(F.col("grace_days") == g).selectExpr(
                "period_id", "period_end", "explode(sequence(period_start, period_end)) AS churn_day")
            parts.append(
                rows.join(days, F.expr("churn_date = churn_day"), "inner")
                .select("period_id", "period_end", *COHORT_COLUMNS)
            )
    if not parts:
        raise ValueError("At least one report period is needed")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_customers(cohort: DataFrame) -> DataFrame:
    """One row per (period, customer) with the facts needed later.

    ``starts`` holds the customer's distinct non-null start dates (bounded by the number of distinct
    days, normally one or two); ``start_values`` counts distinct start dates with null as a value of
    its own; ``min_country`` is the smallest non-null Country over all the customer's cohort rows.
    """
    return cohort.groupBy(*PERIOD_KEYS, "cid").agg(
        F.expr("array_sort(collect_set(sub_start)) AS starts"),
        F.expr("max(CAST(sub_start IS NULL AS INT)) AS null_start"),
        F.expr("min(country) AS min_country"),
    ).selectExpr("*", "size(starts) + null_start AS start_values")


def cohort_size(cohort: DataFrame, customers: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period: customers, subscription_rows, distinct_subscriptions, multi_start_customers.

    A null start date counts as a value of its own in both distinct counts. Periods with an empty
    cohort get zeros.
    """
    rows = cohort.groupBy("period_id").agg(
        F.expr("count(1) AS subscription_rows"),
        F.expr("count(DISTINCT struct(cid, subscription_id, sub_start)) AS distinct_subscriptions"),
    )
    cust = customers.groupBy("period_id").agg(
        F.expr("count(1) AS customers"),
        F.expr("count_if(start_values > 1) AS multi_start_customers"),
    )
    names = ["customers", "subscription_rows", "distinct_subscriptions", "multi_start_customers"]
    return (
        periods.select("period_id")
        .join(cust, "period_id", "left")
        .join(rows, "period_id", "left")
        .selectExpr("period_id", *[f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in names])
    )
