"""How long new customers keep watching, and how likely a subscription is to churn at the end of its term."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.operators.cohort import ELIGIBLE
from churnlens.params import ReportParams
from churnlens.sources.subscriptions import check_grace_columns, grace_columns

#: Terms that the risk is learnt from end within this many days before the latest known outcome.
LEARNING_DAYS = 730
#: Play time this many days before the end of a term is looked at.
WATCHED_DAYS = 90
#: A group of terms counts as much as its own outcomes once it has this many.
PRIOR_TERMS = 50


def signup_retention(subscriptions: DataFrame, usable_sessions: DataFrame, params: ReportParams) -> DataFrame:
    """Customers by the month of their first subscription, and how many watch in each month from then on.

    Every month up to that of the period end has a row. Customers who first subscribed before the history
    start or after the period end, or without any start date, are left out.
    """
    number = "year({0}) * 12 + month({0})"
    first = subscriptions.where(ELIGIBLE).groupBy(F.col("Customer_External_ID").alias("cid")).agg(
        F.to_date(F.min("Subscription_start_date")).alias("first")
    ).where(F.col("first").between(F.lit(params.history_start), F.lit(params.period_end))).select(
        "cid", F.expr("CAST(trunc(first, 'month') AS DATE) AS start_month"))
    # A viewer is one row per month before the join, however much they played.
    months = usable_sessions.where("play_ms > 0").selectExpr(
        "viewerId AS cid", f"{number.format('session_date')} AS month").distinct()
    month_no = F.expr(f"month - ({number.format('start_month')})")
    active = first.join(months, "cid").withColumn("month_no", month_no).where("month_no >= 0").groupBy(
        "start_month", "month_no").agg(F.count("*").alias("active"))
    last = params.period_end.year * 12 + params.period_end.month
    rows = first.groupBy("start_month").agg(F.count("*").alias("customers")).withColumn(
        "month_no", F.explode(F.expr(f"sequence(0, {last} - ({number.format('start_month')}))")))
    return rows.join(active, ["start_month", "month_no"], "left").selectExpr(
        "start_month", "month_no", "customers", f"{L.zero_if_null('active')} AS active",
        f"{L.share('coalesce(active, 0)', 'customers')} AS active_share")


def churn_risk(subscriptions: DataFrame, usable_sessions: DataFrame, params: ReportParams) -> DataFrame:
    """Probability that a subscription churns at the end of its term, for terms whose grace ends in the period.

    Terms that ended earlier are grouped by what was known before they ended: how recently the customer
    watched, how long the subscription had run and how it is paid. The risk is the churned share of the
    term's group, drawn towards the share of all terms where the group is small. Only outcomes known before
    the first scored term ends are learnt from; without any, the risk is one half.
    """
    check_grace_columns(subscriptions.columns, params.grace_days)
    status, date = grace_columns(params.grace_days)
    grace = dt.timedelta(days=params.grace_days)
    known = params.period_start - grace  # outcomes from this day on are not known yet
    terms = subscriptions.where(ELIGIBLE).selectExpr(
        "Customer_External_ID AS cid", "Subscription_ID AS subscription_id",
        f"date_sub({date}, {params.grace_days}) AS term_end", f"{date} AS decided", f"{status} AS status",
        "to_date(Subscription_start_date) AS started", "coalesce(Payment_method, '') AS method")
    first = known - dt.timedelta(days=LEARNING_DAYS)
    learning = terms.where(F.col("status").isNotNull() & (F.col("decided") >= F.lit(first)) & (F.col("decided") < F.lit(known)))
    scored = terms.where(F.col("decided").between(F.lit(params.period_start), F.lit(params.period_end))).groupBy(
        "cid", "subscription_id", "term_end").agg(F.min("started").alias("started"), F.min("method").alias("method"))
    earliest = first - grace - dt.timedelta(days=WATCHED_DAYS)
    days = usable_sessions.where((F.col("play_ms") > 0) & (F.col("session_date") >= F.lit(earliest))).select(
        F.col("viewerId").alias("cid"), "session_date").distinct()

    def grouped(rows: DataFrame) -> DataFrame:
        watched = rows.select("cid", "term_end").distinct().join(days, "cid").where(
            f"datediff(term_end, session_date) BETWEEN 1 AND {WATCHED_DAYS}").groupBy("cid", "term_end").agg(
            F.max("session_date").alias("watched"))
        return rows.join(watched, ["cid", "term_end"], "left").withColumns({
            "recency": F.expr("CASE WHEN watched IS NULL THEN 0 WHEN datediff(term_end, watched) > 28 THEN 1 "
                              "WHEN datediff(term_end, watched) > 7 THEN 2 ELSE 3 END"),
            "tenure": F.expr("CASE WHEN started IS NULL OR started >= term_end THEN 0 "
                             "ELSE 1 + least(datediff(term_end, started) div 91, 4) END")})

    churned = F.count_if(F.col("status") == "churned")
    group = ["recency", "tenure", "method"]
    outcomes = grouped(learning).groupBy(*group).agg(F.count("*").alias("terms"), churned.alias("churned"))
    overall = outcomes.agg(F.coalesce(F.sum("churned") / F.sum("terms"), F.lit(0.5)).alias("share"))
    return grouped(scored).join(outcomes, group, "left").join(overall, how="cross").selectExpr(
        "cid", "subscription_id", "term_end",
        f"(coalesce(churned, 0) + {PRIOR_TERMS} * share) / (coalesce(terms, 0) + {PRIOR_TERMS}) AS risk")
