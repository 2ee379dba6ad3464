"""What sets engaged customers who left apart from similar ones who stayed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.functions.vocab import TEN_MINUTES_MS
from churnlens.operators.cohort import ELIGIBLE
from churnlens.params import ReportParams
from churnlens.sources.subscriptions import check_grace_columns, grace_columns

#: Signs are looked for in so many days before the term ended; play time is compared with as many days before those.
SIGN_DAYS = 30
SIGNS = ("failure", "silence", "fading")


def loss_factors(subscriptions: DataFrame, loaded: DataFrame, params: ReportParams) -> DataFrame:
    """For each warning sign: the share of leavers who showed it, and that of customers like them who stayed.

    Customers whose term was decided in the period are compared if they had played over ten minutes before it ended, and
    only with those of the same country and payment method, so that each leaver counts against their like.
    Signs: a failed session, no play time at all, or less than half the play time of the days before.
    """
    check_grace_columns(subscriptions.columns, params.grace_days)
    status, date = grace_columns(params.grace_days)
    customers = subscriptions.where(ELIGIBLE).where(
        F.col(date).between(F.lit(params.period_start), F.lit(params.period_end)) & F.col(status).isNotNull()
    ).groupBy(F.col("Customer_External_ID").alias("cid")).agg(
        F.max(F.col(status) == "churned").alias("left"), F.date_sub(F.min(date), params.grace_days).alias("ended"),
        F.min(F.expr("lower(trim(coalesce(Country, '')))")).alias("country"), F.min(F.expr("coalesce(Payment_method, '')")).alias("method"))

    usable = f"NOT {L.missing_text('asset_id')}"
    # Days of a viewer are one row before the join, however many sessions they had.
    days = loaded.where(F.col("startdate") < F.lit(params.period_end + dt.timedelta(days=1))).groupBy(
        F.col("viewerId").alias("cid"), F.to_date("startdate").alias("day")).agg(
        F.expr(f"sum(CASE WHEN {usable} THEN playingunixtimems END) AS play_ms"),
        F.expr(f"coalesce(max({usable} AND playingunixtimems > 0), false) AS played"),
        F.expr(f"max({L.zero_play('playingunixtimems')}) AS failed"))
    recent, before = f"day >= date_sub(ended, {SIGN_DAYS})", f"day >= date_sub(ended, {2 * SIGN_DAYS})"
    engaged = customers.join(days, "cid").where("day < ended").groupBy("cid", "left", "country", "method").agg(
        F.sum("play_ms").alias("play_ms"), F.max(F.expr(f"{recent} AND failed")).alias("failure"),
        (~F.max(F.expr(f"{recent} AND played"))).alias("silence"),
        F.expr(f"2 * coalesce(sum(CASE WHEN {recent} THEN play_ms END), 0) "
               f"< coalesce(sum(CASE WHEN {before} AND NOT {recent} THEN play_ms END), 0)").alias("fading")
    ).where(F.col("play_ms") > TEN_MINUTES_MS)
    sums = [F.count_if(side).alias(name) for name, side in (("leavers", F.col("left")), ("stayers", ~F.col("left")))]
    sums += [F.count_if(F.col(sign) & side).alias(f"{name}_{sign}") for sign in SIGNS
             for name, side in (("left", F.col("left")), ("stayed", ~F.col("left")))]
    groups = engaged.groupBy("country", "method").agg(*sums).where("leavers > 0 AND stayers > 0")
    total = groups.agg(
        F.coalesce(F.sum("leavers"), F.lit(0)).alias("left_customers"), F.coalesce(F.sum("stayers"), F.lit(0)).alias("stayed_customers"),
        *(F.sum(f"left_{sign}").alias(f"left_{sign}") for sign in SIGNS),
        *(F.sum(F.expr(f"leavers * (stayed_{sign} / stayers)")).alias(f"stayed_{sign}") for sign in SIGNS))
    rows = ", ".join(f"struct('{sign}' AS sign, 100.0D * left_{sign} / left_customers AS left_share, "
                     f"100.0D * stayed_{sign} / left_customers AS stayed_share)" for sign in SIGNS)
    # Without customers the sums are null, and so are the shares.
    return total.withColumn("left_customers", F.expr("nullif(left_customers, 0)")).selectExpr(
        "coalesce(left_customers, 0) AS left_customers", "stayed_customers", f"inline(array({rows}))").selectExpr(
        "sign", "left_customers", "stayed_customers", "left_share", "stayed_share", "left_share - stayed_share AS difference")
