"""Subscription terms and what happened during them: play time, months without use, customers gone silent.

A term runs from the start of a subscription to the day it ended, before any grace period. One without such a day is
still running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.cohort import ELIGIBLE, HAS_CUSTOMER
from churnlens.sources.subscriptions import available_graces, grace_columns

#: Days of one bucket of the interval join: most terms lie in a few.
BUCKET_DAYS = 120
TERM = ["cid", "subscription_id", "sub_start", "term_end"]


def covering(points: DataFrame, spans: DataFrame, key: str, at: str, first: str, last: str,
             bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Each row of ``points`` with every row of ``spans`` of the same key whose days first..last hold its day ``at``.

    Both sides meet by key and by a bucket of days, so a key with many spans or points is spread over tasks and
    compares near days only. Spans without a first or last day, or that end before they start, hold nothing.
    """
    number = f"unix_date({{}}) div {bucket_days}"
    spread = spans.where(f"{first} <= {last}").withColumn(
        "bucket", F.explode(F.expr(f"sequence({number.format(first)}, {number.format(last)})")))
    return points.withColumn("bucket", F.expr(number.format(at))).join(spread, [key, "bucket"]).where(
        f"{at} BETWEEN {first} AND {last}").drop("bucket")


def subscription_terms(subscriptions: DataFrame, last_day: dt.date, condition: str = ELIGIBLE) -> DataFrame:
    """The distinct terms that started by ``last_day``: customer, subscription, first and last day (null: running)."""
    ends = [f"date_sub({grace_columns(g)[1]}, {g})" for g in available_graces(subscriptions.columns)]
    return subscriptions.where(condition).selectExpr(
        "Customer_External_ID AS cid", "Subscription_ID AS subscription_id",
        "to_date(Subscription_start_date) AS sub_start", f"coalesce({', '.join(ends)}) AS term_end",
    ).where(F.col("sub_start") <= F.lit(last_day)).distinct()


def term_viewing(subscriptions: DataFrame, usable_sessions: DataFrame, last_day: dt.date) -> DataFrame:
    """Play time and active days of every term, each session counted for one term.

    Of several terms that cover a day, it is the one that started last, then the highest subscription id, then the one
    that ended last. A day is active if any session of it played something.
    """
    terms = subscription_terms(subscriptions, last_day)
    # All sessions of a viewer's day belong to the same term.
    days = usable_sessions.groupBy(F.col("viewerId").alias("cid"), "session_date").agg(
        F.sum("play_ms").alias("play_ms"), F.expr("coalesce(max(play_ms > 0), false)").alias("active"))
    spans = terms.withColumn("until", F.coalesce("term_end", F.lit(last_day)))
    latest = F.max(F.struct("sub_start", "subscription_id", F.col("term_end").isNull().alias("running"), "term_end"))
    watched = covering(days, spans, "cid", "session_date", "sub_start", "until").groupBy(
        "cid", "session_date", "play_ms", "active").agg(latest.alias("term"))
    nothing = terms.select(*TERM, F.lit(0).cast("long").alias("play_ms"), F.lit(False).alias("active"))
    return watched.select("cid", "term.subscription_id", "term.sub_start", "term.term_end", "play_ms", "active").unionByName(
        nothing).groupBy(TERM).agg(F.coalesce(F.sum("play_ms"), F.lit(0)).cast("long").alias("play_ms"),
                                   F.count_if("active").alias("active_days"))


def viewer_match(subscriptions: DataFrame, usable_sessions: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per month: customers who both subscribed and watched, only subscribed, or only watched.

    A customer is a subscriber of every month in which a term covers a day, whatever the subscription's flags.
    """
    months = "explode(sequence(trunc(greatest(sub_start, first_day), 'month'), least(term_end, last_day), interval 1 month))"
    subscribers = (
        subscription_terms(subscriptions, last_day, HAS_CUSTOMER)
        .withColumns({"first_day": F.lit(first_day), "last_day": F.lit(last_day)})
        .withColumn("term_end", F.coalesce("term_end", "last_day"))
        .where("sub_start <= term_end AND term_end >= first_day")
        .selectExpr("cid", f"{months} AS month").distinct())
    viewers = usable_sessions.selectExpr("viewerId AS cid", "CAST(trunc(session_date, 'month') AS DATE) AS month").distinct()
    met = subscribers.withColumn("subscribed", F.lit(True)).join(
        viewers.withColumn("watched", F.lit(True)), ["month", "cid"], "full_outer")
    return met.groupBy("month").agg(
        F.count_if(F.expr("subscribed AND watched")).alias("both"), F.count_if(F.expr("watched IS NULL")).alias("only_subscribed"),
        F.count_if(F.expr("subscribed IS NULL")).alias("only_viewing"))


def silent_subscribers(subscriptions: DataFrame, usable_sessions: DataFrame, day: dt.date, silent_days: int = 14) -> DataFrame:
    """Customers with a term on ``day`` who have not logged in for ``silent_days`` days, and when they last watched.

    Who never logged in is silent since the latest of these terms began. Logins count from all rows of a customer,
    also those after ``day``.
    """
    running = subscription_terms(subscriptions, day).where(F.col("term_end").isNull() | (F.col("term_end") >= F.lit(day)))
    started = running.groupBy("cid").agg(F.max("sub_start").alias("sub_start"))
    logins = subscriptions.groupBy(F.col("Customer_External_ID").alias("cid")).agg(
        F.to_date(F.max("Last_login_date")).alias("last_login"))
    silent = started.join(logins, "cid").withColumn(
        "silent_days", F.datediff(F.lit(day), F.greatest("last_login", "sub_start"))).where(F.col("silent_days") >= silent_days)
    played = usable_sessions.where("play_ms > 0").groupBy(F.col("viewerId").alias("cid")).agg(
        F.max("session_date").alias("last_play"))
    return silent.join(played, "cid", "left").select("cid", "last_login", "last_play", "silent_days")
