"""What churned customers did around their churn date: returns, fading play time and failing devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import labels as L

WEEKS = 12


def winback(cohort: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Churned customers who start a new subscription within 30, 60 or 90 days, by payment method and offer.

    A new subscription has another id and starts 1 to 90 days after the churn date; its status does not
    matter. A customer with several method and offer pairs counts in each.
    """
    label = "CASE WHEN {0} IS NULL OR {0} = '' THEN 'Unknown' ELSE {0} END AS {0}"
    churned = cohort.selectExpr("cid", "subscription_id", "churn_date", *map(label.format, ("payment_method", "offer_type")))
    starts = subscriptions.selectExpr(
        "Customer_External_ID AS owner", "Subscription_ID AS new_id", "to_date(Subscription_start_date) AS new_start")
    days = F.datediff("new_start", "churn_date")
    followed = churned.join(
        starts, F.expr("owner = cid AND new_id <> subscription_id AND datediff(new_start, churn_date) BETWEEN 1 AND 90"),
        "left").groupBy("payment_method", "offer_type", "cid").agg(F.min(days).alias("days"))
    return followed.groupBy("payment_method", "offer_type").agg(
        F.count("*").alias("customers"), *(F.count_if(F.col("days") <= n).alias(f"back_{n}") for n in (30, 60, 90))
    ).withColumn("back_90_share", 100.0 * F.col("back_90") / F.col("customers"))


def viewing_decay(cohort: DataFrame, usable_sessions: DataFrame) -> DataFrame:
    """Play time of each churned customer in each of the 12 weeks before the churn date; week 1 is the last."""
    churned = cohort.select("cid", "churn_date").distinct()
    # Summed per viewer and day first, so a busy viewer is a few rows at the join.
    played = usable_sessions.groupBy("viewerId", "session_date").agg(F.sum("play_ms").alias("play_ms"))
    weekly = churned.join(
        played, F.expr(f"viewerId = cid AND datediff(churn_date, session_date) BETWEEN 1 AND {7 * WEEKS}")
    ).groupBy("cid", "churn_date", F.expr("int((datediff(churn_date, session_date) + 6) div 7)").alias("week")).agg(
        F.sum("play_ms").alias("play_ms"))
    weeks = churned.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))))
    play = F.coalesce("play_ms", F.lit(0)).cast("bigint")
    return weeks.join(weekly, ["cid", "churn_date", "week"], "left").select(
        "cid", "churn_date", "week", play.alias("play_ms"), (play / F.lit(60000.0)).alias("mins"))


def failure_devices(loaded: DataFrame, no_viewing: DataFrame) -> DataFrame:
    """Failed sessions and customers of the no-viewing group by device OS and delivery edge.

    Account, app and delivery sessions tell by their error text whose fault it was.
    """
    group = no_viewing.select(F.col("cid").alias("viewerId"), "period_end")
    label = "CASE WHEN {0} IS NULL OR {0} = '' THEN 'Unknown' ELSE {0} END AS {0}"
    failed = loaded.where(L.zero_play("playingunixtimems")).join(group, "viewerId").where(
        "to_date(startdate) <= period_end").selectExpr(
        "viewerId", *map(label.format, ("deviceos", "cdn")), f"{L.classify_error('errorlist')} AS cause")
    # One row per viewer and pair first: customers are then counted without a second shuffle of sessions.
    sums = {"sessions": F.count("*"), "account_sessions": F.count_if(F.col("cause") == "entitlement"),
            "app_sessions": F.count_if(F.col("cause").isin("ios", "drm")),
            "delivery_sessions": F.count_if(F.col("cause") == "cdn")}
    per_viewer = failed.groupBy("deviceos", "cdn", "viewerId").agg(*(x.alias(name) for name, x in sums.items()))
    return per_viewer.groupBy("deviceos", "cdn").agg(
        F.sum("sessions").alias("sessions"), F.count("*").alias("customers"),
        *(F.sum(name).alias(name) for name in list(sums)[1:]))


def plan_switch(cohort: DataFrame, subscriptions: DataFrame, days: int = 90) -> DataFrame:
    """What churned customers move to if their next subscription has another offer or payment method.

    The next subscription is the first to start within ``days`` days after the churn date, or several of one day.
    ``returned`` counts the customers of an offer and method who came back at all, ``move_share`` is the part that moved so.
    """
    old, new = ["offer_type", "payment_method"], ["new_offer_type", "new_payment_method"]
    churned = cohort.selectExpr("cid", "subscription_id", "churn_date", *(f"{L.unknown_if_blank(name)} AS {name}" for name in old)).distinct()
    starts = subscriptions.selectExpr(
        "Customer_External_ID AS owner", "Subscription_ID AS new_id", "to_date(Subscription_start_date) AS new_start",
        f"{L.unknown_if_blank('Offer_type')} AS new_offer_type", f"{L.unknown_if_blank('Payment_method')} AS new_payment_method")
    order = Window.partitionBy("cid", "subscription_id", "churn_date", *old).orderBy("new_start")
    moves = churned.join(
        starts, F.expr(f"owner = cid AND new_id <> subscription_id AND datediff(new_start, churn_date) BETWEEN 1 AND {days}")
    ).withColumn("place", F.rank().over(order)).where("place = 1").select("cid", *old, *new).distinct()
    returned = moves.select("cid", *old).distinct().groupBy(old).agg(F.count("*").alias("returned"))
    changed = moves.where("offer_type <> new_offer_type OR payment_method <> new_payment_method").groupBy(*old, *new).agg(
        F.count("*").alias("customers"))
    return changed.join(returned, old).select(
        *old, *new, "customers", "returned", F.expr(L.share("customers", "returned")).alias("move_share"))
