"""Shares of the no-viewing group in every market segment and in all their subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L

SEGMENT = ("country", "payment_method", "offer_type")


def segment_rates(cohort: DataFrame, status: DataFrame) -> DataFrame:
    """Churned customers, those who never watched and those who tried, by country, payment method and offer.

    One row for each present combination of all three, of any two, of any one, and one for all customers. A column that
    a subtotal leaves out is null; unknown values read 'Unknown', so nulls stay apart. A customer counts once in each
    row. ``times_average`` compares a share with that of all customers.
    """
    label = {name: L.unknown_if_blank(name) for name in SEGMENT}
    label["country"] = L.country_display(L.unknown_if_blank("trim(country)"))
    members = cohort.selectExpr("period_id", "cid", *(f"{text} AS {name}" for name, text in label.items())).distinct().join(
        status.select("period_id", "cid", "no_viewing", "tried"), ["period_id", "cid"])
    # Each set also holds the customer, so customers are counted as rows and not kept as sets.
    levels = [["period_id", *names, "cid", "no_viewing", "tried"]
              for size in range(len(SEGMENT) + 1) for names in combinations(SEGMENT, size)]
    everything = ["period_id", *SEGMENT, "cid", "no_viewing", "tried"]
    customers = members.groupingSets([[F.col(name) for name in level] for level in levels], *everything).agg(
        F.grouping_id().alias("level"))
    counts = customers.groupBy("period_id", "level", *SEGMENT).agg(
        F.count("*").alias("churned"), F.count_if("no_viewing").alias("no_viewing"), F.count_if("tried").alias("tried")
    ).withColumn("no_viewing_share", F.expr(L.share("no_viewing", "churned")))
    average = counts.where(" AND ".join(f"{name} IS NULL" for name in SEGMENT)).select(
        "period_id", F.col("no_viewing_share").alias("average"))
    return counts.join(average, "period_id").select(
        "period_id", *SEGMENT, "churned", "no_viewing", "tried", "no_viewing_share",
        F.expr("CASE WHEN average = 0 THEN 0.0D ELSE no_viewing_share / average END").alias("times_average"))
