"""Distinct viewers of any date range from daily summaries.

A summary holds a theta sketch of the viewers of one day and country. Sketches of several days are united, so a viewer
seen on many of them counts once and the session log isn't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L

#: Logarithm of the entries that a sketch keeps. Up to 2^14 viewers are exact; above, the standard error is 0.8 %.
SKETCH_SIZE = 14
DAILY_REACH = "country string, viewers binary, day date"


def daily_reach(loaded: DataFrame) -> DataFrame:
    """A sketch of the viewers who played something, for each day and country."""
    return loaded.where(
        f"playingunixtimems > 0 AND NOT {L.missing_text('asset_id')} AND NOT {L.missing_text('viewerId')}"
    ).groupBy(F.lower("country").alias("country"), F.to_date("startdate").alias("day")).agg(
        F.theta_sketch_agg("viewerId", SKETCH_SIZE).alias("viewers")).select("country", "viewers", "day")


def viewer_reach(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct viewers of each period: by country, and of all countries under 'all' (0 if there are none)."""
    days = periods.select("period_id", F.explode(F.sequence("period_start", "period_end")).alias("day"))
    united = F.theta_union_agg("viewers", SKETCH_SIZE).alias("viewers")
    by_country = days.join(daily, "day").groupBy("period_id", "country").agg(united)
    total = periods.select("period_id").join(by_country.groupBy("period_id").agg(united), "period_id", "left").withColumn(
        "country", F.lit("all"))
    return by_country.unionByName(total).select(
        "period_id", "country", F.coalesce(F.theta_sketch_estimate("viewers"), F.lit(0)).cast("long").alias("viewers"))
