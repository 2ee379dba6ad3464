"""How many streams a viewer runs at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stream_spans(stream_log: DataFrame) -> DataFrame:
    """The times during which each stream of a viewer ran, without overlaps: viewerid, stream_id, begin, until, first.

    Rows of one stream are united; ``first`` marks its earliest time. Rows without an end after their start and
    viewers without an id of their own are left out.
    """
    rows = stream_log.where("enddate > startdate AND viewerid NOT IN ('', 'null') AND NOT contains(viewerid, '.')").select(
        "viewerid", "stream_id", "startdate", "enddate").distinct()
    stream = Window.partitionBy("viewerid", "stream_id").orderBy("startdate", "enddate")
    before = F.max("enddate").over(stream.rowsBetween(Window.unboundedPreceding, -1))
    new = rows.withColumn("new", F.coalesce(F.col("startdate") > before, F.lit(True)).cast("int"))
    return new.withColumn("span", F.sum("new").over(stream.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "viewerid", "stream_id", "span").agg(F.min("startdate").alias("begin"), F.max("enddate").alias("until")).select(
        "viewerid", "stream_id", "begin", "until", (F.col("span") == 1).alias("first"))


def parallel_streams(stream_log: DataFrame, churned: DataFrame) -> DataFrame:
    """Per viewer: streams, the most at one moment and since when, minutes with two or more, and whether they churned.

    A stream that starts the moment another ends is not parallel to it. ``churned`` holds the ids (cid) of churned
    customers. Moments are counted day by day, with what runs over midnight carried on, so a shared account with very
    many streams is no single task.
    """
    ends = F.inline(F.array(
        F.struct(F.col("begin").alias("moment"), F.lit(1).alias("change"), F.col("first").cast("int").alias("new")),
        F.struct(F.col("until").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("new"))))
    moments = stream_spans(stream_log).select("viewerid", ends).groupBy(
        "viewerid", F.to_date("moment").alias("day"), "moment").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    earlier = Window.partitionBy("viewerid").orderBy("day")
    days = moments.groupBy("viewerid", "day").agg(F.sum("change").alias("change"), F.min("moment").alias("moment")).select(
        "viewerid", "day", F.coalesce(F.sum("change").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.lead("moment").over(earlier).alias("next_day"))
    within = Window.partitionBy("viewerid", "day").orderBy("moment")
    running = moments.withColumns({
        "streams": F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)), "next": F.lead("moment").over(within)
    }).join(days, ["viewerid", "day"]).select(
        "viewerid", "moment", "new", (F.col("streams") + F.col("carried")).alias("streams"), F.coalesce("next", "next_day").alias("next"))
    parallel = F.expr("CASE WHEN streams > 1 THEN timestampdiff(MICROSECOND, moment, next) ELSE 0 END")
    viewers = running.groupBy("viewerid").agg(
        F.sum("new").alias("streams"), F.min(F.struct((-F.col("streams")).alias("n"), "moment")).alias("top"),
        F.sum(parallel).alias("parallel"))
    return viewers.join(churned.select(F.col("cid").alias("viewerid"), F.lit(True).alias("churned")).distinct(), "viewerid", "left").select(
        "viewerid", "streams", (-F.col("top.n")).alias("peak"), F.col("top.moment").alias("peak_from"),
        (F.col("parallel") / F.lit(60e6)).alias("parallel_minutes"), F.coalesce("churned", F.lit(False)).alias("churned"))
