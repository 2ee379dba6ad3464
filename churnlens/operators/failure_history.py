"""Failed sessions in the order a viewer had them: what had changed since playback worked, and how long it took to work again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import labels as L

_MOMENT = ["viewerId", "day", "startdate"]


def _sessions(loaded: DataFrame) -> DataFrame:
    return loaded.where("viewerId NOT IN ('', 'null')").withColumns(
        {"day": F.to_date("startdate"), "failed": F.expr(L.zero_play("playingunixtimems"))})


def nearest_value(moments: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """``moments`` with the last non-null ``value`` of the same viewer strictly before each as ``name``.

    ``later``: the first one at that moment or after it. There is one row per viewer, day and startdate. Days are
    searched one by one and joined with what the other days hold, so a viewer with very many moments is no single task.
    """
    order = Window.partitionBy("viewerId", "day").orderBy("startdate")
    days = Window.partitionBy("viewerId").orderBy("day")
    if later:
        own = F.first(value, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
        end, others = F.min_by, F.first("edge", ignorenulls=True).over(days.rowsBetween(1, Window.unboundedFollowing))
    else:
        own = F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
        end, others = F.max_by, F.last("edge", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    edges = moments.groupBy("viewerId", "day").agg(
        end(value, F.when(F.col(value).isNotNull(), F.col("startdate"))).alias("edge"))
    return moments.withColumn(name, own).join(edges.select("viewerId", "day", others.alias("other_days")), ["viewerId", "day"]
                                              ).withColumn(name, F.coalesce(name, "other_days")).drop("other_days")


def failure_change(loaded: DataFrame) -> DataFrame:
    """For each failed session: when playback last worked before it, and whether the device or the delivery edge is another.

    Nothing has changed if any good session of that moment has the same one. A viewer without an earlier good
    session has no such moment, and whether something changed is unknown (null).
    """
    seen = _sessions(loaded).selectExpr(
        *_MOMENT, "failed", *(f"{L.unknown_if_blank(name)} AS {name}" for name in ("deviceos", "cdn"))
    ).groupBy(*_MOMENT, "failed", "deviceos", "cdn").agg(F.count("*").alias("copies"))
    good = ~F.col("failed")
    moments = seen.groupBy(_MOMENT).agg(
        F.collect_set(F.when(good, F.col("deviceos"))).alias("devices"), F.collect_set(F.when(good, F.col("cdn"))).alias("edges"),
        F.collect_list(F.when(F.col("failed"), F.struct("deviceos", "cdn", "copies"))).alias("failures")
    ).withColumn("good", F.when(F.size("devices") > 0, F.struct("startdate", "devices", "edges")))
    return nearest_value(moments, "good", "last").select("viewerId", "startdate", "last", F.inline("failures")).select(
        "viewerId", "startdate", "deviceos", "cdn", F.col("last.startdate").alias("last_good"),
        (~F.array_contains("last.devices", F.col("deviceos"))).alias("device_changed"),
        (~F.array_contains("last.edges", F.col("cdn"))).alias("edge_changed"), F.explode(F.expr("sequence(1, copies)")).alias("copy")
    ).drop("copy")


def failure_runs(loaded: DataFrame) -> DataFrame:
    """Failed sessions in a row: first and last one, how many, and the minutes until playback worked again.

    Equal rows count once. A failed session comes before a good one of the same moment. A run that no good
    session ends has no end and no wait (null).
    """
    sessions = _sessions(loaded)
    # Of good sessions only their moments matter, so they shrink to one row each before the shuffle.
    row = F.when(F.col("failed"), F.struct(*(F.col(name) for name in loaded.columns)))
    moments = sessions.select(*_MOMENT, "failed", row.alias("row")).distinct().groupBy(_MOMENT).agg(
        F.count_if("failed").alias("failures"), F.max(F.when(~F.col("failed"), F.col("startdate"))).alias("good"))
    minutes = F.expr("timestampdiff(MICROSECOND, first_failed, works_again) / 60000000.0D")
    return nearest_value(moments, "good", "works_again", later=True).where("failures > 0").groupBy("viewerId", "works_again").agg(
        F.min("startdate").alias("first_failed"), F.max("startdate").alias("last_failed"), F.sum("failures").alias("failures")
    ).select("viewerId", "first_failed", "last_failed", "failures", "works_again", minutes.alias("wait_minutes"))
