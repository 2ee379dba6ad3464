"""A running daily table of failed playback by device and delivery edge.

Each micro-batch of new session files is reduced to counts and written under its own number. A batch that
is repeated after a stop adds nothing to what it wrote before, so no session is lost or counted twice, and a
session counts for its own day however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.params import DEFAULT_HISTORY_START
from churnlens.streaming.parts import write_once
from churnlens.streaming.session_load import session_stream

#: ``viewer`` is set for failed sessions only: good ones of all viewers share a row.
COUNTS = "day date, deviceos string, cdn string, viewer string, sessions bigint, failed bigint"


def update_playback_health(spark: SparkSession, source_path: str, view_countries: DataFrame, table_path: str,
                           checkpoint_path: str, history_start=DEFAULT_HISTORY_START,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Add all session files not yet counted to the table at ``table_path`` and return its daily figures."""
    # The table has a part from the start, so it can be read before the first sessions arrive.
    write_once(spark.createDataFrame([], COUNTS), f"{table_path}/batch=-1")
    query = (
        session_stream(spark, source_path, view_countries, history_start, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, number: write_once(session_counts(batch), f"{table_path}/batch={number}"))
        .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return playback_health(spark, table_path)


def session_counts(loaded: DataFrame) -> DataFrame:
    """Sessions and failed ones per day, device, delivery edge and viewer of the failed ones."""
    failed = L.zero_play("playingunixtimems")
    return loaded.selectExpr(
        "to_date(startdate) AS day", *(f"{L.unknown_if_blank(c)} AS {c}" for c in ("deviceos", "cdn")),
        f"CASE WHEN {failed} THEN viewerId END AS viewer", f"{failed} AS failed",
    ).groupBy("day", "deviceos", "cdn", "viewer").agg(
        F.count("*").alias("sessions"), F.count_if("failed").alias("failed"))


def playback_health(spark: SparkSession, table_path: str) -> DataFrame:
    """The figures of all sessions counted so far; may be read while the table is being updated."""
    counted = spark.read.schema(COUNTS).parquet(table_path)
    per_viewer = counted.groupBy("day", "deviceos", "cdn", "viewer").agg(
        F.sum("sessions").alias("sessions"), F.sum("failed").alias("failed"))
    return per_viewer.groupBy("day", "deviceos", "cdn").agg(
        F.sum("sessions").alias("sessions"), F.sum("failed").alias("failed"), F.count("viewer").alias("failed_viewers")
    ).selectExpr("*", f"{L.share('failed', 'sessions')} AS failed_share")
