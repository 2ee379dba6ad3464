"""Alerts when failed playback of a device and delivery edge jumps within an hour.

Each micro-batch of new log files adds two parts under its number: the streams that it saw, and new totals of the hours
that they belong to. The latest totals of an hour count. So a row counts for its own hour however late it
arrives, a row delivered twice changes nothing, and an alert that no longer holds is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions import labels as L
from churnlens.streaming.parts import write_once
from churnlens.streaming.session_load import stream_source

STREAM_LOG_SCHEMA = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("viewerid", T.StringType()),
    T.StructField("startdate", T.TimestampNTZType()), T.StructField("enddate", T.TimestampNTZType()),
    T.StructField("playingunixtimems", T.LongType()), T.StructField("errorlist", T.StringType()),
    T.StructField("deviceos", T.StringType()), T.StructField("cdn", T.StringType())])
#: An alert needs so many failed streams in an hour, and so many times the failed share of the day before.
LEAST_FAILED, TIMES_USUAL = 5, 3
_GROUP = ["hour", "deviceos", "cdn"]
_STREAMS = "hour timestamp_ntz, deviceos string, cdn string, stream_id long, failed boolean, batch long, day date"
_TOTALS = "hour timestamp_ntz, deviceos string, cdn string, streams long, failed long, batch long"


def start_outage_alerts(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                        every: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the log and keep the alert table up to date, with a batch ``every`` so often.

    Without ``every`` the query ends once all files that are there now have been read. It goes on from its checkpoint.
    """
    # The table has parts from the start, so it can be read before the first streams arrive.
    for name, columns in (("streams", _STREAMS), ("hours", _TOTALS)):
        write_once(spark.createDataFrame([], columns).drop("batch"), f"{table_path}/{name}/batch=-1",
                   "day" if name == "streams" else None)
    folder, name_filter = stream_source(source_path)
    reader = spark.readStream.schema(STREAM_LOG_SCHEMA)
    for option, value in (("pathGlobFilter", name_filter), ("maxFilesPerTrigger", max_files_per_trigger)):
        reader = reader.option(option, value) if value else reader
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return reader.parquet(folder).writeStream.foreachBatch(lambda batch, number: _add(batch, number, table_path)).option(
        "checkpointLocation", checkpoint_path).trigger(**trigger).start()


def _add(log: DataFrame, number: int, table_path: str) -> None:
    spark, path = log.sparkSession, f"{table_path}/streams"
    seen = log.where("startdate IS NOT NULL AND stream_id IS NOT NULL").selectExpr(
        "CAST(date_trunc('HOUR', startdate) AS TIMESTAMP_NTZ) AS hour", *(f"{L.unknown_if_blank(c)} AS {c}" for c in _GROUP[1:]),
        "stream_id", f"{L.zero_play('playingunixtimems')} AS failed", "to_date(startdate) AS day")
    write_once(seen.distinct(), f"{path}/batch={number}", "day")
    streams = spark.read.schema(_STREAMS).parquet(path).where(F.col("batch") <= number)
    new = streams.where(F.col("batch") == number)
    days = [row.day for row in new.select("day").distinct().collect()]  # the only partitions to read
    hours = streams.where(F.col("day").isin(days)).join(new.select(_GROUP).distinct(), _GROUP, "left_semi")
    totals = hours.groupBy(*_GROUP, "stream_id").agg(F.max("failed").alias("failed")).groupBy(_GROUP).agg(
        F.count("*").alias("streams"), F.count_if("failed").alias("failed"))
    write_once(totals, f"{table_path}/hours/batch={number}")


def outage_alerts(spark: SparkSession, table_path: str, least_failed: int = LEAST_FAILED,
                  times_usual: int = TIMES_USUAL) -> DataFrame:
    """The alerts that hold now; may be read while the log is watched.

    An hour counts if at least ``least_failed`` streams failed and their share is ``times_usual`` times that of the 24
    hours before, or more.
    """
    latest = spark.read.schema(_TOTALS).parquet(f"{table_path}/hours").groupBy(_GROUP).agg(
        F.max(F.struct("batch", "streams", "failed")).alias("last")).select(*_GROUP, "last.streams", "last.failed")
    number = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', hour)")
    before = Window.partitionBy(_GROUP[1:]).orderBy("number").rangeBetween(-24, -1)
    return latest.withColumn("number", number).withColumns({
        f"before_{name}": F.coalesce(F.sum(name).over(before), F.lit(0)).cast("long") for name in ("streams", "failed")
    }).where((F.col("failed") >= least_failed) & (
        F.col("failed") * F.col("before_streams") >= times_usual * F.col("before_failed") * F.col("streams"))).drop("number")
