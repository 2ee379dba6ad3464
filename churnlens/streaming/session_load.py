"""Continuous loading of playback sessions through the source filter into a session table.

New files in the session folder are picked up incrementally; each run processes only files not yet
recorded in the checkpoint, so a stop and restart neither loses nor repeats rows (the file sink
commits each batch atomically through its own log). Rows are appended as delivered: a row delivered
twice appears twice, and late rows (old start dates) are kept when they pass the filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.params import DEFAULT_HISTORY_START
from churnlens.sources.sessions import SESSION_SCHEMA, source_filter


def stream_source(path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single local file becomes its folder plus a name filter."""
    if os.path.isfile(path):
        return os.path.dirname(os.path.abspath(path)), os.path.basename(path)
    return path, None


def session_stream(spark: SparkSession, source_path: str, view_countries: DataFrame,
                   history_start=DEFAULT_HISTORY_START, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of filtered sessions (no upper date bound) from the files under ``source_path``."""
    folder, name_filter = stream_source(source_path)
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return source_filter(reader.parquet(folder), view_countries, None, history_start)


def load_sessions_stream(
    spark: SparkSession,
    source_path: str,
    view_countries: DataFrame,
    table_path: str,
    checkpoint_path: str,
    history_start=DEFAULT_HISTORY_START,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every session file available now, append the filtered rows to ``table_path``, and
    return the session table. Progress is kept in ``checkpoint_path``."""
    stream = session_stream(spark, source_path, view_countries, history_start, max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(stream.schema).parquet(table_path)
