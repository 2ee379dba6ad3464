"""Playback sessions: declared schema, the source filter, and a partitioned JDBC reader."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.params import DEFAULT_HISTORY_START, as_date

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("viewerid", T.StringType()),
        T.StructField("startdate", T.TimestampNTZType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("playingunixtimems", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("errorlist", T.StringType()),
        T.StructField("startuperror", T.IntegerType()),
        T.StructField("deviceos", T.StringType()),
        T.StructField("cdn", T.StringType()),
    ]
)
SESSION_COLUMNS = ["viewerId", "startdate", "asset_id", "playingunixtimems", "country", "errorlist",
                   "startuperror", "deviceos", "cdn"]



def day_start(day: dt.date | str) -> str:
    """Midnight of ``day`` as a zone-less timestamp literal, so the comparison is pushed to the scan."""
    return f"TIMESTAMP_NTZ'{as_date(day).isoformat()} 00:00:00'"


def read_sessions(spark: SparkSession, path: str | DataFrame) -> DataFrame:
    """Raw session log with its declared schema (no filter), from a path or as loaded by the caller."""
    if isinstance(path, DataFrame):
        return path.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SESSION_SCHEMA))
    return spark.read.schema(SESSION_SCHEMA).parquet(path)


def served_country_filter(sessions: DataFrame, view_countries: DataFrame) -> DataFrame:
    """Keep sessions whose country, ignoring case, is served. A null country never passes.

    A left semi join on the lower-cased name: the served-country list is a vocabulary table, so
    the planner's size estimate (autoBroadcastJoinThreshold) broadcasts it; were it ever large, the
    same plan becomes a shuffle join. No driver round trip is needed.
    """
    names = view_countries.selectExpr("lower(country) AS served_country").where("served_country IS NOT NULL")
    return sessions.join(names, F.expr("lower(country) = served_country"), "left_semi")


def source_filter(
    sessions: DataFrame,
    view_countries: DataFrame,
    period_end: dt.date | str | None,
    history_start: dt.date | str = DEFAULT_HISTORY_START,
) -> DataFrame:
    """The load filter: served country, date part of startdate in [history_start, period_end],
    a viewer id without '.', and an asset id that contains '-' or consists only of digits ('' passes).

    ``period_end`` None means no upper bound. Repeated rows stay repeated; viewerid becomes viewerId.
    """
    cond = f"startdate >= {day_start(history_start)}"
    if period_end is not None:
        cond += f" AND startdate < {day_start(as_date(period_end) + dt.timedelta(days=1))}"
    cond += (" AND viewerid IS NOT NULL AND NOT contains(viewerid, '.')"
             " AND asset_id IS NOT NULL AND (contains(asset_id, '-') OR NOT asset_id RLIKE '[^0-9]')")
    s = served_country_filter(sessions.where(cond), view_countries)
    return s.withColumnRenamed("viewerid", "viewerId").select(*SESSION_COLUMNS)


def scan_sessions(
    spark: SparkSession,
    path: str | DataFrame,
    view_countries: DataFrame,
    period_end: dt.date | str | None,
    history_start: dt.date | str = DEFAULT_HISTORY_START,
) -> DataFrame:
    """Loaded sessions: the session log at ``path`` through :func:`source_filter`."""
    return source_filter(read_sessions(spark, path), view_countries, period_end, history_start)


def jdbc_session_options(
    url: str,
    table: str,
    served_countries: list[str],
    period_end: dt.date | str,
    history_start: dt.date | str = DEFAULT_HISTORY_START,
    num_partitions: int = 64,
    extra: dict | None = None,
) -> dict:
    """Options for ``spark.read.format('jdbc')`` that read the session view in parallel.

    The date range and served countries go into a ``dbtable`` subquery so the database filters
    rows; ``partitionColumn`` on the start date splits the read over ``num_partitions`` tasks
    (a ``query`` option cannot be combined with partitioning). The remaining id checks are applied
    by :func:`source_filter` after the read. Credentials come from the caller via ``extra``.
    """
    start, end = as_date(history_start), as_date(period_end)
    countries = ", ".join("'" + c.replace("'", "''") + "'" for c in sorted({c.lower() for c in served_countries}))
    subquery = (
        "(select viewerid, startdate, asset_id, playingunixtimems, country, errorlist, startuperror, deviceos, cdn "
        f"from {table} where lower(country) in ({countries}) "
        f"and startdate >= '{start.isoformat()}' and startdate < '{(end + dt.timedelta(days=1)).isoformat()}') s"
    )
    opts = {
        "url": url,
        "dbtable": subquery,
        "partitionColumn": "startdate",
        "lowerBound": start.isoformat(),
        "upperBound": (end + dt.timedelta(days=1)).isoformat(),
        "numPartitions": str(int(num_partitions)),
        "fetchsize": "10000",
    }
    opts.update(extra or {})
    return opts


def read_sessions_jdbc(spark: SparkSession, options: dict) -> DataFrame:
    """Session log over JDBC with options from :func:`jdbc_session_options`."""
    return spark.read.format("jdbc").options(**options).load()
