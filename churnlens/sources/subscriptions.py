"""The subscription export: one row per subscription, with one status/date column pair per grace length."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_PREFIX = "Subscription_type_gp_"
DATE_PREFIX = "Subscription_calender_date_gp_"

_BASE_FIELDS = [
    ("Customer_External_ID", T.StringType()),
    ("Subscription_ID", T.LongType()),
    ("Subscription_start_date", T.TimestampNTZType()),
    ("non_commercial", T.IntegerType()),
    ("daily_weekly_flag", T.IntegerType()),
    ("promo", T.IntegerType()),
]
_TAIL_FIELDS = [
    ("Last_login_date", T.TimestampNTZType()),
    ("Country", T.StringType()),
    ("Payment_method", T.StringType()),
    ("Offer_type", T.StringType()),
    ("Dir_indir", T.StringType()),
]


def grace_columns(grace_days: int) -> tuple[str, str]:
    """Names of the status and churn-date columns of one grace length."""
    return f"{STATUS_PREFIX}{int(grace_days)}", f"{DATE_PREFIX}{int(grace_days)}"


def available_graces(columns: list[str]) -> list[int]:
    """Grace lengths whose status and date columns both exist, ascending."""
    found = []
    for c in columns:
        m = re.fullmatch(STATUS_PREFIX + r"(\d+)", c)
        if m and f"{DATE_PREFIX}{m.group(1)}" in columns:
            found.append(int(m.group(1)))
    return sorted(found)


def check_grace_columns(columns: list[str], grace_days: int) -> None:
    """Fail when the status/date pair of ``grace_days`` is missing, listing the grace columns that exist."""
    missing = [c for c in grace_columns(grace_days) if c not in columns]
    if missing:
        raise ValueError(f"the export lacks {', '.join(missing)}; it has the grace lengths {available_graces(columns)}")


def subscription_schema(graces: list[int]) -> T.StructType:
    """Declared schema of the export for the given grace lengths."""
    fields = [T.StructField(n, t) for n, t in _BASE_FIELDS]
    for g in graces:
        status, date = grace_columns(g)
        fields += [T.StructField(status, T.StringType()), T.StructField(date, T.DateType())]
    fields += [T.StructField(n, t) for n, t in _TAIL_FIELDS]
    return T.StructType(fields)


def scan_subscribers(spark: SparkSession, path: str | DataFrame, grace_days: int | list[int] | None = None) -> DataFrame:
    """The export at a path, or as loaded by the caller, with the column types of ``subscription_schema``.

    Columns stored in another type, such as numeric customer ids or flags written as bigint, are cast.

    The file footers are read first (no rows) to learn which grace pairs exist; a requested grace
    whose pair is missing fails here, before any row is read. All existing pairs are kept.
    """
    loaded = path if isinstance(path, DataFrame) else None
    stored = (loaded or spark.read.parquet(path)).schema
    columns = stored.names
    wanted = [] if grace_days is None else ([grace_days] if isinstance(grace_days, int) else list(grace_days))
    for g in wanted:
        check_grace_columns(columns, g)
    schema = subscription_schema(available_graces(columns))
    types = {field.name.lower(): field.dataType for field in stored}
    declared = T.StructType([T.StructField(f.name, types.get(f.name.lower(), f.dataType)) for f in schema])
    return (loaded or spark.read.schema(declared).parquet(path)).select(
        *(F.col(f.name) if declared[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType) for f in schema))


def grace_unpivot(subscriptions: DataFrame) -> DataFrame:
    """One row per subscription row and grace length: (customer_external_id, subscription_id, grace_days,
    status, churn_date). Grace length becomes data, so several grace lengths can be compared in one job."""
    graces = available_graces(subscriptions.columns)
    if not graces:
        raise ValueError("The subscription export has no grace status/date column pair")
    pairs = F.array(
        *[
            F.struct(
                F.lit(g).cast("int").alias("grace_days"),
                F.col(grace_columns(g)[0]).alias("status"),
                F.col(grace_columns(g)[1]).alias("churn_date"),
            )
            for g in graces
        ]
    )
    return subscriptions.select(
        F.col("Customer_External_ID").alias("customer_external_id"),
        F.col("Subscription_ID").alias("subscription_id"),
        F.inline(pairs),
    )
