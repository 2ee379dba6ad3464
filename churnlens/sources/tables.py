"""Locations of the input tables in a folder, and readers of the small reference tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TablePaths:
    """Where the input tables are. ``from_folder`` expects ``<name>.parquet`` inside one folder.

    ``subscriptions`` and ``viewer_sessions`` may also be DataFrames that the caller has loaded, from a
    database for instance; they pass the same filters as tables read from a path.
    """

    subscriptions: str | DataFrame
    viewer_sessions: str | DataFrame
    view_countries: str
    payment_methods: str
    error_causes: str
    report_periods: str
    catalogue: str | None = None
    subscriptions_before: str | None = None
    stream_log: str | None = None

    @classmethod
    def from_folder(cls, folder: str) -> "TablePaths":
        def p(name: str) -> str:
            return os.path.join(folder, f"{name}.parquet")

        return cls(p("subscriptions"), p("viewer_sessions"), p("view_countries"), p("payment_methods"),
                   p("error_causes"), p("report_periods"), p("catalogue"), p("subscriptions_before"),
                   p("stream_log"))

    def names(self) -> list[str]:
        """What tells these tables from others: each path, or a hash of a loaded table's plan."""
        tables = (getattr(self, f.name) for f in fields(self))
        return [f"loaded-{t.semanticHash()}" if isinstance(t, DataFrame) else str(t) for t in tables]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_report_periods(spark: SparkSession, path: str) -> DataFrame:
    """The report periods as a table. A row that ends before it starts fails the job that reads it."""
    inverted = F.raise_error(F.lit("period_end is before period_start"))
    return spark.read.parquet(path).select(
        F.col("period_id").cast("bigint").alias("period_id"), "period_start",
        F.when(F.col("period_end") < F.col("period_start"), inverted).otherwise(F.col("period_end")).alias("period_end"),
        F.col("grace_days").cast("int").alias("grace_days"))
