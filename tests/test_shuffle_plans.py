"""Figures are the same whatever join strategy Spark picks: with broadcasts off and skewed-partition
splitting forced on every shuffle join, the figures that join large sides still equal their SQL."""

from __future__ import annotations

import os

import pytest

from churnlens.oracle import oracle_sql
from churnlens.params import ReportParams
from churnlens.plans.outputs import for_one_period
from churnlens.plans.report import ChurnReport
from churnlens.sources.tables import TablePaths
from compare import diff, duckdb_connection, duckdb_rows, spark_rows
from conftest import tables_root

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

# Figures read from the report, with the frame that holds them when it differs from the name.
FIGURES = {"customer_viewing": "viewing", "no_viewing_sessions": "no_viewing_sessions",
           "window_split": "window_split", "zero_split": "zero_split", "cause_counts": "cause_counts",
           "primary_cause": "primary_cause", "startup_flags": "startup_flags",
           "no_viewing_subscriptions": "nvd", "raw_session_totals": "raw_session_totals"}
FIGURE_SHAPE = {"customer_viewing": "viewing", "no_viewing_subscriptions": "nvd"}


@pytest.fixture(scope="module")
def forced(spark):
    before = {k: spark.conf.get(k, None) for k in FORCED}
    for k, v in FORCED.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(FIGURES))
def test_figure_holds_under_shuffle_joins_and_skew_splits(forced, name):
    tables_dir = os.path.join(tables_root(), "sf0.01")
    params = ReportParams()
    report = ChurnReport.single(forced, TablePaths.from_folder(tables_dir), params)
    got = spark_rows(for_one_period(getattr(report, FIGURES[name]), FIGURE_SHAPE.get(name, name)))
    report.release()
    want = duckdb_rows(duckdb_connection(tables_dir), oracle_sql(name, params))
    assert got == want, diff(got, want)


def test_plan_really_uses_shuffle_joins(forced, capsys):
    report = ChurnReport.single(forced, TablePaths.from_folder(os.path.join(tables_root(), "sf0.01")), ReportParams())
    capsys.readouterr()
    report.no_viewing_sessions.explain()
    plan = capsys.readouterr().out
    # Only the bitmap of customers, whose size is fixed, is still broadcast.
    assert "SortMergeJoin" in plan and all("getbit(" in line for line in plan.splitlines() if "Broadcast" in line and "Join" in line)
    report.release()
