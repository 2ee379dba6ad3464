"""Every report figure equals its reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import os

import pytest

from churnlens import entrypoints
from churnlens.oracle import oracle_names, oracle_sql
from churnlens.params import ReportParams
from churnlens.plans import jobs
from churnlens.plans.outputs import FIGURE_COLUMNS, for_one_period
from churnlens.plans.report import ChurnReport
from churnlens.sources.tables import TablePaths
from compare import diff, duckdb_connection, duckdb_rows, spark_rows
from conftest import tables_root

# Figures whose attribute on the report differs from the query name.
REPORT_ATTR = {"churn_cohort": ("cohort", "churn_cohort"), "customer_viewing": ("viewing", "viewing"),
               "no_viewing_customers": ("no_viewing", "no_viewing"),
               "no_viewing_subscriptions": ("nvd", "nvd")}

DATASETS = ["sf0.01", "odd"]
PARAMS = {
    "default": ReportParams(),
    "month60": ReportParams("2026-09-01", "2026-09-30", 60),
}


@pytest.fixture(scope="module")
def reports(spark):
    made = {}
    yield lambda ds, p: made.setdefault(
        (ds, p), ChurnReport.single(spark, TablePaths.from_folder(os.path.join(tables_root(), ds)), PARAMS[p]))
    for r in made.values():
        r.release()


@pytest.fixture(scope="module")
def connections():
    return {ds: duckdb_connection(os.path.join(tables_root(), ds)) for ds in DATASETS}


def spark_result(spark, report, name, tables_dir, params):
    if name in REPORT_ATTR:
        attr, figure = REPORT_ATTR[name]
        return for_one_period(getattr(report, attr), figure)
    if name == "cause_top_countries":
        return for_one_period(report.cause_top_countries(4), name)
    if name in FIGURE_COLUMNS and hasattr(report, name):
        return for_one_period(getattr(report, name), name)
    if name == "customer_facts":
        return jobs.customer_fact_frame(report).select(*jobs.CUSTOMER_FACT_COLUMNS)
    return getattr(entrypoints, name)(spark, tables_dir, params)


@pytest.mark.parametrize("ds", DATASETS)
@pytest.mark.parametrize("p", list(PARAMS))
@pytest.mark.parametrize("name", oracle_names())
def test_matches_reference_sql(spark, reports, connections, ds, p, name):
    if name == "sessions_stream_load":
        pytest.skip("covered by the streaming tests")
    tables_dir = os.path.join(tables_root(), ds)
    report = reports(ds, p)
    got = spark_rows(spark_result(spark, report, name, tables_dir, PARAMS[p]))
    want = duckdb_rows(connections[ds], oracle_sql(name, PARAMS[p]))
    assert got == want, diff(got, want)
