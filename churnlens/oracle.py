"""Reference SQL of the report figures, for checking the Spark jobs against an independent engine.

Each ``operators/sql/<query>.sql`` file is one SELECT in DuckDB SQL over the input tables (views
named like the tables); ``report_views.sql`` holds the named subqueries they share. The SQL follows
the figure definitions literally (for example it joins sessions once per customer start date),
so it also checks the optimised plan of the Spark jobs.
"""

from __future__ import annotations

import os
from string import Template

from churnlens.params import LATEST_MONTH, ReportParams

SQL_DIR = os.path.join(os.path.dirname(__file__), "operators", "sql")
SHARED_VIEWS = "report_views"
#: Figures that describe the latest month unless told otherwise.
OF_LATEST_MONTH = {"failure_change", "failure_runs", "genre_viewing", "last_titles", "loss_factors", "parallel_streams",
                   "plan_switch", "segment_rates", "signup_retention", "silent_subscribers", "term_viewing", "viewer_match"}


def oracle_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != SHARED_VIEWS)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def oracle_sql(name: str, params: ReportParams | None = None) -> str:
    """The reference SQL of ``name`` with the report parameters filled in."""
    p = params or (LATEST_MONTH if name in OF_LATEST_MONTH else ReportParams())
    values = {
        "start": p.period_start.isoformat(),
        "end": p.period_end.isoformat(),
        "grace": str(p.grace_days),
        "history": p.history_start.isoformat(),
    }
    body = Template(_read(name)).substitute(values)
    shared = Template(_read(SHARED_VIEWS)).substitute(values)
    return f"WITH\n{shared}\n{body}"


def oracle_queries(params: ReportParams | None = None) -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {name: oracle_sql(name, params) for name in oracle_names()}
