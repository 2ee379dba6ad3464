"""Rows of a subscription export that would drop out of a report or distort it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.sources.subscriptions import check_grace_columns, grace_columns

ISSUES = ("no_customer", "no_flag", "no_start", "no_churn_date", "repeated", "conflict")


def affected_rows(export: DataFrame, grace_days: int) -> DataFrame:
    """The export's distinct rows that have an issue: one row per issue, with all columns.

    ``issue`` names it and ``issue_rows`` says how many rows of the export it affects: all copies of the
    row, or all but one where the copies are the issue.
    """
    check_grace_columns(export.columns, grace_days)
    status, date = grace_columns(grace_days)
    rows = export.groupBy(*(F.col(f"`{c}`") for c in export.columns)).agg(F.count("*").alias("issue_rows"))
    statuses = rows.groupBy(F.col("Subscription_ID").alias("owner")).agg(F.expr(
        f"count(DISTINCT {status}) + max(int({status} IS NULL)) > 1 AS conflict")).where("conflict")
    found = rows.join(statuses, F.expr("Subscription_ID = owner"), "left")
    conditions = {
        "no_customer": "Customer_External_ID IS NULL OR trim(Customer_External_ID) IN ('', 'null')",
        "no_flag": "non_commercial IS NULL OR daily_weekly_flag IS NULL OR promo IS NULL",
        "no_start": "Subscription_start_date IS NULL",
        "no_churn_date": f"coalesce({status} = 'churned', false) AND {date} IS NULL",
        "repeated": "issue_rows > 1",
        "conflict": "conflict IS NOT NULL",
    }
    issues = F.array_compact(F.array(*(F.expr(f"CASE WHEN {conditions[name]} THEN '{name}' END") for name in ISSUES)))
    return found.withColumn("issue", F.explode(issues)).withColumn(
        "issue_rows", F.expr("issue_rows - int(issue = 'repeated')")).select(*export.columns, "issue", "issue_rows")


def issue_counts(affected: DataFrame, export: DataFrame) -> DataFrame:
    """One row per kind of issue: affected rows, their subscriptions and their share of the export."""
    counts = affected.groupBy("issue").agg(
        F.sum("issue_rows").alias("n"), F.countDistinct("Subscription_ID").alias("ids"))
    names = affected.sparkSession.sql(f"SELECT explode(array({L.sql_list(ISSUES)})) AS issue")
    total = export.agg(F.count("*").alias("total"))
    return names.join(counts, "issue", "left").join(total, how="cross").selectExpr(
        "issue", f"{L.zero_if_null('n')} AS affected_rows", f"{L.zero_if_null('ids')} AS subscriptions",
        f"{L.share('coalesce(n, 0)', 'total')} AS row_share")
