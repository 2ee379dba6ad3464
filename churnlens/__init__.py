"""churnlens: churn-cohort analytics on Spark.

Given a subscription export and a playback-session log, build the cohort of customers whose
subscription ended (after a grace period) in a report period, measure how much they watched inside
and before that subscription, profile those who never watched, and classify the playback failures
of those who tried. Every figure is a Spark DataFrame; many periods or grace lengths run as one job.
"""

from churnlens.params import ReportParams, ReportPeriod
from churnlens.plans.report import ChurnReport
from churnlens.sources.tables import TablePaths

__all__ = ["ChurnReport", "ReportParams", "ReportPeriod", "TablePaths"]
