"""Published shapes of the report figures, and their long 'metric rows' form.

Each figure is a DataFrame keyed by ``period_id``; ``FIGURE_COLUMNS`` lists the columns a figure
exposes for one period, in order. ``metric_rows`` turns any figure into long rows
``(section, key1, key2, measure, value)``: text columns are labels (the first two become key1 and
key2), every numeric or boolean column becomes one row per label combination with its value as a
double (booleans as 1/0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SESSION_ROW_COLUMNS = ["viewerId", "startdate", "asset_id", "playingunixtimems", "country", "errorlist",
                       "startuperror"]

FIGURE_COLUMNS: dict[str, list[str]] = {
    "churn_cohort": ["cid", "subscription_id", "sub_start", "churn_date", "last_login", "country",
                     "payment_method", "offer_type", "dir_indir"],
    "cohort_size": ["customers", "subscription_rows", "distinct_subscriptions", "multi_start_customers"],
    "window_split": ["cid", "sub_start", "win_ms", "out_ms"],
    "viewing": ["cid", "win_mins", "out_mins", "any_mins", "win_bucket", "any_bucket", "wtype"],
    "viewing_buckets": ["ord", "bucket", "win_customers", "any_customers"],
    "viewing_patterns": ["ord", "pattern", "customers"],
    "zero_split": ["total", "zero", "failed", "nosess", "watched", "zero_share", "nosess_share", "failed_share"],
    "no_viewing": ["cid"],
    "viewing_rollup": ["total", "low_viewing", "low_or_none", "win_over_10", "any_over_10", "win_none",
                       "watched_in_churned", "earlier_only", "low_share"],
    "no_viewing_sessions": SESSION_ROW_COLUMNS + ["zero_play", "missing_asset"],
    "nvd": ["cid", "subscription_id", "sub_start", "churn_date", "last_login", "country", "payment_method",
            "offer_type", "dir_indir", "tried"],
    "raw_session_totals": ["sessions", "viewers", "zero_play", "missing_asset", "missing_asset_viewers",
                           "missing_asset_mins"],
    "login_recency": ["ord", "bucket", "customers"],
    "login_rollup": ["over_90", "within_30", "never", "zero", "over_90_share"],
    "no_viewing_by_country": ["country", "customers", "share"],
    "country_normalised": ["country", "customers", "share"],
    "payment_by_tried": ["method", "no_session", "tried"],
    "payment_total": ["method", "customers", "tried", "channel", "country_hint", "tried_rate"],
    "offer_mix": ["offer_type", "dir_indir", "customers", "rank"],
    "subscription_age": ["ord", "bucket", "lo", "hi", "customers"],
    "channel_rates": ["channel", "customers", "tried", "tried_rate", "top_method"],
    "payment_tried_rate": ["rank", "method", "channel", "customers", "tried_rate", "overall_rate"],
    "small_sample_outlier": ["method", "customers", "tried_rate", "is_max"],
    "payment_overlap": ["method_sum", "nosess", "excess"],
    "error_classifier": ["viewerId", "startdate", "errorlist", "startuperror", "cause"],
    "retry_buckets": ["ord", "bucket", "customers", "sessions", "failed", "failed_share"],
    "retry_rollup": ["heavy_customers", "heavy_sessions", "over_50_customers", "once_customers",
                     "heavy_session_share", "heavy_customer_share"],
    "startup_flags": ["flag", "sessions", "customers"],
    "cause_counts": ["cid", "cause", "sessions", "priority"],
    "primary_cause": ["cid", "primary", "failed_sessions", "country"],
    "cause_by_country": ["primary", "country", "customers", "sessions"],
    "cause_summary": ["primary", "customers", "sessions", "label", "root_cause", "named_rank", "countries"],
    "cause_top_countries": ["primary", "rank", "country", "customers", "sessions"],
    "repeat_hotspots": ["primary", "country", "customers", "sessions", "per_customer", "is_top"],
    "root_cause_table": ["ord", "cause", "label", "root_cause", "first_check", "customers", "sessions",
                         "top_countries"],
    "segment_summary": ["ord", "segment", "customers", "share_of_zero", "share_of_total", "root_cause"],
    "action_triggers": ["ord", "cause", "action", "customers", "countries"],
    "country_top_n_other": ["rank", "country", "customers", "share"],
    "country_concentration": ["first_country", "second_country", "top2", "top4", "top2_share", "top4_share"],
    "payment_top_n": ["rank", "method", "customers", "no_session", "tried"],
    "top_partners": ["rank", "method", "country_hint", "customers", "top_total", "top_share"],
    "age_peak": ["bucket", "customers", "share", "span_from", "span_to", "age_total"],
    "direct_indirect": ["offer_total", "indirect", "direct", "indirect_share", "direct_share"],
    "narrative_flags": ["silent_over_failed", "zero_share_usual", "mostly_long_silent", "app_above_partner",
                        "acquisition_wave", "heavy_retry_half", "none_never_logged", "has_multi_start",
                        "counts_overlap"],
    "reconciliation": ["check_id", "check", "actual", "expected", "ok"],
}

# Figures written by the report job as metric rows, in order, with the section name they are written under.
REPORT_SECTIONS: list[tuple[str, str]] = [
    ("cohort_size", "cohort_size"),
    ("viewing_buckets", "viewing_buckets"),
    ("viewing_patterns", "viewing_patterns"),
    ("zero_split", "zero_split"),
    ("raw_session_totals", "raw_session_totals"),
    ("login_recency", "login_recency"),
    ("no_viewing_by_country", "no_viewing_by_country"),
    ("payment_by_tried", "payment_by_tried"),
    ("payment_total", "payment_total"),
    ("offer_mix", "offer_mix"),
    ("subscription_age", "subscription_age"),
    ("retry_buckets", "retry_buckets"),
    ("startup_flags", "startup_flags"),
    ("cause_by_country", "cause_by_country"),
    ("reconciliation", "reconciliation"),
]

METRIC_COLUMNS = ["section", "key1", "key2", "measure", "value"]


def for_one_period(frame: DataFrame, figure: str) -> DataFrame:
    """The figure's published columns (``period_id`` dropped)."""
    return frame.select(*FIGURE_COLUMNS[figure])


def metric_rows(frame: DataFrame, figure: str, section: str) -> DataFrame:
    """Long rows ``period_id, section, key1, key2, measure, value`` of one figure."""
    types = dict(frame.dtypes)
    cols = FIGURE_COLUMNS[figure]
    label_cols = [c for c in cols if types[c] == "string"]
    measures = [c for c in cols if types[c] != "string"]
    keys = [f"CAST(`{c}` AS STRING)" for c in label_cols[:2]] + ["CAST(NULL AS STRING)"] * (2 - len(label_cols[:2]))
    values = ", ".join(
        f"named_struct('measure', '{m}', 'value', CAST({'CAST(`' + m + '` AS INT)' if types[m] == 'boolean' else '`' + m + '`'}"
        f" AS DOUBLE))" for m in measures)
    return frame.selectExpr("period_id", f"'{section}' AS section", f"{keys[0]} AS key1", f"{keys[1]} AS key2",
                            f"inline(array({values}))")
