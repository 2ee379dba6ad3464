"""Source readers: JDBC options read the session view in parallel with the filter in the database."""

from __future__ import annotations

from churnlens.params import ReportParams
from churnlens.sources.sessions import SESSION_SCHEMA, jdbc_session_options, source_filter
from churnlens.sources.subscriptions import scan_subscribers, subscription_schema


def test_jdbc_options_partition_on_start_date_and_push_the_filter():
    # The URL, table and credentials below are made up for the test.
    opts = jdbc_session_options("jdbc:postgresql://db.example/test", "playback.sessions", ["iraq", "Egypt", "Iraq"],
                                "2026-09-30", "2022-01-01", num_partitions=32, extra={"user": "u"})
    assert opts["partitionColumn"] == "startdate"
    assert (opts["lowerBound"], opts["upperBound"]) == ("2022-01-01", "2026-10-01")
    assert opts["numPartitions"] == "32" and opts["user"] == "u"
    sub = opts["dbtable"]
    assert "from playback.sessions where lower(country) in ('egypt', 'iraq')" in sub
    assert "startdate >= '2022-01-01' and startdate < '2026-10-01'" in sub
    assert "query" not in opts


def test_jdbc_options_quote_country_names():
    opts = jdbc_session_options("jdbc:x", "t", ["cote d'ivoire"], "2026-01-31")
    assert "('cote d''ivoire')" in opts["dbtable"]


def test_asset_id_of_digits_and_a_line_break_does_not_pass(spark):
    ids = ["12", "12\n", "\n", "", "a-1", "ep12"]
    rows = spark.createDataFrame([(a,) for a in ids], "asset_id string").selectExpr(
        "'1' AS viewerid", "TIMESTAMP_NTZ'2026-01-01' AS startdate", "asset_id", "1L AS playingunixtimems",
        "'Iraq' AS country", "string(null) AS errorlist", "0 AS startuperror", "'' AS deviceos", "'' AS cdn")
    assert set(rows.columns) == set(SESSION_SCHEMA.names)
    countries = spark.createDataFrame([("iraq",)], "country string")
    assert {r.asset_id for r in source_filter(rows, countries, None).collect()} == {"12", "", "a-1"}


def test_empty_overrides_keep_the_parameters():
    params = ReportParams().with_overrides(grace_days=30, period_start=None, period_end="")
    assert params == ReportParams(grace_days=30)


def test_numeric_ids_and_wide_flags_are_cast(spark, tmp_path):
    spark.sql(
        "SELECT 71L AS Customer_External_ID, 5 AS Subscription_ID, TIMESTAMP_NTZ'2026-01-02' AS Subscription_start_date, "
        "0L AS non_commercial, 1L AS promo, 'churned' AS Subscription_type_gp_30, "
        "DATE'2026-03-01' AS Subscription_calender_date_gp_30").write.parquet(f"{tmp_path}/export")
    rows = scan_subscribers(spark, f"{tmp_path}/export", 30)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in subscription_schema([30])]
    row = rows.first()
    assert (row.Customer_External_ID, row.Subscription_ID, row.promo, row.daily_weekly_flag) == ("71", 5, 1, None)
