"""Alerts from a log that arrives in pieces, late and twice, with stops in between; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from churnlens.plans import jobs
from churnlens.sources.tables import TablePaths
from churnlens.streaming import outage_alerts, start_outage_alerts
from churnlens.streaming.outage_alerts import STREAM_LOG_SCHEMA
from churnlens.streaming.parts import write_once

START = dt.datetime(2026, 10, 1)


def expected(rows) -> set[tuple]:
    hours = defaultdict(lambda: (set(), set()))
    for stream, _, at, _, play, _, device, edge in rows:
        seen, failed = hours[at.replace(minute=0, second=0), device or "Unknown", edge or "Unknown"]
        seen.add(stream)
        if play is None or play <= 0:
            failed.add(stream)
    out = set()
    for (hour, *group), (seen, failed) in hours.items():
        before = [hours[h, d, e] for h, d, e in list(hours) if [d, e] == group and 0 < (hour - h).total_seconds() <= 86400]
        streams, failures = (sum(len(sets[n]) for sets in before) for n in (0, 1))
        if len(failed) >= 5 and len(failed) * streams >= 3 * failures * len(seen):
            out.add((hour, *group, len(seen), len(failed), streams, failures))
    return out


def log_rows(count: int) -> list[tuple]:
    rng, rows = random.Random(7), []
    for n in range(count):
        at = START + dt.timedelta(minutes=rng.randrange(60 * 72))
        fails = rng.random() < (0.9 if at.hour in (3, 14) else 0.1)
        rows.append((n, "v", at, None, rng.choice([0, None, -1]) if fails else 9, None, rng.choice(["tv", "", None]), "east"))
    return rows


def test_alerts_follow_a_log_in_pieces(spark, scratch):
    rows, source, places = log_rows(1500), f"{scratch}/log", (f"{scratch}/table", f"{scratch}/checkpoint")

    def arrive(part):
        spark.createDataFrame(part, STREAM_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def alerts():
        return {tuple(row) for row in outage_alerts(spark, places[0]).collect()}

    late = [row for row in rows if row[0] % 3 == 0]  # of all hours
    first = [row for row in rows if row[0] % 3]
    arrive(first[:500])
    arrive(first[500:] + first[:50])
    start_outage_alerts(spark, source, *places, max_files_per_trigger=1).awaitTermination()
    assert alerts() == expected(first) != expected(rows)
    start_outage_alerts(spark, source, *places).awaitTermination()  # nothing new
    assert alerts() == expected(first)
    arrive(late + rows[:300])
    start_outage_alerts(spark, source, *places).awaitTermination()
    assert alerts() == expected(rows)
    gone = min(alert for alert in alerts() if alert[1] == "tv")  # good streams that arrive later withdraw it
    good = [(9000 + n, "v", gone[0] + dt.timedelta(minutes=5), None, 9, None, "tv", "east") for n in range(500)]
    arrive(good)
    start_outage_alerts(spark, source, *places).awaitTermination()
    assert alerts() == expected(rows + good) and gone[:3] not in {alert[:3] for alert in alerts()}


def test_table_can_be_read_while_the_log_is_watched(spark, scratch):
    rows, source, table = log_rows(600), f"{scratch}/log", f"{scratch}/table"
    spark.createDataFrame([], STREAM_LOG_SCHEMA).write.parquet(source)
    query = start_outage_alerts(spark, source, table, f"{scratch}/checkpoint", every="0 seconds")
    try:
        assert outage_alerts(spark, table).count() == 0
        spark.createDataFrame(rows, STREAM_LOG_SCHEMA).write.mode("append").parquet(source)
        query.processAllAvailable()
        assert {tuple(row) for row in outage_alerts(spark, table).collect()} == expected(rows)
    finally:
        query.stop()


def test_complete_parts_stay_and_broken_ones_are_replaced(spark, scratch):
    path = f"{scratch}/part"
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    write_once(spark.range(3), path)
    write_once(spark.range(7), path)
    assert spark.read.parquet(path).count() == 3


def test_a_new_day_is_added_without_earlier_sessions(spark, scratch):
    columns = ("viewerid string, startdate timestamp_ntz, asset_id string, playingunixtimems long, country string, errorlist string, "
               "startuperror int, deviceos string, cdn string")

    def paths(day: int, viewers: range) -> TablePaths:
        # Tables at the same places for every load.
        rows = [(str(n), dt.datetime(2026, 10, day), "1", 5, "Spain", None, None, None, None) for n in viewers]
        spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(f"{scratch}/viewer_sessions.parquet")
        spark.createDataFrame([("spain",)], "country string").write.mode("overwrite").parquet(f"{scratch}/view_countries.parquet")
        spark.createDataFrame([(1, dt.date(2026, 10, 1), dt.date(2026, 10, 31), 90)],
                              "period_id long, period_start date, period_end date, grace_days int").write.mode("overwrite").parquet(
            f"{scratch}/report_periods.parquet")
        return TablePaths.from_folder(scratch)

    def reach(*args, **more) -> set[tuple]:
        return {tuple(row) for row in jobs.viewer_reach(spark, paths(*args), output_dir=f"{scratch}/out", **more).collect()}

    assert reach(1, range(10)) == {(1, "spain", 10), (1, "all", 10)}
    assert reach(2, range(5, 12), since="2026-10-02") == {(1, "spain", 12), (1, "all", 12)}
    assert reach(2, range(5, 11), since="2026-10-02") == {(1, "spain", 11), (1, "all", 11)}
    assert reach(3, range(2)) == {(1, "spain", 2), (1, "all", 2)}
