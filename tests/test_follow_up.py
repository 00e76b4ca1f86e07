"""Missed follow-ups: any order of files and any restart give the same rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clinstar.plans import streams
from clinstar.sources.feeds import Feeds
from clinstar.sources.schemas import read_schema
from clinstar.streaming import follow_up
from clinstar.streaming.jobs import run_stream
from tests.conftest import data_dir, duck, duck_rows, spark_rows

SETTLED = dt.datetime(2025, 5, 18)


def _settled(spark, root):
    return spark_rows(follow_up.read_missed(spark, root).where(F.col("discharge_date") < F.lit(SETTLED)))


def test_files_in_any_order_over_several_runs(spark):
    feeds = Feeds.open(spark, data_dir("odd"))
    drop, root = tempfile.mkdtemp(prefix="drop-"), tempfile.mkdtemp(prefix="follow-up-")
    # Newest first for one feed and scattered by hash for the other.
    halves = {"encounters": F.col("discharge_date") < F.lit(dt.datetime(2024, 9, 1)),
              "appointments": F.pmod(F.xxhash64("appointment_id", "last_updated"), F.lit(2)) == 0}
    for run in (0, 1):
        for feed, second in halves.items():
            (feeds.table(feed).where(second if run else ~second).coalesce(1)
             .write.parquet(f"{drop}/{feed}-{run}.parquet"))
        follow_up.missed_follow_up(spark, drop, root)
        assert _settled(spark, root) == []
    follow_up.missed_follow_up(spark, drop, root, dt.datetime(2025, 1, 1))
    early = _settled(spark, root)
    assert early and max(row[3] for row in early) < "2024-11-19"
    # The same note again changes nothing, a later one adds the rest.
    follow_up.missed_follow_up(spark, drop, root, dt.datetime(2025, 1, 1))
    assert sorted(_settled(spark, root)) == sorted(early)
    follow_up.missed_follow_up(spark, drop, root, dt.datetime(2025, 7, 1))
    _, expected = duck_rows(duck(data_dir("odd")), streams.STREAM_MISSED_FOLLOW_UP_SQL)
    assert sorted(_settled(spark, root), key=repr) == sorted(expected, key=repr)


def test_a_frequent_number_waits_as_days_and_not_as_appointments(spark, monkeypatch):
    """All rows are made up: three numbers with one stay each and hundreds of appointments on its edges."""
    left = dt.datetime(2024, 5, 6, 12)
    end = left + dt.timedelta(days=follow_up.FOLLOW_UP_DAYS)
    second, minute = dt.timedelta(seconds=1), dt.timedelta(minutes=1)
    outside = [left - i * second for i in range(200)] + [end + second + i * minute for i in range(200)]
    visits = {"1000000001": outside, "1000000002": [*outside, end], "1000000003": [*outside, left + second]}
    drop, root = tempfile.mkdtemp(prefix="drop-"), tempfile.mkdtemp(prefix="follow-up-")
    for feed, rows in {
            "encounters": [{"encounter_id": f"E{n}", "nhs_number": int(n), "encounter_type": "Inpatient",
                            "discharge_date": left, "created_timestamp": left} for n in visits],
            "appointments": [{"appointment_id": f"A{n}-{i}", "nhs_number": n, "attendance_status": "Attended",
                              "appointment_datetime": time, "last_updated": time}
                             for n, times in visits.items() for i, time in enumerate(times)]}.items():
        spark.createDataFrame(rows, read_schema(feed, "parquet")).coalesce(1).write.parquet(f"{drop}/{feed}.parquet")
    queries = []
    monkeypatch.setattr(follow_up, "run_stream", lambda *args: queries.append(run_stream(*args)))
    follow_up.missed_follow_up(spark, drop, root, dt.datetime(2025, 7, 1))
    assert [row[0] for row in _settled(spark, root)] == ["E1000000001"]
    waiting = [sum(state.numRowsTotal for state in progress.stateOperators)
               for query in queries for progress in query.recentProgress]
    assert 0 < max(waiting) < 50
