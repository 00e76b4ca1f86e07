"""Streaming jobs: final tables equal the batch answer, across stops and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinstar.plans import streams
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds
from clinstar.streaming import jobs
from tests.conftest import assert_matches_sql, data_dir, duck_rows, duck, spark_rows

CASES = [
    (streams.stream_encounter_ingest, streams.STREAM_ENCOUNTER_INGEST_SQL),
    (streams.stream_lab_volume_by_day, streams.STREAM_LAB_VOLUME_BY_DAY_SQL),
    (streams.stream_attendance_by_site, streams.STREAM_ATTENDANCE_BY_SITE_SQL),
    (streams.stream_missed_follow_up, streams.STREAM_MISSED_FOLLOW_UP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def _drop_in_parts(df, order_col, folder, feed, parts):
    """Write ``df`` as ``parts`` files in arrival order, returning their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        staging = tempfile.mkdtemp(prefix="part-")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite") \
            .parquet(staging)
        paths.append(staging)
    return paths


def _release(spark, staging, folder, feed, index):
    """Move one prepared part into the drop folder as a new file."""
    df = spark.read.parquet(staging)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{feed}-{index:03d}.parquet")


def test_encounter_ingest_resumes_without_loss_or_duplicates(spark):
    source = Feeds.open(spark, data_dir("odd")).encounters
    drop = tempfile.mkdtemp(prefix="drop-")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _drop_in_parts(source, "created_timestamp", drop, "encounters", 3)
    for i, staging in enumerate(parts):
        _release(spark, staging, drop, "encounters", i)
        jobs.encounter_ingest(spark, drop, f"{work}/table", f"{work}/ck")
    # A further run with no new files changes nothing.
    jobs.encounter_ingest(spark, drop, f"{work}/table", f"{work}/ck")
    got = spark.read.parquet(f"{work}/table").select(*jobs.ENCOUNTER_COLUMNS)
    _, expected = duck_rows(duck(data_dir("odd")), streams.STREAM_ENCOUNTER_INGEST_SQL)
    assert sorted(spark_rows(got), key=repr) == sorted(expected, key=repr)


def test_attendance_by_site_over_several_batches(spark):
    source = Feeds.open(spark, data_dir("odd")).appointments
    drop = tempfile.mkdtemp(prefix="drop-")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _drop_in_parts(source, "last_updated", drop, "appointments", 3)
    for i, staging in enumerate(parts):
        _release(spark, staging, drop, "appointments", i)
    # One file per micro-batch, then a restart with nothing new.
    jobs.attendance_by_site(spark, drop, "att_db", f"{work}/tables", f"{work}/ck",
                            max_files_per_trigger=1)
    jobs.attendance_by_site(spark, drop, "att_db", f"{work}/tables", f"{work}/ck")
    got = wh.open_table(spark, "att_db", "attendance_by_site").select(
        "location", "appointment_date", "attendance_status", "appointments")
    _, expected = duck_rows(duck(data_dir("odd")), streams.STREAM_ATTENDANCE_BY_SITE_SQL)
    assert sorted(spark_rows(got), key=repr) == sorted(expected, key=repr)


def test_lab_volume_ignores_late_rows_across_batches(spark):
    source = Feeds.open(spark, data_dir("odd")).lab_results
    drop = tempfile.mkdtemp(prefix="drop-")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _drop_in_parts(source, "created_timestamp", drop, "lab_results", 3)
    for i, staging in enumerate(parts[:2]):
        _release(spark, staging, drop, "lab_results", i)
    jobs.lab_volume_by_day(spark, drop, "lab_db", f"{work}/tables", f"{work}/ck",
                           max_files_per_trigger=1)
    _release(spark, parts[2], drop, "lab_results", 2)
    jobs.lab_volume_by_day(spark, drop, "lab_db", f"{work}/tables", f"{work}/ck")
    got = wh.open_table(spark, "lab_db", "lab_volume_by_day").select(
        "laboratory", "day", "results", "completed")
    _, expected = duck_rows(duck(data_dir("odd")), streams.STREAM_LAB_VOLUME_BY_DAY_SQL)
    assert sorted(spark_rows(got), key=repr) == sorted(expected, key=repr)


def test_lab_volume_survives_a_first_batch_of_late_rows(spark):
    source = Feeds.open(spark, data_dir("odd")).lab_results
    drop = tempfile.mkdtemp(prefix="drop-")
    work = tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate((source.where(~jobs.on_time()), source.where(jobs.on_time()))):
        part.coalesce(1).write.parquet(f"{drop}/lab_results-{i}.parquet")
        jobs.lab_volume_by_day(spark, drop, "late_db", f"{work}/tables", f"{work}/ck")
        if i == 0:
            assert wh.open_table(spark, "late_db", "lab_volume_by_day").count() == 0
    got = wh.open_table(spark, "late_db", "lab_volume_by_day").select(
        "laboratory", "day", "results", "completed")
    _, expected = duck_rows(duck(data_dir("odd")), streams.STREAM_LAB_VOLUME_BY_DAY_SQL)
    assert sorted(spark_rows(got), key=repr) == sorted(expected, key=repr)
