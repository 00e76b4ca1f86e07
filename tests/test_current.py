"""Current-state merges: equal to the latest versions, whatever the batching."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinstar.operators import current
from clinstar.operators.current import latest_versions, merge_current, read_current
from clinstar.plans import current as current_jobs
from clinstar.sources.feeds import Feeds
from tests.conftest import assert_matches_sql, data_dir, spark_rows

CASES = [
    (current_jobs.appointments_upsert, current_jobs.APPOINTMENTS_UPSERT_SQL),
    (current_jobs.lab_results_upsert, current_jobs.LAB_RESULTS_UPSERT_SQL),
    (current_jobs.patients_upsert, current_jobs.PATIENTS_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    root = tempfile.mkdtemp(prefix="cur-")
    # Merging the same drop twice leaves the same table.
    job(spark, data_dir(folder), root=root)
    assert_matches_sql(job(spark, data_dir(folder), root=root), sql, data_dir(folder))


def test_batches_in_any_order_give_the_same_table(spark):
    feed = Feeds.open(spark, data_dir("odd")).lab_results
    expected = sorted(spark_rows(latest_versions(feed, "test_id", "created_timestamp")), key=repr)
    bucket = F.pmod(F.xxhash64("test_id", "created_timestamp", "result_value"), F.lit(3))
    parts = [feed.where(bucket == i) for i in range(3)]
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 1]):
        path = tempfile.mkdtemp(prefix="cur-") + "/lab"
        for i in order:
            merge_current(spark, parts[i], path, "test_id", "created_timestamp")
        got = sorted(spark_rows(read_current(spark, path).select(*feed.columns)), key=repr)
        assert got == expected


def test_rows_without_a_key_are_merged_once(spark):
    # Made-up versions for the test.
    rows = [(None, 1, "old"), (None, 2, "new"), ("A", 1, "only")]
    batch = spark.createDataFrame(rows, "id string, version int, text string")
    path = tempfile.mkdtemp(prefix="cur-") + "/odd"
    for _ in range(2):
        merge_current(spark, batch, path, "id", "version")
    assert sorted(spark_rows(read_current(spark, path)), key=repr) == [
        ("A", 1, "only"), (None, 2, "new")]


def test_merge_that_stops_before_the_switch_changes_nothing(spark, monkeypatch):
    feed = Feeds.open(spark, data_dir("odd")).appointments
    path = tempfile.mkdtemp(prefix="cur-") + "/apt"
    early = feed.where(F.pmod(F.xxhash64("appointment_id", "last_updated"), F.lit(2)) == 0)
    merge_current(spark, early, path, "appointment_id", "last_updated")
    before = sorted(spark_rows(read_current(spark, path)), key=repr)
    write = current.wh.write_version

    def stops_after_writing(*args):
        write(*args)
        raise RuntimeError("lost")

    monkeypatch.setattr(current.wh, "write_version", stops_after_writing)
    with pytest.raises(RuntimeError):
        merge_current(spark, feed, path, "appointment_id", "last_updated")
    monkeypatch.undo()
    assert sorted(spark_rows(read_current(spark, path)), key=repr) == before
    merge_current(spark, feed, path, "appointment_id", "last_updated")
    whole = latest_versions(feed, "appointment_id", "last_updated")
    assert sorted(spark_rows(read_current(spark, path)), key=repr) == sorted(
        spark_rows(whole), key=repr)


def test_later_version_replaces_earlier_only(spark):
    # Made-up appointment versions for the test.
    rows = [("A1", "2024-01-01 10:00:00", "Scheduled"), ("A1", "2024-02-01 10:00:00", "Attended"),
            ("A2", "2024-01-05 10:00:00", "Scheduled")]
    df = spark.createDataFrame(rows, "appointment_id string, t string, status string") \
        .withColumn("last_updated", F.to_timestamp_ntz("t")).drop("t")
    got = {r.appointment_id: r.status
           for r in latest_versions(df, "appointment_id", "last_updated").collect()}
    assert got == {"A1": "Attended", "A2": "Scheduled"}
