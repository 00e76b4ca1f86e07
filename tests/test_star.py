"""Warehouse dimensions, facts and pathways against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinstar.operators import star
from clinstar.operators.keys import dense_keys
from clinstar.plans import pathways as pathway_jobs
from clinstar.plans import star as star_jobs
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (star_jobs.dim_patient, star_jobs.DIM_PATIENT_SQL),
    (star_jobs.fact_encounters, star_jobs.FACT_ENCOUNTERS_SQL),
    (star_jobs.fact_lab_tests, star_jobs.FACT_LAB_TESTS_SQL),
    (star_jobs.fact_appointments, star_jobs.FACT_APPOINTMENTS_SQL),
    (star_jobs.distinct_activity_days, star_jobs.DISTINCT_ACTIVITY_DAYS_SQL),
    (star_jobs.dim_date, star_jobs.DIM_DATE_SQL),
    (star_jobs.primary_diagnoses, star_jobs.PRIMARY_DIAGNOSES_SQL),
    (star_jobs.dim_diagnosis, star_jobs.DIM_DIAGNOSIS_SQL),
    (star_jobs.dim_clinician, star_jobs.DIM_CLINICIAN_SQL),
    (star_jobs.dim_department, star_jobs.DIM_DEPARTMENT_SQL),
    (pathway_jobs.patient_activity, pathway_jobs.PATIENT_ACTIVITY_SQL),
    (pathway_jobs.top_utilisers, pathway_jobs.TOP_UTILISERS_SQL),
    (pathway_jobs.pathway_sample, pathway_jobs.PATHWAY_SAMPLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_dense_keys_are_gapless_under_any_partitioning(spark):
    rows = [(f"P{i:05d}",) for i in range(997)] + [("P00010",)] * 3
    df = spark.createDataFrame(rows, "patient_id string").repartition(7)
    for parts in (1, 3, 16):
        keyed = dense_keys(df, ["patient_id"], "k", partitions=parts)
        got = sorted((r.k, r.patient_id) for r in keyed.collect())
        assert [k for k, _ in got] == list(range(1, 1001))
        ids = [p for _, p in got]
        assert ids == sorted(ids)


def test_day_of_week_starts_monday_at_zero(spark):
    days = spark.createDataFrame([("2024-01-01",), ("2024-01-07",), ("2024-02-29",)],
                                 "d string").select(F.to_date("d").alias("date"))
    got = {r.date.isoformat(): r.day_of_week for r in star.dim_date(days).collect()}
    assert got == {"2024-01-01": 0, "2024-01-07": 6, "2024-02-29": 3}


def test_fact_keeps_orphans_and_multiplies_shared_numbers(spark):
    # Made-up registrations and lab rows for the test.
    patients = spark.createDataFrame(
        [("PAS1", "0123456789"), ("PAS2", "0123456789"), ("PAS3", "9434765919")],
        "patient_id string, nhs_number string")
    for col in star.PATIENT_DIM_COLUMNS[2:]:
        patients = patients.withColumn(col, F.lit(None).cast("string"))
    dim = star.dim_patient(patients)
    labs = spark.createDataFrame(
        [("L1", "0123456789"), ("L2", "9999999999"), ("L3", None)],
        "test_id string, nhs_number string")
    labs = (labs.withColumn("created_timestamp", F.lit(None).cast("timestamp_ntz"))
                .withColumn("order_date", F.to_timestamp_ntz(F.lit("2024-01-01 10:00:00")))
                .withColumn("test_type", F.lit("FBC"))
                .withColumn("test_component", F.lit("Haemoglobin"))
                .withColumn("result_value", F.lit(1.0))
                .withColumn("is_abnormal", F.lit(False)))
    fact = star.fact_lab_tests(labs, dim)
    got = sorted((r.test_id, r.patient_key, r.date_key) for r in fact.collect())
    assert got == [("L1", 1, 20240101), ("L1", 2, 20240101), ("L2", None, 20240101),
                   ("L3", None, 20240101)]


def test_salted_join_equals_plain_left_join(spark):
    from clinstar.operators.joins import hot_key_salts, skew_safe_left_join
    # One number carries most rows; another appears on both sides twice.
    left = spark.createDataFrame(
        [(f"L{i}", "HOT" if i % 10 else f"N{i % 7}") for i in range(3000)]
        + [("X1", None), ("X2", "TWICE")], "id string, nhs_number string")
    right = spark.createDataFrame(
        [("HOT", 1), ("TWICE", 2), ("TWICE", 3)] + [(f"N{i}", 10 + i) for i in range(5)],
        "nhs_number string, patient_key int")
    salts = hot_key_salts(left, "nhs_number")
    assert salts.get("HOT", 0) >= 2
    salted = skew_safe_left_join(left, right, "nhs_number", ["id"], hot=salts)
    plain = left.join(right, "nhs_number", "left")
    cols = ["id", "nhs_number", "patient_key"]
    assert sorted(map(tuple, salted.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, plain.select(*cols).collect()), key=repr)


def test_instant_grain_keeps_distinct_times(spark):
    rows = [("2024-01-01 09:00:00",), ("2024-01-01 15:00:00",), ("2024-01-01 15:00:00",)]
    enc = spark.createDataFrame(rows, "t string").select(
        F.to_timestamp_ntz("t").alias("encounter_date"))
    lab = enc.select(F.col("encounter_date").alias("order_date"))
    apt = spark.createDataFrame([("2024-01-01",)], "d string").select(
        F.to_date("d").alias("appointment_date"))
    assert star.distinct_activity_days(enc, lab, apt).count() == 1
    instants = star.distinct_activity_days(enc, lab, apt, grain="instant")
    assert instants.count() == 3
    assert {r.date_key for r in star.dim_date(instants).collect()} == {20240101}


def test_small_key_path_falls_back_beyond_its_bound(spark, monkeypatch):
    from clinstar.operators import keys
    monkeypatch.setattr(keys, "SMALL_ROWS", 10)
    df = spark.range(50).select(F.format_string("D%03d", "id").alias("department"))
    keyed = keys.dense_keys(df, ["department"], "k", small=True)
    assert sorted((r.k, r.department) for r in keyed.collect()) == \
        [(i + 1, f"D{i:03d}") for i in range(50)]


def test_dense_keys_are_stable_across_recomputation(spark):
    # Input whose row order depends on a shuffle; keys must not move between evaluations.
    rows = [(f"P{i % 400:05d}", i) for i in range(2000)]
    df = (spark.createDataFrame(rows, "patient_id string, n int")
          .groupBy("patient_id").agg(F.sum("n").alias("n")).repartition(5))
    keyed = dense_keys(df, ["patient_id"], "k", partitions=6)
    first = {r.patient_id: r.k for r in keyed.collect()}
    second = {r.patient_id: r.k for r in keyed.collect()}
    assert first == second and sorted(first.values()) == list(range(1, 401))


def test_rows_without_a_number_are_spread(spark):
    from clinstar.operators.joins import skew_safe_left_join
    left = spark.range(8000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN id END AS number")
    right = spark.range(8000).selectExpr("id AS number", "id AS found")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = skew_safe_left_join(left, right, "number", ["id"], hot={})
        parts = joined.groupBy(F.spark_partition_id()).count().collect()
        assert joined.where("found IS NOT NULL").count() == 4000 and joined.count() == 8000
        assert len(parts) == 8 and max(r["count"] for r in parts) < 1500
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
