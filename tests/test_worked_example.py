"""A small worked example with hand-computed answers.

All rows are invented for the test; only the columns the answers need are
filled, every other column is null.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinstar.operators import analytics, clinical, pathways, quality, star
from clinstar.sources.feeds import typed_appointments, typed_encounters, typed_lab_results
from clinstar.sources.schemas import read_schema

T = dt.datetime


def _frame(spark, feed, rows):
    schema = read_schema(feed, "parquet")
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def example(spark):
    patients = _frame(spark, "patients", [
        dict(patient_id="PAS000001", nhs_number="9434765919", first_name="Ada",
             last_name="Reid", age=24, gender="F", city="Perth"),
        dict(patient_id="PAS000002", nhs_number="0123456789", first_name="Ben",
             last_name="Shaw", age=70, gender="M", city="Perth"),
        dict(patient_id="PAS000003", nhs_number="9434765918", first_name="Cam",
             last_name=None, age=5, gender="Other", city="Dundee"),
        dict(patient_id="PAS000004", nhs_number="1000000060", first_name="Dee",
             last_name="Tait", age=41, gender="F", city="Glasgow"),
    ])

    def enc(i, number, when, code):
        diagnosis = None if code is None else {"icd10_code": code, "description": None}
        return dict(encounter_id=f"ENC0000000{i}", nhs_number=number, encounter_date=when,
                    primary_diagnosis=diagnosis, secondary_diagnoses=[], medications=[],
                    lab_tests_ordered=[], created_timestamp=when)

    encounters = _frame(spark, "encounters", [
        enc(1, 9434765919, T(2024, 1, 1, 9), "J45.9"),
        enc(2, 9434765919, T(2024, 1, 1, 15), "I10"),
        enc(3, 123456789, T(2024, 1, 7, 10), "J45.9"),
        enc(4, 9434765918, T(2024, 2, 29, 10), None),
        enc(5, 9999999999, T(2024, 2, 29, 10), "I10"),
    ])

    def lab(test_id, number, when, status, value, low, high, flag):
        return dict(test_id=test_id, nhs_number=number, order_date=when, status=status,
                    result_value=value, reference_range_min=low, reference_range_max=high,
                    is_abnormal=flag, test_type="FBC", test_component=test_id.split("_", 1)[1],
                    created_timestamp=when)

    labs = _frame(spark, "lab_results", [
        lab("LAB00000001_Haemoglobin", "9434765919", T(2024, 1, 1, 9), "Completed", 115.0,
            115.0, 165.0, False),
        lab("LAB00000001_White_Cell_Count", "9434765919", T(2024, 1, 1, 9), "Completed", 11.1,
            4.0, 11.0, True),
        lab("LAB00000001_Platelets", "9434765919", T(2024, 1, 1, 9), "Completed", 400.0,
            150.0, 400.0, False),
        lab("LAB00000002_CRP", "123456789", T(2024, 1, 7, 11), "Pending", None, 0.0, 5.0, None),
    ])

    def apt(i, number, day, status, wait):
        return dict(appointment_id=f"APT0000000{i}", nhs_number=number, appointment_date=day,
                    attendance_status=status, wait_time_minutes=wait,
                    last_updated=T(2024, 1, 1))

    appointments = _frame(spark, "appointments", [
        apt(1, "9434765919", dt.date(2024, 1, 1), "Attended", 20.0),
        apt(2, "9434765919", dt.date(2024, 1, 7), "Attended", -5.0),
        apt(3, "123456789", dt.date(2024, 1, 7), "DNA (Did Not Attend)", None),
        apt(4, "123456789", dt.date(2024, 4, 1), "Scheduled", None),
        apt(5, "9434765918", dt.date(2024, 1, 7), None, None),
    ])
    return patients, encounters, labs, appointments


def test_identifier_validity_keeps_leading_zero(example):
    r = quality.identifier_validity(example[0]).first()
    assert (r.valid, r.total) == (3, 4)


def test_coverage_and_completion(example):
    _, encounters, labs, _ = example
    r = quality.diagnosis_coverage(encounters).first()
    assert (r.with_diagnosis, r.total) == (4, 5)
    r = quality.lab_completion_rate(labs).first()
    assert (r.completed, r.total) == (3, 4)


def test_attendance_counts_null_status_as_past(example):
    r = quality.attendance_rate(example[3]).first()
    assert (r.attended, r.past, r.pct) == (2, 4, 50.0)


def test_activity_dates_and_grains(example):
    _, encounters, labs, appointments = example
    assert star.activity_dates(encounters, labs, appointments).count() == 14
    assert star.distinct_activity_days(encounters, labs, appointments,
                                       grain="instant").count() == 8
    days = star.dim_date(star.distinct_activity_days(encounters, labs, appointments))
    assert [r.day_of_week for r in days.orderBy("date").collect()] == [0, 6, 3, 0]


def test_diagnosis_keys_follow_first_appearance(example):
    keys = {r.icd10_code: r.diagnosis_key for r in star.dim_diagnosis(example[1]).collect()}
    assert keys == {"J45.9": 1, "I10": 2}


def test_encounter_fact_links_repaired_numbers(example):
    patients, encounters, _, _ = example
    fact = star.fact_encounters(typed_encounters(encounters), star.dim_patient(patients))
    keys = {r.encounter_id: r.patient_key for r in fact.collect()}
    assert len(keys) == 5 and keys["ENC00000005"] is None
    assert all(v is not None for k, v in keys.items() if k != "ENC00000005")


def test_activity_totals_are_not_multiplied(example):
    patients, encounters, labs, appointments = example
    activity = pathways.patient_activity(star.dim_patient(patients), typed_encounters(encounters),
                                         typed_lab_results(labs),
                                         typed_appointments(appointments))
    got = [(r.total_encounters, r.total_lab_tests, r.total_appointments)
           for r in activity.orderBy("patient_key").collect()]
    assert got == [(2, 3, 2), (1, 1, 2), (1, 0, 1), (0, 0, 0)]


def test_top_utilisers_need_an_encounter_and_null_names_stay_null(example):
    patients, encounters, labs, appointments = example
    top = pathways.top_utilisers(patients, typed_encounters(encounters), typed_lab_results(labs),
                                 typed_appointments(appointments)).collect()
    assert [r.patient_id for r in top] == ["PAS000001", "PAS000002", "PAS000003"]
    assert top[2].patient_name is None and top[0].patient_name == "Ada Reid"


def test_age_stats(example):
    r = analytics.age_stats(example[0]).first()
    assert (r.avg_age, r.min_age, r.max_age) == (35.0, 5, 70)


def test_two_abnormal_rates(example):
    labs = example[2]
    r = analytics.abnormal_rate(labs).first()
    assert (r.abnormal, r.resulted) == (1, 3)
    r = analytics.abnormal_rate_all(labs).first()
    assert (r.abnormal, r.total) == (1, 4)


def test_mean_attended_wait_keeps_negative_waits(example):
    assert analytics.mean_attended_wait(example[3]).first().avg_wait_minutes == 7.5


def test_recomputed_flags_treat_bounds_as_normal(example):
    flags = clinical.flag_abnormal(example[2]).collect()
    assert all(r.agrees for r in flags)
    derived = {r.test_id: r.derived_abnormal for r in flags}
    assert derived["LAB00000002_CRP"] is None
    assert derived["LAB00000001_Haemoglobin"] is False


def test_clamped_values_round_half_to_even(spark):
    df = spark.createDataFrame([("a", 0.25, 0.0, 1.0), ("b", -3.0, 0.0, 1.0), ("c", None, 0.0, 1.0)],
                               "test_id string, result_value double, reference_range_min double,"
                               " reference_range_max double")
    got = {r.test_id: r.clamped_value for r in clinical.clamp_results(df).collect()}
    assert got == {"a": 0.2, "b": 0.0, "c": None}
