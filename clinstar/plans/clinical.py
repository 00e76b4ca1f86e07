"""Clinical derivation jobs over a feed folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import clinical
from clinstar.sources.feeds import Feeds

# Extract date of the feed drop ages and tenures are measured at.
AS_OF = dt.date(2025, 7, 1)


def complete_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute each patient number's check digit from its first nine digits."""
    return clinical.complete_identifiers(Feeds.open(spark, source_dir).patients)


def patient_ages(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Completed years of age at the extract date and agreement with the feed."""
    return clinical.patient_ages(Feeds.open(spark, source_dir).patients, as_of)


def registration_tenure(spark: SparkSession, source_dir: str,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Years each patient has been registered, capped at sixty."""
    return clinical.registration_tenure(Feeds.open(spark, source_dir).patients, as_of)


def describe_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code list's description of each encounter's primary code."""
    f = Feeds.open(spark, source_dir)
    return clinical.describe_diagnoses(f.encounters, f.diagnosis_codes)


def secondary_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per secondary diagnosis, flagging repeats of the primary."""
    return clinical.secondary_diagnoses(Feeds.open(spark, source_dir).encounters)


def prescriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per medication with numeric dose and duration and a formulary check."""
    f = Feeds.open(spark, source_dir)
    return clinical.prescriptions(f.encounters, f.formulary)


def encounter_vitals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each encounter's vital signs as columns."""
    return clinical.encounter_vitals(Feeds.open(spark, source_dir).encounters)


def ordered_panels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per lab panel ordered during an encounter."""
    return clinical.ordered_panels(Feeds.open(spark, source_dir).encounters)


def expand_panels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components, units and ranges of every panel ordered in an encounter."""
    f = Feeds.open(spark, source_dir)
    return clinical.expand_panels(f.encounters, f.lab_panels)


def discharge_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge time derived from type, disposition and stay, against the record."""
    return clinical.discharge_dates(Feeds.open(spark, source_dir).encounters)


def nest_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the distinct documents into relational rows, then rebuild them."""
    flat = clinical.flatten_encounters(Feeds.open(spark, source_dir).encounters)
    nested = clinical.nest_encounters(flat["headers"], flat["diagnoses"], flat["medications"],
                                      flat["panels"])
    return nested.select("encounter_id", "secondary_diagnoses", "medications",
                         "lab_tests_ordered")


def flag_abnormal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal flag recomputed from value and range, against the record."""
    return clinical.flag_abnormal(Feeds.open(spark, source_dir).lab_results)


def clamp_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab values limited to their range and rounded half-to-even."""
    return clinical.clamp_results(Feeds.open(spark, source_dir).lab_results)


def lab_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days from order to result for each lab row."""
    return clinical.lab_turnaround(Feeds.open(spark, source_dir).lab_results)


def business_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild each lab test id from its order number and component."""
    return clinical.business_ids(Feeds.open(spark, source_dir).lab_results)


def route_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department implied by appointment type and specialty, against the record."""
    return clinical.route_appointments(Feeds.open(spark, source_dir).appointments)


def appointment_timings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slot, booking lead days, wait and overrun of each appointment row."""
    return clinical.appointment_timings(Feeds.open(spark, source_dir).appointments)


def _check_value(stem: str) -> str:
    terms = " + ".join(f"{w} * CAST(substr({stem}, {i}, 1) AS INTEGER)"
                       for i, w in enumerate(range(10, 1, -1), start=1))
    return f"(11 - (({terms}) % 11))"


COMPLETE_IDENTIFIERS_SQL = f"""
WITH s AS (
    SELECT patient_id, nhs_number, substr(nhs_number, 1, 9) AS stem
    FROM patients WHERE regexp_matches(nhs_number, '^[0-9]{{9}}')),
c AS (
    SELECT *, CASE {_check_value('stem')} WHEN 10 THEN NULL WHEN 11 THEN stem || '0'
              ELSE stem || CAST({_check_value('stem')} AS VARCHAR) END AS completed
    FROM s)
SELECT patient_id, stem, completed, COALESCE(completed = nhs_number, false) AS matches FROM c
"""

PATIENT_AGES_SQL = """
WITH a AS (
    SELECT patient_id, date_of_birth, age,
           CAST(2025 - year(date_of_birth)
                - CASE WHEN month(date_of_birth) > 7
                         OR (month(date_of_birth) = 7 AND day(date_of_birth) > 1)
                       THEN 1 ELSE 0 END AS INTEGER) AS age_at
    FROM patients)
SELECT patient_id, date_of_birth, age_at, age_at = age AS matches_feed FROM a
"""

REGISTRATION_TENURE_SQL = """
SELECT patient_id,
       least(date_diff('day', registration_date, DATE '2025-07-01') / 365.0, 60.0)
           AS years_registered
FROM patients
"""

DESCRIBE_DIAGNOSES_SQL = """
SELECT e.encounter_id, e.primary_diagnosis.icd10_code AS icd10_code,
       c.description AS listed_description,
       c.description = e.primary_diagnosis.description AS agrees
FROM encounters e LEFT JOIN diagnosis_codes c ON c.icd10_code = e.primary_diagnosis.icd10_code
"""

SECONDARY_DIAGNOSES_SQL = """
WITH x AS (
    SELECT encounter_id, primary_diagnosis.icd10_code AS primary_code,
           unnest(secondary_diagnoses) AS d,
           generate_subscripts(secondary_diagnoses, 1) - 1 AS pos
    FROM encounters)
SELECT encounter_id, CAST(pos AS INTEGER) AS pos, d.code AS code, d.description AS description,
       COALESCE(d.code = primary_code, false) AS repeats_primary
FROM x
"""

PRESCRIPTIONS_SQL = """
WITH x AS (
    SELECT encounter_id, primary_diagnosis.icd10_code AS code, unnest(medications) AS m
    FROM encounters)
SELECT encounter_id, m.medication AS medication,
       CASE WHEN regexp_full_match(m.dose, '(?i)[0-9]+(\\.[0-9]+)? *mg')
            THEN CAST(regexp_extract(m.dose, '^[0-9]+(\\.[0-9]+)?', 0) AS DOUBLE) END AS dose_mg,
       m.frequency AS frequency,
       CASE WHEN regexp_full_match(m.duration, '[0-9]+ +days?')
            THEN TRY_CAST(regexp_extract(m.duration, '^[0-9]+', 0) AS INTEGER) END
           AS duration_days,
       EXISTS (SELECT 1 FROM formulary f
               WHERE f.icd10_code = x.code AND f.medication = x.m.medication) AS on_formulary
FROM x
"""

ENCOUNTER_VITALS_SQL = """
SELECT encounter_id, vitals.blood_pressure_systolic AS blood_pressure_systolic,
       vitals.blood_pressure_diastolic AS blood_pressure_diastolic,
       vitals.heart_rate AS heart_rate, vitals.temperature AS temperature,
       vitals.oxygen_saturation AS oxygen_saturation
FROM encounters
"""

ORDERED_PANELS_SQL = """
SELECT encounter_id, unnest(lab_tests_ordered) AS test_type FROM encounters
"""

EXPAND_PANELS_SQL = f"""
SELECT o.encounter_id, o.test_type, p.test_component, p.unit, p.reference_range_min,
       p.reference_range_max
FROM ({ORDERED_PANELS_SQL}) o JOIN lab_panels p ON p.test_type = o.test_type
"""

DISCHARGE_DATES_SQL = """
WITH d AS (
    SELECT encounter_id, discharge_date,
           CASE WHEN (encounter_type = 'Inpatient'
                      OR (encounter_type = 'Emergency' AND disposition = 'Admitted'))
                     AND length_of_stay_days IS NOT NULL
                THEN encounter_date + to_days(length_of_stay_days)
                ELSE encounter_date END AS derived_discharge
    FROM encounters)
SELECT encounter_id, derived_discharge,
       CAST(derived_discharge AS DATE) = CAST(discharge_date AS DATE) AS agrees
FROM d
"""

NEST_ENCOUNTERS_SQL = """
SELECT DISTINCT ON (encounter_id) encounter_id, secondary_diagnoses, medications,
       lab_tests_ordered
FROM encounters
"""

FLAG_ABNORMAL_SQL = """
WITH d AS (
    SELECT test_id, created_timestamp, is_abnormal,
           CASE WHEN status = 'Completed' AND result_value IS NOT NULL
                THEN result_value < reference_range_min OR result_value > reference_range_max
           END AS derived_abnormal
    FROM lab_results)
SELECT test_id, created_timestamp, derived_abnormal,
       derived_abnormal IS NOT DISTINCT FROM is_abnormal AS agrees
FROM d
"""

CLAMP_RESULTS_SQL = """
SELECT test_id, result_value,
       round_even(CASE WHEN result_value < reference_range_min THEN reference_range_min
                       WHEN result_value > reference_range_max THEN reference_range_max
                       ELSE result_value END, 1) AS clamped_value
FROM lab_results
"""

LAB_TURNAROUND_SQL = """
SELECT test_id,
       CAST(trunc(date_diff('second', order_date, result_date) / 86400.0) AS BIGINT)
           AS turnaround_days
FROM lab_results
"""

BUSINESS_IDS_SQL = """
WITH x AS (
    SELECT test_id, test_component,
           TRY_CAST(regexp_extract(test_id, '^LAB([0-9]+)_', 1) AS BIGINT) AS order_no
    FROM lab_results WHERE regexp_matches(test_id, '(?s)^LAB[0-9]+_.+'))
SELECT test_id, order_no,
       'LAB' || printf('%010d', order_no) || '_' || replace(test_component, ' ', '_') AS rebuilt,
       ('LAB' || printf('%010d', order_no) || '_' || replace(test_component, ' ', '_'))
           = test_id AS matches
FROM x
"""

ROUTE_APPOINTMENTS_SQL = """
WITH r AS (
    SELECT appointment_id, department,
           CASE WHEN appointment_type = 'GP Consultation' THEN 'General Practice'
                WHEN appointment_type = 'Specialist Outpatient' THEN specialty || ' Outpatients'
                WHEN appointment_type = 'Mental Health' THEN 'Mental Health Services'
                WHEN appointment_type IS NOT NULL THEN specialty || ' Department' END
               AS routed_department
    FROM appointments)
SELECT appointment_id, routed_department, routed_department = department AS agrees FROM r
"""

APPOINTMENT_TIMINGS_SQL = """
SELECT appointment_id,
       CASE WHEN regexp_full_match(appointment_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN appointment_date + CAST(appointment_time || ':00' AS TIME) END AS slot,
       CAST(date_diff('day', CAST(booking_date AS DATE), appointment_date) AS INTEGER)
           AS lead_days,
       CAST(trunc(date_diff('second', actual_arrival_time, actual_start_time) / 60.0) AS BIGINT)
           AS wait_minutes,
       CAST(trunc(date_diff('second', actual_start_time, actual_end_time) / 60.0)
            - duration_minutes AS BIGINT) AS overrun_minutes
FROM appointments
"""
