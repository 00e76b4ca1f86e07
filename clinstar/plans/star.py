"""Warehouse dimension and fact jobs over a feed folder.

Each job reads the feeds it needs from ``source_dir`` (``<feed>.parquet`` by
default) and returns the table as a DataFrame.  The ``*_SQL`` constants state
the same tables in plain SQL over the raw feeds, for cross-checking on a
second engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import star
from clinstar.plans._sql import PATIENT_KEYS, repaired_number, yyyymmdd
from clinstar.sources.feeds import Feeds


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient dimension with dense keys in patient_id order."""
    return star.dim_patient(Feeds.open(spark, source_dir).patients)


def fact_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter fact with patient and date keys."""
    feeds = Feeds.open(spark, source_dir)
    return star.fact_encounters(feeds.typed("encounters"), star.dim_patient(feeds.patients))


def fact_lab_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab fact (one row per component) with patient and order date keys."""
    feeds = Feeds.open(spark, source_dir)
    return star.fact_lab_tests(feeds.typed("lab_results"), star.dim_patient(feeds.patients))


def fact_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment fact (every version) with patient and date keys."""
    feeds = Feeds.open(spark, source_dir)
    return star.fact_appointments(feeds.typed("appointments"), star.dim_patient(feeds.patients))


def distinct_activity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct days with any encounter, lab order or appointment."""
    feeds = Feeds.open(spark, source_dir)
    return star.distinct_activity_days(feeds.encounters, feeds.lab_results, feeds.appointments)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension over the observed activity days."""
    return star.dim_date(distinct_activity_days(spark, source_dir))


def primary_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary diagnosis code and description of each encounter."""
    return star.primary_diagnoses(Feeds.open(spark, source_dir).encounters)


def dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct primary diagnosis pairs keyed by first appearance."""
    return star.dim_diagnosis(Feeds.open(spark, source_dir).encounters)


def dim_clinician(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per clinician id across the activity feeds."""
    feeds = Feeds.open(spark, source_dir)
    return star.dim_clinician(feeds.encounters, feeds.lab_results, feeds.appointments)


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct departments across encounters and appointments."""
    feeds = Feeds.open(spark, source_dir)
    return star.dim_department(feeds.encounters, feeds.appointments)


DIM_PATIENT_SQL = f"""
SELECT patient_id, nhs_number, title, first_name, last_name, date_of_birth, age, gender,
       ethnicity, postcode, city, patient_key
FROM ({PATIENT_KEYS})
"""

FACT_ENCOUNTERS_SQL = f"""
WITH dim AS ({PATIENT_KEYS}),
enc AS (
    SELECT encounter_id, {repaired_number()} AS nhs_number, encounter_date, encounter_type,
           department
    FROM encounters)
SELECT e.encounter_id, e.nhs_number, e.encounter_date, e.encounter_type, e.department,
       d.patient_key, {yyyymmdd('e.encounter_date')} AS date_key
FROM enc e LEFT JOIN dim d ON e.nhs_number = d.nhs_number
"""

FACT_LAB_TESTS_SQL = f"""
WITH dim AS ({PATIENT_KEYS}),
lab AS (
    SELECT test_id, {repaired_number()} AS nhs_number, test_type, test_component, order_date,
           result_value, is_abnormal
    FROM lab_results)
SELECT l.test_id, l.nhs_number, l.test_type, l.test_component, l.order_date, l.result_value,
       l.is_abnormal, d.patient_key, {yyyymmdd('l.order_date')} AS date_key
FROM lab l LEFT JOIN dim d ON l.nhs_number = d.nhs_number
"""

FACT_APPOINTMENTS_SQL = f"""
WITH dim AS ({PATIENT_KEYS}),
apt AS (
    SELECT appointment_id, {repaired_number()} AS nhs_number, appointment_date,
           appointment_type, specialty, attendance_status
    FROM appointments)
SELECT a.appointment_id, a.nhs_number, a.appointment_date, a.appointment_type, a.specialty,
       a.attendance_status, d.patient_key, {yyyymmdd('a.appointment_date')} AS date_key
FROM apt a LEFT JOIN dim d ON a.nhs_number = d.nhs_number
"""

DISTINCT_ACTIVITY_DAYS_SQL = """
SELECT DISTINCT d AS date FROM (
    SELECT CAST(encounter_date AS DATE) AS d FROM encounters
    UNION ALL SELECT CAST(order_date AS DATE) FROM lab_results
    UNION ALL SELECT appointment_date FROM appointments)
WHERE d IS NOT NULL
"""

DIM_DATE_SQL = f"""
SELECT date, {yyyymmdd('date')} AS date_key, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
FROM ({DISTINCT_ACTIVITY_DAYS_SQL})
"""

PRIMARY_DIAGNOSES_SQL = """
SELECT encounter_id, primary_diagnosis.icd10_code AS icd10_code,
       primary_diagnosis.description AS description
FROM encounters WHERE primary_diagnosis IS NOT NULL
"""

DIM_DIAGNOSIS_SQL = """
WITH pairs AS (
    SELECT primary_diagnosis.icd10_code AS icd10_code,
           primary_diagnosis.description AS description, min(encounter_id) AS first_id
    FROM encounters WHERE primary_diagnosis IS NOT NULL
    GROUP BY 1, 2)
SELECT icd10_code, description,
       CAST(row_number() OVER (ORDER BY first_id) AS BIGINT) AS diagnosis_key
FROM pairs
"""

DIM_CLINICIAN_SQL = """
WITH ids AS (
    SELECT clinician_id, CAST(NULL AS VARCHAR) AS clinician_name FROM encounters
    UNION ALL SELECT ordering_clinician, CAST(NULL AS VARCHAR) FROM lab_results
    UNION ALL SELECT clinician_id, clinician_name FROM appointments)
SELECT clinician_id, min(clinician_name) AS clinician_name,
       CAST(row_number() OVER (ORDER BY clinician_id) AS BIGINT) AS clinician_key
FROM ids WHERE clinician_id IS NOT NULL GROUP BY clinician_id
"""

DIM_DEPARTMENT_SQL = """
WITH names AS (
    SELECT DISTINCT department FROM (
        SELECT department FROM encounters UNION ALL SELECT department FROM appointments)
    WHERE department IS NOT NULL)
SELECT department, CAST(row_number() OVER (ORDER BY department) AS BIGINT) AS department_key
FROM names
"""
