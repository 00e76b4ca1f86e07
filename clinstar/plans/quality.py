"""Data-quality jobs over a feed folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import quality
from clinstar.plans._sql import PATIENT_COLUMNS, percent, repaired_number, valid_number
from clinstar.sources.feeds import Feeds

# Extract date of the feed drop the checks are judged against.
AS_OF = dt.date(2025, 7, 1)


def flag_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient row's number with its modulus-11 validity."""
    return quality.flag_identifiers(Feeds.open(spark, source_dir).patients)


def identifier_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of patient rows with a valid number."""
    return quality.identifier_validity(Feeds.open(spark, source_dir).patients)


def column_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null count and share of every patient column."""
    return quality.column_completeness(Feeds.open(spark, source_dir).patients)


def mean_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of the patient columns' completeness percentages."""
    return quality.mean_completeness(Feeds.open(spark, source_dir).patients)


def diagnosis_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of encounters carrying a primary diagnosis."""
    return quality.diagnosis_coverage(Feeds.open(spark, source_dir).encounters)


def lab_completion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lab rows with status Completed."""
    return quality.lab_completion_rate(Feeds.open(spark, source_dir).lab_results)


def attendance_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attended appointments over all not still scheduled."""
    return quality.attendance_rate(Feeds.open(spark, source_dir).appointments)


def extract_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per feed and their total."""
    f = Feeds.open(spark, source_dir)
    return quality.extract_counts({"patients": f.patients, "encounters": f.encounters,
                                   "lab_results": f.lab_results, "appointments": f.appointments})


def check_diagnosis_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """ICD-10 shape and code-list membership of each primary code."""
    f = Feeds.open(spark, source_dir)
    return quality.check_diagnosis_codes(f.encounters, f.diagnosis_codes)


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null numbers, orphans and shared numbers of each activity feed."""
    f = Feeds.open(spark, source_dir)
    return quality.check_references(f.patients, {
        "encounters": f.typed("encounters"), "lab_results": f.typed("lab_results"),
        "appointments": f.typed("appointments")})


def check_date_ranges(spark: SparkSession, source_dir: str,
                      as_of: dt.datetime = dt.datetime.combine(AS_OF, dt.time())) -> DataFrame:
    """Missing, too-early and too-late values of each dated column."""
    f = Feeds.open(spark, source_dir)
    return quality.check_date_ranges(f.patients, f.encounters, f.lab_results, f.appointments,
                                     as_of)


def rule_violations(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows breaking each cross-field rule of the source systems."""
    f = Feeds.open(spark, source_dir)
    return quality.rule_violations(f.patients, f.encounters, f.lab_results, f.appointments,
                                   as_of)


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number validity, completeness and error rate against their targets."""
    f = Feeds.open(spark, source_dir)
    return quality.quality_scorecard(f.patients, f.typed("encounters"), f.typed("lab_results"),
                                     f.typed("appointments"), f.diagnosis_codes)


FLAG_IDENTIFIERS_SQL = f"""
SELECT patient_id, nhs_number, {valid_number()} AS is_valid FROM patients
"""

IDENTIFIER_VALIDITY_SQL = f"""
SELECT valid, total, {percent('valid', 'total')} AS pct FROM (
    SELECT CAST(count(*) FILTER (WHERE {valid_number()}) AS BIGINT) AS valid,
           CAST(count(*) AS BIGINT) AS total
    FROM patients)
"""

COLUMN_COMPLETENESS_SQL = "SELECT column_name, non_null, " + percent("non_null", "total") + \
    " AS pct FROM (\n" + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, "
        f"count(*) AS total FROM patients" for c in PATIENT_COLUMNS) + ")"

MEAN_COMPLETENESS_SQL = f"SELECT avg(pct) AS pct FROM ({COLUMN_COMPLETENESS_SQL})"

DIAGNOSIS_COVERAGE_SQL = f"""
SELECT with_diagnosis, total, {percent('with_diagnosis', 'total')} AS pct FROM (
    SELECT CAST(count(*) FILTER (WHERE primary_diagnosis IS NOT NULL) AS BIGINT) AS with_diagnosis,
           CAST(count(*) AS BIGINT) AS total
    FROM encounters)
"""

LAB_COMPLETION_RATE_SQL = f"""
SELECT completed, total, {percent('completed', 'total')} AS pct FROM (
    SELECT CAST(count(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed,
           CAST(count(*) AS BIGINT) AS total
    FROM lab_results)
"""

ATTENDANCE_RATE_SQL = f"""
SELECT attended, past, {percent('attended', 'past')} AS pct FROM (
    SELECT CAST(count(*) FILTER (WHERE attendance_status = 'Attended') AS BIGINT) AS attended,
           CAST(count(*) FILTER (WHERE attendance_status IS DISTINCT FROM 'Scheduled')
                AS BIGINT) AS past
    FROM appointments)
"""

EXTRACT_COUNTS_SQL = """
WITH c AS (
    SELECT 'patients' AS feed, count(*) AS n FROM patients
    UNION ALL SELECT 'encounters', count(*) FROM encounters
    UNION ALL SELECT 'lab_results', count(*) FROM lab_results
    UNION ALL SELECT 'appointments', count(*) FROM appointments)
SELECT feed, CAST(n AS BIGINT) AS row_count FROM c
UNION ALL SELECT NULL, CAST(sum(n) AS BIGINT) FROM c
"""

CHECK_DIAGNOSIS_CODES_SQL = """
SELECT e.encounter_id, e.primary_diagnosis.icd10_code AS icd10_code,
       COALESCE(regexp_full_match(e.primary_diagnosis.icd10_code,
                                  '[A-Z][0-9]{2}(\\.[0-9A-Z]{1,2})?'), false) AS well_formed,
       e.primary_diagnosis.icd10_code IN (SELECT icd10_code FROM diagnosis_codes
                                          WHERE icd10_code IS NOT NULL)
           IS TRUE AS known
FROM encounters e
"""


def _references(feed: str) -> str:
    return f"""
    SELECT '{feed}' AS feed,
           CAST(count(*) FILTER (WHERE n IS NULL) AS BIGINT) AS null_keys,
           CAST(count(*) FILTER (WHERE n IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM patients p WHERE p.nhs_number = n)) AS BIGINT) AS orphans,
           CAST(count(*) FILTER (WHERE (SELECT count(DISTINCT p.patient_id) FROM patients p
                                        WHERE p.nhs_number = n) >= 2) AS BIGINT)
               AS duplicate_parents,
           CAST(count(*) AS BIGINT) AS total
    FROM (SELECT {repaired_number()} AS n FROM {feed})"""


CHECK_REFERENCES_SQL = "\nUNION ALL".join(
    _references(f) for f in ("encounters", "lab_results", "appointments"))


def _ranges(name: str, table: str, value: str, low: str, high: str) -> str:
    return f"""
    SELECT '{name}' AS column_name,
           CAST(count(*) FILTER (WHERE {value} IS NULL) AS BIGINT) AS missing,
           CAST(count(*) FILTER (WHERE {value} < {low} AND {high} IS NOT NULL)
                AS BIGINT) AS too_early,
           CAST(count(*) FILTER (WHERE {value} > {high} AND {low} IS NOT NULL)
                AS BIGINT) AS too_late
    FROM {table}"""


CHECK_DATE_RANGES_SQL = "\nUNION ALL".join([
    _ranges("patients.date_of_birth", "patients", "date_of_birth", "DATE '1900-01-01'",
            "DATE '2025-07-01'"),
    _ranges("patients.registration_date", "patients", "registration_date", "date_of_birth",
            "DATE '2025-07-01'"),
    _ranges("encounters.encounter_date", "encounters", "encounter_date",
            "TIMESTAMP '2000-01-01 00:00:00'", "TIMESTAMP '2025-07-01 00:00:00'"),
    _ranges("encounters.discharge_date", "encounters", "discharge_date", "encounter_date",
            "TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 365 DAY"),
    _ranges("lab_results.order_date", "lab_results", "order_date",
            "TIMESTAMP '2000-01-01 00:00:00'", "TIMESTAMP '2025-07-01 00:00:00'"),
    _ranges("lab_results.result_date", "lab_results", "result_date", "order_date",
            "TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 30 DAY"),
    _ranges("appointments.appointment_date", "appointments", "appointment_date",
            "CAST(booking_date AS DATE)", "DATE '2025-07-01' + INTERVAL 365 DAY"),
])


def _rule(name: str, table: str, broken: str) -> str:
    return (f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE {broken}) AS BIGINT) "
            f"AS violations, CAST(count(*) AS BIGINT) AS total FROM {table}")


RULE_VIOLATIONS_SQL = "\nUNION ALL ".join([
    _rule("nok_relationship_iff_name", "patients",
          "(nok_relationship IS NULL) <> (nok_name IS NULL)"),
    _rule("nok_phone_needs_name", "patients", "nok_phone IS NOT NULL AND nok_name IS NULL"),
    _rule("stay_iff_admitted", "encounters",
          "(length_of_stay_days IS NOT NULL) <> COALESCE(encounter_type = 'Inpatient' OR "
          "(encounter_type = 'Emergency' AND disposition = 'Admitted'), false)"),
    _rule("note_has_diagnosis", "encounters",
          "NOT COALESCE(contains(clinical_note, lower(primary_diagnosis.description)), false)"),
    _rule("result_iff_completed", "lab_results",
          "(result_date IS NULL)::INT + (result_value IS NULL)::INT + (is_abnormal IS NULL)::INT <> "
          "CASE WHEN status = 'Completed' THEN 0 ELSE 3 END"),
    _rule("scheduled_iff_future", "appointments",
          "attendance_status IS NULL OR ((attendance_status = 'Scheduled') <> "
          "COALESCE(appointment_date >= DATE '2025-07-01', false))"),
    _rule("actuals_iff_attended", "appointments",
          "(actual_arrival_time IS NULL)::INT + (actual_start_time IS NULL)::INT + "
          "(actual_end_time IS NULL)::INT + (wait_time_minutes IS NULL)::INT <> "
          "CASE WHEN attendance_status = 'Attended' THEN 0 ELSE 4 END"),
    _rule("reason_iff_cancelled", "appointments",
          "(cancellation_reason IS NOT NULL) <> COALESCE(attendance_status IN "
          "('Cancelled by Patient', 'Cancelled by Hospital', 'Rescheduled'), false)"),
    _rule("method_iff_reminder", "appointments",
          "(reminder_method IS NOT NULL) <> COALESCE(reminder_sent, false)"),
])

QUALITY_SCORECARD_SQL = f"""
WITH enc AS (SELECT {repaired_number()} AS n, primary_diagnosis.icd10_code AS code
             FROM encounters),
lab AS (SELECT {repaired_number()} AS n FROM lab_results),
apt AS (SELECT {repaired_number()} AS n FROM appointments),
nums AS (SELECT DISTINCT nhs_number FROM patients WHERE nhs_number IS NOT NULL),
errs AS (
    SELECT count(*) FILTER (WHERE NOT {valid_number()}) AS e, count(*) AS t FROM patients
    UNION ALL
    SELECT count(*) FILTER (WHERE n IS NULL OR n NOT IN (SELECT nhs_number FROM nums)
                            OR code IS NULL OR code NOT IN (SELECT icd10_code FROM diagnosis_codes)),
           count(*) FROM enc
    UNION ALL
    SELECT count(*) FILTER (WHERE n IS NULL OR n NOT IN (SELECT nhs_number FROM nums)),
           count(*) FROM lab
    UNION ALL
    SELECT count(*) FILTER (WHERE n IS NULL OR n NOT IN (SELECT nhs_number FROM nums)),
           count(*) FROM apt),
tiles AS (
    SELECT 'identifier_validity' AS metric, (SELECT pct FROM ({IDENTIFIER_VALIDITY_SQL})) AS value,
           100.0 AS target
    UNION ALL SELECT 'completeness', (SELECT pct FROM ({MEAN_COMPLETENESS_SQL})), 95.0
    UNION ALL SELECT 'error_rate', (SELECT {percent('sum(e)', 'sum(t)')} FROM errs), 0.5)
SELECT metric, CAST(value AS DOUBLE) AS value, CAST(target AS DOUBLE) AS target,
       CASE metric WHEN 'identifier_validity' THEN value >= target
                   WHEN 'completeness' THEN value > target
                   ELSE value < target END AS passed
FROM tiles
"""
