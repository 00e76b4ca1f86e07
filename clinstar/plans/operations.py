"""Operational report jobs over a feed folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import operations
from clinstar.plans._sql import percent, repaired_number
from clinstar.sources.feeds import Feeds


def length_of_stay_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitted stays per department and month: count, mean, median, max."""
    return operations.length_of_stay_by_department(Feeds.open(spark, source_dir).encounters)


def clinician_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters, lab orders and attended appointments per clinician and week."""
    f = Feeds.open(spark, source_dir)
    return operations.clinician_workload(f.encounters, f.lab_results, f.appointments)


def appointment_wait_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median lead days and mean wait of attended appointments per specialty and month."""
    return operations.appointment_wait_trend(Feeds.open(spark, source_dir).appointments)


def medication_off_formulary_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Off-formulary share of prescriptions per primary diagnosis code."""
    f = Feeds.open(spark, source_dir)
    return operations.medication_off_formulary_rate(f.encounters, f.formulary)


def lab_repeat_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab orders per component repeated for a patient within seven days."""
    return operations.lab_repeat_tests(Feeds.open(spark, source_dir).typed("lab_results"))


LENGTH_OF_STAY_BY_DEPARTMENT_SQL = """
WITH stays AS (
    SELECT DISTINCT ON (encounter_id) * FROM encounters)
SELECT department, CAST(date_trunc('month', encounter_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS stays, avg(length_of_stay_days) AS mean_days,
       quantile_cont(length_of_stay_days, 0.5) AS median_days,
       max(length_of_stay_days) AS max_days
FROM stays
WHERE (encounter_type = 'Inpatient' OR (encounter_type = 'Emergency' AND disposition = 'Admitted'))
  AND length_of_stay_days IS NOT NULL
GROUP BY 1, 2
"""

CLINICIAN_WORKLOAD_SQL = """
WITH latest AS (
    SELECT * FROM appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY last_updated DESC) = 1),
work AS (
    SELECT clinician_id, CAST(date_trunc('week', encounter_date) AS DATE) AS week,
           count(DISTINCT encounter_id) AS e, 0 AS l, 0 AS a
    FROM encounters WHERE clinician_id IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT ordering_clinician, CAST(date_trunc('week', order_date) AS DATE),
           0, count(DISTINCT split_part(test_id, '_', 1)), 0
    FROM lab_results WHERE ordering_clinician IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT clinician_id, CAST(date_trunc('week', appointment_date) AS DATE), 0, 0, count(*)
    FROM latest WHERE attendance_status = 'Attended' AND clinician_id IS NOT NULL
    GROUP BY 1, 2)
SELECT clinician_id, week, CAST(sum(e) AS BIGINT) AS encounters,
       CAST(sum(l) AS BIGINT) AS lab_orders, CAST(sum(a) AS BIGINT) AS appointments
FROM work GROUP BY 1, 2
"""

APPOINTMENT_WAIT_TREND_SQL = """
WITH latest AS (
    SELECT * FROM appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY last_updated DESC) = 1)
SELECT specialty, CAST(date_trunc('month', appointment_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS attended,
       quantile_cont(date_diff('day', CAST(booking_date AS DATE), appointment_date), 0.5)
           AS median_lead_days,
       avg(CAST(wait_time_minutes AS DOUBLE)) AS mean_wait_minutes
FROM latest WHERE attendance_status = 'Attended'
GROUP BY 1, 2
"""

MEDICATION_OFF_FORMULARY_RATE_SQL = f"""
WITH x AS (
    SELECT primary_diagnosis.icd10_code AS code, unnest(medications) AS m
    FROM (SELECT DISTINCT ON (encounter_id) * FROM encounters)),
p AS (
    SELECT code, EXISTS (SELECT 1 FROM formulary f
                         WHERE f.icd10_code = x.code AND f.medication = x.m.medication) AS listed
    FROM x)
SELECT code AS icd10_code, CAST(count(*) AS BIGINT) AS prescriptions,
       CAST(count(*) FILTER (WHERE NOT listed) AS BIGINT) AS off_formulary,
       {percent('count(*) FILTER (WHERE NOT listed)', 'count(*)')} AS pct
FROM p GROUP BY 1
"""

LAB_REPEAT_TESTS_SQL = f"""
WITH orders AS (
    SELECT {repaired_number()} AS n, test_component,
           split_part(test_id, '_', 1) AS order_no, min(order_date) AS ordered
    FROM lab_results WHERE nhs_number IS NOT NULL GROUP BY 1, 2, 3),
seq AS (
    SELECT *, lag(ordered) OVER (PARTITION BY n, test_component
                                 ORDER BY ordered, order_no) AS prev
    FROM orders)
SELECT test_component, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE prev + INTERVAL 168 HOUR >= ordered) AS BIGINT) AS repeats,
       {percent("count(*) FILTER (WHERE prev + INTERVAL 168 HOUR >= ordered)", 'count(*)')}
           AS pct
FROM seq GROUP BY 1
"""


# Extract date of the feed drop.
AS_OF = dt.date(2025, 7, 1)


def ward_occupancy_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitted patients present per department and calendar day."""
    return operations.ward_occupancy_by_day(Feeds.open(spark, source_dir).encounters)


def dna_repeat_offenders(spark: SparkSession, source_dir: str,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Patients with two or more non-attendances in the year before the extract."""
    return operations.dna_repeat_offenders(Feeds.open(spark, source_dir).typed("appointments"),
                                           as_of)


def result_turnaround_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed lab orders per lab and week that missed their urgency target."""
    return operations.result_turnaround_breaches(Feeds.open(spark, source_dir).lab_results)


# Brute force: one row per stay and day.
WARD_OCCUPANCY_BY_DAY_SQL = """
WITH stays AS (
    SELECT DISTINCT ON (encounter_id) * FROM encounters),
admitted AS (
    SELECT department, CAST(encounter_date AS DATE) AS a, CAST(discharge_date AS DATE) AS d
    FROM stays
    WHERE (encounter_type = 'Inpatient'
           OR (encounter_type = 'Emergency' AND disposition = 'Admitted'))
      AND discharge_date IS NOT NULL AND discharge_date >= encounter_date),
days AS (
    SELECT department, CAST(unnest(generate_series(a, d, INTERVAL 1 DAY)) AS DATE) AS day
    FROM admitted)
SELECT department, day, CAST(count(*) AS BIGINT) AS occupied FROM days GROUP BY 1, 2
"""

DNA_REPEAT_OFFENDERS_SQL = f"""
WITH latest AS (
    SELECT {repaired_number()} AS n, appointment_date, attendance_status FROM appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY last_updated DESC) = 1)
SELECT n AS nhs_number, CAST(count(*) AS BIGINT) AS dna_count, max(appointment_date) AS last_dna
FROM latest
WHERE attendance_status = 'DNA (Did Not Attend)' AND n IS NOT NULL
  AND appointment_date >= DATE '2024-07-01' AND appointment_date < DATE '2025-07-01'
GROUP BY 1 HAVING count(*) >= 2
"""

RESULT_TURNAROUND_BREACHES_SQL = f"""
WITH rows AS (
    SELECT *, split_part(test_id, '_', 1) AS order_no FROM lab_results),
latest AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY order_no
                               ORDER BY created_timestamp DESC, test_id DESC) = 1),
done AS (
    SELECT laboratory, CAST(date_trunc('week', order_date) AS DATE) AS week,
           date_diff('second', order_date, result_date) >
               3600 * CASE urgency WHEN 'Emergency' THEN 4 WHEN 'Urgent' THEN 24 ELSE 72 END
               AS breach
    FROM latest
    WHERE status = 'Completed' AND order_date IS NOT NULL AND result_date IS NOT NULL)
SELECT laboratory, week, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE breach) AS BIGINT) AS breaches,
       {percent('count(*) FILTER (WHERE breach)', 'count(*)')} AS pct
FROM done GROUP BY 1, 2
"""


def bed_days_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitted stays and bed-days per primary diagnosis code and admission month."""
    return operations.bed_days_by_diagnosis(Feeds.open(spark, source_dir).encounters)


def abnormal_result_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal current results with no encounter of the patient within 14 days after."""
    f = Feeds.open(spark, source_dir)
    return operations.abnormal_result_follow_up(f.typed("lab_results"), f.typed("encounters"))


BED_DAYS_BY_DIAGNOSIS_SQL = """
WITH stays AS (SELECT DISTINCT ON (encounter_id) * FROM encounters)
SELECT primary_diagnosis.icd10_code AS icd10_code,
       CAST(date_trunc('month', encounter_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS stays, CAST(sum(length_of_stay_days) AS BIGINT) AS bed_days
FROM stays
WHERE (encounter_type = 'Inpatient' OR (encounter_type = 'Emergency' AND disposition = 'Admitted'))
  AND length_of_stay_days IS NOT NULL
GROUP BY 1, 2
"""

# Brute force: the next encounter of the same patient by subquery.
ABNORMAL_RESULT_FOLLOW_UP_SQL = f"""
WITH cur AS (
    SELECT * REPLACE ({repaired_number()} AS nhs_number) FROM lab_results
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY created_timestamp DESC) = 1),
flagged AS (
    SELECT * FROM cur
    WHERE status = 'Completed' AND is_abnormal AND result_date IS NOT NULL
      AND nhs_number IS NOT NULL),
visits AS (
    SELECT {repaired_number()} AS n, encounter_date FROM encounters
    WHERE nhs_number IS NOT NULL AND encounter_date IS NOT NULL),
nexts AS (
    SELECT f.*, (SELECT min(v.encounter_date) FROM visits v
                 WHERE v.n = f.nhs_number AND v.encounter_date > f.result_date)
               AS next_encounter
    FROM flagged f)
SELECT test_id, nhs_number, test_component, result_date, result_value, next_encounter
FROM nexts
WHERE next_encounter IS NULL OR next_encounter > result_date + INTERVAL 14 DAY
"""
