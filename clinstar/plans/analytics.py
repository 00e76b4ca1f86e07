"""Dashboard and reporting jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import analytics, pathways
from clinstar.plans._sql import percent
from clinstar.plans import pathways as _pathway_jobs
from clinstar.sources.feeds import Feeds


def age_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, minimum and maximum age over patient rows with an age."""
    return analytics.age_stats(Feeds.open(spark, source_dir).patients)


def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient rows per gender value as written, null included."""
    return analytics.gender_distribution(Feeds.open(spark, source_dir).patients)


def encounters_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter rows per encounter type, largest first."""
    return analytics.encounters_by_type(Feeds.open(spark, source_dir).encounters)


def lab_tests_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab component rows per panel type, largest first."""
    return analytics.lab_tests_by_type(Feeds.open(spark, source_dir).lab_results)


def lab_result_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal and Normal counts among lab rows that carry a flag."""
    return analytics.lab_result_split(Feeds.open(spark, source_dir).lab_results)


def abnormal_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal share of lab rows that carry a flag."""
    return analytics.abnormal_rate(Feeds.open(spark, source_dir).lab_results)


def abnormal_rate_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal share of all lab rows, flagged or not."""
    return analytics.abnormal_rate_all(Feeds.open(spark, source_dir).lab_results)


def appointments_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment rows per appointment type, largest first."""
    return analytics.appointments_by_type(Feeds.open(spark, source_dir).appointments)


def attendance_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment rows per attendance status, largest first."""
    return analytics.attendance_distribution(Feeds.open(spark, source_dir).appointments)


def active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of patient rows marked active."""
    return analytics.active_patients(Feeds.open(spark, source_dir).patients)


def mean_attended_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean wait in minutes over attended appointments with a wait."""
    return analytics.mean_attended_wait(Feeds.open(spark, source_dir).appointments)


def top_cities(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k cities with the most patient rows (ties by city)."""
    return analytics.top_cities(Feeds.open(spark, source_dir).patients, k)


def top_departments(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """The k departments with the most encounters (ties by department)."""
    return analytics.top_departments(Feeds.open(spark, source_dir).encounters, k)


def category_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and percentage of each gender, panel type and attendance status."""
    f = Feeds.open(spark, source_dir)
    return analytics.category_shares({
        "gender": (f.patients, "gender"),
        "test_type": (f.lab_results, "test_type"),
        "attendance_status": (f.appointments, "attendance_status"),
    })


def utilisation_quartiles(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Five-number summary of encounters per gender over the top utilisers."""
    f = Feeds.open(spark, source_dir)
    top = pathways.top_utilisers(f.patients, f.typed("encounters"), f.typed("lab_results"),
                                 f.typed("appointments"), k)
    return analytics.utilisation_quartiles(top)


def activity_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter counts by year, department and type with all subtotals."""
    return analytics.activity_drilldown(Feeds.open(spark, source_dir).encounters)


def dna_rate_by_specialty_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Did-not-attend share per specialty and month, latest versions."""
    return analytics.dna_rate_by_specialty_month(Feeds.open(spark, source_dir).appointments)


def lab_turnaround_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile order-to-result hours per lab and urgency."""
    return analytics.lab_turnaround_percentiles(Feeds.open(spark, source_dir).lab_results)


def abnormal_rate_by_component(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal share per lab component and order month, current results."""
    return analytics.abnormal_rate_by_component(Feeds.open(spark, source_dir).lab_results)


AGE_STATS_SQL = """
SELECT avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age FROM patients
"""

GENDER_DISTRIBUTION_SQL = """
SELECT gender, CAST(count(*) AS BIGINT) AS count FROM patients GROUP BY gender
"""


def _counts(table: str, column: str) -> str:
    return (f"SELECT {column}, CAST(count(*) AS BIGINT) AS count FROM {table} "
            f"GROUP BY {column} ORDER BY count DESC, {column} ASC NULLS LAST")


ENCOUNTERS_BY_TYPE_SQL = _counts("encounters", "encounter_type")
LAB_TESTS_BY_TYPE_SQL = _counts("lab_results", "test_type")
APPOINTMENTS_BY_TYPE_SQL = _counts("appointments", "appointment_type")
ATTENDANCE_DISTRIBUTION_SQL = _counts("appointments", "attendance_status")
TOP_CITIES_SQL = _counts("patients", "city") + " LIMIT 5"
TOP_DEPARTMENTS_SQL = _counts("encounters", "department") + " LIMIT 8"

LAB_RESULT_SPLIT_SQL = """
SELECT CASE WHEN is_abnormal THEN 'Abnormal' ELSE 'Normal' END AS result,
       CAST(count(*) AS BIGINT) AS count
FROM lab_results WHERE is_abnormal IS NOT NULL GROUP BY 1
"""

ABNORMAL_RATE_SQL = f"""
SELECT abnormal, resulted, {percent('abnormal', 'resulted')} AS pct FROM (
    SELECT CAST(count(*) FILTER (WHERE is_abnormal) AS BIGINT) AS abnormal,
           CAST(count(is_abnormal) AS BIGINT) AS resulted FROM lab_results)
"""

ABNORMAL_RATE_ALL_SQL = f"""
SELECT abnormal, total, {percent('abnormal', 'total')} AS pct FROM (
    SELECT CAST(count(*) FILTER (WHERE is_abnormal) AS BIGINT) AS abnormal,
           CAST(count(*) AS BIGINT) AS total FROM lab_results)
"""

ACTIVE_PATIENTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active FROM patients
"""

MEAN_ATTENDED_WAIT_SQL = """
SELECT avg(wait_time_minutes) AS avg_wait_minutes FROM appointments
WHERE attendance_status = 'Attended'
"""


def _shares(chart: str, table: str, column: str) -> str:
    return (f"SELECT '{chart}' AS chart, CAST({column} AS VARCHAR) AS category, "
            f"CAST(count(*) AS BIGINT) AS count, "
            f"{percent('count(*)', f'(SELECT count(*) FROM {table})')} AS pct "
            f"FROM {table} GROUP BY {column}")


CATEGORY_SHARES_SQL = "\nUNION ALL ".join([
    _shares("gender", "patients", "gender"),
    _shares("test_type", "lab_results", "test_type"),
    _shares("attendance_status", "appointments", "attendance_status"),
])

UTILISATION_QUARTILES_SQL = f"""
SELECT gender, CAST(min(total_encounters) AS DOUBLE) AS min,
       quantile_cont(total_encounters, 0.25) AS q1,
       quantile_cont(total_encounters, 0.5) AS median,
       quantile_cont(total_encounters, 0.75) AS q3,
       CAST(max(total_encounters) AS DOUBLE) AS max
FROM ({_pathway_jobs.TOP_UTILISERS_SQL}) GROUP BY gender
"""

ACTIVITY_DRILLDOWN_SQL = """
SELECT CAST(year(encounter_date) AS INTEGER) AS year, department, encounter_type,
       CAST(grouping(year(encounter_date)) + grouping(department) + grouping(encounter_type)
            AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS count
FROM encounters
GROUP BY ROLLUP (year(encounter_date), department, encounter_type)
"""

DNA_RATE_BY_SPECIALTY_MONTH_SQL = f"""
WITH latest AS (
    SELECT * FROM appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id
                               ORDER BY last_updated DESC) = 1),
seen AS (
    SELECT specialty, CAST(date_trunc('month', appointment_date) AS DATE) AS month,
           attendance_status
    FROM latest WHERE attendance_status IN ('Attended', 'DNA (Did Not Attend)'))
SELECT specialty, month, CAST(count(*) AS BIGINT) AS seen,
       CAST(count(*) FILTER (WHERE attendance_status = 'DNA (Did Not Attend)') AS BIGINT) AS dna,
       {percent("count(*) FILTER (WHERE attendance_status = 'DNA (Did Not Attend)')",
                'count(*)')} AS pct
FROM seen GROUP BY specialty, month
"""

LAB_TURNAROUND_PERCENTILES_SQL = """
WITH rows AS (
    SELECT *, split_part(test_id, '_', 1) AS order_no FROM lab_results),
latest AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY order_no
                               ORDER BY created_timestamp DESC, test_id DESC) = 1),
done AS (
    SELECT laboratory, urgency,
           date_diff('second', order_date, result_date) / 3600.0 AS hours
    FROM latest
    WHERE status = 'Completed' AND order_date IS NOT NULL AND result_date IS NOT NULL
      AND result_date >= order_date)
SELECT laboratory, urgency, CAST(count(*) AS BIGINT) AS orders,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM done GROUP BY laboratory, urgency
"""

ABNORMAL_RATE_BY_COMPONENT_SQL = f"""
WITH cur AS (
    SELECT * FROM lab_results
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY created_timestamp DESC) = 1)
SELECT test_component, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(is_abnormal) AS BIGINT) AS resulted,
       CAST(count(*) FILTER (WHERE is_abnormal) AS BIGINT) AS abnormal,
       {percent('count(*) FILTER (WHERE is_abnormal)', 'count(is_abnormal)')} AS pct
FROM cur GROUP BY 1, 2
"""
