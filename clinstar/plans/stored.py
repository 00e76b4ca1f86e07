"""Reports on the stored warehouse, without reading the feeds again.

All tables of a report come from the same load: the latest that published
its six tables.  A folder that has never been loaded is loaded first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators import dashboard, pathways
from clinstar.plans import etl
from clinstar.plans import star as star_jobs
from clinstar.plans._sql import percent
from clinstar.plans.pathways import TOP_UTILISERS_SQL

_TOTALS = {"total_patients": "dim_patient", "total_encounters": "fact_encounters",
           "total_lab_tests": "fact_lab_tests", "total_appointments": "fact_appointments"}


def stored_top_utilisers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k patients with the most encounters, from the stored warehouse."""
    tables = etl.open_warehouse(spark, source_dir)
    return pathways.top_utilisers(tables["dim_patient"], tables["fact_encounters"],
                                  tables["fact_lab_tests"], tables["fact_appointments"], k)


def stored_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients and activity rows in the stored warehouse, as the dashboard shows them."""
    tables = etl.open_warehouse(spark, source_dir)
    counts = [tables[table].agg(F.lit(metric).alias("metric"),
                                F.count(F.lit(1)).cast("double").alias("value"))
              for metric, table in _TOTALS.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every panel of the monitoring dashboard, from the stored warehouse alone."""
    return dashboard.panels(etl.open_warehouse(spark, source_dir))


STORED_TOP_UTILISERS_SQL = TOP_UTILISERS_SQL

STORED_TOTALS_SQL = f"""
SELECT metric, value FROM ({etl.DASHBOARD_SUMMARY_SQL}) WHERE metric LIKE 'total%'
"""


def _panel(name: str, label: str, table: str, rest: str = "") -> str:
    return (f"UNION ALL (SELECT '{name}', {label}, count(*) FROM {table} "
            f"GROUP BY {label} {rest})")


def _busiest(name: str, table: str, key: str) -> str:
    return (f"UNION ALL SELECT '{name}', patient_id, count(DISTINCT {key}) FROM busiest "
            f"LEFT JOIN patient_keys USING (patient_id) LEFT JOIN {table} USING (patient_key) "
            f"GROUP BY patient_id")


WAREHOUSE_DASHBOARD_SQL = f"""
WITH patient_keys AS ({star_jobs.DIM_PATIENT_SQL}), enc AS ({star_jobs.FACT_ENCOUNTERS_SQL}),
lab AS ({star_jobs.FACT_LAB_TESTS_SQL}), apt AS ({star_jobs.FACT_APPOINTMENTS_SQL}),
busiest AS (SELECT patient_id FROM patient_keys JOIN enc USING (patient_key) GROUP BY 1
            ORDER BY count(DISTINCT encounter_id) DESC, patient_id LIMIT 20)
SELECT 'table_rows' AS panel, table_name AS label, CAST(row_count AS DOUBLE) AS value
FROM ({etl.ETL_RUN_SQL})
UNION ALL SELECT 'age', 'mean', avg(age) FROM patients
UNION ALL SELECT 'age', 'min', min(age) FROM patients
UNION ALL SELECT 'age', 'max', max(age) FROM patients
{_panel("gender", "gender", "patients")}
{_panel("top_cities", "city", "patients", "ORDER BY count(*) DESC, city NULLS LAST LIMIT 5")}
{_panel("encounter_type", "encounter_type", "enc")}
{_panel("top_departments", "department", "enc", "ORDER BY count(*) DESC, department NULLS LAST LIMIT 8")}
{_panel("test_type", "test_type", "lab")}
UNION ALL SELECT 'lab_result', CASE WHEN is_abnormal THEN 'Abnormal' ELSE 'Normal' END, count(*)
    FROM lab WHERE is_abnormal IS NOT NULL GROUP BY is_abnormal
{_panel("appointment_type", "appointment_type", "apt")}
{_panel("attendance_status", "attendance_status", "apt")}
UNION ALL SELECT 'rates', 'abnormal', {percent('count(*) FILTER (is_abnormal)', 'count(is_abnormal)')} FROM lab
UNION ALL SELECT 'rates', 'attendance',
    {percent("count(*) FILTER (attendance_status = 'Attended')",
             "count(*) FILTER (attendance_status IS DISTINCT FROM 'Scheduled')")} FROM apt
{_busiest("top_encounters", "enc", "encounter_id")}
{_busiest("top_lab_tests", "lab", "test_id")}
{_busiest("top_appointments", "apt", "appointment_id")}
"""
