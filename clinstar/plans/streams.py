"""Streaming jobs run to completion over a drop folder.

Each job processes every file currently in the folder (``availableNow``),
stores its result and returns it.  Every call starts a fresh stream with
its own checkpoint and tables below the shared work folder; a long-running
deployment calls the functions of ``clinstar.streaming.jobs`` with fixed
checkpoint and table locations instead, so each restart resumes where the
previous run stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.plans._sql import repaired_number
from clinstar.sources import warehouse as wh
from clinstar.streaming import follow_up, jobs

#: End of the extract: everything written before it has arrived.
COMPLETE_UNTIL = dt.datetime(2025, 7, 1)


def _places(spark: SparkSession, source_dir: str, job: str) -> tuple[str, str]:
    run = wh.new_run_id().replace("-", "_").lower()
    database = f"clinstar_stream_{wh.source_tag(source_dir)}_{run}"
    return database, f"{wh.default_root(spark)}/{database}/{job}"


def stream_encounter_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream encounter documents into a table of distinct documents."""
    _, base = _places(spark, source_dir, "encounter_ingest")
    jobs.encounter_ingest(spark, source_dir, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select(*jobs.ENCOUNTER_COLUMNS)


def stream_lab_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream on-time lab results into daily counts per laboratory."""
    database, base = _places(spark, source_dir, "lab_volume_by_day")
    jobs.lab_volume_by_day(spark, source_dir, database, f"{base}/tables", f"{base}/checkpoint")
    if not wh.table_exists(spark, database, "lab_volume_by_day"):
        # No file has arrived yet.
        return spark.createDataFrame([], "laboratory string, day date, results bigint, "
                                         "completed bigint")
    return wh.open_table(spark, database, "lab_volume_by_day").select(
        "laboratory", "day", "results", "completed")


def stream_attendance_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream appointment updates into counts per site, day and status."""
    database, base = _places(spark, source_dir, "attendance_by_site")
    jobs.attendance_by_site(spark, source_dir, database, f"{base}/tables", f"{base}/checkpoint")
    if not wh.table_exists(spark, database, "attendance_by_site"):
        # No appointment has arrived yet.
        return spark.createDataFrame([], "location string, appointment_date date, "
                                         "attendance_status string, appointments bigint")
    return wh.open_table(spark, database, "attendance_by_site").select(
        "location", "appointment_date", "attendance_status", "appointments")


def stream_missed_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatients who attended no appointment within 14 days of their discharge.

    Covers the discharges that the end of the extract settles: those more than
    44 days before it, as rows may arrive up to 30 days late.
    """
    _, base = _places(spark, source_dir, "missed_follow_up")
    follow_up.missed_follow_up(spark, source_dir, base, COMPLETE_UNTIL)
    settled = COMPLETE_UNTIL - dt.timedelta(days=follow_up.FOLLOW_UP_DAYS + follow_up.LATE_DAYS)
    return follow_up.read_missed(spark, base).where(
        F.col("discharge_date") < F.lit(str(settled)).cast("timestamp_ntz"))


STREAM_ENCOUNTER_INGEST_SQL = f"""
SELECT DISTINCT ON (encounter_id) encounter_id, {repaired_number()} AS nhs_number,
       encounter_date, encounter_type, department, created_timestamp
FROM encounters
"""

STREAM_LAB_VOLUME_BY_DAY_SQL = """
SELECT laboratory, CAST(order_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS results,
       CAST(count(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed
FROM (SELECT DISTINCT * FROM lab_results
      WHERE created_timestamp <= CAST(CAST(order_date AS DATE) AS TIMESTAMP) + INTERVAL 72 HOUR)
GROUP BY 1, 2
"""

STREAM_ATTENDANCE_BY_SITE_SQL = """
SELECT location, appointment_date, attendance_status, CAST(count(*) AS BIGINT) AS appointments
FROM (SELECT * FROM appointments
      QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY last_updated DESC) = 1)
GROUP BY 1, 2, 3
"""

STREAM_MISSED_FOLLOW_UP_SQL = f"""
SELECT DISTINCT ON (encounter_id) encounter_id, {repaired_number('e.nhs_number')} AS nhs_number,
       department, discharge_date
FROM encounters e
WHERE encounter_type = 'Inpatient' AND nhs_number IS NOT NULL
  AND created_timestamp <= discharge_date + INTERVAL 720 HOUR
  AND discharge_date < TIMESTAMP '2025-05-18 00:00:00'
  AND NOT EXISTS (
      SELECT 1 FROM appointments a
      WHERE attendance_status = 'Attended'
        AND {repaired_number('a.nhs_number')} = {repaired_number('e.nhs_number')}
        AND appointment_datetime > discharge_date
        AND appointment_datetime <= discharge_date + INTERVAL 336 HOUR
        AND last_updated <= appointment_datetime + INTERVAL 720 HOUR)
"""
