"""Diary jobs over a feed folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import bookings
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds

VERSIONS = "appointment_versions"
MONTHS = tuple(dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(19))


def clinician_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments that overlap another one of the same clinician, so that they can be moved."""
    return bookings.double_bookings(Feeds.open(spark, source_dir).appointments)


def attendance_as_known(spark: SparkSession, source_dir: str,
                        dates: tuple[dt.date, ...] = MONTHS) -> DataFrame:
    """The attendance rate as it was known at past dates, from a stored table of all versions."""
    database = f"clinstar_{wh.source_tag(source_dir)}"
    wh.publish(spark, bookings.version_periods(Feeds.open(spark, source_dir).appointments), database,
               VERSIONS, f"{wh.default_root(spark)}/{database}", wh.new_run_id())
    return bookings.attendance_on(wh.open_table(spark, database, VERSIONS), list(dates))


# Brute force: every pair of a clinician's appointments.
CLINICIAN_DOUBLE_BOOKINGS_SQL = """
WITH booked AS (
    SELECT appointment_id, clinician_id, appointment_datetime AS starts,
           appointment_datetime + to_minutes(duration_minutes) AS ends
    FROM (SELECT * FROM appointments
          QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY last_updated DESC) = 1)
    WHERE duration_minutes > 0 AND coalesce(attendance_status, '') NOT IN
          ('Cancelled by Patient', 'Cancelled by Hospital', 'Rescheduled'))
SELECT a.appointment_id, a.clinician_id, a.starts, a.ends, count(*) AS clashes
FROM booked a JOIN booked b ON a.clinician_id = b.clinician_id AND a.starts < b.ends
     AND b.starts < a.ends AND a.appointment_id <> b.appointment_id
GROUP BY ALL
"""

ATTENDANCE_AS_KNOWN_SQL = """
WITH dates AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-07-01',
                                                  INTERVAL 1 MONTH)) AS DATE) AS known_at),
known AS (
    SELECT known_at, appointment_id, arg_max(coalesce(attendance_status, '?'), last_updated) AS status
    FROM dates JOIN appointments ON last_updated <= known_at GROUP BY 1, 2),
counted AS (
    SELECT known_at, count(appointment_id) AS appointments,
           count(*) FILTER (status = 'Attended') AS attended,
           count(*) FILTER (status <> 'Scheduled') AS past
    FROM dates LEFT JOIN known USING (known_at) GROUP BY 1)
SELECT *, CASE WHEN past > 0 THEN 100.0 * attended / past END AS pct FROM counted
"""
