"""Double bookings and past attendance rates against SQL, and odd diaries by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clinstar.operators import bookings
from clinstar.plans import bookings as jobs
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (jobs.clinician_double_bookings, jobs.CLINICIAN_DOUBLE_BOOKINGS_SQL),
    (jobs.attendance_as_known, jobs.ATTENDANCE_AS_KNOWN_SQL)], ids=["bookings", "attendance"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_overlaps_past_midnight_within_and_end_to_end(spark):
    # A made-up diary for the test: (id, start, minutes, status).
    day = dt.datetime(2024, 5, 1)
    diary = [("late", day.replace(hour=23, minute=30), 60, None), ("night", day + dt.timedelta(1), 10, "Attended"),
             ("long", day.replace(hour=8), 240, "Attended"), ("inner", day.replace(hour=9), 10, "Scheduled"),
             ("next", day.replace(hour=12), 30, "Attended"), ("none", day.replace(hour=9), 0, "Attended"),
             ("off", day.replace(hour=9), 30, "Rescheduled"), ("twin", day.replace(hour=9), 10, "Attended")]
    rows = [(i, day, "C1", start, minutes, status) for i, start, minutes, status in diary]
    table = spark.createDataFrame(rows, "appointment_id string, last_updated timestamp_ntz, clinician_id "
                                        "string, appointment_datetime timestamp_ntz, duration_minutes int, "
                                        "attendance_status string")
    found = {r.appointment_id: r.clashes for r in bookings.double_bookings(table.union(table)).collect()}
    assert found == {"late": 1, "night": 1, "long": 2, "inner": 2, "twin": 2}
