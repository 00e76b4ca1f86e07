"""Care reports against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from clinstar.operators.care import kidney_injury_alerts
from clinstar.plans import care
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (care.medication_interactions, care.MEDICATION_INTERACTIONS_SQL),
    (care.appointment_no_show_streaks, care.APPOINTMENT_NO_SHOW_STREAKS_SQL),
    (care.urgent_care_pathways, care.URGENT_CARE_PATHWAYS_SQL),
    (care.kidney_injury_alerts, care.KIDNEY_INJURY_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_kidney_baselines_by_hand(spark):
    # Made-up results of one patient for the test: (day, value).
    rows = [(0, 80.0), (100, 100.0), (101, 90.0), (107, 135.0), (108, 300.0), (120, 330.0), (500, 900.0)]
    start = dt.datetime(2023, 1, 1)
    table = spark.createDataFrame(
        [(f"t{day}", start, "1234567890", start + dt.timedelta(days=day), "Creatinine", "Completed", value)
         for day, value in rows],
        "test_id string, created_timestamp timestamp_ntz, nhs_number string, order_date timestamp_ntz, "
        "test_component string, status string, result_value double")
    found = {r.test_id: (r.baseline, r.stage) for r in kidney_injury_alerts(table.union(table)).collect()}
    # Day 107 reaches back to day 100; day 120 has the median of 80, 90, 100, 135 and 300.
    assert found == {"t107": (90.0, 1), "t108": (90.0, 3), "t120": (100.0, 3)}
