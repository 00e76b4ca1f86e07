"""Quality measures and dashboard analytics against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinstar.functions.identifiers import number_is_valid
from clinstar.operators import quality
from clinstar.plans import analytics as analytics_jobs
from clinstar.plans import quality as quality_jobs
from tests.conftest import assert_matches_sql, data_dir


def _cases(module):
    out = []
    for name in dir(module):
        if name.endswith("_SQL"):
            job = getattr(module, name[:-4].lower())
            out.append((job, getattr(module, name)))
    return out


CASES = _cases(quality_jobs) + _cases(analytics_jobs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


# Made-up patient numbers for the test, valid and invalid by construction.
NUMBER_CASES = [
    ("9434765919", True), ("0123456789", True), ("1000000060", True), ("0000000000", True),
    ("1000000010", False), ("9434765918", False), ("94347659AB", False), ("123456789", False),
    ("943 476 5919", False), ("9434765919.0", False), ("", False), (None, False),
    ("9434765919\n", False), ("４３４７６５９１９9", False),
]


def test_number_check_cases(spark):
    df = spark.createDataFrame(NUMBER_CASES, "n string, expected boolean")
    got = df.select("expected", number_is_valid("n").alias("v")).collect()
    assert all(r.v == r.expected for r in got)


def test_attendance_denominator_counts_null_status(spark):
    rows = [("Attended",), ("Attended",), ("DNA (Did Not Attend)",), ("Scheduled",), (None,)]
    df = spark.createDataFrame(rows, "attendance_status string")
    r = quality.attendance_rate(df).first()
    assert (r.attended, r.past, r.pct) == (2, 4, 50.0)


def test_rates_on_empty_feed_are_null(spark):
    df = spark.createDataFrame([], "attendance_status string")
    r = quality.attendance_rate(df).first()
    assert (r.attended, r.past, r.pct) == (0, 0, None)


def test_completeness_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, s string")
    got = {r.column_name: (r.non_null, r.pct) for r in quality.column_completeness(df).collect()}
    assert got["x"][0] == 1 and got["s"][0] == 2


def test_drilldown_with_filter_and_custom_levels(spark):
    from clinstar.operators.analytics import drilldown
    rows = [("A", "x"), ("A", "y"), ("B", None), ("B", None)]
    df = spark.createDataFrame(rows, "dept string, kind string")
    got = {(r.dept, r.kind, r.level): r["count"]
           for r in drilldown(df, {"dept": "dept", "kind": "kind"},
                              F.col("dept") != "C").collect()}
    assert got[(None, None, 2)] == 4
    assert got[("B", None, 0)] == 2 and got[("B", None, 1)] == 2
    assert got[("A", "x", 0)] == 1


@pytest.mark.parametrize("name", ["encounters_by_type", "lab_tests_by_type",
                                  "appointments_by_type", "attendance_distribution"])
def test_largest_group_comes_first(spark, name):
    from clinstar.plans import analytics
    counts = [r["count"] for r in getattr(analytics, name)(spark, data_dir("sf0.001")).collect()]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)
