"""Approximate aggregates checked against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinstar.plans import approx as approx_jobs
from clinstar.sources.feeds import Feeds
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_bounds(spark, folder):
    got = {r.department: r.patients
           for r in approx_jobs.approx_patients_by_department(spark, data_dir(folder)).collect()}
    exact = dict(duck(data_dir(folder)).execute(
        "SELECT department, count(DISTINCT CASE WHEN regexp_full_match(CAST(nhs_number AS VARCHAR),"
        " '[0-9]{1,9}') THEN lpad(CAST(nhs_number AS VARCHAR), 10, '0') ELSE "
        "CAST(nhs_number AS VARCHAR) END) FROM encounters GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    close = 0
    for dept, n in exact.items():
        if n < 100:
            assert got[dept] == n
        close += abs(got[dept] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_observed_values_with_close_ranks(spark, folder):
    lab = Feeds.open(spark, data_dir(folder)).lab_results
    values = {}
    for r in lab.where(F.col("result_value").isNotNull()).select(
            "test_component", "result_value").collect():
        values.setdefault(r.test_component, []).append(r.result_value)
    got = approx_jobs.approx_lab_value_quantiles(spark, data_dir(folder)).collect()
    assert {r.test_component for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.test_component])
        n = len(xs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = r[name]
            assert v in xs
            lo = sum(x < v for x in xs)
            hi = sum(x <= v for x in xs) - 1
            target = p * (n - 1)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_patients(spark, folder):
    lab = Feeds.open(spark, data_dir(folder)).typed("lab_results")
    present = lab.where(F.col("nhs_number").isNotNull())
    n = present.count()
    counts = {r.nhs_number: r["count"] for r in present.groupBy("nhs_number").count().collect()}
    got = {r.nhs_number: r.estimated_rows
           for r in approx_jobs.approx_frequent_patients(spark, data_dir(folder)).collect()}
    for number, c in counts.items():
        if c > 0.01 * n:
            assert number in got
        if c < 0.005 * n:
            assert number not in got
    for number, est in got.items():
        assert abs(est - counts[number]) <= 0.005 * n
    assert got, "the hot patient should be found"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patients_of_rolling_years_within_bounds(spark, folder):
    rows = approx_jobs.patients_seen_rolling_year(spark, data_dir(folder)).collect()
    exact = {(month, department): n for month, department, n in duck(data_dir(folder)).execute("""
        SELECT CAST(m AS DATE), department, count(DISTINCT nhs_number)
        FROM (SELECT unnest(generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS m)
        JOIN encounters ON encounter_date >= m - INTERVAL 11 MONTH AND encounter_date < m + INTERVAL 1 MONTH
        WHERE nhs_number IS NOT NULL GROUP BY GROUPING SETS ((m, department), (m))""").fetchall()}
    assert {(r.month, r.department) for r in rows} == exact.keys() and len(rows) == len(exact)
    errors = [abs(r.patients / exact[r.month, r.department] - 1) for r in rows]
    assert max(errors) <= 0.1 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
