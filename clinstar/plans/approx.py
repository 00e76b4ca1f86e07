"""Approximate reporting jobs over a feed folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import approx
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds


def approx_patients_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients per department, within about 2% (exact for small departments)."""
    enc = Feeds.open(spark, source_dir).typed("encounters")
    return approx.approx_distinct_by(enc, "department", "nhs_number", "patients")


def approx_lab_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of result values per component, rank error at most n / 10,000."""
    lab = Feeds.open(spark, source_dir).lab_results
    return approx.approx_quantiles_by(lab, "test_component", "result_value",
                                      {"q1": 0.25, "median": 0.5, "q3": 0.75})


def approx_frequent_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient numbers with more than 1% of all lab rows."""
    lab = Feeds.open(spark, source_dir).lab_results
    return approx.frequent_values(lab, "nhs_number", share=0.01, candidate_support=0.005)


SKETCHES = "patients_by_day"


def patients_seen_rolling_year(spark: SparkSession, source_dir: str,
                               first: dt.date = dt.date(2024, 7, 1), months: int = 12) -> DataFrame:
    """Patients seen per department in the year up to each month's end, from stored daily sketches."""
    database = f"clinstar_{wh.source_tag(source_dir)}"
    daily = approx.daily_sketches(Feeds.open(spark, source_dir).encounters, "department",
                                  "encounter_date", "nhs_number")
    wh.publish(spark, daily, database, SKETCHES, f"{wh.default_root(spark)}/{database}",
               wh.new_run_id())

    def month(number: int) -> dt.date:
        years, place = divmod(first.month - 1 + number, 12)
        return dt.date(first.year + years, place + 1, 1)

    periods = {month(m): (month(m - 11), month(m + 1) - dt.timedelta(1)) for m in range(months)}
    return approx.distinct_over(wh.open_table(spark, database, SKETCHES), "department", periods,
                                "month", "patients")
