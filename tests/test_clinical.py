"""Clinical derivations against their reference SQL, plus worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinstar.functions.calendar import completed_years
from clinstar.functions.identifiers import complete_number, number_is_valid
from clinstar.operators import clinical
from clinstar.plans import clinical as clinical_jobs
from clinstar.sources.feeds import Feeds
from tests.conftest import assert_matches_sql, data_dir, spark_rows

CASES = [(getattr(clinical_jobs, n[:-4].lower()), getattr(clinical_jobs, n))
         for n in dir(clinical_jobs) if n.endswith("_SQL")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_completed_numbers_pass_the_check(spark):
    stems = spark.range(0, 5000).select(
        F.format_string("%09d", (F.col("id") * 7919 + 13) % 1000000000).alias("stem"))
    done = stems.select(complete_number("stem").alias("n"))
    checked = done.where(F.col("n").isNotNull()).select(number_is_valid("n").alias("ok"))
    assert checked.where(~F.col("ok")).count() == 0
    # Changing any one digit of a valid number breaks the check.
    flipped = done.where(F.col("n").isNotNull()).select(
        F.concat(F.substring("n", 1, 4),
                 ((F.substring("n", 5, 1).cast("int") + 1) % 10).cast("string"),
                 F.substring("n", 6, 5)).alias("n"))
    assert flipped.where(number_is_valid("n")).count() == 0


def test_leap_day_birthday_turns_over_on_first_of_march(spark):
    df = spark.createDataFrame([(dt.date(2004, 2, 29),)], "dob date")
    ages = [df.select(completed_years("dob", d).alias("a")).first().a
            for d in (dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2003, 1, 1))]
    assert ages == [20, 21, -2]


def test_nested_documents_round_trip(spark):
    enc = Feeds.open(spark, data_dir("odd")).encounters
    flat = clinical.flatten_encounters(enc)
    rebuilt = clinical.nest_encounters(flat["headers"], flat["diagnoses"], flat["medications"],
                                       flat["panels"])
    original = enc.dropDuplicates(["encounter_id"])
    cols = original.columns
    assert sorted(spark_rows(rebuilt.select(*cols)), key=repr) == \
        sorted(spark_rows(original.select(*cols)), key=repr)


def test_turnaround_truncates_partial_days(spark):
    df = spark.createDataFrame([("t", "2024-01-01 10:00:00", "2024-01-03 09:59:59"),
                                ("u", "2024-01-03 10:00:00", "2024-01-01 10:00:01")],
                               "test_id string, o string, r string")
    df = df.select("test_id", F.to_timestamp_ntz("o").alias("order_date"),
                   F.to_timestamp_ntz("r").alias("result_date"))
    got = {r.test_id: r.turnaround_days for r in clinical.lab_turnaround(df).collect()}
    assert got == {"t": 1, "u": -1}


def test_business_ids_pad_without_truncating(spark):
    from clinstar.functions.text import business_id
    df = spark.createDataFrame([(7, "White Cell Count"), (12345678901, "CRP")],
                               "n long, c string")
    got = [r.i for r in df.select(business_id("LAB", "n", 10, "c").alias("i")).collect()]
    assert got == ["LAB0000000007_White_Cell_Count", "LAB12345678901_CRP"]
    plain = df.select(business_id("APT", "n", 8).alias("i")).collect()
    assert plain[0].i == "APT00000007"
