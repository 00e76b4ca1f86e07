"""Star-schema construction: dimensions and facts of the warehouse.

Dimensions: ``dim_patient`` (one row per registration, dense key by
patient_id), ``dim_date`` (one row per observed activity day),
``dim_diagnosis`` (distinct primary diagnosis pairs, keyed by first
appearance), plus ``dim_clinician`` and ``dim_department``.

Facts keep every feed row and look up the patient's surrogate key by the
repaired ten-digit number; an unknown number gives a null key, and a number
registered twice multiplies the row, as a plain left join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clinstar.functions.calendar import date_key
from clinstar.operators.joins import skew_safe_left_join
from clinstar.operators.keys import dense_keys

PATIENT_DIM_COLUMNS = ("patient_id", "nhs_number", "title", "first_name", "last_name",
                       "date_of_birth", "age", "gender", "ethnicity", "postcode", "city")

FACT_ENCOUNTER_COLUMNS = ("encounter_id", "nhs_number", "encounter_date", "encounter_type",
                          "department", "patient_key", "date_key")
FACT_LAB_COLUMNS = ("test_id", "nhs_number", "test_type", "test_component", "order_date",
                    "result_value", "is_abnormal", "patient_key", "date_key")
FACT_APPOINTMENT_COLUMNS = ("appointment_id", "nhs_number", "appointment_date",
                            "appointment_type", "specialty", "attendance_status",
                            "patient_key", "date_key")


def dim_patient(patients: DataFrame, read: Observation | None = None) -> DataFrame:
    """Identifying and demographic columns with ``patient_key`` 1..N by patient_id.

    No filter and no de-duplication: a repeated registration row keeps its
    own key, so the dimension has exactly as many rows as the feed.  ``read``
    records how many registrations were read, as ``rows``.
    """
    return dense_keys(patients.select(*PATIENT_DIM_COLUMNS), ["patient_id"], "patient_key",
                      read=read)


def _patient_lookup(dim: DataFrame) -> DataFrame:
    return dim.select("nhs_number", "patient_key").where(F.col("nhs_number").isNotNull())


def _fact(activity: DataFrame, dim: DataFrame, columns: tuple[str, ...], date_col: str,
          salt_by: list[str], hot: dict | list | None) -> DataFrame:
    linked = skew_safe_left_join(activity, _patient_lookup(dim), "nhs_number", salt_by, hot=hot)
    return linked.withColumn("date_key", date_key(date_col)).select(*columns)


def fact_encounters(encounters: DataFrame, dim: DataFrame, hot: dict | list | None = None) -> DataFrame:
    """Encounters (numbers already repaired) with patient and date keys.

    ``hot`` lists numbers to salt; by default they are found from the feed.
    """
    return _fact(encounters, dim, FACT_ENCOUNTER_COLUMNS, "encounter_date",
                 ["encounter_id", "created_timestamp"], hot)


def fact_lab_tests(lab_results: DataFrame, dim: DataFrame, hot: dict | list | None = None) -> DataFrame:
    """Lab component rows with patient key and the order's date key.

    Pending, rejected, repeated and corrected rows all stay.
    """
    return _fact(lab_results, dim, FACT_LAB_COLUMNS, "order_date",
                 ["test_id", "created_timestamp"], hot)


def fact_appointments(appointments: DataFrame, dim: DataFrame,
                      hot: dict | list | None = None) -> DataFrame:
    """Appointment rows (every version) with patient and date keys."""
    return _fact(appointments, dim, FACT_APPOINTMENT_COLUMNS, "appointment_date",
                 ["appointment_id", "last_updated"], hot)


def activity_dates(encounters: DataFrame, lab_results: DataFrame,
                   appointments: DataFrame) -> DataFrame:
    """All activity instants: encounter times, lab order times, appointment days."""
    return (encounters.select(F.col("encounter_date").alias("date"))
            .unionByName(lab_results.select(F.col("order_date").alias("date")))
            .unionByName(appointments.select(
                F.col("appointment_date").cast("timestamp_ntz").alias("date"))))


def distinct_activity_days(encounters: DataFrame, lab_results: DataFrame,
                           appointments: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct activity dates; nulls skipped.

    ``grain="day"`` (default) gives one row per calendar day.  ``"instant"``
    keeps distinct timestamps, as a dimension keyed on raw event times would;
    its date keys then repeat, so it must not be joined as a day dimension.
    """
    days = activity_dates(encounters, lab_results, appointments)
    if grain == "instant":
        value = F.col("date")
    elif grain == "day":
        value = F.to_date("date")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return days.select(value.alias("date")).where(F.col("date").isNotNull()).distinct()


def dim_date(days: DataFrame) -> DataFrame:
    """Calendar attributes of each observed day; Monday is day_of_week 0."""
    d = F.col("date")
    return days.select(
        d.alias("date"),
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("day_of_week"),
    )


def primary_diagnoses(encounters: DataFrame) -> DataFrame:
    """Code and description of every non-null primary diagnosis struct."""
    return (encounters.where(F.col("primary_diagnosis").isNotNull())
            .select("encounter_id",
                    F.col("primary_diagnosis.icd10_code").alias("icd10_code"),
                    F.col("primary_diagnosis.description").alias("description")))


def dim_diagnosis(encounters: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs keyed 1..N by first encounter id."""
    pairs = (primary_diagnoses(encounters)
             .groupBy("icd10_code", "description")
             .agg(F.min("encounter_id").alias("_first")))
    keyed = dense_keys(pairs, ["_first", "icd10_code", "description"], "diagnosis_key",
                       small=True)
    return keyed.select("icd10_code", "description", "diagnosis_key")


def dim_clinician(encounters: DataFrame, lab_results: DataFrame,
                  appointments: DataFrame) -> DataFrame:
    """One row per clinician id seen in any activity feed.

    Names appear only on appointments and are recorded independently of
    the id, with varying case, so the smallest name in byte order is kept.
    """
    no_name = F.lit(None).cast("string").alias("clinician_name")
    ids = (encounters.select(F.col("clinician_id"), no_name)
           .unionByName(lab_results.select(F.col("ordering_clinician").alias("clinician_id"),
                                           no_name))
           .unionByName(appointments.select("clinician_id", "clinician_name")))
    named = (ids.where(F.col("clinician_id").isNotNull())
                .groupBy("clinician_id").agg(F.min("clinician_name").alias("clinician_name")))
    return dense_keys(named, ["clinician_id"], "clinician_key", small=True)


def dim_department(encounters: DataFrame, appointments: DataFrame) -> DataFrame:
    """Distinct department names across encounters and appointments."""
    names = (encounters.select("department")
             .unionByName(appointments.select("department"))
             .where(F.col("department").isNotNull())
             .distinct())
    return dense_keys(names, ["department"], "department_key", small=True)
