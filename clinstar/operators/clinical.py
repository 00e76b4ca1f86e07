"""Clinical derivations: recompute what the source systems should have recorded.

Each operator derives a value from a record's own fields (a check digit, an
age, a discharge time, an abnormal flag, a routed department) and, where
the feed records the same value, reports whether the two agree.  Nested
encounter documents are flattened into relational rows and rebuilt.

All work is native column expressions and generators (``posexplode``,
``explode``); lookups against code lists are broadcast behind a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions.calendar import at_time_of_day, completed_years
from clinstar.functions.identifiers import complete_number
from clinstar.functions.text import business_id, dose_mg, duration_days
from clinstar.operators.small import broadcast_if_small


# Patients ------------------------------------------------------------------

def complete_identifiers(patients: DataFrame) -> DataFrame:
    """Recompute the check digit from the first nine digits of each number."""
    number = F.col("nhs_number")
    stem = F.substring(number, 1, 9)
    rows = patients.where(number.rlike(r"^[0-9]{9}"))
    completed = complete_number(stem)
    return rows.select("patient_id", stem.alias("stem"), completed.alias("completed"),
                       F.coalesce(completed == number, F.lit(False)).alias("matches"))


def patient_ages(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Completed years at ``as_of`` and whether the feed's age agrees."""
    age_at = completed_years("date_of_birth", as_of)
    return patients.select("patient_id", "date_of_birth", age_at.alias("age_at"),
                           (age_at == F.col("age")).alias("matches_feed"))


def registration_tenure(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Years registered (days / 365), capped at sixty."""
    days = F.datediff(F.lit(as_of), F.col("registration_date"))
    years = F.least(days.cast("double") / F.lit(365.0), F.lit(60.0))
    return patients.select("patient_id",
                           F.when(F.col("registration_date").isNotNull(), years)
                           .alias("years_registered"))


# Diagnoses and prescriptions -----------------------------------------------

def describe_diagnoses(encounters: DataFrame, codes: DataFrame) -> DataFrame:
    """The code list's description of each primary code, and agreement with the record."""
    listed = broadcast_if_small(codes.select(F.col("icd10_code").alias("_code"),
                                             F.col("description").alias("listed_description")))
    rows = encounters.select("encounter_id",
                             F.col("primary_diagnosis.icd10_code").alias("icd10_code"),
                             F.col("primary_diagnosis.description").alias("_own"))
    joined = rows.join(listed, F.col("icd10_code") == F.col("_code"), "left")
    return joined.select("encounter_id", "icd10_code", "listed_description",
                         (F.col("listed_description") == F.col("_own")).alias("agrees"))


def secondary_diagnoses(encounters: DataFrame) -> DataFrame:
    """One row per secondary diagnosis with its position and a repeat-of-primary flag."""
    exploded = encounters.select(
        "encounter_id", F.col("primary_diagnosis.icd10_code").alias("_primary"),
        F.posexplode("secondary_diagnoses").alias("pos", "_d"))
    code = F.col("_d.code")
    return exploded.select(
        "encounter_id", F.col("pos").cast("int"), code.alias("code"),
        F.col("_d.description").alias("description"),
        F.coalesce(code == F.col("_primary"), F.lit(False)).alias("repeats_primary"))


def prescriptions(encounters: DataFrame, formulary: DataFrame) -> DataFrame:
    """One row per medication with numeric dose and duration and a formulary check."""
    listed = broadcast_if_small(formulary.select(F.col("icd10_code").alias("_code"),
                                                 F.col("medication").alias("_med"))
                                .distinct().withColumn("_listed", F.lit(True)))
    meds = encounters.select("encounter_id",
                             F.col("primary_diagnosis.icd10_code").alias("_primary"),
                             F.explode("medications").alias("_m"))
    meds = meds.select("encounter_id", "_primary",
                       F.col("_m.medication").alias("medication"),
                       F.col("_m.dose").alias("_dose"), F.col("_m.frequency").alias("frequency"),
                       F.col("_m.duration").alias("_duration"))
    joined = meds.join(listed, (F.col("_primary") == F.col("_code"))
                       & (F.col("medication") == F.col("_med")), "left")
    return joined.select("encounter_id", "medication", dose_mg("_dose").alias("dose_mg"),
                         "frequency", duration_days("_duration").alias("duration_days"),
                         F.coalesce(F.col("_listed"), F.lit(False)).alias("on_formulary"))


# Vitals, panels and discharge ----------------------------------------------

VITAL_FIELDS = ("blood_pressure_systolic", "blood_pressure_diastolic", "heart_rate",
                "temperature", "oxygen_saturation")


def encounter_vitals(encounters: DataFrame) -> DataFrame:
    return encounters.select("encounter_id",
                             *[F.col(f"vitals.{f}").alias(f) for f in VITAL_FIELDS])


def ordered_panels(encounters: DataFrame) -> DataFrame:
    return encounters.select("encounter_id", F.explode("lab_tests_ordered").alias("test_type"))


def expand_panels(encounters: DataFrame, panels: DataFrame) -> DataFrame:
    """Components, units and reference ranges of every ordered panel."""
    components = broadcast_if_small(panels.select(
        "test_type", "test_component", "unit", "reference_range_min", "reference_range_max"))
    return ordered_panels(encounters).join(components, "test_type").select(
        "encounter_id", "test_type", "test_component", "unit", "reference_range_min",
        "reference_range_max")


def admitted(encounter_type: str = "encounter_type", disposition: str = "disposition") -> Column:
    """Inpatients, and emergencies that ended in admission."""
    t = F.col(encounter_type)
    return F.coalesce((t == "Inpatient") | ((t == "Emergency")
                                            & (F.col(disposition) == "Admitted")), F.lit(False))


def discharge_dates(encounters: DataFrame) -> DataFrame:
    """Derived discharge time and whether it falls on the recorded day."""
    stay = F.col("length_of_stay_days")
    derived = F.when(admitted() & stay.isNotNull(),
                     F.timestamp_add("DAY", stay, F.col("encounter_date"))
                     ).otherwise(F.col("encounter_date"))
    return encounters.select(
        "encounter_id", derived.alias("derived_discharge"),
        (F.to_date(derived) == F.to_date("discharge_date")).alias("agrees"))


# Flattening and rebuilding documents ---------------------------------------

HEADER_COLUMNS = ("encounter_id", "nhs_number", "encounter_date", "encounter_type", "department",
                  "primary_diagnosis", "clinical_note", "vitals", "disposition",
                  "length_of_stay_days", "discharge_date", "clinician_id", "created_timestamp")


def flatten_encounters(encounters: DataFrame) -> dict[str, DataFrame]:
    """Relational rows of the distinct encounter documents.

    ``headers`` holds scalar columns and the two structs; ``diagnoses``,
    ``medications`` and ``panels`` hold one row per array element with its
    0-based position.
    """
    docs = encounters.dropDuplicates(["encounter_id"])
    return {
        "headers": docs.select(*HEADER_COLUMNS),
        "diagnoses": docs.select("encounter_id",
                                 F.posexplode("secondary_diagnoses").alias("pos", "diagnosis")),
        "medications": docs.select("encounter_id",
                                   F.posexplode("medications").alias("pos", "medication")),
        "panels": docs.select("encounter_id",
                              F.posexplode("lab_tests_ordered").alias("pos", "test_type")),
    }


def nest_encounters(headers: DataFrame, diagnoses: DataFrame, medications: DataFrame,
                    panels: DataFrame) -> DataFrame:
    """Rebuild documents: children in position order, empty arrays for none.

    The three child tables are tagged and unioned so one aggregation per
    encounter collects all of them; one join attaches the header.
    """
    diag_t = diagnoses.schema["diagnosis"].dataType
    med_t = medications.schema["medication"].dataType
    null = lambda t: F.lit(None).cast(t)
    children = (
        diagnoses.select("encounter_id", "pos", F.col("diagnosis").alias("d"),
                         null(med_t).alias("m"), null("string").alias("p"), F.lit(0).alias("k"))
        .unionByName(medications.select("encounter_id", "pos", null(diag_t).alias("d"),
                                        F.col("medication").alias("m"), null("string").alias("p"),
                                        F.lit(1).alias("k")))
        .unionByName(panels.select("encounter_id", "pos", null(diag_t).alias("d"),
                                   null(med_t).alias("m"), F.col("test_type").alias("p"),
                                   F.lit(2).alias("k"))))

    def ordered(kind: int, field: str) -> Column:
        items = F.collect_list(F.when(F.col("k") == kind,
                                      F.struct(F.col("pos"), F.col(field).alias("v"))))
        return F.transform(F.array_sort(items), lambda x: x["v"])

    grouped = children.groupBy("encounter_id").agg(
        ordered(0, "d").alias("secondary_diagnoses"),
        ordered(1, "m").alias("medications"),
        ordered(2, "p").alias("lab_tests_ordered"))
    joined = headers.join(grouped, "encounter_id", "left")
    empty = lambda t: F.array().cast(t)
    return joined.select(
        *[c for c in headers.columns],
        F.coalesce("secondary_diagnoses", empty(f"array<{diag_t.simpleString()}>"))
        .alias("secondary_diagnoses"),
        F.coalesce("medications", empty(f"array<{med_t.simpleString()}>")).alias("medications"),
        F.coalesce("lab_tests_ordered", empty("array<string>")).alias("lab_tests_ordered"))


# Lab results ---------------------------------------------------------------

def flag_abnormal(lab_results: DataFrame) -> DataFrame:
    """Recomputed flag: strictly outside the range, for completed results only."""
    value = F.col("result_value")
    outside = (value < F.col("reference_range_min")) | (value > F.col("reference_range_max"))
    derived = F.when((F.col("status") == "Completed") & value.isNotNull(), outside)
    return lab_results.select("test_id", "created_timestamp", derived.alias("derived_abnormal"),
                              derived.eqNullSafe(F.col("is_abnormal")).alias("agrees"))


def clamp_results(lab_results: DataFrame) -> DataFrame:
    """Value limited to its range and rounded half-to-even to one decimal."""
    value = F.col("result_value")
    clamped = F.least(F.greatest(value, F.col("reference_range_min")),
                      F.col("reference_range_max"))
    return lab_results.select("test_id", "result_value",
                              F.when(value.isNotNull(), F.bround(clamped, 1))
                              .alias("clamped_value"))


def lab_turnaround(lab_results: DataFrame) -> DataFrame:
    """Whole days from order to result, truncated toward zero."""
    return lab_results.select("test_id", F.timestamp_diff("DAY", F.col("order_date"),
                                                          F.col("result_date"))
                              .alias("turnaround_days"))


def business_ids(lab_results: DataFrame) -> DataFrame:
    """Rebuild ``LAB<order:010d>_<component>`` and compare with the test id."""
    pattern = r"(?s)^LAB([0-9]+)_.+"
    rows = lab_results.where(F.col("test_id").rlike(pattern))
    order_no = F.regexp_extract("test_id", pattern, 1).try_cast("long")
    rebuilt = business_id("LAB", order_no, 10, "test_component")
    return rows.select("test_id", order_no.alias("order_no"), rebuilt.alias("rebuilt"),
                       (rebuilt == F.col("test_id")).alias("matches"))


# Appointments --------------------------------------------------------------

def route_appointments(appointments: DataFrame) -> DataFrame:
    """Department implied by type and specialty, and agreement with the record."""
    kind, specialty = F.col("appointment_type"), F.col("specialty")
    routed = (F.when(kind == "GP Consultation", F.lit("General Practice"))
              .when(kind == "Specialist Outpatient", F.concat(specialty, F.lit(" Outpatients")))
              .when(kind == "Mental Health", F.lit("Mental Health Services"))
              .when(kind.isNotNull(), F.concat(specialty, F.lit(" Department"))))
    return appointments.select("appointment_id", routed.alias("routed_department"),
                               (routed == F.col("department")).alias("agrees"))


def appointment_timings(appointments: DataFrame) -> DataFrame:
    """Slot, booking lead time, wait and overrun of each appointment row."""
    minutes = lambda a, b: F.timestamp_diff("MINUTE", F.col(a), F.col(b))
    return appointments.select(
        "appointment_id",
        at_time_of_day("appointment_date", "appointment_time").alias("slot"),
        F.datediff(F.col("appointment_date"), F.to_date("booking_date")).alias("lead_days"),
        minutes("actual_arrival_time", "actual_start_time").alias("wait_minutes"),
        (minutes("actual_start_time", "actual_end_time") - F.col("duration_minutes"))
        .cast("long").alias("overrun_minutes"))
