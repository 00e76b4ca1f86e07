"""Data-quality measures over the raw feeds.

Every measure is one aggregate pass (``count_if`` terms inside a single
``agg``), so Spark computes partial counts in each task and shuffles one row
per task.  Rates are ratios times 100, unrounded, and null when the
denominator is empty (``try_divide``).  Invalid rows are counted, never
dropped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clinstar.functions.identifiers import number_is_valid
from clinstar.operators.small import broadcast_if_small

CANCELLED_OR_MOVED = ("Cancelled by Patient", "Cancelled by Hospital", "Rescheduled")


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def _share(df: DataFrame, condition: Column, name: str, total_name: str = "total") -> DataFrame:
    counted = df.agg(F.count_if(condition).alias(name), F.count(F.lit(1)).alias(total_name))
    return counted.withColumn("pct", pct(name, total_name))


# Patient numbers -----------------------------------------------------------

def flag_identifiers(patients: DataFrame, column: str = "nhs_number") -> DataFrame:
    """Each row's id and number with ``is_valid`` (never null)."""
    return patients.select("patient_id", column, number_is_valid(column).alias("is_valid"))


def identifier_validity(patients: DataFrame, column: str = "nhs_number") -> DataFrame:
    """valid, total, pct of rows whose number passes the check."""
    return _share(patients, number_is_valid(column), "valid")


# Completeness --------------------------------------------------------------

def _present(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    c = F.col(f"`{name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.count(F.when(~F.isnan(c), c))
    return F.count(c)


def column_completeness(df: DataFrame) -> DataFrame:
    """Non-null count and share of every column (NaN counts as missing).

    One aggregate computes all counts; the single wide row is then unpivoted.
    """
    names = df.columns
    wide = df.agg(*[_present(df, n).alias(f"c{i}") for i, n in enumerate(names)],
                  F.count(F.lit(1)).alias("_total"))
    pairs = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    long = wide.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, non_null)", "_total")
    return long.select("column_name", F.col("non_null").cast("long").alias("non_null"),
                       pct("non_null", "_total").alias("pct"))


def mean_completeness(df: DataFrame) -> DataFrame:
    """Unweighted mean of the per-column completeness percentages."""
    return column_completeness(df).agg(F.avg("pct").alias("pct"))


# Feed-level shares ---------------------------------------------------------

def diagnosis_coverage(encounters: DataFrame) -> DataFrame:
    return _share(encounters, F.col("primary_diagnosis").isNotNull(), "with_diagnosis")


def lab_completion_rate(lab_results: DataFrame) -> DataFrame:
    return _share(lab_results, F.col("status") == "Completed", "completed")


def attendance_rate(appointments: DataFrame) -> DataFrame:
    """Attended over every row not exactly 'Scheduled' (null status included)."""
    status = F.col("attendance_status")
    counted = appointments.agg(F.count_if(status == "Attended").alias("attended"),
                               F.count_if(~status.eqNullSafe("Scheduled")).alias("past"))
    return counted.withColumn("pct", pct("attended", "past"))


def extract_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and, with a null feed name, their sum."""
    counts = None
    for name, df in feeds.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("feed"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts.rollup("feed").agg(F.sum("row_count").cast("long").alias("row_count"))


# Codes and references ------------------------------------------------------

# An ICD-10 code: a capital letter, two digits, then optionally a dot and one
# or two digits or capital letters.
ICD10_SHAPE = r"^[A-Z][0-9]{2}(\.[0-9A-Z]{1,2})?\z"


def check_diagnosis_codes(encounters: DataFrame, codes: DataFrame) -> DataFrame:
    """Shape and code-list membership of each encounter's primary code."""
    known = broadcast_if_small(codes.select(F.col("icd10_code").alias("_code"))
                               .distinct().withColumn("_known", F.lit(True)))
    code = F.col("primary_diagnosis.icd10_code")
    rows = encounters.select("encounter_id", code.alias("icd10_code"))
    joined = rows.join(known, F.col("icd10_code") == F.col("_code"), "left")
    return joined.select(
        "encounter_id", "icd10_code",
        F.coalesce(F.col("icd10_code").rlike(ICD10_SHAPE), F.lit(False)).alias("well_formed"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def parent_numbers(patients: DataFrame) -> DataFrame:
    """One row per non-null patient number with how many patient ids hold it."""
    return (patients.where(F.col("nhs_number").isNotNull())
            .groupBy("nhs_number").agg(F.count_distinct("patient_id").alias("_holders")))


def _rows_per_number(feed: DataFrame, *extra: Column) -> DataFrame:
    return feed.groupBy("nhs_number", *extra).agg(F.count(F.lit(1)).alias("_rows"))


def check_references(patients: DataFrame, activity: dict[str, DataFrame]) -> DataFrame:
    """Null numbers, orphans and shared numbers of each activity feed.

    ``activity`` maps feed names to feeds whose numbers are already repaired.
    Each feed is first reduced to a row count per number, so a hot number
    costs one row, then joined to the per-number patient table.
    """
    parents = parent_numbers(patients)
    out = None
    for name, feed in activity.items():
        per_number = _rows_per_number(feed).join(parents, "nhs_number", "left")
        number = F.col("nhs_number")
        rows = F.col("_rows")
        summary = per_number.agg(
            F.sum(F.when(number.isNull(), rows).otherwise(0)).alias("null_keys"),
            F.sum(F.when(number.isNotNull() & F.col("_holders").isNull(), rows)
                  .otherwise(0)).alias("orphans"),
            F.sum(F.when(F.col("_holders") >= 2, rows).otherwise(0)).alias("duplicate_parents"),
            F.sum(rows).alias("total"))
        summary = summary.select(F.lit(name).alias("feed"),
                                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("null_keys", "orphans", "duplicate_parents",
                                             "total")])
        out = summary if out is None else out.unionByName(summary)
    return out


# Date ranges ---------------------------------------------------------------

def _range_counts(df: DataFrame, name: str, value: Column, low: Column, high: Column) -> DataFrame:
    bounded = value.isNotNull() & low.isNotNull() & high.isNotNull()
    return df.agg(
        F.count_if(value.isNull()).alias("missing"),
        F.count_if(bounded & (value < low)).alias("too_early"),
        F.count_if(bounded & (value > high)).alias("too_late"),
    ).select(F.lit(name).alias("column_name"), "missing", "too_early", "too_late")


def check_date_ranges(patients: DataFrame, encounters: DataFrame, lab_results: DataFrame,
                      appointments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Missing, too-early and too-late values of each dated column (inclusive bounds)."""
    # Built from text: a Python datetime literal would pass through the
    # process's local time zone.
    as_of_ts = F.to_timestamp_ntz(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")))
    as_of_day = F.lit(as_of.date())
    plus = lambda days: F.timestamp_add("DAY", F.lit(days), as_of_ts)
    ts = lambda text: F.to_timestamp_ntz(F.lit(text))
    checks = [
        _range_counts(patients, "patients.date_of_birth", F.col("date_of_birth"),
                      F.lit(dt.date(1900, 1, 1)), as_of_day),
        _range_counts(patients, "patients.registration_date", F.col("registration_date"),
                      F.col("date_of_birth"), as_of_day),
        _range_counts(encounters, "encounters.encounter_date", F.col("encounter_date"),
                      ts("2000-01-01 00:00:00"), as_of_ts),
        _range_counts(encounters, "encounters.discharge_date", F.col("discharge_date"),
                      F.col("encounter_date"), plus(365)),
        _range_counts(lab_results, "lab_results.order_date", F.col("order_date"),
                      ts("2000-01-01 00:00:00"), as_of_ts),
        _range_counts(lab_results, "lab_results.result_date", F.col("result_date"),
                      F.col("order_date"), plus(30)),
        _range_counts(appointments, "appointments.appointment_date", F.col("appointment_date"),
                      F.to_date("booking_date"), F.date_add(as_of_day, 365)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Cross-field rules ---------------------------------------------------------

def _iff(a: Column, b: Column) -> Column:
    """Violation of "a exactly when b" with both sides already non-null booleans."""
    return a != b


def _all_iff(columns: list[str], b: Column) -> Column:
    """Violation of "every column is filled where b holds and null elsewhere"."""
    some_null = reduce(or_, [F.col(c).isNull() for c in columns])
    some_filled = reduce(or_, [F.col(c).isNotNull() for c in columns])
    return F.when(b, some_null).otherwise(some_filled)


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


def _rules_of(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    names = list(rules)
    wide = df.agg(*[F.count_if(rules[n]).alias(f"r{i}") for i, n in enumerate(names)],
                  F.count(F.lit(1)).alias("total"))
    pairs = ", ".join(f"'{n}', r{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, violations)", "total")


def rule_violations(patients: DataFrame, encounters: DataFrame, lab_results: DataFrame,
                    appointments: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows breaking each cross-field rule the source systems guarantee."""
    isnull = lambda c: F.col(c).isNull()
    notnull = lambda c: F.col(c).isNotNull()
    admitted = _is("encounter_type", "Inpatient") | (
        _is("encounter_type", "Emergency") & _is("disposition", "Admitted"))
    description = F.col("primary_diagnosis.description")
    note = F.col("clinical_note")
    note_ok = F.coalesce(note.contains(F.lower(description)), F.lit(False))
    completed = _is("status", "Completed")
    status = "attendance_status"
    scheduled = _is(status, "Scheduled")
    future = F.col("appointment_date") >= F.lit(as_of)
    per_feed = [
        _rules_of(patients, {
            "nok_relationship_iff_name": _iff(isnull("nok_relationship"), isnull("nok_name")),
            "nok_phone_needs_name": notnull("nok_phone") & isnull("nok_name"),
        }),
        _rules_of(encounters, {
            "stay_iff_admitted": _iff(notnull("length_of_stay_days"), admitted),
            "note_has_diagnosis": ~note_ok,
        }),
        _rules_of(lab_results, {
            "result_iff_completed": _all_iff(["result_date", "result_value", "is_abnormal"],
                                             completed),
        }),
        _rules_of(appointments, {
            "scheduled_iff_future": isnull(status) | _iff(scheduled, F.coalesce(future, F.lit(False))),
            "actuals_iff_attended": _all_iff(
                ["actual_arrival_time", "actual_start_time", "actual_end_time",
                 "wait_time_minutes"], _is(status, "Attended")),
            "reason_iff_cancelled": _iff(notnull("cancellation_reason"),
                                         F.coalesce(F.col(status).isin(*CANCELLED_OR_MOVED),
                                                    F.lit(False))),
            "method_iff_reminder": _iff(notnull("reminder_method"),
                                        F.coalesce(F.col("reminder_sent"), F.lit(False))),
        }),
    ]
    out = per_feed[0]
    for df in per_feed[1:]:
        out = out.unionByName(df)
    return out.select("rule", F.col("violations").cast("long"), F.col("total").cast("long"))


# Scorecard -----------------------------------------------------------------

def error_rows(patients: DataFrame, encounters: DataFrame, lab_results: DataFrame,
               appointments: DataFrame, codes: DataFrame) -> DataFrame:
    """Error and total row counts over the four feeds, one row.

    A patients row is an error when its number fails the check; an activity
    row when its number is null or held by no patient, and an encounter also
    when its primary code is not in the code list.  A row with several
    faults counts once.  Activity feeds are pre-aggregated per number.
    """
    holders = parent_numbers(patients).select("nhs_number", F.lit(True).alias("_parent"))
    known = broadcast_if_small(codes.select(F.col("icd10_code").alias("_code")).distinct()
                               .withColumn("_known", F.lit(True)))
    enc = (encounters.join(known, F.col("primary_diagnosis.icd10_code") == F.col("_code"), "left")
           .withColumn("_bad_code", F.col("_known").isNull()))

    def feed_errors(feed: DataFrame, *extra: Column) -> DataFrame:
        per = _rows_per_number(feed, *extra).join(holders, "nhs_number", "left")
        orphan = F.col("nhs_number").isNull() | F.col("_parent").isNull()
        bad = orphan if not extra else (orphan | F.col("_bad_code"))
        return per.agg(F.sum(F.when(bad, F.col("_rows")).otherwise(0)).alias("errors"),
                       F.sum("_rows").alias("rows"))

    patient_errors = patients.agg(F.count_if(~number_is_valid("nhs_number")).alias("errors"),
                                  F.count(F.lit(1)).alias("rows"))
    parts = [patient_errors, feed_errors(enc, F.col("_bad_code")),
             feed_errors(lab_results), feed_errors(appointments)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("errors"),
                     F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))


def quality_scorecard(patients: DataFrame, encounters: DataFrame, lab_results: DataFrame,
                      appointments: DataFrame, codes: DataFrame) -> DataFrame:
    """Number validity (>= 100), completeness (> 95) and error rate (< 0.5)."""
    validity = identifier_validity(patients).select(
        F.lit("identifier_validity").alias("metric"), F.col("pct").alias("value"),
        F.lit(100.0).alias("target"))
    complete = mean_completeness(patients).select(
        F.lit("completeness").alias("metric"), F.col("pct").alias("value"),
        F.lit(95.0).alias("target"))
    errors = error_rows(patients, encounters, lab_results, appointments, codes).select(
        F.lit("error_rate").alias("metric"), pct("errors", "rows").alias("value"),
        F.lit(0.5).alias("target"))
    tiles = validity.unionByName(complete).unionByName(errors)
    value, target, metric = F.col("value"), F.col("target"), F.col("metric")
    passed = (F.when(metric == "identifier_validity", value >= target)
               .when(metric == "completeness", value > target)
               .otherwise(value < target))
    return tiles.withColumn("passed", passed)
