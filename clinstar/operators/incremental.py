"""Keeping the star warehouse current from arriving batches.

The stored dimension doubles as the registry of patient keys: a patient id
keeps the key it was first given, and new ids continue the numbering.  Facts
hold one current row per business id, linked to the patient with the
smallest id among those with the row's number.

A batch touches stored facts in two ways.  Rows whose id arrives again are
merged by version and linked afresh.  Of all others only those change whose
number leads to another patient than before, such as activity that came
before its patient.  Both sets are found by joins with tables of the size of
the batch, so a small batch leaves the stored facts unshuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.functions.calendar import date_key
from clinstar.operators import star
from clinstar.operators.current import latest_versions, split_by_arrival
from clinstar.operators.joins import skew_safe_left_join
from clinstar.operators.keys import dense_keys
from clinstar.sources.scratch import stored


@dataclass(frozen=True)
class Fact:
    """A fact table: its feed, business id, version order, date and stored columns."""

    feed: str
    key: str
    order: str
    date: str
    columns: tuple[str, ...]

    @property
    def measures(self) -> list[str]:
        """Stored columns that come from the feed alone."""
        return [c for c in self.columns if c != "patient_key"] + [self.order]


FACTS = {
    "fact_encounters": Fact("encounters", "encounter_id", "created_timestamp", "encounter_date",
                            star.FACT_ENCOUNTER_COLUMNS),
    "fact_lab_tests": Fact("lab_results", "test_id", "created_timestamp", "order_date",
                           star.FACT_LAB_COLUMNS),
    "fact_appointments": Fact("appointments", "appointment_id", "last_updated", "appointment_date",
                              star.FACT_APPOINTMENT_COLUMNS),
}


def extend_keys(merged: DataFrame, kept: DataFrame | None, order_by: list[str], name: str,
                small: bool = False) -> DataFrame:
    """Number the rows of ``merged`` whose ``name`` is null, from the greatest key of ``kept`` on."""
    last = 0 if kept is None else kept.agg(F.max(name)).first()[0] or 0
    new = dense_keys(merged.where(F.col(name).isNull()).drop(name), order_by, name, small=small)
    return merged.where(F.col(name).isNotNull()).unionByName(
        new.withColumn(name, F.col(name) + F.lit(last)))


def merge_patients(dim: DataFrame | None, patients: DataFrame) -> DataFrame:
    """The patient dimension after a batch: one current row per patient id, keys kept."""
    no_key = F.lit(None).cast("long").alias("patient_key")
    rows = patients.select(*star.PATIENT_DIM_COLUMNS, "last_updated", no_key)
    if dim is not None:
        rows = dim.unionByName(rows)
    rest = [c for c in star.PATIENT_DIM_COLUMNS if c != "patient_id"]
    merged = (rows.groupBy("patient_id")
              .agg(F.max(F.struct("last_updated", *rest)).alias("_v"),
                   F.max("patient_key").alias("patient_key"))
              .select("patient_id", *(F.col(f"_v.{c}").alias(c) for c in (*rest, "last_updated")),
                      "patient_key"))
    return extend_keys(stored(merged, "merged-patients"), dim, ["patient_id"], "patient_key")


def merge_diagnoses(dim: DataFrame | None, encounters: DataFrame) -> DataFrame:
    """The diagnosis dimension with the batch's new pairs; a pair once seen stays."""
    pairs = (star.primary_diagnoses(encounters).groupBy("icd10_code", "description")
             .agg(F.min("encounter_id").alias("_first"))
             .withColumn("diagnosis_key", F.lit(None).cast("long")))
    if dim is not None:
        pairs = pairs.unionByName(dim.withColumn("_first", F.lit(None).cast("string")))
    merged = pairs.groupBy("icd10_code", "description").agg(
        F.min("_first").alias("_first"), F.max("diagnosis_key").alias("diagnosis_key"))
    keyed = extend_keys(stored(merged, "merged-diagnoses"), dim,
                        ["_first", "icd10_code", "description"], "diagnosis_key", small=True)
    return keyed.drop("_first")


def number_links(dim: DataFrame | None) -> DataFrame | None:
    """For every patient number the key of the smallest patient id that has it."""
    if dim is None:
        return None
    return (dim.where(F.col("nhs_number").isNotNull()).groupBy("nhs_number")
            .agg(F.min(F.struct("patient_id", "patient_key"))["patient_key"].alias("_link")))


def changed_links(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Links that a batch of patients added or moved."""
    if before is None:
        return after
    return (after.join(before.withColumnRenamed("_link", "_before"), "nhs_number", "left")
            .where(~F.col("_link").eqNullSafe(F.col("_before"))).drop("_before"))


def merge_fact(fact: Fact, table: DataFrame | None, activity: DataFrame, links: DataFrame,
               changed: DataFrame) -> DataFrame:
    """The stored ``table`` of a fact after a batch of typed ``activity`` and changed ``links``."""
    columns = [*fact.columns, fact.order]
    arrived = activity.withColumn("date_key", date_key(fact.date)).select(*fact.measures)
    rest = None
    if table is not None:
        again, rest = split_by_arrival(table, arrived, fact.key)
        arrived = again.select(*fact.measures).unionByName(arrived)
    # Adaptive execution splits a hot number; rows without one are spread by their id.
    fresh = skew_safe_left_join(latest_versions(arrived, fact.key, fact.order), links,
                                "nhs_number", [fact.key], hot={})
    fresh = fresh.withColumnRenamed("_link", "patient_key").select(*columns)
    if rest is None:
        return fresh
    moved = skew_safe_left_join(rest, changed, "nhs_number", [fact.key], hot={})
    return fresh.unionByName(moved.withColumn("patient_key", F.coalesce("_link", "patient_key"))
                             .select(*columns))
