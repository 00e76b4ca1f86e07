"""Patient identity: shared numbers and person clusters across registrations.

Clusters are connected components of the graph whose nodes are patient ids
and whose links are shared match keys (a number, or a birth date with the
normalised full name).  Every holder of a key is linked to its first holder,
never to all others, so a key held by very many ids adds one link for each.
Keys and components meet their rows in joins between stored tables, which
adaptive execution splits when one key or one person holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.operators.components import connected_components
from clinstar.operators.current import latest_versions
from clinstar.operators.keys import dense_keys
from clinstar.sources.scratch import stored


def duplicate_registrations(patients: DataFrame) -> DataFrame:
    """Numbers held by two or more distinct patient ids."""
    return (patients.where(F.col("nhs_number").isNotNull())
            .groupBy("nhs_number")
            .agg(F.count_distinct("patient_id").alias("registrations"),
                 F.min("patient_id").alias("first_patient_id"))
            .where(F.col("registrations") >= 2))


def _fold(text: Column) -> Column:
    """Trim white space and fold case (upper then lower also folds 'ß' to 'ss')."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.lower(F.upper(trimmed))


def match_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, key) pairs: the spaced-out number and the birth date + full name."""
    number = F.regexp_replace(F.col("nhs_number"), " ", "")
    by_number = patients.select(
        "patient_id", F.when(F.length(number) > 0, F.concat(F.lit("n:"), number)).alias("key"))
    first, last = _fold(F.col("first_name")), _fold(F.col("last_name"))
    by_name = patients.select(
        "patient_id",
        F.when(F.col("date_of_birth").isNotNull() & F.col("first_name").isNotNull()
               & F.col("last_name").isNotNull(),
               F.concat_ws("\u0001", F.lit("p"), F.col("date_of_birth").cast("string"),
                           first, last)).alias("key"))
    return by_number.unionByName(by_name).where(F.col("key").isNotNull()).distinct()


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """One row per patient id with its person (smallest id of its cluster) and size."""
    ids = stored(dense_keys(patients.select("patient_id").distinct(), ["patient_id"], "number"),
                 "patient-numbers")
    members = stored(match_keys(patients).join(ids, "patient_id").select("number", "key"),
                     "match-keys")
    firsts = stored(members.groupBy("key").agg(F.min("number").alias("first")), "first-of-key")
    found = connected_components(members.join(firsts, "key"), "number", "first")
    labels = stored(ids.join(found, F.col("number") == F.col("node"), "left")
                    .select("patient_id", F.coalesce("component", "number").alias("component")),
                    "patient-clusters")
    people = stored(labels.groupBy("component").agg(F.min("patient_id").alias("person_id"),
                                                    F.count(F.lit(1)).alias("size")), "people")
    return labels.join(people, "component").select("patient_id", "person_id", "size")


MASTER_COLUMNS = ("nhs_number", "first_name", "last_name", "date_of_birth", "gender", "postcode",
                  "city", "phone", "email", "gp_practice_code")


def master_records(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One record per ``person_id`` of ``crosswalk``, merged from its registrations.

    Every column takes its newest non-null value (by ``last_updated``, then
    the smallest patient id), so a record may combine several registrations.
    A person is active if any registration is.
    """
    current = latest_versions(patients.select("patient_id", "last_updated", *MASTER_COLUMNS,
                                              "is_active"), "patient_id", "last_updated")
    age = F.struct(-F.unix_date("last_updated"), F.col("patient_id"))
    newest = [F.min_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in MASTER_COLUMNS]
    return (current.join(crosswalk, "patient_id").groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("registrations"), *newest,
                 F.bool_or("is_active").alias("is_active")))
