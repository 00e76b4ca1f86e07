"""Patient pathways: activity totals per patient and the top utilisers.

The literal form joins each patient to all three facts and counts distinct
ids, which produces e * l * a joined rows for a patient with e encounters, l
lab rows and a appointments.  Here each activity feed is first reduced to
one row per patient number (distinct ids, partially aggregated before the
shuffle), and the three small per-number tables are joined to the patient
dimension.  A fact row carries patient_key k exactly when its repaired number
equals patient k's number, so the totals are the same, and a hot patient
number is dissolved by the aggregation instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.operators.joins import hot_keys
from clinstar.operators.ordered import previous_in_group

ACTIVITY_TOTALS = ("total_encounters", "total_lab_tests", "total_appointments")


def distinct_ids_per_number(activity: DataFrame, id_col: str, out: str) -> DataFrame:
    """Distinct non-null ``id_col`` values per non-null (repaired) patient number."""
    return (activity.where(F.col("nhs_number").isNotNull() & F.col(id_col).isNotNull())
            .groupBy("nhs_number").agg(F.count_distinct(id_col).alias(out)))


def activity_with(people: DataFrame, encounters: DataFrame, lab_results: DataFrame,
                  appointments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the patient rows plus the three activity totals per row.

    ``people`` is the patient dimension or the patient feed itself: the
    totals depend only on a row's number, so top-k reports that never show
    the surrogate key skip building it.
    """
    base = people.select(*dict.fromkeys(["nhs_number", *columns]))
    totals = [
        distinct_ids_per_number(encounters, "encounter_id", "total_encounters"),
        distinct_ids_per_number(lab_results, "test_id", "total_lab_tests"),
        distinct_ids_per_number(appointments, "appointment_id", "total_appointments"),
    ]
    joined = base
    for table in totals:
        joined = joined.join(table, "nhs_number", "left")
    return joined.select(
        *columns,
        *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in ACTIVITY_TOTALS])


def patient_activity(dim: DataFrame, encounters: DataFrame, lab_results: DataFrame,
                     appointments: DataFrame) -> DataFrame:
    """One row per patient_key with distinct encounters, lab components and appointments."""
    return activity_with(dim, encounters, lab_results, appointments,
                         ["patient_key", "patient_id"])


def _busiest(activity: DataFrame, k: int) -> DataFrame:
    # Rows sharing a patient_id are identical registrations, so ordering by
    # patient_id settles every tie that can change the output.
    return activity.orderBy(F.col("total_encounters").desc(), F.col("patient_id").asc()).limit(k)


def top_utilisers(patients: DataFrame, encounters: DataFrame, lab_results: DataFrame,
                  appointments: DataFrame, k: int = 20) -> DataFrame:
    """The k patients with the most encounters (at least one), with demographics.

    ``patient_name`` is first and last name joined by one space, null when
    either part is null.  Ties go to the smaller patient_id, then key.
    """
    activity = activity_with(patients, encounters, lab_results, appointments,
                             ["patient_id", "first_name", "last_name", "age", "gender", "city"])
    top = _busiest(activity.where(F.col("total_encounters") >= 1), k)
    return top.select(
        "patient_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("patient_name"),
        "age", "gender", "city", *ACTIVITY_TOTALS)


def pathway_sample(patients: DataFrame, encounters: DataFrame, lab_results: DataFrame,
                   appointments: DataFrame, k: int = 5) -> DataFrame:
    """The k patients with the most encounters; patients with none are eligible."""
    activity = activity_with(patients, encounters, lab_results, appointments,
                             ["patient_id", "first_name", "last_name", "age"])
    return _busiest(activity, k).select("patient_id", "first_name", "last_name", "age",
                                        *ACTIVITY_TOTALS)


# Event sequences -------------------------------------------------------------

def _latest_attended(appointments: DataFrame) -> DataFrame:
    from clinstar.operators.analytics import latest_per_key
    latest = latest_per_key(appointments, "appointment_id", "last_updated",
                            ["appointment_id", "last_updated", "nhs_number", "attendance_status",
                             "appointment_datetime"])
    return latest.where(F.col("attendance_status") == "Attended")


def timeline_events(encounters: DataFrame, lab_results: DataFrame,
                    appointments: DataFrame) -> DataFrame:
    """(nhs_number, event_time, kind, event_id) of every service contact.

    Encounters count once per id; a lab order (test id before the last
    underscore) counts once at its earliest order time; an appointment
    counts when its latest version is Attended.  Rows without a number are
    dropped first.
    """
    has_number = F.col("nhs_number").isNotNull()
    enc = (encounters.where(has_number)
           .select("nhs_number", F.col("encounter_date").alias("event_time"),
                   F.lit("encounter").alias("kind"), F.col("encounter_id").alias("event_id"))
           .distinct())
    lab = (lab_results.where(has_number)
           .groupBy("nhs_number", F.regexp_extract("test_id", r"^(.*)_[^_]*$", 1).alias("event_id"))
           .agg(F.min("order_date").alias("event_time"))
           .select("nhs_number", "event_time", F.lit("lab_order").alias("kind"), "event_id"))
    apt = (_latest_attended(appointments.where(has_number))
           .select("nhs_number", F.col("appointment_datetime").alias("event_time"),
                   F.lit("appointment").alias("kind"), F.col("appointment_id").alias("event_id")))
    return enc.unionByName(lab).unionByName(apt)


def patient_timeline(encounters: DataFrame, lab_results: DataFrame,
                     appointments: DataFrame, force_hot: bool = False) -> DataFrame:
    """Each patient's events in time order with a sequence number and day gaps.

    Ordinary patients are sequenced with a window per patient; patients
    holding a large share of all events take the balanced path of
    ``previous_in_group``, so no single task sorts them.
    """
    events = timeline_events(encounters, lab_results, appointments)
    order = [F.col("event_time").asc(), F.col("kind").asc(), F.col("event_id").asc()]
    mark = F.struct(F.col("nhs_number").alias("g"), F.col("event_time").alias("t"))
    # A patient has no more events than feed rows, so hot numbers are found
    # from the feeds' number columns alone.
    numbers = (encounters.select("nhs_number").unionByName(lab_results.select("nhs_number"))
               .unionByName(appointments.select("nhs_number")))
    hot = None if force_hot else hot_keys(numbers, "nhs_number")
    ranked = previous_in_group(events, "nhs_number", order, mark, with_seq=True,
                               force_hot=force_hot, hot=hot)
    previous = F.when(F.col("_prev.g") == F.col("nhs_number"), F.col("_prev.t"))
    return ranked.select(
        "nhs_number", F.col("_seq").alias("seq"), "event_time", "kind", "event_id",
        F.timestamp_diff("DAY", previous, F.col("event_time")).alias("gap_days"))


def readmissions(encounters: DataFrame, within_hours: int = 720,
                 force_hot: bool = False) -> DataFrame:
    """Inpatient stays followed by an inpatient or emergency encounter soon after discharge.

    An as-of join written as one ordered scan per patient: index stays (at
    their discharge time) and candidate encounters (at their start) are
    interleaved in descending time, and each stay takes the nearest
    candidate before it in that order, i.e. the earliest later encounter.
    When that candidate is the stay itself (a discharge recorded before the
    admission), the next one is taken from the stay's own candidate row.  No
    pairs are generated, and hot patients take the balanced path of
    ``previous_in_group``.
    """
    docs = encounters.dropDuplicates(["encounter_id"]).where(F.col("nhs_number").isNotNull())
    kind = F.col("encounter_type")
    index = docs.where(kind == "Inpatient").select(
        "nhs_number", "encounter_id", F.col("discharge_date").alias("t"), F.lit(0).alias("k"))
    candidates = docs.where(kind.isin("Inpatient", "Emergency")).select(
        "nhs_number", "encounter_id", F.col("encounter_date").alias("t"), F.lit(1).alias("k"))
    events = index.unionByName(candidates)
    order = [F.col("t").desc_nulls_last(), F.col("k").asc(), F.col("encounter_id").desc()]
    mark = F.when((F.col("k") == 1) & F.col("t").isNotNull(),
                  F.struct(F.col("nhs_number").alias("g"), F.col("t"),
                           F.col("encounter_id").alias("id")))
    hot = None if force_hot else hot_keys(docs.select("nhs_number"), "nhs_number")
    scanned = previous_in_group(events, "nhs_number", order, mark, force_hot=force_hot, hot=hot)
    marked = scanned.withColumn(
        "next", F.when(F.col("_prev.g") == F.col("nhs_number"), F.col("_prev")))
    stays = marked.where(F.col("k") == 0).select("nhs_number", "encounter_id",
                                                 F.col("t").alias("discharge"),
                                                 F.col("next").alias("first"))
    own = marked.where(F.col("k") == 1).select("encounter_id", F.col("next").alias("second"))
    chosen = stays.join(own, "encounter_id", "left").withColumn(
        "choice", F.when(F.col("first.id") == F.col("encounter_id"), F.col("second"))
        .otherwise(F.col("first")))
    limit = F.timestamp_add("HOUR", F.lit(within_hours), F.col("discharge"))
    hits = chosen.where(F.col("choice").isNotNull() & F.col("discharge").isNotNull()
                        & (F.col("choice.t") <= limit))
    return hits.select("encounter_id", "nhs_number", F.col("choice.id").alias("readmission_id"),
                       F.timestamp_diff("DAY", F.col("discharge"), F.col("choice.t"))
                       .alias("days_after"))
