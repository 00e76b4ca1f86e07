"""Care reports: drug interactions, missed appointments, urgent pathways, kidney injury."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.operators.current import latest_versions
from clinstar.operators.small import broadcast_if_small
from clinstar.sources.scratch import stored

MISSED = "DNA (Did Not Attend)"


def _drug_name(name: Column) -> Column:
    return F.lower(F.trim(name))


def medication_interactions(encounters: DataFrame, interactions: DataFrame) -> DataFrame:
    """Listed pairs of different drugs prescribed in one encounter, with their severity.

    Names are compared in lower case without outer spaces; a pair may be
    listed in either order, and its greatest severity counts.  Each drug
    looks up its listed partners, so unlisted pairs are never formed.
    """
    a, b = _drug_name(F.col("medication_a")), _drug_name(F.col("medication_b"))
    listed = (interactions.where((a != b) & (a != "") & (b != ""))
              .groupBy(F.least(a, b).alias("medication_a"), F.greatest(a, b).alias("medication_b"))
              .agg(F.max("severity").alias("severity")))
    names = F.array_distinct(F.transform("medications", lambda m: _drug_name(m["medication"])))
    prescribed = encounters.select("encounter_id", "nhs_number", "encounter_date",
                                   names.alias("names"))
    return (prescribed.select("*", F.explode("names").alias("medication_a"))
            .join(broadcast_if_small(listed), "medication_a")
            .where(F.array_contains("names", F.col("medication_b")))
            .select("encounter_id", "nhs_number", "encounter_date", "medication_a",
                    "medication_b", "severity").distinct())


def no_show_streaks(appointments: DataFrame, at_least: int = 3) -> DataFrame:
    """Numbers whose last ``at_least`` or more outcomes in a specialty were all missed.

    Only the latest version of an appointment counts, and only attended and
    missed ones.  A streak is what follows the last attended appointment,
    which is found by an aggregation, so no patient's history is sorted.
    """
    latest = latest_versions(
        appointments.select("appointment_id", "last_updated", "nhs_number", "specialty",
                            "attendance_status", "appointment_datetime"),
        "appointment_id", "last_updated")
    outcomes = stored(
        latest.where(F.col("attendance_status").isin("Attended", MISSED)
                     & F.col("nhs_number").isNotNull())
        .select("nhs_number", "specialty", (F.col("attendance_status") == MISSED).alias("missed"),
                F.struct("appointment_datetime", "appointment_id").alias("at")), "outcomes")
    attended = (outcomes.where(~F.col("missed")).groupBy("nhs_number", "specialty")
                .agg(F.max("at").alias("attended_at")))
    missed = outcomes.where("missed").alias("m").join(
        attended.alias("a"), (F.col("m.nhs_number") == F.col("a.nhs_number"))
        & F.col("m.specialty").eqNullSafe(F.col("a.specialty")), "left")
    return (missed.where(F.col("attended_at").isNull() | (F.col("at") > F.col("attended_at")))
            .groupBy("m.nhs_number", "m.specialty")
            .agg(F.count(F.lit(1)).alias("streak"),
                 F.min("at.appointment_datetime").alias("first_missed"),
                 F.max("at.appointment_datetime").alias("last_missed"))
            .where(F.col("streak") >= at_least))


def _joined(rows: DataFrame, groups: list[str], gap_hours: int) -> DataFrame:
    """Join ``rows`` that start at most ``gap_hours`` after the latest end before them."""
    order = Window.partitionBy(*groups).orderBy("start", "steps")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("start") > F.timestamp_add("HOUR", F.lit(gap_hours), reached))
    numbered = rows.withColumn("opens", opens.cast("int")).withColumn(
        "pathway", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*groups, "pathway").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.flatten(F.array_sort(F.collect_list("steps"))).alias("steps")).drop("pathway")


def urgent_care_pathways(encounters: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Emergency and inpatient encounters of a patient joined into continuous pathways.

    Encounters are first joined within each calendar day, then the results
    across days: a number with very many encounters is split over its days,
    and its second step has at most one row for each gap between them.
    """
    urgent = (encounters.where(F.col("encounter_type").isin("Emergency", "Inpatient")
                               & F.col("nhs_number").isNotNull())
              .select("nhs_number", "encounter_id", "encounter_type", "encounter_date",
                      "discharge_date").distinct())
    rows = urgent.select(
        "nhs_number", F.to_date("encounter_date").alias("day"), F.col("encounter_date").alias("start"),
        F.greatest("discharge_date", "encounter_date").alias("end"),
        F.array(F.struct("encounter_date", "encounter_id", "encounter_type")).alias("steps"))
    found = _joined(_joined(rows, ["nhs_number", "day"], gap_hours), ["nhs_number"], gap_hours)
    return found.select(
        "nhs_number", F.col("start").alias("pathway_start"), F.col("end").alias("pathway_end"),
        F.size("steps").cast("long").alias("encounters"),
        F.array_join("steps.encounter_type", " > ").alias("route"))


def kidney_injury_alerts(lab_results: DataFrame) -> DataFrame:
    """Creatinine results at least half above the patient's own baseline, with their stage.

    The baseline is the lowest result of the seven days before or, without
    any, the median of the year before.  Only moments without a result in
    those seven days look back over a year, so a patient's history is read
    about once a week of results, not once a result.
    """
    current = latest_versions(
        lab_results.select("test_id", "created_timestamp", "nhs_number", "order_date",
                           "test_component", "status", "result_value"),
        "test_id", "created_timestamp")
    results = stored(
        current.where((F.col("test_component") == "Creatinine") & (F.col("status") == "Completed")
                      & F.col("nhs_number").isNotNull() & (F.col("result_value") > 0)
                      & (F.col("result_value") < float("inf")))
        .select("test_id", "nhs_number", "order_date", "result_value"), "creatinine")
    week = F.expr("""min(lowest) OVER (PARTITION BY nhs_number ORDER BY order_date
        RANGE BETWEEN INTERVAL '7 00:00:00' DAY TO SECOND PRECEDING
              AND INTERVAL '0 00:00:00.000001' DAY TO SECOND PRECEDING)""")
    moments = stored(results.groupBy("nhs_number", "order_date")
                     .agg(F.min("result_value").alias("lowest"))
                     .withColumn("lowest_of_week", week), "creatinine-moments")
    lone = moments.where("lowest_of_week IS NULL").select("nhs_number", "order_date")
    before = results.select("nhs_number", F.col("order_date").alias("earlier"), "result_value")
    year = (lone.join(before, "nhs_number")
            .where((F.col("earlier") < F.col("order_date"))
                   & (F.col("earlier") >= F.timestamp_add("HOUR", F.lit(-24 * 365), F.col("order_date"))))
            .groupBy("nhs_number", "order_date").agg(F.median("result_value").alias("usual")))
    baselines = (moments.join(year, ["nhs_number", "order_date"], "left")
                 .select("nhs_number", "order_date",
                         F.coalesce("lowest_of_week", "usual").alias("baseline")))
    ratio = F.col("result_value") / F.col("baseline")
    return (results.join(baselines, ["nhs_number", "order_date"]).withColumn("ratio", ratio)
            .where(F.col("ratio") >= 1.5)
            .select("test_id", "nhs_number", "order_date", "result_value", "baseline", "ratio",
                    F.least(F.floor("ratio"), F.lit(3)).cast("int").alias("stage")))
