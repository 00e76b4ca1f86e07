"""Operational reports: beds, workload, waits, prescribing and repeat testing.

Each report is a single aggregation over current records, partially
aggregated before its shuffle; the repeat-test report sequences each
patient's orders of a component with the balanced ordered scan, so a
patient with very many orders is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstar.functions.calendar import month_start
from clinstar.operators.analytics import lab_order
from clinstar.operators.clinical import admitted, prescriptions
from clinstar.operators.current import latest_versions
from clinstar.operators.joins import hot_keys
from clinstar.operators.ordered import previous_in_group
from clinstar.operators.quality import pct


def length_of_stay_by_department(encounters: DataFrame) -> DataFrame:
    """Admitted stays per department and admission month: count, mean, median, max days."""
    stays = (encounters.dropDuplicates(["encounter_id"])
             .where(admitted() & F.col("length_of_stay_days").isNotNull()))
    days = F.col("length_of_stay_days")
    return stays.groupBy("department", month_start("encounter_date").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(days.cast("double")).alias("mean_days"),
        F.percentile(days.cast("double"), F.lit(0.5)).alias("median_days"),
        F.max(days).alias("max_days"))


def _week(column: str):
    return F.to_date(F.date_trunc("WEEK", F.col(column)))


def clinician_workload(encounters: DataFrame, lab_results: DataFrame,
                       appointments: DataFrame) -> DataFrame:
    """Per clinician and week (from Monday): encounters, lab orders, attended appointments."""
    zero = F.lit(0).cast("long")
    enc = (encounters.where(F.col("clinician_id").isNotNull())
           .groupBy("clinician_id", _week("encounter_date").alias("week"))
           .agg(F.count_distinct("encounter_id").alias("encounters"))
           .select("clinician_id", "week", "encounters", zero.alias("lab_orders"),
                   zero.alias("appointments")))
    lab = (lab_results.where(F.col("ordering_clinician").isNotNull())
           .groupBy(F.col("ordering_clinician").alias("clinician_id"),
                    _week("order_date").alias("week"))
           .agg(F.count_distinct(lab_order("test_id")).alias("lab_orders"))
           .select("clinician_id", "week", zero.alias("encounters"), "lab_orders",
                   zero.alias("appointments")))
    versions = appointments.select("appointment_id", "last_updated", "attendance_status",
                                   "clinician_id", "appointment_date")
    attended = (latest_versions(versions, "appointment_id", "last_updated")
                .where((F.col("attendance_status") == "Attended")
                       & F.col("clinician_id").isNotNull()))
    apt = (attended.groupBy("clinician_id", _week("appointment_date").alias("week"))
           .agg(F.count(F.lit(1)).alias("appointments"))
           .select("clinician_id", "week", zero.alias("encounters"), zero.alias("lab_orders"),
                   "appointments"))
    return (enc.unionByName(lab).unionByName(apt)
            .groupBy("clinician_id", "week")
            .agg(*[F.sum(c).cast("long").alias(c)
                   for c in ("encounters", "lab_orders", "appointments")]))


def appointment_wait_trend(appointments: DataFrame) -> DataFrame:
    """Attended appointments per specialty and month: median lead days, mean wait."""
    versions = appointments.select("appointment_id", "last_updated", "attendance_status",
                                   "specialty", "appointment_date", "booking_date",
                                   "wait_time_minutes")
    attended = (latest_versions(versions, "appointment_id", "last_updated")
                .where(F.col("attendance_status") == "Attended"))
    lead = F.datediff(F.col("appointment_date"), F.to_date("booking_date")).cast("double")
    return attended.groupBy("specialty", month_start("appointment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("attended"),
        F.percentile(lead, F.lit(0.5)).alias("median_lead_days"),
        F.avg(F.col("wait_time_minutes").cast("double")).alias("mean_wait_minutes"))


def medication_off_formulary_rate(encounters: DataFrame, formulary: DataFrame) -> DataFrame:
    """Prescriptions and the share not on the formulary, per primary diagnosis code."""
    encounters = encounters.dropDuplicates(["encounter_id"])
    coded = prescriptions(encounters, formulary).join(
        encounters.select("encounter_id",
                          F.col("primary_diagnosis.icd10_code").alias("icd10_code")),
        "encounter_id", "left")
    return (coded.groupBy("icd10_code")
            .agg(F.count(F.lit(1)).alias("prescriptions"),
                 F.count_if(~F.col("on_formulary")).alias("off_formulary"))
            .withColumn("pct", pct("off_formulary", "prescriptions")))


def lab_repeat_tests(lab_results: DataFrame, within_hours: int = 168,
                     force_hot: bool = False) -> DataFrame:
    """Orders of a component repeated for the same patient soon after the previous one.

    An order of a component is (number, order, component) at its earliest
    order time; it is a repeat when the patient's previous order of the same
    component is at most ``within_hours`` earlier.
    """
    orders = (lab_results.where(F.col("nhs_number").isNotNull())
              .groupBy("nhs_number", "test_component", lab_order("test_id").alias("order_no"))
              .agg(F.min("order_date").alias("ordered")))
    keyed = orders.withColumn("_grp", F.concat_ws("\u0001", "nhs_number", "test_component"))
    hot = None if force_hot else hot_keys(
        lab_results.where(F.col("nhs_number").isNotNull())
        .select(F.concat_ws("\u0001", "nhs_number", "test_component").alias("_grp")), "_grp")
    mark = F.struct(F.col("_grp").alias("g"), F.col("ordered").alias("t"))
    scanned = previous_in_group(keyed, "_grp", [F.col("ordered").asc(), F.col("order_no").asc()],
                                mark, force_hot=force_hot, hot=hot)
    previous = F.when(F.col("_prev.g") == F.col("_grp"), F.col("_prev.t"))
    soon = F.timestamp_add("HOUR", F.lit(within_hours), previous) >= F.col("ordered")
    flagged = scanned.withColumn("_repeat", F.coalesce(soon, F.lit(False)))
    return (flagged.groupBy("test_component")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("_repeat").alias("repeats"))
            .withColumn("pct", pct("repeats", "orders")))


def ward_occupancy_by_day(encounters: DataFrame) -> DataFrame:
    """Admitted patients present per department and calendar day.

    A stay counts on every day from its admission day to its discharge day,
    both included.  Each stay adds +1 on its admission day and -1 on the day
    after discharge; these changes are summed per (department, day) before
    any shuffle, so the running total per department works on at most one
    row per calendar day, however many stays there are.
    """
    stays = (encounters.dropDuplicates(["encounter_id"])
             .where(admitted() & F.col("discharge_date").isNotNull()
                    & (F.col("discharge_date") >= F.col("encounter_date")))
             .select("department", F.to_date("encounter_date").alias("admitted_on"),
                     F.to_date("discharge_date").alias("left_on")))
    changes = (stays.select("department", F.col("admitted_on").alias("day"),
                            F.lit(1).alias("change"))
               .unionByName(stays.select("department", F.date_add("left_on", 1).alias("day"),
                                         F.lit(-1).alias("change")))
               .groupBy("department", "day").agg(F.sum("change").alias("change")))
    span = changes.groupBy("department").agg(F.min("day").alias("first"),
                                             F.max("day").alias("last"))
    calendar = span.select("department",
                           F.explode(F.sequence("first", "last")).alias("day"))
    daily = calendar.join(changes, ["department", "day"], "left").fillna(0, ["change"])
    running = Window.partitionBy("department").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    return (daily.withColumn("occupied", F.sum("change").over(running).cast("long"))
            .where(F.col("occupied") > 0).select("department", "day", "occupied"))


def dna_repeat_offenders(appointments: DataFrame, as_of, months: int = 12,
                         at_least: int = 2) -> DataFrame:
    """Patients with ``at_least`` non-attendances in the ``months`` before ``as_of``.

    Latest appointment versions only; counts and the latest such date per
    (repaired) patient number.
    """
    versions = appointments.select("appointment_id", "last_updated", "attendance_status",
                                   "nhs_number", "appointment_date")
    latest = latest_versions(versions, "appointment_id", "last_updated")
    start = F.add_months(F.lit(as_of), -months)
    missed = latest.where((F.col("attendance_status") == "DNA (Did Not Attend)")
                          & F.col("nhs_number").isNotNull()
                          & (F.col("appointment_date") >= start)
                          & (F.col("appointment_date") < F.lit(as_of)))
    return (missed.groupBy("nhs_number")
            .agg(F.count(F.lit(1)).alias("dna_count"), F.max("appointment_date").alias("last_dna"))
            .where(F.col("dna_count") >= at_least))


# Turnaround targets in hours by urgency; other urgencies use the routine target.
TURNAROUND_TARGET_HOURS = {"Emergency": 4, "Urgent": 24, "Routine": 72}


def result_turnaround_breaches(lab_results: DataFrame,
                               targets: dict[str, int] | None = None) -> DataFrame:
    """Completed orders per laboratory and order week, and how many missed their target.

    Each order contributes its latest row (as for turnaround percentiles);
    a breach is a result more than the urgency's target hours after the
    order.
    """
    targets = targets or TURNAROUND_TARGET_HOURS
    from clinstar.operators.analytics import latest_per_key
    rows = lab_results.withColumn("order_no", lab_order("test_id"))
    latest = latest_per_key(rows, "order_no", "created_timestamp",
                            ["order_no", "created_timestamp", "test_id", "status", "order_date",
                             "result_date", "laboratory", "urgency"])
    done = latest.where((F.col("status") == "Completed") & F.col("order_date").isNotNull()
                        & F.col("result_date").isNotNull())
    target = F.lit(targets.get("Routine", 72))
    for urgency, hours in targets.items():
        target = F.when(F.col("urgency") == urgency, F.lit(hours)).otherwise(target)
    seconds = F.timestamp_diff("SECOND", F.col("order_date"), F.col("result_date"))
    breach = seconds > target * F.lit(3600)
    return (done.groupBy("laboratory", _week("order_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(breach).alias("breaches"))
            .withColumn("pct", pct("breaches", "orders")))


def bed_days_by_diagnosis(encounters: DataFrame) -> DataFrame:
    """Admitted stays and bed-days per primary diagnosis code and admission month."""
    stays = (encounters.dropDuplicates(["encounter_id"])
             .where(admitted() & F.col("length_of_stay_days").isNotNull()))
    return (stays.groupBy(F.col("primary_diagnosis.icd10_code").alias("icd10_code"),
                          month_start("encounter_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.sum("length_of_stay_days").cast("long").alias("bed_days")))


def abnormal_result_follow_up(lab_results: DataFrame, encounters: DataFrame,
                              within_days: int = 14, force_hot: bool = False) -> DataFrame:
    """Abnormal current results with no encounter of the patient soon after the result.

    Current results are the latest row per test id; an abnormal completed
    result is followed up when the same (repaired) number has an encounter
    after the result time and at most ``within_days`` days later.  Each
    result takes the patient's next encounter from one ordered scan, as an
    as-of join; ``next_encounter`` is that encounter's time, null when there
    is none at all.
    """
    current = latest_versions(
        lab_results.select("test_id", "created_timestamp", "nhs_number", "test_component",
                           "status", "is_abnormal", "result_date", "result_value"),
        "test_id", "created_timestamp")
    flagged = current.where((F.col("status") == "Completed") & F.col("is_abnormal")
                            & F.col("result_date").isNotNull()
                            & F.col("nhs_number").isNotNull())
    visits = (encounters.where(F.col("nhs_number").isNotNull()
                               & F.col("encounter_date").isNotNull())
              .select("nhs_number", "encounter_id", "encounter_date").distinct())
    events = (flagged.select("nhs_number", F.col("test_id").alias("id"),
                             F.col("result_date").alias("t"), F.lit(0).alias("k"),
                             "test_component", "result_value")
              .unionByName(visits.select("nhs_number", F.col("encounter_id").alias("id"),
                                         F.col("encounter_date").alias("t"),
                                         F.lit(1).alias("k")), allowMissingColumns=True))
    order = [F.col("t").desc(), F.col("k").asc(), F.col("id").desc()]
    mark = F.when(F.col("k") == 1, F.struct(F.col("nhs_number").alias("g"), F.col("t")))
    # A patient has no more events than feed rows: find hot numbers from the
    # feeds' number columns, without computing the events twice.
    numbers = lab_results.select("nhs_number").unionByName(encounters.select("nhs_number"))
    hot = None if force_hot else hot_keys(numbers, "nhs_number")
    scanned = previous_in_group(events, "nhs_number", order, mark, force_hot=force_hot, hot=hot)
    following = F.when(F.col("_prev.g") == F.col("nhs_number"), F.col("_prev.t"))
    results = scanned.where(F.col("k") == 0).select(
        F.col("id").alias("test_id"), "nhs_number", "test_component",
        F.col("t").alias("result_date"), "result_value", following.alias("next_encounter"))
    limit = F.timestamp_add("DAY", F.lit(within_days), F.col("result_date"))
    return results.where(F.col("next_encounter").isNull() | (F.col("next_encounter") > limit))
