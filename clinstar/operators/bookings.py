"""Appointments over time: clashes in a clinician's diary, and what was known when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstar.operators.current import latest_versions

#: Statuses of appointments that no longer take place.
CALLED_OFF = ("Cancelled by Patient", "Cancelled by Hospital", "Rescheduled")


def double_bookings(appointments: DataFrame) -> DataFrame:
    """Appointments that overlap others of the same clinician, with the number of those.

    The latest version of each appointment counts unless it is called off.
    No pairs are formed: an appointment overlaps all that start before it
    ends, except those that end by its start.  Both numbers are running
    counts over a clinician's starts and ends.  They are taken day by day and
    carried over, so a clinician with very many appointments is shared by as
    many tasks as there are days.
    """
    status = F.col("attendance_status")
    ends = F.timestamp_add("MINUTE", F.col("duration_minutes"), F.col("starts"))
    current = latest_versions(appointments.select(
        "appointment_id", "last_updated", "clinician_id", F.col("appointment_datetime").alias("starts"),
        "duration_minutes", "attendance_status"), "appointment_id", "last_updated")
    booked = (current.where((status.isNull() | ~status.isin(*CALLED_OFF)) & (F.col("duration_minutes") > 0)
                            & F.col("clinician_id").isNotNull())
              .select("appointment_id", "clinician_id", "starts", ends.alias("ends")))
    # At one moment ends come first: who ends when another starts doesn't clash.
    events = booked.select("*", F.inline(F.array(
        F.struct(F.col("ends").alias("at"), F.lit(0).alias("start")),
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("start"))))
    ).withColumn("day", F.to_date("at"))
    started, ended = F.sum("start"), F.sum(1 - F.col("start"))
    days = events.groupBy("clinician_id", "day").agg(started.alias("_s"), ended.alias("_e"))
    earlier = Window.partitionBy("clinician_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = days.select("clinician_id", "day",
                          F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("started"),
                          F.coalesce(F.sum("_e").over(earlier), F.lit(0)).alias("ended"))
    today = Window.partitionBy("clinician_id", "day").orderBy("at", "start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (events.withColumn("_s", started.over(today)).withColumn("_e", ended.over(today))
               .join(carried, ["clinician_id", "day"]))
    before_end = F.when(F.col("start") == 0, F.col("_s") + F.col("started"))
    by_start = F.when(F.col("start") == 1, F.col("_e") + F.col("ended"))
    return (counted.groupBy("appointment_id", "clinician_id", "starts", "ends")
            .agg((F.max(before_end) - F.max(by_start) - 1).alias("clashes"))
            .where(F.col("clashes") > 0))


def version_periods(appointments: DataFrame) -> DataFrame:
    """Every version of each appointment with the period it was current: ``valid_from`` up to ``valid_to``.

    The newest version has no end.  Rows that repeat id and ``last_updated``
    are one version.
    """
    rest = F.struct("attendance_status", "appointment_date", "location", "specialty")
    versions = (appointments.groupBy("appointment_id", "last_updated").agg(F.max(rest).alias("v")))
    following = Window.partitionBy("appointment_id").orderBy("last_updated")
    return versions.select("appointment_id", F.col("last_updated").alias("valid_from"),
                           F.lead("last_updated").over(following).alias("valid_to"), "v.*")


def attendance_on(periods: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The attendance rate as it was known at the start of each of ``dates``."""
    spark = periods.sparkSession
    asked = spark.createDataFrame([(d,) for d in dates], "known_at date")
    moments = F.array(*(F.lit(d) for d in dates))
    current = F.filter(moments, lambda d: (F.col("valid_from") <= d.cast("timestamp_ntz"))
                       & (F.col("valid_to").isNull() | (F.col("valid_to") > d.cast("timestamp_ntz"))))
    known = (periods.select("attendance_status", F.explode(current).alias("known_at"))
             .groupBy("known_at")
             .agg(F.count(F.lit(1)).alias("appointments"),
                  F.count_if(F.col("attendance_status") == "Attended").alias("attended"),
                  F.count_if(~F.col("attendance_status").eqNullSafe("Scheduled")).alias("past")))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (asked.join(known, "known_at", "left").select("known_at", zero("appointments"),
                                                         zero("attended"), zero("past"))
            .withColumn("pct", F.try_divide(100.0 * F.col("attended"), F.col("past"))))
