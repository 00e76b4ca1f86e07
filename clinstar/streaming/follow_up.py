"""Inpatients who attended no appointment soon after their discharge, as a stream.

Discharges and attended appointments are joined while they arrive.  That an
appointment is missing can only be said once all of them are in, and the rows
themselves don't tell: files come in any order, and appointments lie in the
future.  So the clock of this stream is a note, written when a delivery is
complete, and the watermark follows the notes alone.  Any order and split of
the files before a note gives the same rows.

A note of time t settles the discharges whose follow-up period ended on a day
that was over by the allowed delay before t.  Settled discharges are reported or
dropped, and neither they nor appointments that can't follow an open one stay in
the state.

Some patient numbers, such as stand-ins for unknown patients, carry a great
share of all rows.  Discharges therefore never meet single appointments, only
the first and the last of each day, of which a follow-up period has fifteen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.sources.feeds import typed_appointments, typed_encounters
from clinstar.streaming.jobs import read_feed_stream, run_stream

FOLLOW_UP_DAYS = 14
LATE_DAYS = 30
COLUMNS = ("encounter_id", "nhs_number", "department", "discharge_date")
_NOTE = "name string, time timestamp_ntz"


def _later(column: str, days: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(24 * days), F.col(column)).cast("timestamp_ntz")


def _instant(time: Column) -> Column:
    """A clock time as an instant in UTC, whatever the session's zone; watermarks need instants."""
    return F.concat(time.cast("string"), F.lit("Z")).cast("timestamp")


def _with_notes(spark: SparkSession, notes: str, rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows`` behind the notes, whose ``at`` alone moves the watermark."""
    marks = (spark.readStream.schema(_NOTE).parquet(notes)
             .select(_instant(F.col("time")).alias("at"), *columns)
             # A second less, as the join settles a day only if the watermark lies behind its end.
             .withWatermark("at", f"{LATE_DAYS * 86400 - 1} seconds"))
    return marks.union(rows.select(marks.columns))


def _day_end(time: Column) -> Column:
    """The last instant of the day of ``time``, which stands for the appointments of a day too."""
    return F.concat(time.cast("date").cast("string"), F.lit(" 23:59:59.999999Z")).cast("timestamp")


def _period(time: Column) -> Column:
    """Number of the stretch of ``FOLLOW_UP_DAYS`` days that holds ``time``."""
    return F.floor(F.unix_date(time.cast("date")) / FOLLOW_UP_DAYS)


def _missed(spark: SparkSession, source_dir: str, notes: str,
            max_files_per_trigger: int | None) -> DataFrame:
    stays = (typed_encounters(read_feed_stream(spark, source_dir, "encounters", max_files_per_trigger))
             .where((F.col("encounter_type") == "Inpatient") & F.col("nhs_number").isNotNull()
                    & (F.col("created_timestamp") <= _later("discharge_date", LATE_DAYS)))
             .select(*COLUMNS, F.lit(False).alias("is_note"),
                     _day_end(_later("discharge_date", FOLLOW_UP_DAYS)).alias("at")))
    visits = (typed_appointments(read_feed_stream(spark, source_dir, "appointments", max_files_per_trigger))
              .where((F.col("attendance_status") == "Attended") & F.col("nhs_number").isNotNull()
                     & (F.col("last_updated") <= _later("appointment_datetime", LATE_DAYS)))
              .select("nhs_number", "appointment_datetime",
                      _instant(F.col("appointment_datetime")).alias("at")))
    name = F.col("name")
    discharges = _with_notes(
        spark, notes, stays, name.alias("encounter_id"), name.alias("nhs_number"),
        name.alias("department"), F.col("time").alias("discharge_date"),
        name.isNotNull().alias("is_note")).dropDuplicates(["encounter_id", "discharge_date", "at"])
    # Only the first and the last of a day's appointments can decide, as no day
    # holds both ends of a follow-up period.
    period = _period(F.col("first"))
    follow_ups = (_with_notes(spark, notes, visits, name.alias("nhs_number"),
                              F.col("time").alias("appointment_datetime"))
                  .groupBy("nhs_number", F.window("at", "1 day").alias("day"))
                  .agg(F.min("appointment_datetime").alias("first"),
                       F.max("appointment_datetime").alias("last"))
                  .select("nhs_number", "first", "last", F.window_time("day").alias("at"),
                          F.explode(F.array(period - 1, period)).alias("period")))
    d, f = discharges.withColumn("period", _period(F.col("discharge_date"))).alias("d"), follow_ups.alias("f")
    joined = d.join(f, (F.col("d.nhs_number") == F.col("f.nhs_number"))
                    & (F.col("d.period") == F.col("f.period"))
                    # Whole days, to bound the state; the next lines are exact.
                    & (F.col("f.at") <= F.col("d.at"))
                    & (F.col("f.at") >= F.col("d.at") - F.expr(f"INTERVAL '{FOLLOW_UP_DAYS}' DAY"))
                    & (F.col("f.last") > F.col("d.discharge_date"))
                    & (F.col("f.first") <= _later("d.discharge_date", FOLLOW_UP_DAYS)), "left")
    return joined.where(F.col("f.at").isNull()).select(*(f"d.{c}" for c in COLUMNS), "d.is_note")


def missed_follow_up(spark: SparkSession, source_dir: str, root: str,
                     complete_until: dt.datetime | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Process the files that arrived in ``source_dir`` since the last run with this ``root``.

    ``complete_until`` says that all files written before it are there; it is
    noted after they are processed, and settles what can be settled by then.
    ``root`` holds results, notes and progress.
    """
    notes = f"{root}/notes"

    def note(times: list[dt.datetime]) -> None:
        rows = [(f"complete until {time}", time) for time in times]
        spark.createDataFrame(rows, _NOTE).coalesce(1).write.mode("append").parquet(notes)

    def advance() -> None:
        found = _missed(spark, source_dir, notes, max_files_per_trigger)
        run_stream(found.writeStream.format("parquet").outputMode("append")
                   .option("path", f"{root}/missed"), f"{root}/checkpoint")

    note([])
    advance()
    if complete_until:
        note([complete_until])
        advance()


def read_missed(spark: SparkSession, root: str) -> DataFrame:
    """The discharges without follow-up that were settled so far."""
    schema = "encounter_id string, nhs_number string, department string, " \
             "discharge_date timestamp_ntz, is_note boolean"
    return spark.read.schema(schema).parquet(f"{root}/missed").where("NOT is_note").select(*COLUMNS)
