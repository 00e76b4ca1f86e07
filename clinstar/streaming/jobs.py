"""Continuous versions of the feed jobs, on Structured Streaming.

Feeds arrive as Parquet files in a drop folder; each stream reads the files
named ``<feed>*.parquet`` there, in arrival order.  All three jobs keep their
progress in a checkpoint folder, so a stopped job restarts where it left off
and neither loses nor repeats rows:

* ``encounter_ingest`` - exactly-once append of distinct documents.  The
  file sink commits through its own log; duplicate documents are dropped by
  the streaming de-duplication state (keyed by encounter id).
* ``lab_volume_by_day`` - per laboratory and order day, results received on
  time (at most 48 hours after the end of the order day; later rows are
  ignored).  Exact repeats are dropped by the streaming de-duplication state
  (a digest of each on-time row) and the counts are kept in the aggregation
  state; every micro-batch publishes the whole table of counts, which has one
  row per laboratory and day.
* ``attendance_by_site`` - each appointment's latest version is kept in a
  current-state table, into which every micro-batch is merged; the counts are
  taken from that table, so a replayed batch changes nothing.

Stored tables are replaced through ``publish``: each micro-batch writes a new
version folder and then switches the catalog table, so a failure mid-batch
leaves the previous version and the batch is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators.current import merge_current, read_current
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import typed_encounters
from clinstar.sources.schemas import read_schema

ENCOUNTER_COLUMNS = ("encounter_id", "nhs_number", "encounter_date", "encounter_type",
                     "department", "created_timestamp")


def drop_pattern(source_dir: str, feed: str) -> str:
    """Files of ``feed`` in a drop folder."""
    return f"{source_dir.rstrip('/')}/{feed}*.parquet"


def read_feed_stream(spark: SparkSession, source_dir: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(read_schema(feed, "parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(drop_pattern(source_dir, feed))


def run_stream(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _version(batch_id: int) -> str:
    # A fresh folder per attempt: a replayed batch never overwrites the
    # version it may be reading from.
    return f"b{batch_id:010d}-{uuid.uuid4().hex[:8]}"


def encounter_ingest(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append each distinct encounter document (number repaired) to ``sink``."""
    documents = typed_encounters(read_feed_stream(spark, source_dir, "encounters",
                                                  max_files_per_trigger))
    distinct = documents.dropDuplicates(["encounter_id"])
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("path", sink))
    return run_stream(writer, checkpoint, available_now)


def on_time(order_col: str = "order_date", arrival_col: str = "created_timestamp",
            allowance_hours: int = 48):
    """Arrived at most ``allowance_hours`` after the end of the order's day."""
    day_end = F.timestamp_add("DAY", F.lit(1), F.date_trunc("DAY", F.col(order_col)))
    deadline = F.timestamp_add("HOUR", F.lit(allowance_hours), day_end)
    return F.col(arrival_col) <= deadline.cast("timestamp_ntz")


def lab_volume_by_day(spark: SparkSession, source_dir: str, database: str, root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, table: str = "lab_volume_by_day"):
    """Keep ``database.table`` = on-time results and completions per lab and day.

    A row that arrives in a later file still counts once, however old its day
    is.  The first micro-batch creates the table, also when it counts nothing.
    """
    rows = read_feed_stream(spark, source_dir, "lab_results", max_files_per_trigger)
    every_column = F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)
    timely = rows.where(on_time()).select(
        "laboratory", F.to_date("order_date").alias("day"), "status",
        F.unhex(every_column).alias("row_digest"))
    counts = (timely.dropDuplicates(["laboratory", "day", "row_digest"])
              .groupBy("laboratory", "day")
              .agg(F.count(F.lit(1)).alias("results"),
                   F.count_if(F.col("status") == "Completed").alias("completed")))

    def replace(every_count: DataFrame, batch_id: int) -> None:
        wh.publish(spark, every_count, database, table, root, _version(batch_id))

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace)
    return run_stream(writer, checkpoint, available_now)


_GROUP = ("location", "appointment_date", "attendance_status")


def attendance_by_site(spark: SparkSession, source_dir: str, database: str, root: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, table: str = "attendance_by_site"):
    """Keep ``database.table`` = latest-status appointments per site, day and status."""
    updates = read_feed_stream(spark, source_dir, "appointments", max_files_per_trigger)
    state = f"{root}/{table}_state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("appointment_id", "last_updated", *_GROUP)
        merge_current(spark, arrived, state, "appointment_id", "last_updated")
        counts = read_current(spark, state).groupBy(*_GROUP).agg(
            F.count(F.lit(1)).alias("appointments"))
        wh.publish(spark, counts, database, table, root, _version(batch_id))

    writer = updates.writeStream.foreachBatch(apply)
    return run_stream(writer, checkpoint, available_now)
