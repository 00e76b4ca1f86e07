"""Current-state jobs: merge a feed drop into tables of latest versions.

Each source folder merges into its own tables (named from the folder), so
replaying a drop is idempotent and drops from different folders never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators.current import merge_current, read_current
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds


def current_path(spark: SparkSession, source_dir: str, feed: str, root: str | None) -> str:
    """Where the current-state table of ``feed`` merged from ``source_dir`` is kept."""
    base = root or f"{wh.default_root(spark)}/current_{wh.source_tag(source_dir)}"
    return f"{base}/{feed}"


def _merge(spark: SparkSession, source_dir: str, feed: str, key: str, order: str,
           root: str | None) -> DataFrame:
    path = current_path(spark, source_dir, feed, root)
    batch = getattr(Feeds.open(spark, source_dir), feed)
    merge_current(spark, batch, path, key, order)
    return read_current(spark, path)


def appointments_upsert(spark: SparkSession, source_dir: str,
                        root: str | None = None) -> DataFrame:
    """Latest version of each appointment (greatest last_updated)."""
    table = _merge(spark, source_dir, "appointments", "appointment_id", "last_updated", root)
    return table.select("appointment_id", "nhs_number", "appointment_date",
                        "attendance_status", "wait_time_minutes", "last_updated")


def lab_results_upsert(spark: SparkSession, source_dir: str,
                       root: str | None = None) -> DataFrame:
    """Current result of each test: corrections replace earlier rows."""
    table = _merge(spark, source_dir, "lab_results", "test_id", "created_timestamp", root)
    return table.select("test_id", "nhs_number", "result_value", "is_abnormal", "status",
                        "created_timestamp")


def patients_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Most recently updated record of each patient id."""
    table = _merge(spark, source_dir, "patients", "patient_id", "last_updated", root)
    return table.select("patient_id", "nhs_number", "first_name", "last_name", "last_updated")


def _latest(table: str, key: str, order: str, columns: str) -> str:
    return (f"SELECT {columns} FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order} DESC) = 1")


APPOINTMENTS_UPSERT_SQL = _latest(
    "appointments", "appointment_id", "last_updated",
    "appointment_id, nhs_number, appointment_date, attendance_status, wait_time_minutes, "
    "last_updated")
LAB_RESULTS_UPSERT_SQL = _latest(
    "lab_results", "test_id", "created_timestamp",
    "test_id, nhs_number, result_value, is_abnormal, status, created_timestamp")
PATIENTS_UPSERT_SQL = _latest(
    "patients", "patient_id", "last_updated",
    "patient_id, nhs_number, first_name, last_name, last_updated")
