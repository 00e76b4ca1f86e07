"""Current-state tables: keep the latest version of each key.

``latest_versions`` reduces any set of row versions to one row per key with
a ``max`` over a struct that leads with the version order; the other fields
break ties, so the result is the same whatever order or batches the rows
arrive in, and merging the same rows twice changes nothing.  The reduction
is partially aggregated in each task before the shuffle, so a key with many
versions costs one row per task.

A merge writes a complete new version of the stored table and then switches
readers to it.  Stored rows whose key did not arrive again are copied
without a shuffle when the arrived keys are few enough to broadcast.  A merge
that stops before the switch changes nothing, and since merging is idempotent
it can simply run again.  A table has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.sources import warehouse as wh

_TABLE = "current"


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (all columns kept)."""
    rest = [c for c in df.columns if c not in (key, order)]
    best = df.groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col(f"_v.`{c}`").alias(c)
                         for c in df.columns])


def split_by_arrival(stored: DataFrame, arrived: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose ``key`` is among the arrived ones, and all others."""
    ids = arrived.select(F.col(key).alias("_arrived")).distinct()
    same = F.col(key).eqNullSafe(F.col("_arrived"))
    return stored.join(ids, same, "left_semi"), stored.join(ids, same, "left_anti")


def merge_versions(stored: DataFrame | None, arrived: DataFrame, key: str, order: str) -> DataFrame:
    """The latest version of every key, stored or arrived."""
    if stored is None:
        return latest_versions(arrived, key, order)
    again, rest = split_by_arrival(stored, arrived, key)
    return rest.unionByName(latest_versions(again.unionByName(arrived), key, order))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current-state table at ``path``, or None before the first merge."""
    version = wh.published_versions(spark, path)[1].get(_TABLE)
    return None if version is None else spark.read.parquet(version)


def merge_current(spark: SparkSession, batch: DataFrame, path: str, key: str, order: str) -> int:
    """Merge ``batch`` into the current-state table at ``path``; returns the rows it then has.

    A stored row is replaced only by a row of the same key with a later
    ``order``.
    """
    merged = merge_versions(read_current(spark, path), batch, key, order)
    version, rows = wh.write_version(merged, path, _TABLE, wh.new_run_id())
    wh.switch_versions(spark, path, {_TABLE: version})
    return rows
