"""Stored tables: publishing versions, run-partitioned landing and writers.

A published table is a catalog table over Parquet files.  Each load writes a
complete new version into its own folder and only then points the catalog
table at it, so readers never see a half-written table and a failed load
leaves the previous version in place; rerunning a load produces the same
table.  Landing areas (staging, audit) are partitioned by run id and written
with dynamic partition overwrite, so re-landing a run replaces that run
only.

Row counts are taken with ``DataFrame.observe`` while the data is written,
not by reading it back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinstar.session import work_dir


def new_run_id() -> str:
    """A sortable, unique run id such as ``20250701T120000-1a2b3c``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:6]}"


def default_root(spark: SparkSession) -> str:
    """Stored tables live below the shared work folder unless a root is given."""
    return f"{work_dir(spark)}/clinstar"


def source_tag(source_dir: str) -> str:
    """Short stable tag of a feed folder, for per-source table names."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{table}`")


def observed(observation: Observation, name: str) -> int:
    """A count recorded by ``observation`` during an action that has finished.

    When the optimizer proves the observed input empty it drops the
    observation from the plan, and no metrics are produced: that means zero.
    """
    try:
        metrics = observation.get
    except Exception:
        return 0
    return int(metrics.get(name) or 0)


def write_observed(df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: list[str] | None = None, **options) -> int:
    """Write ``df`` as Parquet and return the number of rows written."""
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)
    return observed(observation, "rows")


def write_version(df: DataFrame, root: str, table: str, run_id: str) -> tuple[str, int]:
    """Write one complete version of ``table``; returns (path, rows written)."""
    path = f"{root}/{table}/run={run_id}"
    return path, write_observed(df, path)


def point_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Make catalog table ``database.table`` read the version at ``path``."""
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    if table_exists(spark, database, table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The records appended to ``path`` so far, or None before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_log(spark: SparkSession, records: list[tuple], path: str, schema: str) -> None:
    """Append a few records, all or none: one file, which its commit moves into place."""
    spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(path)


_PUBLISHED = "load long, table_name string, path string"


def published_versions(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the latest load published below ``root`` (0: none) and its tables' paths."""
    log = read_log(spark, f"{root}/published", _PUBLISHED)
    last = None if log is None else log.agg(F.max("load")).first()[0]
    if last is None:
        return 0, {}
    return last, {r.table_name: r.path for r in log.where(F.col("load") == last).collect()}


def switch_versions(spark: SparkSession, root: str, versions: dict[str, str]) -> None:
    """Make ``versions`` the tables that ``published_versions`` names, all at once."""
    load = published_versions(spark, root)[0] + 1
    append_log(spark, [(load, table, path) for table, path in versions.items()],
               f"{root}/published", _PUBLISHED)


def publish_together(spark: SparkSession, database: str, root: str,
                     versions: dict[str, str]) -> None:
    """Publish new versions of several tables with one switch, then point the catalog at them.

    Readers of ``published_versions`` see all old tables or all new ones.
    The catalog has no such switch: if this stops between two of its tables,
    ``point_published`` brings them in line.
    """
    switch_versions(spark, root, versions)
    point_published(spark, database, root)


def point_published(spark: SparkSession, database: str, root: str) -> None:
    """Point the catalog tables of ``database`` at the versions published last."""
    for table, path in published_versions(spark, root)[1].items():
        point_table(spark, database, table, path)


def publish(spark: SparkSession, df: DataFrame, database: str, table: str, root: str,
            run_id: str) -> int:
    """Write a new version of a table and switch the catalog to it."""
    path, rows = write_version(df, root, table, run_id)
    point_table(spark, database, table, path)
    return rows


def open_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")


def stored_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the stored (non-temporary) tables of ``database``."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def land_partitioned(df: DataFrame, path: str, partition: str) -> int:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions present.

    A ``rebalance`` on the partition column lets adaptive execution group
    each partition's rows into a few well-sized files (splitting large
    ones) instead of every task writing a small file into every partition.
    """
    return write_observed(df.hint("rebalance", partition), path, mode="overwrite",
                          partition_by=[partition], partitionOverwriteMode="dynamic")


def write_csv(df: DataFrame, path: str) -> None:
    """A flat table as CSV with a header, quoted fields and text kept as written.

    The target must not exist yet: files already at ``path`` are never
    replaced.
    """
    (df.write.mode("errorifexists")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Nested records as JSON Lines, keeping null fields; ``path`` must not exist yet."""
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .json(path))
