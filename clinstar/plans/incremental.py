"""The warehouse kept current from batches, instead of being rebuilt.

Each batch writes complete new versions of the six tables and publishes them
with one switch.  A batch that fails changes nothing and can run again; a
batch that is replayed, or that arrives before an older one, leads to the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators import incremental, star
from clinstar.operators.incremental import FACTS
from clinstar.operators.joins import skew_safe_left_join
from clinstar.plans._sql import repaired_number, yyyymmdd
from clinstar.plans.etl import run_concurrently
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds
from clinstar.sources.scratch import stored


def load_batch(spark: SparkSession, batch: dict[str, DataFrame], database: str,
               root: str) -> dict[str, int]:
    """Merge one batch into the warehouse below ``root``; returns the rows of each table.

    ``batch`` holds the typed rows of the four feeds, by feed name.
    """
    run_id = wh.new_run_id()
    now = {table: spark.read.parquet(path)
           for table, path in wh.published_versions(spark, root)[1].items()}
    written: dict[str, tuple[str, int]] = {}

    def write(table: str, df: DataFrame) -> DataFrame:
        written[table] = wh.write_version(df, root, table, run_id)
        return spark.read.parquet(written[table][0])

    dim = write("dim_patient", incremental.merge_patients(now.get("dim_patient"), batch["patients"]))
    links = stored(incremental.number_links(dim), "patient-links")
    changed = stored(incremental.changed_links(
        incremental.number_links(now.get("dim_patient")), links), "changed-links")
    tasks = {name: lambda name=name, fact=fact: write(name, incremental.merge_fact(
        fact, now.get(name), batch[fact.feed], links, changed)) for name, fact in FACTS.items()}
    tasks["dim_diagnosis"] = lambda: write("dim_diagnosis", incremental.merge_diagnoses(
        now.get("dim_diagnosis"), batch["encounters"]))
    done = run_concurrently(tasks)
    write("dim_date", star.dim_date(star.distinct_activity_days(
        done["fact_encounters"], done["fact_lab_tests"], done["fact_appointments"])))
    wh.publish_together(spark, database, root, {t: path for t, (path, _) in written.items()})
    return {table: rows for table, (_, rows) in written.items()}


def load_in_slices(spark: SparkSession, source_dir: str, database: str, root: str,
                   slices: int = 2) -> None:
    """Load a folder of feeds slice by slice, so that a long history needs no load of its full size.

    Rows are dealt to slices by a hash of the whole row, so activity and its
    patient, or two versions of a row, may come in either order.
    """
    feeds = Feeds.open(spark, source_dir)
    for number in range(slices):
        batch = {}
        for name in ("patients", "encounters", "lab_results", "appointments"):
            own = F.pmod(F.xxhash64(*feeds.table(name).columns), F.lit(slices)) == number
            batch[name] = feeds.typed(name).where(own)
        load_batch(spark, batch, database, root)


def linked_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """Every fact row of the warehouse with the id of its patient."""
    ids = tables["dim_patient"].select("patient_key", "patient_id")
    parts = []
    for name, fact in FACTS.items():
        rows = tables[name].select(F.lit(name).alias("fact"), F.col(fact.key).alias("id"),
                                   "patient_key", "date_key")
        parts.append(skew_safe_left_join(rows, ids, "patient_key", ["id"], hot={}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("fact", "id", "patient_id", "date_key")


def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feeds batch by batch into a new warehouse; its current activity by patient."""
    run = wh.new_run_id().replace("-", "_").lower()
    database = f"clinstar_batches_{wh.source_tag(source_dir)}_{run}"
    root = f"{wh.default_root(spark)}/{database}"
    load_in_slices(spark, source_dir, database, root)
    return linked_activity({t: spark.read.parquet(path)
                            for t, path in wh.published_versions(spark, root)[1].items()})


def _current(name: str) -> str:
    fact = FACTS[name]
    return (f"SELECT '{name}' AS fact, a.{fact.key} AS id, p.patient_id, "
            f"{yyyymmdd(f'a.{fact.date}')} AS date_key "
            f"FROM (SELECT *, {repaired_number()} AS n FROM {fact.feed} QUALIFY row_number() OVER "
            f"(PARTITION BY {fact.key} ORDER BY {fact.order} DESC) = 1) a "
            f"LEFT JOIN first_ids p ON p.nhs_number = a.n")


INCREMENTAL_WAREHOUSE_LOAD_SQL = f"""
WITH first_ids AS (SELECT nhs_number, min(patient_id) AS patient_id FROM patients
                   WHERE nhs_number IS NOT NULL GROUP BY 1)
{' UNION ALL '.join(_current(name) for name in FACTS)}
"""
