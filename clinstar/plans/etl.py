"""The batch load: feeds in, quality measured, six-table star warehouse out.

``build_warehouse`` is the whole run.  It reads the four feeds with declared
schemas, repairs activity numbers, computes the quality measures, writes
``dim_patient`` first and builds the facts from that stored copy (so every
fact sees the same surrogate keys), writes new versions of all six tables,
publishes them with one switch when all six are written, and verifies
the stored row counts against the counts observed during the writes.

The ingest, staging and audit jobs land feeds and run records next to the
warehouse below the same root.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.identifiers import number_is_valid
from clinstar.operators import analytics, quality, star
from clinstar.operators.joins import hot_keys_of
from clinstar.plans._sql import percent, repaired_number, valid_number
from clinstar.plans import star as star_jobs
from clinstar.sources import scratch
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import MALFORMED, TYPERS, Feeds, feed_path, read_feed

log = logging.getLogger("clinstar")

WAREHOUSE_TABLES = ("dim_patient", "dim_date", "dim_diagnosis",
                    "fact_encounters", "fact_lab_tests", "fact_appointments")
DIMENSIONS = ("dim_patient", "dim_date", "dim_diagnosis")
FACTS = ("fact_encounters", "fact_lab_tests", "fact_appointments")


@dataclass
class LoadReport:
    run_id: str
    database: str
    rows_in: dict[str, int] = field(default_factory=dict)
    rows_out: dict[str, int] = field(default_factory=dict)
    quality: dict[str, float | None] = field(default_factory=dict)
    malformed: dict[str, int] = field(default_factory=dict)


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return wh.observed(obs, "rows")


def quality_measures(feeds: Feeds) -> dict[str, float | None]:
    """The run's headline quality percentages, computed in one job."""
    parts = [
        quality.identifier_validity(feeds.patients).select(F.lit("identifier_validity"), "pct"),
        quality.mean_completeness(feeds.patients).select(F.lit("completeness"), "pct"),
        quality.diagnosis_coverage(feeds.encounters).select(F.lit("diagnosis_coverage"), "pct"),
        quality.lab_completion_rate(feeds.lab_results).select(F.lit("lab_completion"), "pct"),
        quality.attendance_rate(feeds.appointments).select(F.lit("attendance_rate"), "pct"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.union(p)
    return {r[0]: r[1] for r in union.collect()}


def default_database(source_dir: str) -> str:
    """Catalog database holding the warehouse built from ``source_dir``."""
    return f"clinstar_{wh.source_tag(source_dir)}"


def warehouse_root(spark: SparkSession, database: str) -> str:
    """Where the tables of ``database`` are stored by default."""
    return f"{wh.default_root(spark)}/{database}"


def open_warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six stored tables of the latest load of ``source_dir``; loads it if there is none."""
    root = warehouse_root(spark, default_database(source_dir))
    versions = wh.published_versions(spark, root)[1]
    if not versions:
        build_warehouse(spark, source_dir)
        versions = wh.published_versions(spark, root)[1]
    return {table: spark.read.parquet(path) for table, path in versions.items()}


def set_aside_unreadable(feeds: Feeds, root: str, run_id: str) -> tuple[Feeds, dict[str, int]]:
    """The feeds without records that don't fit their schema, and how many each had.

    Text feeds are parsed once, into typed scratch tables.  Unreadable records
    go to ``rejected`` below ``root``, by run and feed, as ``record``: their raw
    text.  Parquet feeds are typed already and pass as they are.
    """
    def read_once(name: str) -> tuple[DataFrame, int]:
        parsed = scratch.stored(feeds.read(name, keep_malformed=True), f"parsed-{name}")
        unreadable = parsed.where(F.col(MALFORMED).isNotNull())
        rejected = wh.write_observed(unreadable.select(F.col(MALFORMED).alias("record")),
                                     f"{root}/rejected/run={run_id}/feed={name}")
        return parsed.where(F.col(MALFORMED).isNull()).drop(MALFORMED), rejected

    found = run_concurrently({name: lambda name=name: read_once(name)
                              for name in TYPERS if feeds.formats[name] != "parquet"})
    return (feeds.replaced({name: table for name, (table, _) in found.items()}),
            dict.fromkeys(TYPERS, 0) | {name: n for name, (_, n) in found.items()})


def build_warehouse(spark: SparkSession, source_dir: str, database: str | None = None,
                    root: str | None = None, run_id: str | None = None,
                    fmt: str | None = None, encounters_fmt: str | None = None) -> LoadReport:
    """Run the full load and return what was read, written and measured."""
    database = database or default_database(source_dir)
    root = root or warehouse_root(spark, database)
    run_id = run_id or wh.new_run_id()
    feeds = Feeds.open(spark, source_dir, fmt, encounters_fmt)
    for name in ("patients", "encounters", "lab_results", "appointments"):
        feeds.table(name)  # fail before anything is written if a feed is missing
    report = LoadReport(run_id=run_id, database=database)
    feeds, report.malformed = set_aside_unreadable(feeds, root, run_id)
    read_patients = Observation()
    observed_in: dict[str, list[Observation]] = {t: [] for t in WAREHOUSE_TABLES}

    def feed(table: str, name: str) -> DataFrame:
        df, obs = _observed(feeds.typed(name))
        observed_in[table].append(obs)
        return df

    def write(table: str, build):
        return wh.write_version(_clustered(table, build()), root, table, run_id)

    activity = ("encounters", "lab_results", "appointments")
    first = run_concurrently({
        "quality": lambda: quality_measures(feeds),
        "hot": lambda: hot_keys_of({name: feeds.typed(name) for name in activity},
                                   "nhs_number"),
        "dim_patient": lambda: write("dim_patient", lambda: star.dim_patient(
            feeds.typed("patients"), read_patients)),
    })
    report.quality, hot = first["quality"], first["hot"]
    if any(report.malformed.values()):
        log.warning("run %s malformed records %s", run_id, report.malformed)
    log.info("run %s quality %s", run_id, report.quality)
    versions: dict[str, str] = {}
    versions["dim_patient"], report.rows_out["dim_patient"] = first["dim_patient"]
    stored_dim = spark.read.parquet(versions["dim_patient"])

    builds = {
        "dim_date": lambda: star.dim_date(star.distinct_activity_days(
            feed("dim_date", "encounters"), feed("dim_date", "lab_results"),
            feed("dim_date", "appointments"))),
        "dim_diagnosis": lambda: star.dim_diagnosis(feed("dim_diagnosis", "encounters")),
        "fact_encounters": lambda: star.fact_encounters(
            feed("fact_encounters", "encounters"), stored_dim, hot["encounters"]),
        "fact_lab_tests": lambda: star.fact_lab_tests(
            feed("fact_lab_tests", "lab_results"), stored_dim, hot["lab_results"]),
        "fact_appointments": lambda: star.fact_appointments(
            feed("fact_appointments", "appointments"), stored_dim, hot["appointments"]),
    }
    written = run_concurrently({t: (lambda t=t, b=b: write(t, b)) for t, b in builds.items()})
    for table, (path, rows) in written.items():
        versions[table], report.rows_out[table] = path, rows

    wh.publish_together(spark, database, root, versions)
    for table in WAREHOUSE_TABLES:
        report.rows_in[table] = sum(_rows(o) for o in observed_in[table])
    report.rows_in["dim_patient"] = _rows(read_patients)

    stored = stored_row_counts(spark, database, WAREHOUSE_TABLES)
    for table in WAREHOUSE_TABLES:
        if stored[table] != report.rows_out[table]:
            raise RuntimeError(f"{database}.{table} holds {stored[table]} rows, "
                               f"{report.rows_out[table]} were written")
    return report


def stored_row_counts(spark: SparkSession, database: str, tables,
                      count: Column | None = None) -> dict[str, int]:
    """Row counts of stored tables, or another ``count``, all taken in one job."""
    counts = None
    for table in tables:
        one = wh.open_table(spark, database, table).select(
            F.lit(table).alias("table_name"),
            (F.count(F.lit(1)) if count is None else count).alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return {r.table_name: r.row_count for r in counts.collect()}


def _clustered(table: str, df: DataFrame) -> DataFrame:
    """Facts are sorted by date key within each file, so Parquet min/max
    statistics let date-filtered reads skip row groups (no extra shuffle)."""
    return df.sortWithinPartitions("date_key") if table in FACTS else df


def run_concurrently(tasks: dict, workers: int = 6) -> dict:
    """Run independent Spark actions from driver threads and wait for all.

    Each action is its own job; small jobs then share the executors instead
    of leaving cores idle between them, and the scheduler queues large
    ones.  The first failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        wait(list(futures.values()))
    return {name: future.result() for name, future in futures.items()}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()],
                                 "table_name string, row_count bigint")


def etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load; one row per warehouse table with its verified stored row count."""
    report = build_warehouse(spark, source_dir)
    return _counts_frame(spark, {t: report.rows_out[t] for t in WAREHOUSE_TABLES})


def warehouse_from_text_feeds(spark: SparkSession, source_dir: str, fmt: str | None = None,
                              encounters_fmt: str | None = None) -> DataFrame:
    """Run the load; per table its rows, those linked to a patient and its feed's unreadable records."""
    report = build_warehouse(spark, source_dir, fmt=fmt, encounters_fmt=encounters_fmt)
    linked = stored_row_counts(spark, report.database, FACTS, F.count("patient_key"))
    bad = report.malformed
    activity = ("encounters", "lab_results", "appointments")
    rejected = {"dim_patient": bad["patients"], "dim_date": sum(bad[name] for name in activity),
                "dim_diagnosis": bad["encounters"], **{f: bad[name] for f, name in zip(FACTS, activity)}}
    return spark.createDataFrame(
        [(t, report.rows_out[t], linked.get(t), rejected[t]) for t in WAREHOUSE_TABLES],
        "table_name string, row_count bigint, linked bigint, rejected bigint")


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Every stored table of ``database`` with its row count."""
    return _counts_frame(spark, stored_row_counts(spark, database,
                                                  wh.stored_tables(spark, database)))


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load, then list the stored warehouse tables with their row counts.

    Tables that other jobs store in the same database are left out.
    """
    report = build_warehouse(spark, source_dir)
    return table_row_counts(spark, report.database).where(F.col("table_name").isin(*WAREHOUSE_TABLES))


def layer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load, then total the stored rows of dimension and of fact tables."""
    counts = warehouse_row_counts(spark, source_dir)
    layer = F.when(F.col("table_name").startswith("dim_"), F.lit("dimension")).otherwise(
        F.lit("fact"))
    return counts.groupBy(layer.alias("layer")).agg(F.sum("row_count").cast("long")
                                                    .alias("row_count"))


def _audited(spark: SparkSession, audit_path: str, run_id: str) -> bool:
    try:
        audit = spark.read.parquet(audit_path)
    except AnalysisException:  # the first run finds no audit table
        return False
    return not audit.where(F.col("run_id") == run_id).isEmpty()


def load_audit(spark: SparkSession, source_dir: str, run_id: str | None = None,
               root: str | None = None) -> DataFrame:
    """Run the load and append its audit records; returns this run's records.

    The audit table is partitioned by run id and only grows: a run id that
    has records already is refused before anything is loaded.
    """
    audit_path = f"{root or wh.default_root(spark)}/load_audit"
    if run_id is not None and _audited(spark, audit_path, run_id):
        raise ValueError(f"run {run_id} has been audited before")
    report = build_warehouse(spark, source_dir, run_id=run_id, root=root)
    rows = [(report.run_id, t, report.rows_in[t], report.rows_out[t]) for t in WAREHOUSE_TABLES]
    records = spark.createDataFrame(rows, "run_id string, table_name string, rows_in bigint, "
                                          "rows_out bigint")
    wh.land_partitioned(records, audit_path, "run_id")
    return spark.read.parquet(audit_path).where(F.col("run_id") == report.run_id).select(
        "run_id", "table_name", "rows_in", "rows_out")


def stage_feeds(spark: SparkSession, source_dir: str, run_id: str | None = None,
                root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Land every raw feed unchanged, tagged with feed name and run id."""
    run_id = run_id or wh.new_run_id()
    base = f"{root or wh.default_root(spark)}/staging"
    feeds = Feeds.open(spark, source_dir, fmt)
    names = ("patients", "encounters", "lab_results", "appointments")

    def land(name: str) -> int:
        tagged = feeds.table(name).withColumn("feed", F.lit(name)).withColumn(
            "run_id", F.lit(run_id))
        # One run: its rows need no shuffle to reach their partition.
        return wh.write_observed(tagged, f"{base}/{name}", partition_by=["run_id"],
                                 partitionOverwriteMode="dynamic")

    for name in names:
        feeds.table(name)
    rows = run_concurrently({name: (lambda name=name: land(name)) for name in names})
    landed = [(name, run_id, rows[name]) for name in names]
    return spark.createDataFrame(landed, "feed string, run_id string, rows_landed bigint")


@dataclass
class IngestResult:
    table: DataFrame
    path: str
    rows: int
    malformed: int


def ingest_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet",
                root: str | None = None, run_id: str | None = None) -> IngestResult:
    """Read one feed with its declared schema, type it and land it.

    Malformed records (text formats) are counted while the typed table is
    written and reported; they are landed with null fields, not dropped.
    """
    run_id = run_id or wh.new_run_id()
    raw = read_feed(spark, path, feed, fmt, keep_malformed=True)
    observation = Observation()
    counted = raw.observe(observation, F.count_if(F.col(MALFORMED).isNotNull()).alias("bad"))
    typed = TYPERS[feed](counted.drop(MALFORMED))
    if feed == "patients":
        typed = typed.withColumn("number_valid", number_is_valid("nhs_number"))
    out = f"{root or wh.default_root(spark)}/landed/{feed}/run={run_id}"
    rows = wh.write_observed(typed, out)
    malformed = wh.observed(observation, "bad")
    if malformed:
        log.warning("%s: %d malformed records in %s", feed, malformed, path)
    return IngestResult(spark.read.parquet(out), out, rows, malformed)


def _ingest(feed: str):
    def job(spark: SparkSession, source_dir: str, fmt: str | None = None) -> DataFrame:
        fmt = fmt or Feeds.open(spark, source_dir).formats[feed]
        return ingest_feed(spark, feed_path(source_dir, feed, fmt), feed, fmt).table
    job.__name__ = f"ingest_{feed}"
    job.__doc__ = f"Land the {feed} feed as a typed table and return it."
    return job


ingest_patients = _ingest("patients")
ingest_encounters = _ingest("encounters")
ingest_lab_results = _ingest("lab_results")
ingest_appointments = _ingest("appointments")


def fact_row_count(activity: DataFrame, dim_rows_per_number: DataFrame) -> DataFrame:
    """Rows a left join to the patient dimension produces, without building it."""
    per_number = activity.groupBy("nhs_number").agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_number.join(dim_rows_per_number, "nhs_number", "left")
    rows = F.sum(F.col("_rows") * F.greatest(F.coalesce("_dim_rows", F.lit(1)), F.lit(1)))
    return joined.agg(F.coalesce(rows, F.lit(0)).alias("n"))


def dashboard_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: patients, activity fact rows, mean age and two rates."""
    f = Feeds.open(spark, source_dir)
    dim_rows = (f.patients.where(F.col("nhs_number").isNotNull())
                .groupBy("nhs_number").agg(F.count(F.lit(1)).alias("_dim_rows")))
    figures = [
        f.patients.agg(F.count(F.lit(1)).cast("double")).select(F.lit("total_patients"), "*"),
        fact_row_count(f.typed("encounters"), dim_rows).select(F.lit("total_encounters"), "n"),
        fact_row_count(f.typed("lab_results"), dim_rows).select(F.lit("total_lab_tests"), "n"),
        fact_row_count(f.typed("appointments"), dim_rows).select(F.lit("total_appointments"),
                                                                  "n"),
        analytics.age_stats(f.patients).select(F.lit("avg_age"), "avg_age"),
        analytics.abnormal_rate(f.lab_results).select(F.lit("abnormal_rate"), "pct"),
        quality.attendance_rate(f.appointments).select(F.lit("attendance_rate"), "pct"),
    ]
    out = figures[0].toDF("metric", "value")
    for part in figures[1:]:
        out = out.union(part.toDF("metric", "value"))
    return out.select("metric", F.col("value").cast("double").alias("value"))


def _linked_count(table: str) -> str:
    return (f"SELECT count(*) FROM (SELECT {repaired_number()} AS n FROM {table}) a "
            f"LEFT JOIN patients p ON p.nhs_number = a.n")


ETL_RUN_SQL = f"""
SELECT 'dim_patient' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM patients
UNION ALL SELECT 'dim_date', count(*) FROM ({star_jobs.DISTINCT_ACTIVITY_DAYS_SQL})
UNION ALL SELECT 'dim_diagnosis', count(*) FROM (
    SELECT DISTINCT primary_diagnosis.icd10_code, primary_diagnosis.description
    FROM encounters WHERE primary_diagnosis IS NOT NULL)
UNION ALL SELECT 'fact_encounters', ({_linked_count('encounters')})
UNION ALL SELECT 'fact_lab_tests', ({_linked_count('lab_results')})
UNION ALL SELECT 'fact_appointments', ({_linked_count('appointments')})
"""

WAREHOUSE_ROW_COUNTS_SQL = ETL_RUN_SQL

LAYER_TOTALS_SQL = f"""
SELECT CASE WHEN table_name LIKE 'dim_%' THEN 'dimension' ELSE 'fact' END AS layer,
       CAST(sum(row_count) AS BIGINT) AS row_count
FROM ({ETL_RUN_SQL}) GROUP BY 1
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT 'total_patients' AS metric, CAST(count(*) AS DOUBLE) AS value FROM patients
UNION ALL SELECT 'total_encounters', ({_linked_count('encounters')})
UNION ALL SELECT 'total_lab_tests', ({_linked_count('lab_results')})
UNION ALL SELECT 'total_appointments', ({_linked_count('appointments')})
UNION ALL SELECT 'avg_age', avg(age) FROM patients
UNION ALL SELECT 'abnormal_rate', {percent('count(*) FILTER (WHERE is_abnormal)',
                                           'count(is_abnormal)')} FROM lab_results
UNION ALL SELECT 'attendance_rate',
    {percent("count(*) FILTER (WHERE attendance_status = 'Attended')",
             "count(*) FILTER (WHERE attendance_status IS DISTINCT FROM 'Scheduled')")}
    FROM appointments
"""

INGEST_PATIENTS_SQL = f"SELECT *, {valid_number()} AS number_valid FROM patients"

INGEST_ENCOUNTERS_SQL = f"SELECT * REPLACE ({repaired_number()} AS nhs_number) FROM encounters"

INGEST_LAB_RESULTS_SQL = f"SELECT * REPLACE ({repaired_number()} AS nhs_number) FROM lab_results"

INGEST_APPOINTMENTS_SQL = f"""
SELECT * REPLACE ({repaired_number()} AS nhs_number,
                  CAST(trunc(wait_time_minutes) AS INTEGER) AS wait_time_minutes)
FROM appointments
"""
