"""The batch load, landing jobs and feed readers and writers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinstar.plans import bookings, etl, stored
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds, read_feed
from tests.conftest import assert_matches_sql, data_dir, spark_rows

CASES = [
    (etl.etl_run, etl.ETL_RUN_SQL),
    (etl.warehouse_row_counts, etl.WAREHOUSE_ROW_COUNTS_SQL),
    (etl.layer_totals, etl.LAYER_TOTALS_SQL),
    (etl.dashboard_summary, etl.DASHBOARD_SUMMARY_SQL),
    (stored.stored_top_utilisers, stored.STORED_TOP_UTILISERS_SQL),
    (stored.stored_totals, stored.STORED_TOTALS_SQL),
    (stored.warehouse_dashboard, stored.WAREHOUSE_DASHBOARD_SQL),
    (etl.ingest_patients, etl.INGEST_PATIENTS_SQL),
    (etl.ingest_encounters, etl.INGEST_ENCOUNTERS_SQL),
    (etl.ingest_lab_results, etl.INGEST_LAB_RESULTS_SQL),
    (etl.ingest_appointments, etl.INGEST_APPOINTMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_row_counts_leave_out_tables_of_other_jobs(spark):
    folder = data_dir("sf0.001")
    bookings.attendance_as_known(spark, folder)
    assert bookings.VERSIONS in wh.stored_tables(spark, etl.default_database(folder))
    assert_matches_sql(etl.warehouse_row_counts(spark, folder), etl.WAREHOUSE_ROW_COUNTS_SQL, folder)


def test_rerun_gives_same_tables(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    first = etl.build_warehouse(spark, data_dir("odd"), database="rerun_db", root=root)
    snap = {t: sorted(spark_rows(wh.open_table(spark, "rerun_db", t)), key=repr)
            for t in etl.WAREHOUSE_TABLES}
    second = etl.build_warehouse(spark, data_dir("odd"), database="rerun_db", root=root)
    assert first.rows_out == second.rows_out
    for t in etl.WAREHOUSE_TABLES:
        assert sorted(spark_rows(wh.open_table(spark, "rerun_db", t)), key=repr) == snap[t]
    assert first.rows_in["dim_date"] == sum(
        getattr(Feeds.open(spark, data_dir("odd")), f).count()
        for f in ("encounters", "lab_results", "appointments"))


def test_failed_run_keeps_previous_tables(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    etl.build_warehouse(spark, data_dir("sf0.001"), database="fail_db", root=root)
    before = wh.open_table(spark, "fail_db", "fact_lab_tests").count()
    with pytest.raises(Exception):
        etl.build_warehouse(spark, os.path.join(root, "no-such-folder"), database="fail_db",
                            root=root)
    assert wh.open_table(spark, "fail_db", "fact_lab_tests").count() == before


def test_load_that_stops_while_publishing_leaves_one_state(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="wh-")
    etl.build_warehouse(spark, data_dir("sf0.001"), database="half_db", root=root)
    before = wh.published_versions(spark, root)
    point, pointed = wh.point_table, []

    def stops_at_the_third(*args):
        if len(pointed) == 2:
            raise RuntimeError("lost")
        pointed.append(point(*args))

    append = wh.append_log
    monkeypatch.setattr(wh, "append_log", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        etl.build_warehouse(spark, data_dir("odd"), database="half_db", root=root)
    assert wh.published_versions(spark, root) == before
    monkeypatch.setattr(wh, "append_log", append)
    monkeypatch.setattr(wh, "point_table", stops_at_the_third)
    with pytest.raises(RuntimeError):
        etl.build_warehouse(spark, data_dir("odd"), database="half_db", root=root)
    monkeypatch.undo()
    load, versions = wh.published_versions(spark, root)
    assert load == before[0] + 1 and not set(versions.values()) & set(before[1].values())
    wh.point_published(spark, "half_db", root)
    for table, path in versions.items():
        assert wh.open_table(spark, "half_db", table).count() == spark.read.parquet(path).count()


def test_csv_and_json_feeds_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    feeds = Feeds.open(spark, data_dir("odd"))
    wh.write_csv(feeds.patients, f"{folder}/patients.csv")
    wh.write_csv(feeds.lab_results, f"{folder}/lab_results.csv")
    wh.write_csv(feeds.appointments, f"{folder}/appointments.csv")
    enc_text = feeds.encounters.withColumn("nhs_number", F.col("nhs_number").cast("string"))
    wh.write_json(enc_text, f"{folder}/encounters.jsonl")
    for name, fmt in (("patients", "csv"), ("lab_results", "csv"), ("appointments", "csv"),
                      ("encounters", "jsonl")):
        back = read_feed(spark, f"{folder}/{name}.{fmt}", name, fmt)
        original = getattr(feeds, name)
        if name == "encounters":
            original = enc_text
        assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(original), key=repr)


def test_ingest_counts_malformed_records(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    # Made-up lab rows for the test; the third has text where a number belongs.
    header = ("test_id,nhs_number,test_type,test_component,order_date,result_date,result_value,"
              "unit,reference_range_min,reference_range_max,is_abnormal,urgency,specimen_type,"
              "status,ordering_clinician,laboratory,created_timestamp")
    good = ("LAB0000000001_CRP,123456789,CRP,CRP,2024-01-01 09:00:00,2024-01-02 09:00:00,4.0,"
            "mg/L,0.0,5.0,False,Routine,Blood,Completed,CLIN0001,North,2024-01-02 09:00:00")
    bad = good.replace(",4.0,", ",four,")
    with open(os.path.join(folder, "lab_results.csv"), "w") as fh:
        fh.write("\n".join([header, good, good, bad]) + "\n")
    result = etl.ingest_feed(spark, os.path.join(folder, "lab_results.csv"), "lab_results",
                             "csv", root=tempfile.mkdtemp(prefix="land-"))
    assert (result.rows, result.malformed) == (3, 1)
    feeds = Feeds.open(spark, folder, "csv")
    feeds.formats |= dict.fromkeys(("patients", "encounters", "appointments"), "parquet")
    root = tempfile.mkdtemp(prefix="rejected-")
    readable, rejected = etl.set_aside_unreadable(feeds, root, "r1")
    assert rejected["lab_results"] == 1 and readable.lab_results.count() == 2
    kept = spark.read.parquet(f"{root}/rejected").first()
    assert (kept.record, kept.feed, kept.run) == (bad, "lab_results", "r1")
    numbers = {r.nhs_number for r in result.table.collect()}
    assert numbers == {"0123456789"}


def test_ingest_jobs_keep_every_row(spark):
    folder = data_dir("odd")
    feeds = Feeds.open(spark, folder)
    for job, name in ((etl.ingest_patients, "patients"), (etl.ingest_encounters, "encounters"),
                      (etl.ingest_lab_results, "lab_results"),
                      (etl.ingest_appointments, "appointments")):
        landed = job(spark, folder)
        assert landed.count() == getattr(feeds, name).count()
    patients = etl.ingest_patients(spark, folder)
    assert patients.columns[-1] == "number_valid"
    assert dict(etl.ingest_appointments(spark, folder).dtypes)["wait_time_minutes"] == "int"


def test_staging_replaces_a_run_and_keeps_others(spark):
    root = tempfile.mkdtemp(prefix="stage-")
    first = etl.stage_feeds(spark, data_dir("sf0.001"), run_id="r1", root=root).collect()
    etl.stage_feeds(spark, data_dir("sf0.001"), run_id="r1", root=root)
    etl.stage_feeds(spark, data_dir("sf0.001"), run_id="r2", root=root)
    staged = spark.read.parquet(f"{root}/staging/patients")
    counts = {r.run_id: r["count"] for r in staged.groupBy("run_id").count().collect()}
    expected = Feeds.open(spark, data_dir("sf0.001")).patients.count()
    assert counts == {"r1": expected, "r2": expected}
    assert {r.feed: r.rows_landed for r in first}["patients"] == expected


def test_audit_appends_runs(spark):
    root = tempfile.mkdtemp(prefix="audit-")
    a = etl.load_audit(spark, data_dir("sf0.001"), run_id="a", root=root).collect()
    etl.load_audit(spark, data_dir("sf0.001"), run_id="b", root=root)
    audit = spark.read.parquet(f"{root}/load_audit")
    assert sorted({r.run_id for r in audit.collect()}) == ["a", "b"]
    assert len(a) == 6 and audit.count() == 12
    feeds = Feeds.open(spark, data_dir("sf0.001"))
    n = {f: feeds.table(f).count() for f in ("patients", "encounters", "lab_results",
                                             "appointments")}
    assert {r.table_name: r.rows_in for r in a} == {
        "dim_patient": n["patients"], "dim_diagnosis": n["encounters"],
        "dim_date": n["encounters"] + n["lab_results"] + n["appointments"],
        "fact_encounters": n["encounters"], "fact_lab_tests": n["lab_results"],
        "fact_appointments": n["appointments"]}
    with pytest.raises(ValueError):
        etl.load_audit(spark, data_dir("sf0.001"), run_id="a", root=root)


def test_ingest_counts_malformed_json_documents(spark):
    import json
    folder = tempfile.mkdtemp(prefix="badjson-")
    # Made-up encounter documents for the test; the last line is cut short.
    doc = {"encounter_id": "ENC0000000001", "nhs_number": 123456789,
           "encounter_date": "2024-01-01T09:00:00", "encounter_type": "Inpatient",
           "department": "Cardiology",
           "primary_diagnosis": {"icd10_code": "I10", "description": "Hypertension"},
           "secondary_diagnoses": [], "medications": [], "clinical_note": None,
           "vitals": None, "lab_tests_ordered": ["FBC"], "disposition": "Discharged Home",
           "length_of_stay_days": 3, "discharge_date": "2024-01-04T09:00:00",
           "clinician_id": "CLIN0001", "created_timestamp": "2024-01-04T10:00:00"}
    second = dict(doc, encounter_id="ENC0000000002", nhs_number=9434765919)
    with open(os.path.join(folder, "encounters.jsonl"), "w") as fh:
        fh.write(json.dumps(doc) + "\n" + json.dumps(second) + "\n")
        fh.write('{"encounter_id": "ENC0000000003", "nhs_number": \n')
    result = etl.ingest_feed(spark, os.path.join(folder, "encounters.jsonl"), "encounters",
                             "jsonl", root=tempfile.mkdtemp(prefix="land-"))
    assert (result.rows, result.malformed) == (3, 1)
    got = {r.encounter_id: r.nhs_number for r in result.table.collect() if r.encounter_id}
    assert got == {"ENC0000000001": "0123456789", "ENC0000000002": "9434765919"}


def test_reads_an_indented_json_array_of_documents(spark):
    import json
    folder = tempfile.mkdtemp(prefix="array-")
    feeds = Feeds.open(spark, data_dir("sf0.001"))
    original = feeds.encounters.orderBy("encounter_id").limit(25)
    docs = []
    for row in original.collect():
        doc = row.asDict(recursive=True)
        for key in ("encounter_date", "discharge_date", "created_timestamp"):
            if doc[key] is not None:
                doc[key] = doc[key].isoformat()
        docs.append(doc)
    with open(os.path.join(folder, "encounters.json"), "w") as fh:
        json.dump(docs, fh, indent=2)
    back = read_feed(spark, os.path.join(folder, "encounters.json"), "encounters", "json")
    as_text = original.withColumn("nhs_number", F.col("nhs_number").cast("string"))
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(as_text), key=repr)


def test_text_feeds_give_the_same_warehouse(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    feeds = Feeds.open(spark, data_dir("sf0.001"))
    for name in ("patients", "lab_results", "appointments"):
        wh.write_csv(feeds.table(name), f"{folder}/{name}.csv")
    wh.write_json(feeds.encounters, f"{folder}/encounters.jsonl")
    etl.build_warehouse(spark, data_dir("sf0.001"), database="typed_db")
    report = etl.build_warehouse(spark, folder, database="text_db", fmt="csv",
                                 encounters_fmt="jsonl")
    assert report.malformed == dict.fromkeys(
        ("patients", "encounters", "lab_results", "appointments"), 0)
    for table in etl.WAREHOUSE_TABLES:
        typed, text = (sorted(spark_rows(wh.open_table(spark, db, table).drop("patient_key")),
                              key=repr) for db in ("typed_db", "text_db"))
        assert typed == text
