"""Governance, identity and event-sequence jobs."""

from __future__ import annotations

import json

import pytest

from clinstar.operators import identity
from clinstar.plans import governance as governance_jobs
from clinstar.plans import pathways as pathway_jobs
from clinstar.sources.feeds import Feeds
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (governance_jobs.pseudonymise, governance_jobs.PSEUDONYMISE_SQL),
    (governance_jobs.research_extract, governance_jobs.RESEARCH_EXTRACT_SQL),
    (governance_jobs.patient_master_records, governance_jobs.PATIENT_MASTER_RECORDS_SQL),
    (governance_jobs.duplicate_registrations, governance_jobs.DUPLICATE_REGISTRATIONS_SQL),
    (governance_jobs.patient_identity_clusters, governance_jobs.PATIENT_IDENTITY_CLUSTERS_SQL),
    (pathway_jobs.patient_timeline, pathway_jobs.PATIENT_TIMELINE_SQL),
    (pathway_jobs.readmissions_30d, pathway_jobs.READMISSIONS_30D_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_feed_preview_records_round_trip(spark):
    folder = data_dir("odd")
    preview = governance_jobs.feed_preview(spark, folder, n=3)
    rows = preview.collect()
    assert sorted({r.feed for r in rows}) == ["appointments", "encounters", "lab_results",
                                              "patients"]
    feeds = Feeds.open(spark, folder)
    smallest = sorted(r.patient_id for r in feeds.patients.select("patient_id").collect())[:3]
    got = [r for r in rows if r.feed == "patients"]
    assert sorted(r.id for r in got) == smallest
    for r in got:
        record = json.loads(r.record)
        assert record["patient_id"] == r.id
        assert len(record) == len(feeds.patients.columns)


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for pid, number, dob, first, last in rows:
        find(pid)
        keys = []
        if number is not None and number.replace(" ", ""):
            keys.append(("n", number.replace(" ", "")))
        if dob is not None and first is not None and last is not None:
            keys.append(("p", dob, first.strip().upper().lower(), last.strip().upper().lower()))
        for k in keys:
            if k in by_key:
                union(pid, by_key[k])
            else:
                by_key[k] = pid
    clusters = {pid: find(pid) for pid in parent}
    sizes = {}
    for root in clusters.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {pid: (root, sizes[root]) for pid, root in clusters.items()}


def test_identity_clusters_match_union_find(spark):
    patients = Feeds.open(spark, data_dir("odd")).patients
    rows = [(r.patient_id, r.nhs_number, r.date_of_birth, r.first_name, r.last_name)
            for r in patients.select("patient_id", "nhs_number", "date_of_birth", "first_name",
                                     "last_name").collect()]
    expected = _union_find_clusters(rows)
    got = {r.patient_id: (r.person_id, r.size)
           for r in identity.patient_identity_clusters(patients).collect()}
    assert got == expected


def test_identity_clusters_link_transitively(spark):
    # Made-up registrations: A-B share a number, B-C share a name and birth date.
    rows = [("A", "111", None, "Ann", "Lee"), ("B", "111", "1990-01-01", "Bo", "Ray"),
            ("C", None, "1990-01-01", " bo ", "RAY"), ("D", "222", "1990-01-01", "Bo", None)]
    df = spark.createDataFrame(rows, "patient_id string, nhs_number string, date_of_birth string,"
                                     " first_name string, last_name string")
    got = {r.patient_id: (r.person_id, r.size)
           for r in identity.patient_identity_clusters(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_balanced_path_matches_reference(spark, folder):
    from clinstar.operators import pathways
    f = Feeds.open(spark, data_dir(folder))
    timeline = pathways.patient_timeline(f.typed("encounters"), f.typed("lab_results"),
                                         f.typed("appointments"), force_hot=True)
    assert_matches_sql(timeline, pathway_jobs.PATIENT_TIMELINE_SQL, data_dir(folder))
    stays = pathways.readmissions(f.encounters, 720, force_hot=True)
    assert_matches_sql(stays, pathway_jobs.READMISSIONS_30D_SQL, data_dir(folder))


@pytest.mark.parametrize("job", [governance_jobs.pseudonymise, governance_jobs.research_extract])
def test_extracts_demand_a_secret(spark, job):
    kept = spark.conf.get(governance_jobs.SECRET)
    spark.conf.set(governance_jobs.SECRET, "")
    try:
        with pytest.raises(ValueError):
            job(spark, data_dir("sf0.001"))
    finally:
        spark.conf.set(governance_jobs.SECRET, kept)


def test_no_released_combination_is_rare(spark):
    people = governance_jobs.research_extract(spark, data_dir("sf0.01")).select(
        "token", "age_band", "gender", "city").distinct()
    patients = Feeds.open(spark, data_dir("sf0.01")).patients
    assert 0 < people.count() < patients.select("nhs_number").distinct().count()
    assert governance_jobs.research_extract(spark, data_dir("sf0.001"), k=10_000).isEmpty()


def test_master_records_keep_the_newest_value_of_each_column(spark):
    import datetime as dt
    # Made-up registrations of one person for the test.
    day = dt.date(2024, 1, 1)
    rows = [("A", day, "old", "a@x", False), ("B", day + dt.timedelta(9), "new", None, True),
            ("C", day + dt.timedelta(9), "tie", None, False)]
    patients = spark.createDataFrame(rows, "patient_id string, last_updated date, city string, "
                                           "email string, is_active boolean")
    for column in set(identity.MASTER_COLUMNS) - {"city", "email"}:
        patients = patients.selectExpr("*", f"CAST(NULL AS STRING) AS {column}")
    crosswalk = spark.createDataFrame([(i, "A") for i in "ABC"], "patient_id string, person_id string")
    found = identity.master_records(patients, crosswalk).first()
    assert (found.registrations, found.city, found.email, found.is_active) == (3, "new", "a@x", True)
