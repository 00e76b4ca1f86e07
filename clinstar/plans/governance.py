"""Governance and identity jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import governance, identity
from clinstar.plans._sql import repaired_number
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds

SECRET = "spark.clinstar.pseudonymise.secret"
CROSSWALK = "patient_crosswalk"


def _secret(spark: SparkSession, secret: str | None) -> str:
    """The given secret or that of the session; tokens made with a known one could be reversed."""
    found = secret or spark.conf.get(SECRET, None)
    if not found:
        raise ValueError(f"pass a secret or set {SECRET}")
    return found


def pseudonymise(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Patient feed with keyed number tokens and without direct identifiers."""
    return governance.pseudonymise(Feeds.open(spark, source_dir).patients, _secret(spark, secret))


def research_extract(spark: SparkSession, source_dir: str, secret: str | None = None,
                     k: int = 5) -> DataFrame:
    """Encounters for research, without anyone whose age band, gender and city fewer than k share."""
    feeds = Feeds.open(spark, source_dir)
    return governance.research_extract(feeds.patients, feeds.typed("encounters"),
                                       _secret(spark, secret), k)


def patient_master_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person, merged from all registrations; also stores the crosswalk of ids."""
    patients = Feeds.open(spark, source_dir).patients
    database = f"clinstar_{wh.source_tag(source_dir)}"
    wh.publish(spark, identity.patient_identity_clusters(patients).select("patient_id", "person_id"),
               database, CROSSWALK, f"{wh.default_root(spark)}/{database}", wh.new_run_id())
    return identity.master_records(patients, wh.open_table(spark, database, CROSSWALK))


def feed_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first n records of each feed by id, as JSON text."""
    f = Feeds.open(spark, source_dir)
    return governance.feed_preview({
        "patients": (f.patients, "patient_id"),
        "encounters": (f.encounters, "encounter_id"),
        "lab_results": (f.lab_results, "test_id", "created_timestamp"),
        "appointments": (f.appointments, "appointment_id", "last_updated"),
    }, n)


def duplicate_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient numbers held by two or more patient ids."""
    return identity.duplicate_registrations(Feeds.open(spark, source_dir).patients)


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person clusters of registrations linked by number or name and birth date."""
    return identity.patient_identity_clusters(Feeds.open(spark, source_dir).patients)


# ``$secret`` stands for the secret in the SQL of this module.
PSEUDONYMISE_SQL = """
SELECT patient_id, sha256('$secret' || nhs_number) AS token, age, gender, city,
       registration_date
FROM patients
"""

DUPLICATE_REGISTRATIONS_SQL = """
SELECT nhs_number, CAST(count(DISTINCT patient_id) AS BIGINT) AS registrations,
       min(patient_id) AS first_patient_id
FROM patients WHERE nhs_number IS NOT NULL
GROUP BY nhs_number HAVING count(DISTINCT patient_id) >= 2
"""

# Reachability over shared keys by recursion: every pair of registrations
# sharing a key is a link, and each id reaches its whole component.
PATIENT_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE ids AS (SELECT DISTINCT patient_id FROM patients),
keys AS (
    SELECT DISTINCT patient_id, 'n:' || replace(nhs_number, ' ', '') AS k FROM patients
    WHERE nhs_number IS NOT NULL AND length(replace(nhs_number, ' ', '')) > 0
    UNION
    SELECT DISTINCT patient_id,
           'p' || chr(1) || CAST(date_of_birth AS VARCHAR) || chr(1)
           || lower(upper(regexp_replace(first_name, '^\s+|\s+$', '', 'g'))) || chr(1)
           || lower(upper(regexp_replace(last_name, '^\s+|\s+$', '', 'g')))
    FROM patients
    WHERE date_of_birth IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL),
links AS (SELECT DISTINCT a.patient_id AS src, b.patient_id AS dst
          FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (
    SELECT patient_id, patient_id FROM ids
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS patient_id, min(dst) AS person_id, CAST(count(DISTINCT dst) AS BIGINT) AS size
FROM reach GROUP BY src
"""

RESEARCH_EXTRACT_SQL = f"""
WITH people AS (
    SELECT DISTINCT ON (nhs_number) nhs_number, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band,
           gender, city
    FROM patients WHERE nhs_number IS NOT NULL ORDER BY nhs_number, patient_id),
released AS (SELECT *, count(*) OVER (PARTITION BY age_band, gender, city) AS n FROM people)
SELECT sha256('$secret' || nhs_number) AS token, age_band, gender, city,
       CAST(date_trunc('month', encounter_date) AS DATE) AS month, encounter_type, department,
       primary_diagnosis.icd10_code AS icd10_code
FROM (SELECT DISTINCT ON (encounter_id) * EXCLUDE nhs_number, {repaired_number()} AS number
      FROM encounters)
JOIN released ON nhs_number = number WHERE n >= 5
"""

_MERGED = ("nhs_number", "first_name", "last_name", "date_of_birth", "gender", "postcode", "city",
           "phone", "email", "gp_practice_code")

PATIENT_MASTER_RECORDS_SQL = f"""
SELECT person_id, CAST(count(*) AS BIGINT) AS registrations,
       {", ".join(f"first({c} ORDER BY last_updated DESC, patient_id) FILTER ({c} IS NOT NULL) AS {c}"
                  for c in _MERGED)},
       bool_or(is_active) AS is_active
FROM (SELECT DISTINCT ON (patient_id) * FROM patients)
JOIN ({PATIENT_IDENTITY_CLUSTERS_SQL}) USING (patient_id)
GROUP BY person_id
"""
