"""Utilisation jobs: activity per patient and the busiest patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import pathways, sequences, star
from clinstar.plans._sql import PATIENT_KEYS, repaired_number
from clinstar.sources.feeds import Feeds


def _activity_feeds(spark: SparkSession, source_dir: str):
    feeds = Feeds.open(spark, source_dir)
    return (feeds, feeds.typed("encounters"), feeds.typed("lab_results"),
            feeds.typed("appointments"))


def patient_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct encounters, lab components and appointments per patient key."""
    feeds, enc, lab, apt = _activity_feeds(spark, source_dir)
    return pathways.patient_activity(star.dim_patient(feeds.patients), enc, lab, apt)


def top_utilisers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k patients with the most encounters, with demographics and all totals."""
    feeds, enc, lab, apt = _activity_feeds(spark, source_dir)
    return pathways.top_utilisers(feeds.patients, enc, lab, apt, k)


def pathway_sample(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k patients with the most encounters; patients without any are eligible."""
    feeds, enc, lab, apt = _activity_feeds(spark, source_dir)
    return pathways.pathway_sample(feeds.patients, enc, lab, apt, k)


def frequent_care_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of departments that at least 5 people and 1% of all people pass through."""
    return sequences.care_sequences(Feeds.open(spark, source_dir).encounters)


# The literal form: every patient joined to all three feeds at once, with
# distinct counts removing the repetition the joins create.
PATIENT_ACTIVITY_SQL = f"""
WITH dim AS ({PATIENT_KEYS}),
enc AS (SELECT encounter_id, {repaired_number()} AS n FROM encounters),
lab AS (SELECT test_id, {repaired_number()} AS n FROM lab_results),
apt AS (SELECT appointment_id, {repaired_number()} AS n FROM appointments)
SELECT d.patient_key, d.patient_id,
       CAST(count(DISTINCT e.encounter_id) AS BIGINT) AS total_encounters,
       CAST(count(DISTINCT l.test_id) AS BIGINT) AS total_lab_tests,
       CAST(count(DISTINCT a.appointment_id) AS BIGINT) AS total_appointments
FROM dim d
LEFT JOIN enc e ON e.n = d.nhs_number
LEFT JOIN lab l ON l.n = d.nhs_number
LEFT JOIN apt a ON a.n = d.nhs_number
GROUP BY d.patient_key, d.patient_id
"""

TOP_UTILISERS_SQL = f"""
WITH act AS ({PATIENT_ACTIVITY_SQL}),
dim AS ({PATIENT_KEYS})
SELECT d.patient_id, d.first_name || ' ' || d.last_name AS patient_name, d.age, d.gender,
       d.city, a.total_encounters, a.total_lab_tests, a.total_appointments
FROM act a JOIN dim d ON a.patient_key = d.patient_key
WHERE a.total_encounters >= 1
ORDER BY a.total_encounters DESC, d.patient_id, d.patient_key
LIMIT 20
"""

PATHWAY_SAMPLE_SQL = f"""
WITH act AS ({PATIENT_ACTIVITY_SQL}),
dim AS ({PATIENT_KEYS})
SELECT d.patient_id, d.first_name, d.last_name, d.age, a.total_encounters,
       a.total_lab_tests, a.total_appointments
FROM act a JOIN dim d ON a.patient_key = d.patient_key
ORDER BY a.total_encounters DESC, d.patient_id, d.patient_key
LIMIT 5
"""


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's encounters, lab orders and attended appointments in time order."""
    _, enc, lab, apt = _activity_feeds(spark, source_dir)
    return pathways.patient_timeline(enc, lab, apt)


def readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient stays followed by an inpatient or emergency encounter within 30 days."""
    return pathways.readmissions(Feeds.open(spark, source_dir).encounters, within_hours=720)


PATIENT_TIMELINE_SQL = f"""
WITH enc AS (
    SELECT DISTINCT {repaired_number()} AS n, encounter_date AS event_time,
           'encounter' AS kind, encounter_id AS event_id
    FROM encounters WHERE nhs_number IS NOT NULL),
lab AS (
    SELECT {repaired_number()} AS n, min(order_date) AS event_time, 'lab_order' AS kind,
           regexp_extract(test_id, '^(.*)_[^_]*$', 1) AS event_id
    FROM lab_results WHERE nhs_number IS NOT NULL GROUP BY 1, 4),
apt AS (
    SELECT n, appointment_datetime AS event_time, 'appointment' AS kind,
           appointment_id AS event_id
    FROM (SELECT {repaired_number()} AS n, appointment_id, appointment_datetime,
                 attendance_status
          FROM appointments WHERE nhs_number IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY appointment_id
                                     ORDER BY last_updated DESC) = 1)
    WHERE attendance_status = 'Attended'),
ev AS (SELECT * FROM enc UNION ALL SELECT * FROM lab UNION ALL SELECT * FROM apt)
SELECT n AS nhs_number, CAST(row_number() OVER w AS BIGINT) AS seq, event_time, kind, event_id,
       CAST(trunc(date_diff('second', lag(event_time) OVER w, event_time) / 86400.0) AS BIGINT)
           AS gap_days
FROM ev
WINDOW w AS (PARTITION BY n ORDER BY event_time, kind, event_id)
"""

# Brute force: every candidate pair per stay, keep the earliest.
READMISSIONS_30D_SQL = """
WITH docs AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
idx AS (SELECT encounter_id, nhs_number, discharge_date FROM docs
        WHERE encounter_type = 'Inpatient' AND nhs_number IS NOT NULL),
cand AS (SELECT encounter_id, nhs_number, encounter_date FROM docs
         WHERE encounter_type IN ('Inpatient', 'Emergency')),
pairs AS (
    SELECT i.encounter_id, i.nhs_number, c.encounter_id AS readmission_id,
           i.discharge_date, c.encounter_date,
           row_number() OVER (PARTITION BY i.encounter_id
                              ORDER BY c.encounter_date, c.encounter_id) AS rn
    FROM idx i JOIN cand c
      ON c.nhs_number = i.nhs_number AND c.encounter_id <> i.encounter_id
     AND c.encounter_date > i.discharge_date
     AND c.encounter_date <= i.discharge_date + INTERVAL 720 HOUR)
SELECT encounter_id, nhs_number, readmission_id,
       CAST(trunc(date_diff('second', discharge_date, encounter_date) / 86400.0) AS BIGINT)
           AS days_after
FROM pairs WHERE rn = 1
"""
