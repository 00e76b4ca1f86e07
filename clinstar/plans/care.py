"""Care report jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import care
from clinstar.plans._sql import repaired_number
from clinstar.sources.feeds import Feeds


def medication_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interacting drugs prescribed in one encounter, with severity, for pharmacy review."""
    f = Feeds.open(spark, source_dir)
    return care.medication_interactions(f.encounters, f.drug_interactions)


def appointment_no_show_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients who missed at least their last three appointments of a specialty."""
    return care.no_show_streaks(Feeds.open(spark, source_dir).typed("appointments"))


def urgent_care_pathways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous urgent care of each patient, from arrival to final discharge."""
    return care.urgent_care_pathways(Feeds.open(spark, source_dir).encounters)


def kidney_injury_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creatinine results far above the patient's baseline, the usual warning of kidney injury."""
    return care.kidney_injury_alerts(Feeds.open(spark, source_dir).typed("lab_results"))


# Brute force: every pair of an encounter's drugs.
MEDICATION_INTERACTIONS_SQL = """
WITH names AS (
    SELECT lower(trim(medication_a, ' ')) AS a, lower(trim(medication_b, ' ')) AS b, severity
    FROM drug_interactions),
listed AS (
    SELECT least(a, b) AS a, greatest(a, b) AS b, max(severity) AS severity
    FROM names WHERE a <> b AND a <> '' AND b <> '' GROUP BY 1, 2),
drugs AS (
    SELECT DISTINCT encounter_id, nhs_number, encounter_date,
           lower(trim(m.medication, ' ')) AS drug
    FROM (SELECT encounter_id, nhs_number, encounter_date, unnest(medications) AS m
          FROM encounters))
SELECT x.encounter_id, x.nhs_number, x.encounter_date, x.drug AS medication_a,
       y.drug AS medication_b, severity
FROM drugs x JOIN drugs y ON x.encounter_id = y.encounter_id
JOIN listed ON listed.a = x.drug AND listed.b = y.drug
"""

APPOINTMENT_NO_SHOW_STREAKS_SQL = f"""
WITH latest AS (
    SELECT * FROM appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY last_updated DESC) = 1),
outcomes AS (
    SELECT {repaired_number()} AS n, specialty, appointment_datetime AS t, appointment_id,
           attendance_status = 'Attended' AS attended
    FROM latest WHERE nhs_number IS NOT NULL
      AND attendance_status IN ('Attended', 'DNA (Did Not Attend)')),
counted AS (
    SELECT *, count(*) FILTER (WHERE attended) OVER (
        PARTITION BY n, specialty ORDER BY t DESC, appointment_id DESC
        ROWS UNBOUNDED PRECEDING) AS attended_since
    FROM outcomes)
SELECT n AS nhs_number, specialty, CAST(count(*) AS BIGINT) AS streak, min(t) AS first_missed,
       max(t) AS last_missed
FROM counted WHERE attended_since = 0 GROUP BY 1, 2 HAVING count(*) >= 3
"""

URGENT_CARE_PATHWAYS_SQL = """
WITH urgent AS (
    SELECT DISTINCT ON (encounter_id) *, greatest(discharge_date, encounter_date) AS ended
    FROM encounters
    WHERE encounter_type IN ('Emergency', 'Inpatient') AND nhs_number IS NOT NULL),
reached AS (
    SELECT *, max(ended) OVER (PARTITION BY nhs_number ORDER BY encounter_date, encounter_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM urgent),
numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR encounter_date > before + INTERVAL 24 HOUR)
        OVER (PARTITION BY nhs_number ORDER BY encounter_date, encounter_id
              ROWS UNBOUNDED PRECEDING) AS pathway
    FROM reached)
SELECT nhs_number, min(encounter_date) AS pathway_start, max(ended) AS pathway_end,
       CAST(count(*) AS BIGINT) AS encounters,
       string_agg(encounter_type, ' > ' ORDER BY encounter_date, encounter_id) AS route
FROM numbered GROUP BY nhs_number, pathway
"""

KIDNEY_INJURY_ALERTS_SQL = f"""
WITH latest AS (
    SELECT * FROM lab_results
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY created_timestamp DESC) = 1),
kept AS (
    SELECT test_id, {repaired_number()} AS nhs_number, order_date, result_value
    FROM latest
    WHERE test_component = 'Creatinine' AND status = 'Completed' AND nhs_number IS NOT NULL
      AND isfinite(result_value) AND result_value > 0),
judged AS (
    SELECT k.*, coalesce(
        (SELECT min(result_value) FROM kept b
         WHERE b.nhs_number = k.nhs_number AND b.order_date < k.order_date
           AND b.order_date >= k.order_date - INTERVAL 168 HOUR),
        (SELECT median(result_value) FROM kept b
         WHERE b.nhs_number = k.nhs_number AND b.order_date < k.order_date
           AND b.order_date >= k.order_date - INTERVAL 8760 HOUR)) AS baseline
    FROM kept k)
SELECT *, result_value / baseline AS ratio,
       CASE WHEN result_value / baseline < 2 THEN 1
            WHEN result_value / baseline < 3 THEN 2 ELSE 3 END AS stage
FROM judged WHERE result_value / baseline >= 1.5
"""
