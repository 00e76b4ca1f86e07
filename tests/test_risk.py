"""The non-attendance model, judged on a held-out later period."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from clinstar.operators import risk
from clinstar.plans import risk as risk_jobs
from clinstar.sources.feeds import Feeds
from tests.conftest import data_dir


def _log_loss(pairs):
    eps = 1e-9
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps))
                for y, p in pairs) / len(pairs)


def test_held_out_period_is_no_worse_than_the_base_rate(spark):
    f = Feeds.open(spark, data_dir("sf0.1"))
    features = risk.appointment_features(f.appointments, f.patients, dt.date(2025, 7, 1))
    labelled = features.where(F.col("label").isNotNull())
    cutoff = dt.date(2025, 3, 1)
    train = labelled.where(F.col("appointment_date") < F.lit(cutoff))
    test = labelled.where(F.col("appointment_date") >= F.lit(cutoff))
    model = risk.train_dna_model(train)
    base = train.agg(F.avg("label")).first()[0]
    pairs = [(r.label, r.dna_probability)
             for r in risk.score(model, test).select("label", "dna_probability").collect()]
    assert len(pairs) > 1000
    rate = sum(y for y, _ in pairs) / len(pairs)
    mean_prediction = sum(p for _, p in pairs) / len(pairs)
    assert abs(mean_prediction - rate) < 0.03
    assert _log_loss(pairs) <= _log_loss([(y, base) for y, _ in pairs]) * 1.01


def test_every_future_appointment_is_scored(spark):
    folder = data_dir("sf0.01")
    scored = risk_jobs.dna_risk_model(spark, folder)
    rows = scored.collect()
    assert rows and all(0.0 <= r.dna_probability <= 1.0 for r in rows)
    assert all(r.appointment_date >= dt.date(2025, 7, 1) for r in rows)
    assert len({r.appointment_id for r in rows}) == len(rows)


def test_native_scoring_equals_the_fitted_pipeline(spark):
    f = Feeds.open(spark, data_dir("sf0.01"))
    features = risk.appointment_features(f.appointments, f.patients, dt.date(2025, 7, 1))
    model = risk.train_dna_model(features)
    sample = features.where(F.col("label").isNotNull()).limit(300)
    ours = {r.appointment_id: r.dna_probability
            for r in risk.score(model, sample).select("appointment_id", "dna_probability")
            .collect()}
    # Reference: the fitted feature stages, then the logistic function in Python.
    from pyspark.ml import PipelineModel
    stages = PipelineModel(model.stages[:-1])
    regression = model.stages[-1]
    weights = regression.coefficients.toArray()
    rows = stages.transform(sample).select("appointment_id", "features").collect()
    assert rows
    for r in rows:
        margin = regression.intercept + float(r.features.dot(weights))
        expected = 1.0 / (1.0 + math.exp(-margin))
        assert abs(ours[r.appointment_id] - expected) < 1e-9


def test_planted_habits_are_learnt_from_earlier_outcomes_only(spark):
    """Made-up patients: every third misses four of five appointments, the others one of ten."""
    f = Feeds.open(spark, data_dir("sf0.001"))
    rows = spark.range(6000).selectExpr("id", "id % 300 AS who", "CAST(id / 300 AS INT) AS visit",
                                        "pmod(xxhash64(id), 100) AS luck")
    made = rows.selectExpr(
        "CAST(id AS STRING) AS appointment_id", "CAST(1000000000 + who AS STRING) AS nhs_number",
        "date_add(DATE '2024-01-01', visit * 20) AS appointment_date",
        "CASE WHEN luck < IF(who % 3 = 0, 80, 10) THEN 'DNA (Did Not Attend)' ELSE 'Attended' END"
        " AS attendance_status")
    made = made.select("*", F.date_sub("appointment_date", 10).cast("timestamp_ntz").alias("booking_date"),
                       F.col("appointment_date").cast("timestamp_ntz").alias("appointment_datetime"),
                       F.col("appointment_date").cast("timestamp_ntz").alias("last_updated"),
                       F.lit(True).alias("reminder_sent"),
                       *[F.lit("x").alias(c) for c in risk.CATEGORICAL])
    features = risk.appointment_features(made, f.patients, dt.date(2026, 1, 1)).cache()
    seen = {r.appointment_id: r.prior_seen for r in features.collect()}
    assert all(seen[str(i)] == i // 300 for i in range(6000))
    cutoff = F.lit(dt.date(2024, 9, 1))
    train, test = (features.where(F.col("appointment_date") < cutoff),
                   features.where(F.col("appointment_date") >= cutoff))
    pairs = [(r.label, r.dna_probability)
             for r in risk.score(risk.train_dna_model(train), test).collect()]
    base = train.agg(F.avg("label")).first()[0]
    assert _log_loss(pairs) < 0.8 * _log_loss([(y, base) for y, _ in pairs])
