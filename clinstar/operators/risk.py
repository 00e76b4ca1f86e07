"""Did-not-attend risk: learn from past outcomes, score future appointments.

Training rows are the latest version of each past appointment that ended
Attended or DNA.  Features are booking and scheduling facts (lead time,
hour, weekday, reminder, priority, type, specialty), the patient's age, and
the patient's own attendance history: outcomes of days before the booking,
so a row never sees its own label nor anything later.
The model is a regularised logistic regression trained with Spark ML
(distributed L-BFGS), so training and scoring scale with the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.operators.current import latest_versions
from clinstar.session import work_dir
from clinstar.sources.scratch import stored

DNA = "DNA (Did Not Attend)"
CATEGORICAL = ("priority", "appointment_type", "specialty", "reminder_method")
NUMERIC = ("lead_days", "hour", "weekday", "reminder", "age", "prior_seen", "prior_dna_rate")


def _patient_ages(patients: DataFrame) -> DataFrame:
    return (patients.where(F.col("nhs_number").isNotNull())
            .groupBy("nhs_number").agg(F.max("age").alias("age")))


def _known_at_booking(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Per number and booking day: outcomes of earlier days, and the patient's age.

    Outcomes are summed per day first, so the running totals of a number
    work on at most one row per calendar day.
    """
    known = rows.where(F.col("nhs_number").isNotNull())
    outcomes = known.where(F.col("label").isNotNull()).select(
        "nhs_number", F.col("appointment_date").alias("_day"), F.lit(1).alias("seen"), "label")
    bookings = known.select("nhs_number", F.to_date("booking_date").alias("_day"),
                            F.lit(0).alias("seen"), F.lit(0.0).alias("label"))
    daily = outcomes.unionByName(bookings).groupBy("nhs_number", "_day").agg(
        F.sum("seen").alias("seen"), F.sum("label").alias("dna"))
    earlier = (Window.partitionBy("nhs_number").orderBy("_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (daily.select("nhs_number", "_day", F.sum("seen").over(earlier).alias("_seen"),
                         F.sum("dna").over(earlier).alias("_dna"))
            .join(_patient_ages(patients), "nhs_number", "left"))


def appointment_features(appointments: DataFrame, patients: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """Latest appointment versions with features and, for past outcomes, a label."""
    needed = ("appointment_id", "last_updated", "nhs_number", "attendance_status",
              "appointment_date", "booking_date", "appointment_datetime", "reminder_sent",
              *CATEGORICAL)
    latest = latest_versions(appointments.select(*needed), "appointment_id", "last_updated")
    status = F.col("attendance_status")
    outcome = status.isin("Attended", DNA) & (F.col("appointment_date") < F.lit(as_of))
    rows = stored(latest.withColumn("label", F.when(outcome, (status == DNA).cast("double")))
                  .withColumn("_day", F.to_date("booking_date")), "latest-appointments")
    # The booking day spreads the rows of a hot number.
    rows = rows.join(_known_at_booking(rows.drop("_day"), patients), ["nhs_number", "_day"], "left")
    prior_seen = F.coalesce(F.col("_seen"), F.lit(0))
    prior_dna = F.coalesce(F.col("_dna"), F.lit(0.0))
    # Shrink each patient's rate toward a typical rate so short histories stay cautious.
    prior_rate = (prior_dna + F.lit(0.1)) / (prior_seen + F.lit(1.0))
    return rows.select(
        "appointment_id", "nhs_number", "appointment_date", "specialty", "attendance_status",
        "label",
        F.datediff(F.col("appointment_date"), F.to_date("booking_date")).cast("double")
        .alias("lead_days"),
        F.hour("appointment_datetime").cast("double").alias("hour"),
        F.weekday("appointment_date").cast("double").alias("weekday"),
        F.coalesce(F.col("reminder_sent").cast("double"), F.lit(0.0)).alias("reminder"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
        prior_seen.cast("double").alias("prior_seen"),
        prior_rate.cast("double").alias("prior_dna_rate"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"{c}_cat") for c in CATEGORICAL])


def _pipeline(reg_param: float) -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    encoded = [f"{c}_oh" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=[f"{c}_cat" for c in CATEGORICAL], outputCols=indexed,
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, *encoded], outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           elasticNetParam=0.0, standardization=True, maxIter=25, tol=1e-5),
    ])


def train_dna_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the model on rows with a known outcome."""
    return _pipeline(reg_param).fit(features.where(F.col("label").isNotNull()))


def margin_expression(model: PipelineModel) -> Column:
    """The fitted linear predictor as a native column expression.

    Numeric features enter with their coefficients; each categorical value
    seen in training enters through a ``CASE`` on its label (unseen values
    add nothing, as the encoder's dropped slot).  The coefficient and label
    lists are bounded by the feature count, and scoring needs no model
    object on the executors.
    """
    indexer, _, _, regression = model.stages
    weights = regression.coefficients.toArray()
    margin = F.lit(float(regression.intercept))
    for position, name in enumerate(NUMERIC):
        margin = margin + F.col(name) * F.lit(float(weights[position]))
    offset = len(NUMERIC)
    for column, labels in zip(CATEGORICAL, indexer.labelsArray):
        cases = None
        for index, label in enumerate(labels):
            term = F.when(F.col(f"{column}_cat") == F.lit(label),
                          F.lit(float(weights[offset + index])))
            cases = term if cases is None else cases.when(
                F.col(f"{column}_cat") == F.lit(label), F.lit(float(weights[offset + index])))
        if cases is not None:
            margin = margin + cases.otherwise(F.lit(0.0))
        # The indexer adds an "unknown" slot after the labels.
        offset += len(labels) + 1
    if offset != len(weights):
        raise ValueError(f"feature layout has {offset} slots, the model {len(weights)}")
    return margin


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of non-attendance for each row."""
    margin = margin_expression(model)
    return features.withColumn("dna_probability",
                               F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def dna_risk(appointments: DataFrame, patients: DataFrame, as_of: dt.date,
             reg_param: float = 0.01) -> DataFrame:
    """Future appointments (latest version Scheduled, on or after ``as_of``) with risk."""
    # Materialised once in the shared checkpoint folder: training makes one
    # pass per iteration, and nothing stays pinned in executor memory.
    work_dir(appointments.sparkSession)
    features = appointment_features(appointments, patients, as_of).checkpoint()
    model = train_dna_model(features, reg_param)
    future = features.where((F.col("attendance_status") == "Scheduled")
                            & (F.col("appointment_date") >= F.lit(as_of)))
    return score(model, future).select("appointment_id", "nhs_number", "appointment_date",
                                       "specialty", "dna_probability")
