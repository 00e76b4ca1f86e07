"""Frequent orders of care: patterns that many patients pass through."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LONGEST = 2 ** 30


def care_sequences(encounters: DataFrame, least_people: int = 5, least_share: float = 0.01) -> DataFrame:
    """Orders of two or more departments that at least ``least_people`` and ``least_share`` of people follow.

    Between the departments of a sequence a person may visit others; visits
    at the same moment don't follow each other.  People without a number are
    left out, and repeated visits to a department at one moment count once.
    """
    visits = (encounters.where(F.col("nhs_number").isNotNull() & F.col("department").isNotNull())
              .groupBy("nhs_number", "encounter_date")
              .agg(F.collect_set("department").alias("departments")))
    histories = visits.groupBy("nhs_number").agg(
        F.array_sort(F.collect_list(F.struct("encounter_date", "departments")))["departments"]
        .alias("sequence")).select("sequence")
    people = encounters.agg(F.count_distinct("nhs_number")).first()[0]
    enough = max(least_people, math.ceil(least_share * people - 1e-9))
    if people < enough:
        return encounters.sparkSession.createDataFrame(
            [], "sequence string, steps int, people long, pct double")
    # Half a person below the limit, so that rounding can't raise it.
    found = PrefixSpan(minSupport=(enough - 0.5) / people, maxPatternLength=_LONGEST,
                       sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    one_by_one = F.forall("sequence", lambda step: F.size(step) == 1)
    return (found.where((F.size("sequence") > 1) & one_by_one)
            .select(F.array_join(F.flatten("sequence"), " > ").alias("sequence"),
                    F.size("sequence").alias("steps"), F.col("freq").alias("people"),
                    (100.0 * F.col("freq") / people).alias("pct")))
