"""Non-attendance risk job over a feed folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import risk
from clinstar.sources.feeds import Feeds

# Extract date: appointments on or after it are still to come.
AS_OF = dt.date(2025, 7, 1)


def dna_risk_model(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Chance of non-attendance for every future appointment, learnt from past outcomes."""
    f = Feeds.open(spark, source_dir)
    return risk.dna_risk(f.appointments, f.patients, as_of)
