"""Intermediate tables written once to the shared work folder and read back.

Writing cuts the lineage of an expensive result: later stages read the
files, an executor that is lost takes nothing with it, and the planner sees
real sizes.  The reread table starts with a plain scan, so adaptive
execution can split a hot key in the next join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinstar.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared work folder and read from there."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
