"""Broadcasting of lookup tables behind an explicit size check.

Code lists (diagnosis codes, formularies, lab panels) are small today but
come from outside the jobs.  ``broadcast_if_small`` counts the rows (a
metadata-only read for Parquet) and hints a broadcast only below the bound;
beyond it the join is left to the planner's shuffle strategies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
