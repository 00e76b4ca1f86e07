"""Approximate aggregates with stated error bounds.

* ``approx_distinct_by`` - HyperLogLog++ distinct counts per group, with
  groups whose estimate is small recounted exactly (bounded work: every
  recounted group has few distinct values).
* ``approx_quantiles_by`` - Greenwald-Khanna sketches (``percentile_approx``):
  each answer is an observed value whose rank is within n / accuracy of the
  exact rank.
* ``frequent_values`` - heavy hitters in two passes: a bounded candidate set
  from ``freqItems`` (no false negatives above the support), then exact
  counts for the candidates only.
* ``daily_sketches`` / ``distinct_over`` - HyperLogLog sketches per group and
  day, stored once and merged for any period at query time (standard error
  about 1.6%).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str,
                       rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group``; exact for small groups."""
    estimates = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = estimates.where(F.col("_est") < exact_below).select(group)
    exact = (df.join(small, df[group].eqNullSafe(small[group]), "left_semi")
             .groupBy(group).agg(F.count_distinct(value).alias("_exact")))
    joined = estimates.join(exact, estimates[group].eqNullSafe(exact[group]), "left").select(
        estimates[group], "_est", "_exact")
    return joined.select(group, F.coalesce("_exact", "_est").cast("long").alias(out))


def approx_quantiles_by(df: DataFrame, group: str, value: str,
                        probabilities: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-null ``value`` per ``group``."""
    present = df.where(F.col(value).isNotNull())
    return present.groupBy(group).agg(*[
        F.percentile_approx(value, p, accuracy).alias(name) for name, p in probabilities.items()])


def frequent_values(df: DataFrame, column: str, share: float = 0.01,
                    candidate_support: float = 0.005) -> DataFrame:
    """Values of ``column`` holding more than ``share`` of its non-null rows.

    ``freqItems`` keeps at most 1 / support counters per task and returns a
    superset of every value above the support, so at most 1 / support
    candidates reach the driver; they are then counted exactly.
    """
    present = df.where(F.col(column).isNotNull())
    total = present.select(F.count(F.lit(1))).scalar()
    found = present.select(column).stat.freqItems([column], candidate_support).first()
    candidates = [v for v in found[0] if v is not None]
    if not candidates:
        return present.select(F.col(column), F.lit(0).cast("long").alias("estimated_rows")) \
            .limit(0)
    counted = (present.where(F.col(column).isin(candidates))
               .groupBy(column).agg(F.count(F.lit(1)).alias("estimated_rows")))
    return counted.where(F.col("estimated_rows") > total * F.lit(share))


_SKETCH_BITS = 12


def daily_sketches(df: DataFrame, group: str, day: str, value: str) -> DataFrame:
    """A sketch of the distinct non-null ``value`` for every ``group`` and ``day``."""
    return (df.where(F.col(value).isNotNull()).groupBy(group, F.to_date(day).alias("day"))
            .agg(F.hll_sketch_agg(value, F.lit(_SKETCH_BITS)).alias("sketch")))


def distinct_over(sketches: DataFrame, group: str, periods: dict[dt.date, tuple[dt.date, dt.date]],
                  label: str, out: str) -> DataFrame:
    """Estimated distinct values in each period, per ``group`` and over all groups (null).

    ``periods`` maps a label to the first and last day of its period.
    """
    named = F.array(*(F.struct(F.lit(name).alias("label"), F.lit(first).alias("first"),
                               F.lit(last).alias("last")) for name, (first, last) in periods.items()))
    within = F.filter(named, lambda p: F.col("day").between(p["first"], p["last"]))
    merged = (sketches.select(group, "sketch", F.explode(F.transform(within, lambda p: p["label"])).alias(label))
              .groupBy(label, group).agg(F.hll_union_agg("sketch").alias("sketch")))
    total = (merged.groupBy(label).agg(F.hll_union_agg("sketch").alias("sketch"))
             .select(label, F.lit(None).cast("string").alias(group), "sketch"))
    return merged.unionByName(total).select(label, group, F.hll_sketch_estimate("sketch").alias(out))
