"""Ordered scans within groups that stay balanced when a group is huge.

Per-group sequence numbers and "previous value" lookups are windows
partitioned by the group, and a window partition is processed by one task.
That is fine for ordinary patients but not for a number that carries a
large share of all events.  These operators split the rows:

* rows of ordinary groups use the plain window;
* rows of hot groups (found by ``hot_keys``: at most ``4 * partitions``
  groups) get dense global positions in (group, order) order from
  ``dense_keys``, which range-partitions them evenly.  Positions are cut into
  ``blocks`` contiguous blocks; a window per block finds each row's
  predecessor inside its block, and a table with one row per block carries
  the last value of every earlier block across block boundaries.  That
  table and the per-group start table are bounded (by ``blocks`` and by the
  hot-group count) and are broadcast.

``force_hot`` runs every group through the balanced path; tests use it to
check that both paths agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.operators.joins import hot_keys
from clinstar.operators.keys import dense_keys

_BLOCKS_PER_PARTITION = 4


def _split(df: DataFrame, group: str, force_hot: bool,
           hot: list | None) -> tuple[DataFrame | None, DataFrame | None]:
    """(rows of ordinary groups, rows of hot groups); None when there are none."""
    if force_hot:
        return None, df
    hot = hot_keys(df, group) if hot is None else hot
    if not hot:
        return df, None
    is_hot = F.coalesce(F.col(group).isin(hot), F.lit(False))
    return df.where(~is_hot), df.where(is_hot)


def _blocks(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, parts * _BLOCKS_PER_PARTITION)


def _balanced(df: DataFrame, group: str, order: Sequence[Column], value: Column,
              with_seq: bool) -> DataFrame:
    """Hot-group path: global positions, block windows and a bounded carry table."""
    spark = df.sparkSession
    blocks = _blocks(df)
    tagged = dense_keys(df, [F.col(group).asc_nulls_last(), *order], "_at")
    total = tagged.select(F.max("_at")).scalar()
    size = F.greatest(F.ceil(total / F.lit(blocks)), F.lit(1))
    tagged = tagged.withColumn("_block", F.floor((F.col("_at") - 1) / size).cast("long"))
    tagged = tagged.withColumn("_value", value)
    inside = Window.partitionBy("_block").orderBy("_at").rowsBetween(Window.unboundedPreceding,
                                                                      -1)
    tagged = tagged.withColumn("_local", F.last("_value", ignorenulls=True).over(inside))
    ends = (tagged.where(F.col("_value").isNotNull())
            .groupBy("_block").agg(F.max_by("_value", "_at").alias("_end")))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: ``blocks`` rows at most.
    carry = (spark.range(blocks).withColumnRenamed("id", "_block")
             .join(ends, "_block", "left")
             .withColumn("_carry", F.last("_end", ignorenulls=True).over(earlier))
             .select("_block", "_carry"))
    out = (tagged.join(F.broadcast(carry), "_block", "left")
           .withColumn("_prev", F.coalesce("_local", "_carry")))
    if with_seq:
        # One row per hot group: bounded by the hot-key limit.
        starts = tagged.groupBy(group).agg(F.min("_at").alias("_start"))
        out = (out.join(F.broadcast(starts), out[group].eqNullSafe(starts[group]), "left")
               .drop(starts[group])
               .withColumn("_seq", (F.col("_at") - F.col("_start") + 1).cast("long"))
               .drop("_start"))
    return out.drop("_at", "_block", "_value", "_local", "_carry")


def _windowed(df: DataFrame, group: str, order: Sequence[Column], value: Column,
              with_seq: bool) -> DataFrame:
    ordered = Window.partitionBy(group).orderBy(*order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn("_prev", F.last(value, ignorenulls=True).over(before))
    if with_seq:
        out = out.withColumn("_seq", F.row_number().over(ordered).cast("long"))
    return out


def previous_in_group(df: DataFrame, group: str, order: Sequence[Column], value: Column,
                      with_seq: bool = False, force_hot: bool = False,
                      hot: list | None = None) -> DataFrame:
    """Append ``_prev``: the last non-null ``value`` strictly before each row.

    "Before" is the ``order`` within the row's ``group``.  With ``with_seq``
    also append ``_seq``, the 1-based position of the row in its group.
    ``value`` should carry the group (for instance as a struct field) when
    the caller must tell a same-group predecessor from none: on the balanced
    path a predecessor found in an earlier block may belong to another
    group.  ``hot`` may name the hot groups when the caller can find them
    more cheaply than from ``df`` (any superset is correct).
    """
    cold, hot_rows = _split(df, group, force_hot, hot)
    if hot_rows is None:
        return _windowed(cold, group, order, value, with_seq)
    balanced = _balanced(hot_rows, group, order, value, with_seq)
    if cold is None:
        return balanced
    return _windowed(cold, group, order, value, with_seq).unionByName(balanced)
