"""Dense surrogate keys 1..N in a declared order, without a global sort task.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order, sorted within each
partition and tagged with ``monotonically_increasing_id`` (partition index
in the high bits, position in the partition in the low 33 bits).  The tagged
rows are checkpointed to the shared work folder so the tags cannot change if
a task is re-run, and each partition's offset is the running total of the
row counts of the partitions before it: a table with one row per partition,
broadcast back.

For dimensions expected to stay small (code-list sized), ``small=True``
first stores and counts the rows; up to ``SMALL_ROWS`` they are numbered with one
plain window (no checkpoint), beyond it the distributed path is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from clinstar.session import work_dir
from clinstar.sources.scratch import stored

_POSITION_BITS = 33
SMALL_ROWS = 1_000_000


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def dense_keys(df: DataFrame, order_by: Sequence[str | Column], name: str,
               small: bool = False, partitions: int | None = None,
               read: Observation | None = None) -> DataFrame:
    """Append ``name`` numbering the rows 1..N in ``order_by`` order.

    Rows that tie on the order receive consecutive keys in an unspecified
    order; callers order by a unique key when the assignment matters.
    ``read`` records the number of rows that were numbered, as ``rows``.
    """
    order = _order_columns(order_by)
    if small:
        df = stored(df, "rows-to-number")
    if small and df.count() <= SMALL_ROWS:
        # Size checked: one task numbers at most SMALL_ROWS rows.
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))

    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order)
    if read is not None:
        # Behind the exchange, as ranges are sampled by an extra pass over the rows.
        ranged = ranged.observe(read, F.count(F.lit(1)).alias("rows"))
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged
              .withColumn("_part", F.shiftright("_row_tag", _POSITION_BITS))
              .withColumn("_pos", F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
                     .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
                     .select("_part", "_offset"))
    # One row per range partition: the size is bounded by ``n``.
    keyed = tagged.join(F.broadcast(offsets), "_part")
    return (keyed.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
                 .drop("_row_tag", "_part", "_pos", "_offset"))
