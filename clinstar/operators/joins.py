"""Joins that stay balanced when one key carries a large share of the rows.

Clinical feeds are skewed: a single patient number (a test patient, a
long-stay patient, a placeholder number) can hold a tenth or more of all lab
rows.  A sort-merge join sends every row of a key to one task, so
``skew_safe_left_join`` first finds the hot keys with one aggregate, then
spreads each hot key's rows over salt buckets and replicates the few
matching dimension rows once per bucket.  Cold keys join unchanged.

Each hot key gets about one average partition of rows per salt bucket, so
even a key holding a third of all rows is spread over many tasks.  Rows
without a key match nothing and are spread by their own hash.  The hot-key list is bounded by construction: a key is hot
when it holds more than ``1 / (4 * partitions)`` of the rows, so at most
``4 * partitions`` keys qualify.  A key must also hold more than
``spark.clinstar.hotKeyMinRows`` rows (default one million): below that a
single task handles it easily and salting would only add work.  The
(key, salt count) table reaches the executors as a broadcast of at most
that many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_HOT_SHARE_DIVISOR = 4
HOT_MIN_ROWS_SETTING = "spark.clinstar.hotKeyMinRows"
_DEFAULT_HOT_MIN_ROWS = 1_000_000


def hot_min_rows(spark) -> int:
    return int(spark.conf.get(HOT_MIN_ROWS_SETTING, str(_DEFAULT_HOT_MIN_ROWS)))


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _salts(rows: int, total: int, parts: int) -> int:
    """About one average partition of rows per salt bucket."""
    spread = -(-rows * parts // max(total, 1))
    return int(max(2, spread))


def hot_key_salts(df: DataFrame, key: str) -> dict:
    """Hot values of ``key`` mapped to the number of salt buckets each needs."""
    spark = df.sparkSession
    parts = _partitions(spark)
    limit = parts * _HOT_SHARE_DIVISOR
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                .where((F.col("_rows") * F.lit(limit) > total)
                       & (F.col("_rows") > F.lit(hot_min_rows(spark))))
                .select(key, "_rows", total.alias("_total")))
    # At most ``limit`` keys can pass the filter.
    return {row[0]: _salts(row[1], row[2], parts) for row in counts.collect()}


def hot_keys(df: DataFrame, key: str) -> list:
    """Non-null values of ``key`` holding more rows than a quarter partition."""
    return list(hot_key_salts(df, key))


def hot_keys_of(frames: dict[str, DataFrame], key: str) -> dict[str, dict]:
    """``hot_key_salts`` of several tables in one job; each judged against its own size."""
    names = list(frames)
    spark = frames[names[0]].sparkSession
    parts = _partitions(spark)
    limit = parts * _HOT_SHARE_DIVISOR
    tagged = None
    for name in names:
        part = frames[name].select(F.lit(name).alias("_table"), F.col(key).alias("_key"))
        tagged = part if tagged is None else tagged.unionByName(part)
    totals = tagged.groupBy("_table").agg(F.count(F.lit(1)).alias("_total"))
    counts = (tagged.where(F.col("_key").isNotNull())
              .groupBy("_table", "_key").agg(F.count(F.lit(1)).alias("_rows")))
    # One row per table in ``totals``.
    hot = (counts.join(F.broadcast(totals), "_table")
           .where((F.col("_rows") * F.lit(limit) > F.col("_total"))
                  & (F.col("_rows") > F.lit(hot_min_rows(spark)))))
    found: dict[str, dict] = {name: {} for name in names}
    for row in hot.select("_table", "_key", "_rows", "_total").collect():
        found[row[0]][row[1]] = _salts(row[2], row[3], parts)
    return found


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str,
                        salt_by: Sequence[str], hot: dict | list | None = None) -> DataFrame:
    """``left.join(right, key, "left")`` with hot keys salted on both sides.

    ``hot`` maps hot keys to their salt counts (found from ``left`` when
    omitted; a plain list gets 16 salts each).  The (key, salts) table has
    at most ``4 * partitions`` rows and is broadcast to both sides.
    ``salt_by`` names left columns whose hash spreads a hot key's rows; the
    salt is a deterministic function of the row, so a re-run task sends each
    row to the same place.  Null keys match nothing, as in any equi-join, so
    their rows may go anywhere.
    """
    hot = hot_key_salts(left, key) if hot is None else hot
    zero, own_hash = F.lit(0).cast("long"), F.xxhash64(*salt_by)
    if not hot:
        # Not a constant: the optimizer would take it out of the join keys.
        by_key = F.xxhash64(key)
        spread = left.withColumn("_salt", F.when(F.col(key).isNull(), own_hash).otherwise(by_key))
        return spread.join(right.withColumn("_salt", by_key), [key, "_salt"], "left").drop("_salt")
    if not isinstance(hot, dict):
        hot = {k: 16 for k in hot}
    spark = left.sparkSession
    schema = StructType([StructField(key, left.schema[key].dataType, True),
                         StructField("_salts", LongType(), False)])
    salts = F.broadcast(spark.createDataFrame([(k, int(n)) for k, n in hot.items()], schema))
    salted_left = (left.join(salts, key, "left")
                   .withColumn("_salt", F.when(F.col(key).isNull(), own_hash)
                               .when(F.col("_salts").isNotNull(),
                                     F.pmod(own_hash, F.col("_salts")))
                               .otherwise(zero))
                   .drop("_salts"))
    salted_right = (right.join(salts, key, "left")
                    .withColumn("_salt", F.explode(
                        F.when(F.col("_salts").isNotNull(),
                               F.sequence(zero, F.col("_salts") - 1))
                        .otherwise(F.array(zero))))
                    .drop("_salts"))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
