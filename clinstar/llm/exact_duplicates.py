"""Exact duplicates: a two-pass Bloom filter decides which rows must shuffle.

Most texts of a corpus occur once.  The texts are hashed where they lie; the
first pass records the hashes in a Bloom filter whose bits count "once" and
"more than once", the second pass looks every row up.  A row whose bits were
all set more than once may have a copy somewhere and is shuffled to its
group; every other row is proven unique and passes straight through.

Only (id, digest) pairs move, never texts.  A filter has an upper size
(``max_filter_bytes``).  A corpus with more rows than one can tell apart is
taken range of hashes by range of hashes, each with a filter of its own, so
the share of rows that shuffle doesn't grow with the corpus.  The hashes are
stored in order within each file, so a range reads only its own pages.  Each
task of the first pass builds its own filter, and the filters are merged in
slices, so no task or driver holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.session import scratch_path
from clinstar.sources.scratch import stored

MAX_FILTER_BYTES = 32 << 20
_BITS_PER_ROW = 16
#: With fewer bits a row, too many single texts look repeated.
_LEAST_BITS_PER_ROW = 4
_SLICE_BYTES = 64 << 10


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions of each 64-bit hash; its first bits, which ranges share, have no part."""
    h = hashes.view(np.uint64)
    mask = np.uint64(bits - 1)
    return np.concatenate([h & mask, (h >> np.uint64(24)) & mask])


def _set_bits(positions: np.ndarray, bits: int) -> np.ndarray:
    flags = np.zeros(bits // 8, dtype=np.uint8)
    np.bitwise_or.at(flags, positions >> np.uint64(3),
                     np.left_shift(1, positions & np.uint64(7)).astype(np.uint8))
    return flags


def _filters_of_task(bits: int):
    """Build one task's pair of filters and hand them on in slices."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once = np.zeros(bits // 8, dtype=np.uint8)
        more = np.zeros(bits // 8, dtype=np.uint8)
        for batch in batches:
            places, counts = np.unique(_positions(batch["hash"].to_numpy(), bits),
                                       return_counts=True)
            new = _set_bits(places, bits)
            more |= (once & new) | _set_bits(places[counts > 1], bits)
            once |= new
        for start in range(0, len(once), _SLICE_BYTES):
            part = once[start:start + _SLICE_BYTES]
            if part.any():
                yield pd.DataFrame({"slice": [start // _SLICE_BYTES], "once": [part.tobytes()],
                                    "more": [more[start:start + _SLICE_BYTES].tobytes()]})
    return build


def _merge_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the tasks' filters slice by slice; rows arrive sorted by slice."""
    current, once, more = None, None, None
    for batch in batches:
        for number, a, b in zip(batch["slice"], batch["once"], batch["more"]):
            a, b = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
            if number != current:
                if current is not None:
                    yield pd.DataFrame({"slice": [current], "more": [more.tobytes()]})
                current, once, more = number, a, b
            else:
                more = more | b | (once & a)
                once = once | a
    if current is not None:
        yield pd.DataFrame({"slice": [current], "more": [more.tobytes()]})


def _repeated_filter(hashes: DataFrame, rows: int, max_bytes: int) -> np.ndarray:
    """Filter of all hashes that may occur more than once; at most ``max_bytes`` long."""
    wanted = 1 << max(rows * _BITS_PER_ROW, _SLICE_BYTES * 8).bit_length()
    bits = min(wanted, 1 << ((max_bytes * 8).bit_length() - 1), 1 << 32)
    merged = (hashes.mapInPandas(_filters_of_task(bits), "slice int, once binary, more binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInPandas(_merge_slices, "slice int, more binary"))
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        start = row["slice"] * _SLICE_BYTES
        part = np.frombuffer(row["more"], dtype=np.uint8)
        found[start:start + len(part)] = part
    return found


def _hash_ranges(rows: int, max_bytes: int) -> list[Column]:
    """Conditions that share out all hashes so that a filter can tell each range's rows apart."""
    count = max(1, -(-rows * _LEAST_BITS_PER_ROW // (8 * max_bytes)))
    bounds = [(i << 64) // count - (1 << 63) for i in range(1, count)]
    hashes = F.col("hash")
    return [(hashes >= low if low is not None else F.lit(True))
            & (hashes < high if high is not None else F.lit(True))
            for low, high in zip([None, *bounds], [*bounds, None])]


def _looked_up(hashed: DataFrame, max_filter_bytes: int) -> DataFrame:
    """``hashed`` with ``may_repeat``: whether another row may have the same digest."""
    spark = hashed.sparkSession
    path = scratch_path(spark, "looked-up-digests")
    for within in _hash_ranges(hashed.count(), max_filter_bytes):
        part = hashed.where(within)
        repeated_bits = spark.sparkContext.broadcast(
            _repeated_filter(part.select("hash"), part.count(), max_filter_bytes))

        @F.pandas_udf("boolean")
        def may_repeat(hashes: pd.Series) -> pd.Series:
            bits = repeated_bits.value
            places = _positions(hashes.to_numpy(), len(bits) * 8)
            found = (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1
            return pd.Series(found.reshape(2, -1).all(axis=0))

        part.select("id", "digest", may_repeat("hash").alias("may_repeat")).write.mode("append").parquet(path)
        repeated_bits.destroy()
    return spark.read.parquet(path)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Per row of ``docs`` the group of equal texts it belongs to.

    Returns ``id_column``, ``keep_id`` (largest id of the group),
    ``group_size`` (rows of the group), ``kept`` (whether this row is the one
    that stays) and ``digest`` (SHA-256 of the text in UTF-8, 32 bytes).  A
    null text counts as empty.  Rows that repeat both id and text are the
    same document and share its fate.  A null id never wins against another
    id.  Other columns of ``docs`` are ignored.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256))
    hashed = stored(docs.select(F.col(id_column).alias("id"), digest.alias("digest"))
                    .withColumn("hash", F.xxhash64("digest")).sortWithinPartitions("hash"), "text-digests")
    looked_up = _looked_up(hashed, max_filter_bytes)
    suspects = looked_up.where("may_repeat").select("id", "digest")
    groups = stored(suspects.groupBy("digest")
                    .agg(F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep_id"))
                    .where("group_size > 1"), "duplicate-groups")
    shuffled = suspects.join(groups, "digest", "left").select(
        "id", F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "digest")
    straight = looked_up.where("NOT may_repeat").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return (shuffled.unionByName(straight)
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))
