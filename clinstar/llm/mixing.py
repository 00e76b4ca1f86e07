"""Mixing sources to target weights with hash thresholds.

Every source gets a target number of words; a document is taken whole, zero
or more times.  All documents of a source are taken as often as its target
holds the source completely, and the rest of the target is filled with the
documents whose hash lies below a threshold.

The threshold is found without sorting: sizes are summed by source and hash
bucket, the bucket in which the running total passes the budget is the
boundary, and only its documents are summed again by the next digits of
their hash, until the boundary is a single hash value.  Each step aggregates
in the tasks before the shuffle and leaves at most ``2**12`` sums per
source, so a source that holds most of the corpus costs no more than others.
Thresholds are nested: a larger target for a source only adds documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstar.operators.keys import dense_keys
from clinstar.sources.scratch import stored

MOST_REPEATS = 3
_DIGIT_BITS = 12
_DIGITS = 4
WORD = r"[^\x20\x09-\x0D]+"


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the LONG column ``size``: words between ASCII white space, 0 for null."""
    words = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD))
    return docs.withColumn("size", words.cast("long"))


def cyclic_weights(sized: DataFrame, cycle: tuple[int, ...] = (1, 2, 3),
                   source_column: str = "source") -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating ``cycle``."""
    sources = sized.select(F.col(source_column).alias("source")).distinct()
    place = F.pmod(F.col("place") - 1, F.lit(len(cycle))).cast("int")
    table = F.array(*(F.lit(float(w)) for w in cycle))
    return dense_keys(sources, ["source"], "place").select("source",
                                                           F.get(table, place).alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source its ``source_size`` and the ``target`` it is to contribute.

    The total of all sizes is shared out by weight.  No target exceeds
    ``most_repeats`` times the source's size; what a source can't take is
    shared among the others by weight, until none is above.  A source
    without a weight gets nothing.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    table = stored(sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")),
                              "left")
                   .select("s.source", "source_size",
                           F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
                   .withColumn("place", F.xxhash64("source")), "source-sizes")
    limit = F.col("source_size") * F.lit(float(most_repeats))
    total, share, full = table.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        above = limit < F.col("weight") * F.lit(share)
        taken, free, now_full = table.agg(
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(above, 1))).first()
        if now_full == full or free == 0:
            break
        share, full = (total - taken) / free, now_full
    return table.select("source", "source_size",
                        F.least(limit, F.col("weight") * F.lit(share)).alias("target"))


def _hash_of(id_column: str):
    return F.shiftrightunsigned(F.xxhash64(id_column), 64 - _DIGITS * _DIGIT_BITS)


def mixing_plan(sized: DataFrame, targets: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per source ``repeats`` of all its documents and the hash ``cut`` for the rest.

    Documents whose hash is below ``cut`` are taken once more.  The cut lies
    on the side of the boundary document that comes nearer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    plan = stored(targets.withColumn("repeats", F.coalesce(whole, F.lit(0)).cast("long"))
                  .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
                  .withColumn("prefix", F.lit(0).cast("long"))
                  .withColumn("below", F.lit(0).cast("long"))
                  .withColumn("last", F.lit(0).cast("long")), "mixing-plan")
    hashed = sized.select(F.col("source").alias("from"), "size", _hash_of(id_column).alias("hash"))
    for level in range(1, _DIGITS + 1):
        rest = (_DIGITS - level) * _DIGIT_BITS
        inside = (F.col("from").eqNullSafe(F.col("source"))
                  & (F.shiftright("hash", rest + _DIGIT_BITS) == F.col("prefix")))
        sums = (hashed.join(plan.select("source", "prefix"), inside)
                .groupBy("source", F.shiftright("hash", rest).alias("bucket"))
                .agg(F.sum("size").alias("words")))
        # At most 2**12 sums for each source.
        so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)
        running = sums.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        at = running.alias("r").join(plan.alias("p"),
                                     F.col("r.source").eqNullSafe(F.col("p.source")))
        edge = (at.where(F.col("below") + F.col("before") <= F.col("budget"))
                .groupBy("p.source")
                .agg(F.max(F.struct("bucket", "before", "words")).alias("edge")))
        plan = stored(plan.alias("p").join(edge.alias("e"),
                                           F.col("p.source").eqNullSafe(F.col("e.source")), "left")
                      .select("p.source", "source_size", "target", "repeats", "budget",
                              F.coalesce("edge.bucket", F.shiftleft("prefix", _DIGIT_BITS))
                              .alias("prefix"),
                              (F.col("below") + F.coalesce("edge.before", F.lit(0))).alias("below"),
                              F.coalesce("edge.words", F.lit(0)).alias("last")), "mixing-plan")
    nearer = (F.col("below") + F.col("last") - F.col("budget")) < (F.col("budget") - F.col("below"))
    return plan.select("source", "source_size", "target", "repeats",
                       (F.col("prefix") + nearer.cast("long")).alias("cut"))


def take_copies(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id",
                source_column: str = "source") -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each row, by filter alone.

    Also adds ``source_size`` and ``target``.  Columns of ``docs`` with these
    names are replaced.  The choice depends on a document's id only, so
    reruns agree, and rows that repeat an id are taken alike.
    """
    chosen = plan.select(F.struct("source", "source_size", "target", "repeats", "cut")
                         .alias("_plan"))
    once_more = (_hash_of(id_column) < F.col("_plan.cut")).cast("long")
    return (docs.join(chosen, F.col(source_column).eqNullSafe(F.col("_plan.source")))
            .withColumns({"copies": F.col("_plan.repeats") + once_more,
                          "source_size": F.col("_plan.source_size"),
                          "target": F.col("_plan.target")})
            .drop("_plan"))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3),
                most_repeats: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and the plan that mixes their sources by cyclic weights.

    Returns (``doc_id``, ``source``, ``size``) and the plan for
    ``take_copies``.  An empty table gives an empty plan; texts without words
    weigh nothing and follow their hash.
    """
    sized = stored(word_counts(docs.select("doc_id", "source", "text"))
                   .select("doc_id", "source", "size"), "word-counts")
    targets = source_targets(sized, cyclic_weights(sized, cycle), most_repeats)
    return sized, mixing_plan(sized, targets)
