"""Benchmark passages in training documents, found by winnowing.

From every run of overlapping word k-grams the smallest hash of each sliding
window is kept as a fingerprint.  Two texts that share a span as long as the
guarantee (``SPAN_WORDS``) share all k-grams of one window, and therefore its
fingerprint, at the same place of the span.  Fingerprints of documents and
benchmark items are joined, and every hit is extended word by word: only
spans whose words really agree count.

Everything is built from DataFrame functions.  The benchmark's fingerprints
are broadcast while they are few; a larger benchmark joins the documents'
fingerprints by hash, without their texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored

SPAN_WORDS = 10
GRAM_WORDS = 5
#: Broadcast at most so many fingerprints, each with its surrounding words.
MOST_BROADCAST_PRINTS = 200_000
_WINDOW = SPAN_WORDS - GRAM_WORDS + 1
_PLACE_BITS = 28
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What lies between words: all of ASCII but digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words_any_case(text: Column) -> Column:
    """Splitting is several times faster than extracting every word."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _words(text: Column) -> Column:
    return _words_any_case(F.translate(text, _CAPITALS, _SMALL))


def _row_key() -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64("id", "text")


def _places(count: Column) -> Column:
    """1 to ``count``; empty where there is none."""
    return F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _winnowed(texts: DataFrame) -> DataFrame:
    """``texts`` with one row per fingerprint of ``words``: its ``gram`` hash and ``place``.

    Hash and place are packed into one number, so the smallest number of a
    window names both; equal k-grams are told apart by their place.
    """
    count = F.size("words")
    hashes = F.transform(_places(count - (GRAM_WORDS - 1)), lambda i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.slice("words", i, GRAM_WORDS)), _PLACE_BITS + 1),
        _PLACE_BITS).bitwiseOR(i.cast("long")))
    least = F.array_distinct(F.transform(
        _places(F.size("hashes") - (_WINDOW - 1)),
        lambda i: F.array_min(F.slice("hashes", i, _WINDOW))))
    return (texts.withColumn("hashes", hashes).withColumn("print", F.explode(least)).drop("hashes")
            .withColumn("gram", F.shiftright("print", _PLACE_BITS))
            .withColumn("place", F.col("print").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int"))
            .drop("print"))


def _item_prints(items: DataFrame) -> DataFrame:
    """Fingerprints of the benchmark texts with the words around them.

    ``around`` starts ``_WINDOW - 1`` words before the k-gram; null stands
    for words beyond the ends.
    """
    beyond = F.array_repeat(F.lit(None).cast("string"), _WINDOW - 1)
    return _winnowed(items).select(
        "gram", "item",
        F.slice(F.concat(beyond, "words", beyond), F.col("place"), SPAN_WORDS + _WINDOW - 1)
        .alias("around"))


def _extended() -> Column:
    """First places of the shared spans around a hit, as an array."""
    found = [F.when((F.col("place") > back)
                    & (F.slice("words", F.greatest(F.col("place") - back, F.lit(1)), SPAN_WORDS)
                       == F.slice("around", _WINDOW - back, SPAN_WORDS)),
                    F.col("place") - back) for back in range(_WINDOW)]
    return F.array_compact(F.array(*found))


def _long_spans(texts: DataFrame, items: DataFrame) -> DataFrame:
    prints = stored(_item_prints(items.where(F.size("words") >= SPAN_WORDS)), "item-fingerprints")
    if prints.count() <= MOST_BROADCAST_PRINTS:
        hits = _winnowed(texts).join(F.broadcast(prints), "gram")
    else:
        narrow = _winnowed(texts).select("id", "key", "gram", "place").join(prints, "gram")
        hits = narrow.alias("n").join(texts.alias("t"), (F.col("n.key") == F.col("t.key"))
                                      & F.col("n.id").eqNullSafe(F.col("t.id"))).select(
            "n.id", "n.key", "place", "item", "around", "words")
    return (hits.select("id", "key", "item", F.explode(_extended()).alias("first"))
            .withColumn("last", F.col("first") + SPAN_WORDS - 1))


def _run_of(length: int):
    return lambda i: F.struct(i.alias("first"), F.slice("words", i, length).alias("run"))


def _short_items(texts: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Occurrences of items too short for a span, one table for each length in use."""
    lengths = [row[0] for row in items.select(F.size("words").alias("n"))
               .where(F.col("n").between(1, SPAN_WORDS - 1)).distinct().collect()]
    found = []
    for n in sorted(lengths):
        whole = items.where(F.size("words") == n).select("item", F.col("words").alias("run"))
        runs = F.transform(_places(F.size("words") - (n - 1)), _run_of(n))
        found.append(texts.select("id", "key", F.inline(runs)).join(whole, "run")
                     .select("id", "key", "item", "first",
                             (F.col("first") + n - 1).alias("last")))
    return found


def _covered() -> Column:
    """Number of places inside the union of ``spans``, sorted by their first place."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort("spans"), start, lambda seen, span: F.struct(
        F.greatest(seen["end"], span["last"]).alias("end"),
        (seen["total"] + F.greatest(F.lit(0), span["last"] - F.greatest(
            seen["end"], span["first"] - 1))).alias("total")), lambda seen: seen["total"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share a span with a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  A span is ``SPAN_WORDS`` consecutive words of an item, or a
    whole item of fewer.  Returns ``id``, ``key`` (hash of id and text),
    ``n_hit`` (words inside such spans), ``spans`` (their first and last
    places, from 1) and ``items`` (distinct item ids, sorted as strings).
    Null and wordless texts share nothing; items with a null id hit words
    but are not named.  Equal items are searched once.
    """
    items = stored(benchmark.select("item_id", _words(F.col("text")).alias("words"))
                   .where(F.size("words") > 0)
                   .withColumn("item", F.xxhash64("words")), "benchmark-words")
    distinct = items.groupBy("item").agg(F.first("words").alias("words"))
    texts = (docs.select(F.col("doc_id").alias("id"), "text")
             .select("id", _row_key().alias("key"), _words(F.col("text")).alias("words")))
    found = reduce(DataFrame.unionByName, _short_items(texts, distinct),
                   _long_spans(texts, distinct))
    hits = stored(found.distinct(), "benchmark-hits")
    spans = (hits.groupBy("id", "key", "first").agg(F.max("last").alias("last"))
             .groupBy("id", "key").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    named = (hits.select("id", "key", "item").distinct()
             .join(items.select("item", F.col("item_id").cast("string")).distinct(), "item")
             .groupBy("id", "key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (spans.alias("s").join(named.alias("n"), (F.col("s.key") == F.col("n.key"))
                                  & F.col("s.id").eqNullSafe(F.col("n.id")))
            .select("s.id", "s.key", _covered().alias("n_hit"), "spans", "items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and the ``items`` it shares spans with."""
    hits = stored(benchmark_hits(docs, benchmark), "contaminated")
    count = F.size(_words_any_case(F.col("text"))).cast("long")
    all_rows = (docs.select(F.col("doc_id").alias("id"), "text")
                .select("id", _row_key().alias("key"), count.alias("n_words")))
    return (all_rows.alias("d").join(hits.alias("h"), (F.col("d.key") == F.col("h.key"))
                                     & F.col("d.id").eqNullSafe(F.col("h.id")), "left")
            .select(F.col("d.id").alias("doc_id"), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a span with the benchmark, columns unchanged."""
    hits = stored(benchmark_hits(docs, benchmark).select(F.struct("id", "key").alias("_hit")),
                  "contaminated")
    key = F.xxhash64(docs["doc_id"], docs["text"])
    return docs.join(hits, (key == F.col("_hit.key"))
                     & docs["doc_id"].eqNullSafe(F.col("_hit.id")), "left_anti")
