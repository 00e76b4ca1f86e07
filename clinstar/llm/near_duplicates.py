"""Near duplicates by SimHash, found through anchor points of a covering code.

Every text becomes a 64-bit fingerprint: word shingles vote on each bit with
the bits of their hash, so similar texts differ in few bits.  Two
fingerprints link when they differ in at most ``max_bits`` bits.

To find the links without comparing all pairs, a fingerprint is cut into
blocks, one more than half of ``max_bits``, so that linked fingerprints
differ in at most one bit in one of them.  Each block is covered by a
Hamming code: every word of the block lies within one bit of exactly one
code word, its anchor.  A fingerprint is replicated to all anchors within
covering radius plus threshold, that is two bits, and its partners wait at
their own anchor.  Both meet there for certain, and only fingerprints at one
anchor are compared.

Equal fingerprints are merged first, so copies never form pairs.  The
distinct fingerprints within reach of one another are limited by the
geometry of the bits, not by the size of the corpus.  Their tables do grow
with it, so they are merged and never broadcast by way of the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.operators.components import connected_components
from clinstar.sources.scratch import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
_HASH_SEED = 42
_BLOCK_OF_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; 0 without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and
    a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK_OF_SHINGLES):
        votes += np.unpackbits(hashes[start:start + _BLOCK_OF_SHINGLES], axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_column`` and the LONG ``fingerprint`` of every row of ``docs``."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_column).alias(id_column), simhash(text_column).alias("fingerprint"))


class _HammingBlock:
    """Anchors of one block: the low ``2**checks - 1`` bits after a shift."""

    def __init__(self, shift: int, checks: int):
        self.shift, self.length = shift, (1 << checks) - 1
        #: For each parity check, the positions (from 1) whose number has that bit.
        self.checks = [sum(1 << (p - 1) for p in range(1, self.length + 1) if p >> c & 1)
                       for c in range(checks)]

    def word(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, self.shift).bitwiseAND(F.lit((1 << self.length) - 1))

    def syndrome(self, word: Column) -> Column:
        """Number of the position in which ``word`` differs from its code word; 0 for none."""
        parts = [F.shiftleft(F.bit_count(word.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)), c)
                 for c, mask in enumerate(self.checks)]
        total = parts[0]
        for part in parts[1:]:
            total = total.bitwiseOR(part)
        return total

    def _patterns(self) -> list[list[int]]:
        """For each syndrome, the changes of at most two bits that lead to a code word."""
        found: list[list[int]] = [[0]] + [[1 << (s - 1)] for s in range(1, self.length + 1)]
        for i in range(1, self.length + 1):
            for j in range(i + 1, self.length + 1):
                found[i ^ j].append(1 << (i - 1) | 1 << (j - 1))
        return found

    def anchor(self, word: Column) -> Column:
        """The code word within one bit."""
        s = self.syndrome(word)
        flip = F.when(s == 0, F.lit(0).cast("long")).otherwise(
            F.element_at(F.array(*(F.lit(1 << p).cast("long") for p in range(self.length))),
                         F.greatest(s, F.lit(1))))
        return word.bitwiseXOR(flip)

    def anchors_in_reach(self, word: Column) -> Column:
        """All code words within two bits, as an array."""
        table = F.array(*(F.array(*(F.lit(p).cast("long") for p in row))
                          for row in self._patterns()))
        return F.transform(F.element_at(table, self.syndrome(word) + 1),
                           lambda change: word.bitwiseXOR(change))


def _blocks(max_bits: int) -> list[_HammingBlock]:
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    count = max_bits // 2 + 1
    checks = ((64 // count) + 1).bit_length() - 1
    return [_HammingBlock(i * (64 // count), min(checks, 5)) for i in range(count)]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct LONG ``fingerprint`` values that link."""
    home, reach = [], []
    for number, block in enumerate(_blocks(max_bits)):
        word = block.word(F.col("fingerprint"))
        home.append(F.struct(F.lit(number).alias("block"), block.anchor(word).alias("anchor")))
        reach.append(F.struct(F.lit(number).alias("block"),
                              block.anchors_in_reach(word).alias("anchors")))
    waiting = distinct.select(F.col("fingerprint").alias("a"), F.inline(F.array(*home)))
    visiting = (distinct.select(F.col("fingerprint").alias("b"), F.inline(F.array(*reach)))
                .select("b", "block", F.explode("anchors").alias("anchor")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (waiting.join(visiting.hint("merge"), ["block", "anchor"]).where((F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``id_column``, LONG ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_bits`` differing bits, the row's own id included.  Texts that
    are null, empty or white space have fingerprint 0 and link like any
    other.  Rows with a null id keep their fingerprint and lend no id to
    their component; repeated rows are returned as often as they occur.
    """
    marked = stored(fingerprints(docs, id_column, text_column, shingle_words)
                    .withColumnRenamed(id_column, "id"), "fingerprints")
    smallest = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least")),
                      "distinct-fingerprints")
    found = connected_components(fingerprint_links(smallest.select("fingerprint"), max_bits),
                                 "a", "b").withColumnRenamed("node", "fingerprint")
    # A fingerprint without links is a component of its own.
    owned = stored(smallest.join(found.hint("merge"), "fingerprint", "left")
                   .withColumn("component", F.coalesce("component", "fingerprint")), "owned")
    least = stored(owned.groupBy("component").agg(F.min("least").alias("component_id")), "least")
    named = stored(owned.join(least.hint("merge"), "component").select("fingerprint", "component_id"), "named")
    return (marked.join(named.hint("merge"), "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
