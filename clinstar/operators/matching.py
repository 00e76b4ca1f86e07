"""Records that probably describe one person, in spite of typing errors.

Two records are compared when they agree in two of four fields: first name,
last name, date of birth and postcode.  Of the birth date the month is used
as well, so that common names alone don't bring records together.  Each field
of a pair is then equal, close (one typing error apart), different or
missing.

How much these levels say is learned from the pairs themselves, by
expectation maximisation: pairs are taken as a mixture of one person's and
two people's records, with level frequencies of their own.  Only the number
of pairs of each pattern of levels reaches the driver, at most 256 rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored

FIELDS = ("first_name", "last_name", "date_of_birth", "postcode")
_DIFFERENT, _CLOSE, _EQUAL, _MISSING = range(4)
_STEPS = 200
#: Where learning starts: how often a field is different, close and equal in records of one
#: person, and of two people who were compared.
_ONE_PERSON, _TWO_PEOPLE = (0.05, 0.35, 0.6), (0.5, 0.05, 0.45)


def _plain(field: str) -> Column:
    """Text in lower case without white space around it; blank text is missing."""
    text = F.lower(F.regexp_replace(F.col(field).cast("string"), r"^\s+|\s+$", ""))
    return F.when(F.length(text) > 0, text)


def _level(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    if field == "date_of_birth":
        close = F.substring(a, 1, 7) == F.substring(b, 1, 7)
    else:
        letters = lambda text: F.array_sort(F.split(text, ""))
        edits = F.levenshtein(a, b, 2)
        # Two neighbours that changed places count as one error.
        close = (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & (letters(a) == letters(b)))
    return (F.when(a.isNull() | b.isNull(), _MISSING).when(a == b, _EQUAL)
            .when(close, _CLOSE).otherwise(_DIFFERENT))


def compared_pairs(records: DataFrame, id_column: str = "patient_id") -> DataFrame:
    """Pairs (``id_a`` before ``id_b``) that agree in two fields, with the ``levels`` of all four."""
    plain = stored(records.groupBy(F.col(id_column).alias("id")).agg(
        F.min(F.struct(*(_plain(f).alias(f) for f in FIELDS))).alias("r")).select("id", "r.*"),
        "plain-records")
    first, last, birth, postcode = (F.col(f) for f in FIELDS)
    month = F.substring(birth, 1, 7)
    blocks = [(first, last, month), (first, postcode, month), (last, postcode, month),
              (first, birth), (last, birth), (postcode, birth)]
    # A key with a missing part is null and meets nothing.
    keys = F.array(*(F.concat(F.lit(f"{i}"), *(F.concat(F.lit("\x1f"), part) for part in parts))
                     for i, parts in enumerate(blocks)))
    keyed = stored(plain.select("id", F.explode(F.array_compact(keys)).alias("key")), "record-keys")
    pairs = (keyed.select("key", F.col("id").alias("id_a"))
             .join(keyed.select("key", F.col("id").alias("id_b")), "key")
             .where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct())
    side = lambda name: plain.select(F.col("id").alias(f"id_{name}"), F.struct(*FIELDS).alias(name))
    return (pairs.join(side("a"), "id_a").join(side("b"), "id_b")
            .select("id_a", "id_b", F.array(*(_level(f) for f in FIELDS)).alias("levels")))


def chances(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each pattern of levels (a row) the chance that its pairs are one person.

    A missing field says nothing.  Compared pairs were chosen for what they
    have in common, so agreement looks frequent among them; a pattern therefore
    has at least the chance of every one that agrees less.
    """
    one, two = (np.tile(start, (len(FIELDS), 1)) for start in (_ONE_PERSON, _TWO_PEOPLE))
    share, told = 0.1, patterns != _MISSING

    def likelihood(levels: np.ndarray) -> np.ndarray:
        of = np.take_along_axis(levels.T, np.where(told, patterns, 0), axis=0)
        return np.where(told, of, 1.0).prod(axis=1)

    for _ in range(_STEPS):
        mine, other = share * likelihood(one), (1 - share) * likelihood(two)
        chance = mine / (mine + other)
        share = np.clip((chance * counts).sum() / counts.sum(), 1e-6, 1 - 1e-6)
        for levels, weight, start in ((one, chance * counts, _ONE_PERSON),
                                      (two, (1 - chance) * counts, _TWO_PEOPLE)):
            for level in range(_MISSING):
                # The start counts as one more pair, which keeps unseen levels possible.
                levels[:, level] = ((patterns == level) * weight[:, None]).sum(axis=0) + start[level]
            levels /= levels.sum(axis=1, keepdims=True)
    agrees_more = ((patterns[:, None] >= patterns[None]).all(axis=2)
                   & (told[:, None] == told[None]).all(axis=2))
    return np.where(agrees_more, chance[None], 0).max(axis=1)


def probable_duplicates(records: DataFrame, id_column: str = "patient_id",
                        least: float = 0.5) -> DataFrame:
    """Pairs of records that are one person with a ``probability`` of ``least`` or more.

    Rows that repeat an id count once.
    """
    pairs = stored(compared_pairs(records, id_column), "compared-pairs")
    found = pairs.groupBy("levels").count().collect()
    if not found:
        return pairs.select("id_a", "id_b", F.lit(0.0).alias("probability"))
    chance = chances(np.array([r["levels"] for r in found]), np.array([r["count"] for r in found]))
    known = records.sparkSession.createDataFrame(
        [(r["levels"], float(c)) for r, c in zip(found, chance)], "levels array<int>, probability double")
    return (pairs.join(F.broadcast(known.where(F.col("probability") >= least)), "levels")
            .select("id_a", "id_b", "probability"))
