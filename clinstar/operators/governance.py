"""Information governance: pseudonymised and anonymised extracts, and record previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Direct identifiers removed from a pseudonymised patient extract.
DIRECT_IDENTIFIERS = ("nhs_number", "title", "first_name", "last_name", "address_line1",
                      "postcode", "phone", "email", "nok_name", "nok_phone")


def keyed_token(value, secret: str):
    """Lower-case hex SHA-256 of ``secret`` followed by the value; null stays null.

    Equal values give equal tokens, so pseudonymised tables still join; the
    secret stops anyone from rebuilding tokens for the small space of valid
    ten-digit numbers.
    """
    text = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(F.lit(secret), text.cast("string")), 256)


def pseudonymise(patients: DataFrame, secret: str,
                 keep: tuple[str, ...] = ("patient_id", "age", "gender", "city",
                                          "registration_date")) -> DataFrame:
    """Replace the patient number by a keyed token and drop direct identifiers."""
    kept = [c for c in keep if c not in DIRECT_IDENTIFIERS]
    return patients.select(kept[0], keyed_token("nhs_number", secret).alias("token"), *kept[1:])


def research_extract(patients: DataFrame, encounters: DataFrame, secret: str,
                     k: int = 5) -> DataFrame:
    """Encounters of people who share age band, gender and city with at least ``k - 1`` others.

    People are patient numbers, described by the smallest patient id that has
    the number; null is a value like any other.  Encounters (numbers already
    repaired) of withheld and unknown people are left out, and documents that
    repeat an encounter id count once.
    """
    groups = ["age_band", "gender", "city"]
    first = F.min(F.struct("patient_id", "age", "gender", "city")).alias("p")
    people = (patients.where(F.col("nhs_number").isNotNull()).groupBy("nhs_number").agg(first)
              .select("nhs_number", (F.floor(F.col("p.age") / 10) * 10).cast("int").alias("age_band"),
                      "p.gender", "p.city"))
    shared = (people.groupBy(*groups).count().where(F.col("count") >= k)
              .select(*(F.col(g).alias(f"_{g}") for g in groups)))
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    released = people.join(shared, same, "left_semi")
    columns = ["nhs_number", F.trunc("encounter_date", "month").alias("month"), "encounter_type",
               "department", F.col("primary_diagnosis.icd10_code").alias("icd10_code")]
    once = (encounters.select("encounter_id", F.struct(*columns).alias("e"))
            .groupBy("encounter_id").agg(F.min("e").alias("e")).select("e.*"))
    return once.join(released, "nhs_number").select(
        keyed_token("nhs_number", secret).alias("token"), *groups, "month", "encounter_type",
        "department", "icd10_code")


def preview(df: DataFrame, feed: str, id_col: str, n: int = 5,
            version: str | None = None) -> DataFrame:
    """The ``n`` rows with the smallest id, each as JSON text with nulls kept.

    Rows that share an id come in the order of their ``version`` column.
    """
    order = [F.col(c).asc_nulls_last() for c in (id_col, version) if c]
    first = df.orderBy(*order).limit(n)
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                       {"ignoreNullFields": "false"})
    return first.select(F.lit(feed).alias("feed"), F.col(id_col).cast("string").alias("id"),
                        record.alias("record"))


def feed_preview(feeds: dict[str, tuple], n: int = 5) -> DataFrame:
    """``preview`` of every feed, given as (table, id column, version column if any), unioned."""
    parts = [preview(df, name, id_col, n, *version)
             for name, (df, id_col, *version) in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
