"""Surrogates stay distinct when first draws collide.  All names and numbers are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinstar.llm import surrogates


def test_families_keep_a_surname_of_their_own(spark, monkeypatch):
    # Two syllables leave 32 first surnames for 96 families.
    monkeypatch.setitem(surrogates._SYLLABLES, "latin", ["ba", "de"] * 8)
    families = [f"{a}{b}{c}" for a in ("Tor", "Wil", "Ker", "Hol") for b in "aeiou" for c in
                ("sby", "ton", "wick", "lund", "more")][:96]
    rows = [(2 * i + j, f"Mrs {given} {name} called. Mr {name} left, then {given} {name}.")
            for i, name in enumerate(families) for j, given in enumerate(("Anna", "Berta"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "a key").collect()}
    surnames = []
    for i in range(len(families)):
        found = set()
        for j in (0, 1):
            words = texts[2 * i + j].replace(".", "").replace(",", "").split()
            found |= {words[2], words[5], words[9]}
            assert words[1] == words[8]
        assert len(found) == 1
        surnames += found
    assert len(set(surnames)) == len(families)


def test_exhausted_forms_grow(spark):
    number = F.lit("123-45-6789")
    drawn = spark.range(12).select(F.length(surrogates.surrogate(
        number, F.lit(""), "a key", F.col("id").cast("int"))).alias("n"))
    assert [r.n for r in drawn.collect()] == [11] * 9 + [12, 13, 14]
