"""Exact duplicates of a corpus too large for one filter.  All texts are made up for the test."""

from __future__ import annotations

from clinstar.llm import exact_duplicates


def test_ranges_cover_every_hash_once(spark):
    hashes = [-(1 << 63), -1, 0, 1, (1 << 63) - 1, *((i << 64) // 7 - (1 << 63) for i in range(1, 7))]
    frame = spark.createDataFrame([(h,) for h in hashes], "hash long")
    ranges = exact_duplicates._hash_ranges(7 * 16 * 8 // 4, 16)
    assert len(ranges) == 7
    found = [r.hash for within in ranges for r in frame.where(within).collect()]
    assert sorted(found) == sorted(hashes)


def test_few_single_texts_shuffle_whatever_the_number_of_rows(spark):
    texts = [f"text {i}" for i in range(2_000)] + ["copy"] * 500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    hashed = docs.selectExpr("doc_id AS id", "unhex(sha2(text, 256)) AS digest").selectExpr(
        "*", "xxhash64(digest) AS hash")
    looked_up = exact_duplicates._looked_up(hashed, max_filter_bytes=256)
    assert looked_up.count() == 2_500
    assert looked_up.where("may_repeat AND id < 2000").count() < 800
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept)
             for r in exact_duplicates.duplicate_groups(docs, max_filter_bytes=256).collect()}
    assert found == {i: (i, 1, True) if i < 2_000 else (2_499, 500, i == 2_499) for i in range(2_500)}
