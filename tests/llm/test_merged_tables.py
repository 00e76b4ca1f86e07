"""Tables that grow with the corpus are merged: broadcast, they would fill the driver's memory."""

from __future__ import annotations

import corpus_pipeline
from clinstar.llm import near_duplicates
from clinstar.sources.scratch import stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_near_copies_are_found_without_broadcasts(spark, monkeypatch):
    plans = []

    def noted(df, purpose):
        plans.append(_plan(df))
        return stored(df, purpose)

    monkeypatch.setattr(near_duplicates, "stored", noted)
    docs = spark.createDataFrame([(i, f"made up text {i % 7}") for i in range(30)],
                                 "doc_id long, text string")
    plans.append(_plan(near_duplicates.near_duplicate_groups(docs)))
    marks = docs.select(docs.doc_id.alias("fingerprint"))
    plans.append(_plan(near_duplicates.fingerprint_links(marks)))
    plans.append(_plan(corpus_pipeline.keep_one_of_each_group(spark, docs, "")))
    assert sum("SortMergeJoin" in plan for plan in plans) >= 5
    assert not any("Broadcast" in plan for plan in plans)
