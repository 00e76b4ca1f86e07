"""The incremental load: the same warehouse for any batches, in any order, however often."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinstar.plans import incremental
from clinstar.sources import warehouse as wh
from clinstar.sources.feeds import Feeds
from tests.conftest import assert_matches_sql, data_dir, spark_rows

NAMES = ("patients", "encounters", "lab_results", "appointments")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, folder):
    assert_matches_sql(incremental.incremental_warehouse_load(spark, data_dir(folder)),
                       incremental.INCREMENTAL_WAREHOUSE_LOAD_SQL, data_dir(folder))


def _tables(spark, root):
    return {t: spark.read.parquet(p) for t, p in wh.published_versions(spark, root)[1].items()}


def _links(spark, root):
    return sorted(spark_rows(incremental.linked_activity(_tables(spark, root))), key=repr)


def _keys(spark, root):
    dim = _tables(spark, root)["dim_patient"]
    return {r.patient_id: r.patient_key for r in dim.collect()}


def test_any_order_and_replay_give_the_same_rows_and_keep_keys(spark, monkeypatch):
    feeds = Feeds.open(spark, data_dir("sf0.001"))
    whole = {name: feeds.typed(name) for name in NAMES}
    nothing = {name: df.limit(0) for name, df in whole.items()}
    late = {name: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0)
            for name, df in whole.items()}
    root = tempfile.mkdtemp(prefix="inc-")
    # Activity first, then half of the patients, then everything again.
    incremental.load_batch(spark, whole | {"patients": nothing["patients"]}, "inc_db", root)
    assert all(r[2] is None for r in _links(spark, root))
    incremental.load_batch(spark, nothing | {"patients": late["patients"]}, "inc_db", root)
    some, before = _keys(spark, root), _links(spark, root)

    monkeypatch.setattr(wh, "append_log", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        incremental.load_batch(spark, whole, "inc_db", root)
    monkeypatch.undo()
    assert _links(spark, root) == before

    incremental.load_batch(spark, whole, "inc_db", root)
    keys, rows = _keys(spark, root), _links(spark, root)
    assert some.items() <= keys.items() and len(some) < len(keys)
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))
    assert_matches_sql(incremental.linked_activity(_tables(spark, root)),
                       incremental.INCREMENTAL_WAREHOUSE_LOAD_SQL, data_dir("sf0.001"))
    incremental.load_batch(spark, late, "inc_db", root)
    assert (_keys(spark, root), _links(spark, root)) == (keys, rows)
    diagnoses = _tables(spark, root)["dim_diagnosis"].collect()
    assert sorted(r.diagnosis_key for r in diagnoses) == list(range(1, len(diagnoses) + 1))
