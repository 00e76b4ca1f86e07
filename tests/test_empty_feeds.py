"""Every job runs on a drop folder whose feeds have no rows."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from clinstar.plans import (analytics, approx, bookings, care, clinical, current, etl, governance,
                            incremental, operations, pathways, quality, risk, star, streams)
from clinstar.sources.feeds import Feeds
from tests.conftest import data_dir

MODULES = (analytics, approx, bookings, care, clinical, current, etl, governance, incremental,
           operations, pathways, quality,
           star, streams)
SKIP = {"dna_risk_model"}  # a model cannot be fitted without outcomes; tested separately


def _jobs():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name in SKIP:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            if params[:2] == ["spark", "source_dir"] and signature.return_annotation == "DataFrame":
                found.append((name, fn))
    return found


JOBS = _jobs()


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    feeds = Feeds.open(spark, data_dir("odd"))
    for name in Feeds.TABLES:
        feeds.table(name).limit(0).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_empty_feeds(spark, empty_folder, name, job):
    rows = job(spark, empty_folder).collect()
    assert isinstance(rows, list)


def test_rates_on_empty_feeds_are_null(spark, empty_folder):
    r = quality.attendance_rate(spark, empty_folder).first()
    assert (r.attended, r.past, r.pct) == (0, 0, None)
    r = analytics.abnormal_rate_all(spark, empty_folder).first()
    assert (r.abnormal, r.total, r.pct) == (0, 0, None)
    counts = {r.feed: r.row_count for r in quality.extract_counts(spark, empty_folder).collect()}
    assert counts == {"patients": 0, "encounters": 0, "lab_results": 0, "appointments": 0,
                      None: 0}


def test_risk_jobs_exist_outside_the_empty_run():
    assert callable(risk.dna_risk_model)
