"""Physical plans: native execution only, no pair explosions, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from clinstar.plans import (analytics, approx, bookings, care, clinical, current, etl, governance,
                            incremental, operations, pathways, quality, risk, star, streams)
from tests.conftest import data_dir

MODULES = (analytics, approx, bookings, care, clinical, current, etl, governance, incremental,
           operations, pathways, quality,
           risk, star, streams)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _jobs():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if (list(signature.parameters)[:2] == ["spark", "source_dir"]
                    and signature.return_annotation == "DataFrame"):
                found.append((name, fn))
    return found


JOBS = _jobs()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_is_native_and_pair_free(spark, name, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_flagship_reads_only_needed_columns(spark):
    plan = _plan(pathways.top_utilisers(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    patients = [s for s in scans if "patient_id" in s]
    assert patients and "address_line1" not in patients[0] and "email" not in patients[0]
    assert all("clinical_note" not in s for s in scans)


def test_filters_reach_the_scan(spark):
    plan = _plan(analytics.mean_attended_wait(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(attendance_status), EqualTo(attendance_status,Attended)]" \
        in plan


def test_fact_build_reads_only_linked_columns(spark):
    plan = _plan(star.fact_lab_tests(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    lab = [s for s in scans if "test_id" in s]
    assert lab and all(c not in lab[0] for c in ("specimen_type", "laboratory", "unit"))
    # The patient dimension comes from its checkpoint, which holds only its own columns.
    dims = [line for line in plan.splitlines()
            if line.startswith("Arguments:") and "patient_id" in line]
    assert dims and all("address_line1" not in line for line in dims)
