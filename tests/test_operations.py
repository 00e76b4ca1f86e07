"""Operational reports against their reference SQL."""

from __future__ import annotations

import pytest

from clinstar.operators import operations
from clinstar.plans import operations as operation_jobs
from clinstar.sources.feeds import Feeds
from tests.conftest import assert_matches_sql, data_dir

CASES = [(getattr(operation_jobs, n[:-4].lower()), getattr(operation_jobs, n))
         for n in dir(operation_jobs) if n.endswith("_SQL")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_repeat_tests_balanced_path(spark):
    lab = Feeds.open(spark, data_dir("odd")).typed("lab_results")
    assert_matches_sql(operations.lab_repeat_tests(lab, force_hot=True),
                       operation_jobs.LAB_REPEAT_TESTS_SQL, data_dir("odd"))


def test_follow_up_balanced_path(spark):
    f = Feeds.open(spark, data_dir("odd"))
    got = operations.abnormal_result_follow_up(f.typed("lab_results"), f.typed("encounters"),
                                               force_hot=True)
    assert_matches_sql(got, operation_jobs.ABNORMAL_RESULT_FOLLOW_UP_SQL, data_dir("odd"))
