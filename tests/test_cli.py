"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import contextlib
import io

from clinstar.__main__ import jobs, main


def test_every_job_is_listed_with_a_description():
    registry = jobs()
    assert "top_utilisers" in registry and "etl_run" in registry
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    lines = out.getvalue().splitlines()
    assert len(lines) == len(registry)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_running_a_job_writes_its_result(spark):
    import tempfile

    from tests.conftest import data_dir
    out = tempfile.mkdtemp(prefix="cli-") + "/top_cities"
    assert main(["top_cities", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["city", "count"] and written.count() == 5


def test_text_feeds_are_read_in_the_format_given(spark):
    import tempfile

    from clinstar.sources import warehouse as wh
    from clinstar.sources.feeds import ENCOUNTERS_FORMAT, FORMAT, Feeds
    from tests.conftest import data_dir
    folder = tempfile.mkdtemp(prefix="cli-")
    wh.write_csv(Feeds.open(spark, data_dir("sf0.001")).patients, f"{folder}/patients.csv")
    try:
        assert main(["top_cities", folder, "--format", "csv", "--encounters-format", "jsonl",
                     "--out", f"{folder}/out"]) == 0
        assert Feeds.open(spark, folder).formats["encounters"] == "jsonl"
    finally:
        spark.conf.unset(FORMAT)
        spark.conf.unset(ENCOUNTERS_FORMAT)
    assert spark.read.parquet(f"{folder}/out").count() == 5
