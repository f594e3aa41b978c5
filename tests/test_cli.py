"""The command-line runner stores a job's result as Parquet."""

from __future__ import annotations

import tempfile

import pytest

from sunfleet import __main__ as cli
from sunfleet.__main__ import main
from sunfleet.plans import jobs


def test_runner_writes_the_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="sunfleet-cli-") + "/summary"
    main(["daily_plant_summary", "--data", small_dir, "--out", out, "--day", "2025-05-28"])
    stored = spark.read.parquet(out)
    assert stored.columns[:2] == ["plant_no", "warn_id"] and stored.count() > 0


def test_any_parameter_can_be_set():
    given = cli.parameters(jobs.list_files, ["type_=月報", "year=2024", "month="])
    assert given == {"type_": "月報", "year": 2024, "month": None}
    assert cli.parameters(jobs.search_sites, ["word=光電", "size=5"]) == {"word": "光電", "size": 5}
    with pytest.raises(SystemExit):
        cli.parameters(jobs.capacity_report, ["year=2024"])
