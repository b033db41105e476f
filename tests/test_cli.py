"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from grainkeeper.cli import main
from grainkeeper.jobs import discover_jobs


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())


def test_run_prints_or_writes_job_output(spark, sample, tmp_path, capsys):
    assert main(["run", "top_duplicate_ids", str(sample)]) == 0
    assert "occurrences" in capsys.readouterr().out
    assert (
        main(
            ["run", "top_duplicate_ids", str(sample), "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


@pytest.mark.parametrize(("key", "exit_code"), [("plan_id", 0), ("account_id", 1)])
def test_check_exit_code_indicates_fan_out(spark, sample, key, exit_code):
    assert main(["check", str(sample / "account_plans.parquet"), key]) == exit_code
