"""The command-line runner finds the jobs and writes a job's result."""

from __future__ import annotations

import os

from kestrel.__main__ import jobs, main
from kestrel.runtime import fresh_dir
from tests.conftest import data_dir


def test_jobs_are_discovered():
    found = jobs()
    assert {"item_similarity", "credit_profile_report", "vessel_position_fill", "spam_classifier"} <= set(found)
    assert len(found) >= 70


def test_run_writes_parquet(spark, capsys):
    out = fresh_dir(spark, "cli_test")
    assert main(["run", "game_team_standings", os.path.join(data_dir(), "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "item_similarity" in capsys.readouterr().out
