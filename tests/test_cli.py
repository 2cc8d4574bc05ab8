"""The command-line entry runs a job by name."""

from __future__ import annotations

import os
import tempfile

from concourse.__main__ import available_jobs, job_settings, main
from airport_tables import data_dir


def test_runs_a_job_into_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "total_gates")
    assert main(["total_gates", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["total_gates_in_airport"]


def test_settings_reach_the_job(spark):
    purge, restrict = available_jobs()["purge_departures"], available_jobs()["delete_restrict"]
    assert job_settings(purge, ["as_of=2026-03-02"]) == {"as_of": "2026-03-02"}
    assert job_settings(restrict, ["keys=3,4"]) == {"keys": [3, 4]}
    removed = {}
    for day in ("2026-01-01", "2026-12-31"):
        out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "purge")
        assert main(["purge_departures", data_dir("sf0.001"), "--with", f"as_of={day}", "--output", out]) == 0
        removed[day] = max(row["rows_removed"] for row in spark.read.parquet(out).collect())
    assert removed["2026-01-01"] == 0 < removed["2026-12-31"]
