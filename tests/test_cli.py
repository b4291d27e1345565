"""The command-line runner."""

from __future__ import annotations

import os

from tarmac.cli import main


def test_runs_a_job_and_saves_its_result(spark, sf0001, scratch):
    target = os.path.join(scratch, "saved")
    assert main(["cancellations_by_month", sf0001, "--save", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_explains_a_job(sf0001, capsys):
    assert main(["delayed_by_month", sf0001, "--explain"]) == 0
    assert "HashAggregate" in capsys.readouterr().out
