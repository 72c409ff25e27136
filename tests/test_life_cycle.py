"""Tests for the model lifecycle: tuning, training, registration and closed-loop retraining."""

import dataclasses
import json
import threading

import pytest

from churnkeel import cli
from churnkeel.models import learning
from churnkeel.settings import DEFAULT_POLICY
from churnkeel.sources.tables import load, read_table, table_path

PERMISSIVE_POLICY = dataclasses.replace(DEFAULT_POLICY, min_roc_auc=0.0, min_pr_auc=0.0)


def test_sampled_candidates_are_reproducible_distinct_and_in_range():
    candidates = learning.sample_candidates(50, seed=753)
    assert (
        candidates
        == learning.sample_candidates(50, seed=753)
        != learning.sample_candidates(50, seed=1)
    )
    assert len({json.dumps(candidate.params) for candidate in candidates}) == 150
    for candidate in candidates:
        for name, (distribution, *bounds) in learning.SEARCH_SPACE[
            candidate.name
        ].items():
            value = candidate.params[name]
            assert (
                value in bounds
                if distribution == "choice"
                else bounds[0] <= value <= bounds[1]
            )


def test_every_job_has_cli_command(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([job, "--help"])
        assert exc_info.value.code == 0
        assert f"churnkeel {job}" in capsys.readouterr().out


def test_cli_passes_options_to_job(spark, odd, output):
    dataset_path = table_path(odd, "subscribers")
    cli.main(
        [
            "snapshot-baseline",
            "--dataset",
            dataset_path,
            "--baseline",
            output,
            "--baseline-share",
            "0.5",
        ]
    )
    assert read_table(spark, output).count() == 101
