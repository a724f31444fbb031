"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from hearthrisk import cli
from hearthrisk.sources.tables import PREDICTIONS
from tests.made_up import make_prediction, write_table


def parse_cli_args(command: str, *extra_args: str):
    return cli.build_parser().parse_args([*command.split(), *extra_args])


def test_every_job_is_registered_as_command():
    jobs = {
        function
        for module in map(inspect.getmodule, cli.JOBS.values())
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith("run_") and inspect.getmodule(function) is module
    }
    assert jobs == set(cli.JOBS.values())


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_cli_args(command, "--help")
    assert "-path" in capsys.readouterr().out


def test_unknown_config_key_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_cli_args(
            "check-runs --predictions-path p --output-path o --limits",
            '{"max_score": 1}',
        )
    assert "max_score" in capsys.readouterr().err


@pytest.mark.parametrize(("score", "status"), [(0.1, 0), (1.5, cli.EXIT_CHECK_FAILED)])
def test_exit_code_reflects_check_result(spark, tmp_path, score, status):
    path = write_table(tmp_path, PREDICTIONS, [make_prediction(1, score)])
    assert (
        cli.main(
            ["check-runs", "--predictions-path", path, "--output-path", str(tmp_path)],
            spark,
        )
        == status
    )


def test_query_resolves_by_name_and_writes_output(spark, portfolio_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "class_weights",
            "--data-dir",
            portfolio_dir,
            "--output-path",
            str(tmp_path),
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/class_weights").count() == 1_200
    with pytest.raises(ValueError, match="Choose from: age_group_bias"):
        cli.run_query(spark, "weather", portfolio_dir)
