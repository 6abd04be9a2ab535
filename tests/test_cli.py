"""Test the command-line interface."""

import pytest

from epitally import cli
from epitally.plans.trends import worst_states
from epitally.sources.csv_files import read_csv
from tests.support import assert_same_rows


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {
        "run_study",
        "county_shares",
        "stream_death_metric",
    } <= cli.discover_jobs().keys()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_prints_result_to_stdout(spark, small_dir, capsys):
    cli.main(["worst_states", small_dir, "--count", "1"], spark)
    assert worst_states(spark, small_dir, 1).first().state in capsys.readouterr().out


def test_writes_result_without_overwriting_existing_output(spark, small_dir, tmp_path):
    command = ["worst_states", small_dir, "--count", "3", "--output"]
    expected = worst_states(spark, small_dir, 3)
    cli.main([*command, f"{tmp_path}/parquet"], spark)
    cli.main([*command, f"{tmp_path}/csv", "--csv"], spark)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/parquet"), expected)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/csv").drop("rank"), expected.drop("rank")
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main([*command, f"{tmp_path}/parquet"], spark)
