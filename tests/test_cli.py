"""Tests for the command-line interface."""

import pytest

from boardcast import cli
from boardcast.jobs.export import read_export
from boardcast.plans.forecasts_sql import FORECAST_ADVICE
from boardcast.plans.streams_sql import TASK_MILESTONES_STREAM
from boardcast.sources.versions import resolve_current_folder, get_current_version
from boardcast.streaming.moves import MILESTONES
from boardcast.streaming.store import read_table
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, small, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args, source=small: cli.main(
        [*args, "--source", source, "--output", output]
    )


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_subcommand_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--output" in capsys.readouterr().out


def test_runs_batch_job(spark, run, output):
    assert run("export", "--limit", "4", "--language", "es") == 0
    assert read_export(spark, output, "es").count() == 4


def test_runs_streaming_job(spark, run, small, output):
    assert run("stream-milestones", "--bucket-ids", "256") == 0
    assert get_current_version(spark, output).details["bucket_ids"] == 256
    assert_same_rows(
        read_table(spark, output, MILESTONES),
        run_duckdb_query(small, TASK_MILESTONES_STREAM),
    )


def test_runs_query_by_name(spark, run, small, output):
    assert run("query", "forecast_advice") == 0
    output_df = spark.read.parquet(
        f"{resolve_current_folder(spark, output)}/forecast_advice"
    )
    assert_same_rows(output_df, run_duckdb_query(small, FORECAST_ADVICE))


def test_errors_are_logged_and_nothing_is_published(
    spark, run, output, tmp_path, caplog
):
    assert run("report", source=str(tmp_path)) == 1
    assert run("score-basic", "--model", str(tmp_path)) == 1
    assert run("stream-history", source="jdbc:none") == 1
    for message in (
        "table tasks is missing",
        "lacks: encodings.json",
        "not a database",
    ):
        assert message in caplog.text
    assert get_current_version(spark, output) is None
