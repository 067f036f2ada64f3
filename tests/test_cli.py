from datetime import date

import pytest

from tests.support import assert_rows, create_df, read_text_lines
from trailsift import cli
from trailsift.operators.training import TrainingConfig
from trailsift.sources.link_logs import LinkLayout
from trailsift.sources.state import JobState
from trailsift.sources.tables import ACCESS_LINES_SCHEMA, table_path
from trailsift.streaming.access import SIGN_INS


def parse(command: str):
    return cli.build_parser().parse_args(command.split())


def test_options_are_parsed_to_parameter_types():
    growth = parse("detect-growth --baseline a b --detection c --output o --layout 1,2")
    assert (growth.baseline, growth.threshold, growth.layout) == (
        ["a", "b"],
        3,
        LinkLayout(1, 2),
    )
    sweep = parse(
        "sweep-settings --train a --test b --output o --runs 0.1,2,8 0.2,3,4 --repeat"
    )
    assert (sweep.runs, sweep.repeat) == (
        [TrainingConfig(0.1, 2, 8), TrainingConfig(0.2, 3, 4)],
        True,
    )
    assert parse(
        "ingest-link-lines-by-header --lines a --output o --header-files v1=h=1"
    ).header_files == {"v1": "h=1"}
    assert parse(
        "build-vectors --transitions a --output o --test-start 2025-03-08"
    ).test_start == date(2025, 3, 8)


def test_rejects_invalid_settings_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        parse("train-and-evaluate --train a --test b --output o --settings 0.01,0,256")
    assert "--settings" in capsys.readouterr().err


def test_training_and_scoring_are_separate_commands(
    spark, sample_dir, tmp_path, capsys
):
    model_args = ["--model", f"{tmp_path}/model"]
    cli.main(
        [
            "train-model",
            *model_args,
            "--sessions",
            table_path(sample_dir, "training_seqs"),
        ]
    )
    session_args = ["--sessions", table_path(sample_dir, "testing_seqs")]
    cli.main(
        [
            "score-sessions",
            *model_args,
            *session_args,
            "--output",
            f"{tmp_path}/scores",
            "--show",
            "2",
        ]
    )
    assert read_text_lines(tmp_path / "scores")
    assert "score_rank" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["--help", "query --help", "sweep-settings --help"])
def test_help_describes_commands(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse(command)
    assert "settings" in capsys.readouterr().out


def test_built_in_query_writes_parquet_output(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "link-graph-sizes",
            "--data-dir",
            sample_dir,
            "--output",
            f"{tmp_path}/sizes",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/sizes").count() == 3


def test_streaming_job_with_once_flag_processes_input_and_stops(spark, tmp_path):
    create_df(spark, ACCESS_LINES_SCHEMA, (1, "f", "o`u`i`b`c")).write.parquet(
        f"{tmp_path}/inbox"
    )
    cli.main(
        [
            "ingest-sign-ins",
            "--inbox",
            f"{tmp_path}/inbox",
            "--output",
            f"{tmp_path}/out",
            "--once",
        ]
    )
    assert_rows(
        JobState(spark, f"{tmp_path}/out").read(SIGN_INS),
        [(1, "f", "o", "u", "i", "b", "c", 1)],
    )
    assert not spark.streams.active
