"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from civitally import cli
from civitally.catalog import get_all_jobs
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)


def test_help_lists_every_job():
    help_tokens = cli.build_parser().format_help().split()
    assert all(name in help_tokens for name in get_all_jobs())


def test_documentation_lists_every_job():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in docs] == []


def test_job_parameters_are_exposed_as_options(spark, folder, output, capsys):
    folder.add_text_file(
        "pm10_lines", "a.txt", "north,2024-01-01,30\nsouth,2024-01-01,20\n"
    )
    options = ["--threshold", "25", "--save-result", output, "--result-format", "csv"]
    cli.main(["pm10_days_over_limit", folder.path, *options, "--print-schema"])
    assert rows(spark.read.csv(output, header=True)) == [("north", "1")]
    stdout = capsys.readouterr().out
    assert "days_over: long" in stdout and "north" in stdout


def test_save_result_does_not_overwrite_existing_directory(folder, capsys):
    folder.add_text_file("pm10_lines", "a.txt", "north,2024-01-01,60\n")
    with pytest.raises(SystemExit):
        cli.main(["pm10_days_over_limit", folder.path, "--save-result", folder.path])
    assert "exists already" in capsys.readouterr().err
    assert Path(folder.path, "pm10_lines", "a.txt").exists()


def test_streaming_jobs_accept_source_output_and_checkpoint_paths(
    spark, folder, output, tmp_path
):
    folder.add_text_file("inbox", "a.txt", "north,2024-01-01,60\n")
    checkpoint_dir = tmp_path / "progress"
    path_options = [
        "--source",
        f"{folder.path}/inbox",
        "--checkpoint-dir",
        str(checkpoint_dir),
    ]
    cli.main(
        [
            "pm10_days_over_limit_stream",
            folder.path,
            "--output-dir",
            output,
            *path_options,
        ]
    )
    assert spark.read.parquet(f"{output}/pm10_days_over_limit").first().days_over == 1
    assert (checkpoint_dir / "pm10_days_over_limit" / "commits" / "0").exists()
