"""Tests for the CLI and the job registry."""

from pathlib import Path

import pytest

from chartlens import cli
from chartlens.jobs import get_all_jobs
from tests.support import day, read_parquet


def test_job_accepts_options_and_saves_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "flatten_channel_stats",
            awkward_dir,
            "--run-date",
            str(day(35)),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert {row["snapshot_date"] for row in read_parquet(tmp_path / "result")} == {
        day(35)
    }


def test_missing_input_exits_with_message_and_no_traceback(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="1"):
        cli.main(["chart_runs", str(tmp_path / "mistyped")])
    assert "mistyped does not exist" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert [name for name in get_all_jobs() if name not in help_tokens] == []


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []
