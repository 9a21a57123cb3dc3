"""Tests for the command-line interface."""

import pytest

from riskloom import cli
from riskloom.sources.tables import table_path
from tests.helpers import read_pandas


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "--help"])
    assert "--output-dir" in capsys.readouterr().out


def test_job_writes_and_prints_result(
    spark, small_data_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    future_path = table_path(small_data_dir, "future_predictions")
    cli.main(
        [
            "profile",
            "--future-path",
            future_path,
            "--output-dir",
            str(tmp_path),
            "--show",
            "2",
        ]
    )
    assert "CURRENT LOW RISK" in capsys.readouterr().out
    assert len(read_pandas(tmp_path, "risk_profiles")) == len(
        read_pandas(small_data_dir, "future_predictions")
    )
