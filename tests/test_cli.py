"""Tests for the command-line interface."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from cellgauge.catalog import jobs
from cellgauge.cli import parse_job_arguments, main


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_list_shows_job_parameters(capsys):
    main(["list", "top_enodeb_users"])
    assert "--set count=...  (default: 30)" in capsys.readouterr().out


def test_job_arguments_are_parsed_by_type():
    pairs = [
        ("start", "2025-03-09T10:00Z"),
        ("elements", "ME=1"),
        ("elements", "ME=2"),
        ("counters", ""),
    ]
    expected = {
        "start": datetime(2025, 3, 9, 10, tzinfo=UTC),
        "elements": ("ME=1", "ME=2"),
        "counters": (),
    }
    assert parse_job_arguments(jobs()["hardware_health"], pairs) == expected
    pairs = [("state_dir", "/state"), ("open_above", "90.5")]
    assert parse_job_arguments(jobs()["stream_alert_incidents"], pairs) == {
        "state_dir": "/state",
        "open_above": 90.5,
    }


@pytest.mark.parametrize("setting", ["colour=red", "count=many", "count"])
def test_invalid_argument_is_rejected_before_spark_starts(setting):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "top_enodeb_users", "--data", "anywhere", "--set", setting])
