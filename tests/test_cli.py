"""Test the command-line interface."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook import cli
from musterbook.jobs import JOBS


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["trailing_restatement", "in", "--run-dates", "2024-03-06"]
    ).run_dates == [date(2024, 3, 6)]
    args = parse(
        [
            "weekly_compliance_load",
            "in",
            "--run-at",
            "2024-04-12T22:00",
            "--tolerance",
            "0.5",
        ]
    )
    assert (args.run_at, args.tolerance, args.output_dir) == (
        datetime(2024, 4, 12, 22),
        0.5,
        None,
    )
    assert parse(["weekly_report", "in", "--no-fan-out"]).fan_out is False
    assert "org_hierarchy_build" in cli.build_parser().format_help()


def test_save_option_writes_job_result(awkward_dir, tmp_path):
    assert (
        cli.main(["user_key_audit", awkward_dir, "--save", str(tmp_path / "audit")])
        == 0
    )
    assert pq.read_table(tmp_path / "audit").num_rows == 4


def test_validation_failure_returns_nonzero_exit_code(awkward_dir, caplog):
    assert cli.main(["reconciliation_report", awkward_dir, "--label", "nickname"]) == 1
    assert "both reports need the label column nickname" in caplog.text


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
