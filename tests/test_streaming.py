"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from musterbook import layouts
from musterbook.jobs import JOBS, get_reference_sql
from musterbook.streaming import running
from musterbook.streaming.drift import stream_drift_alerts
from musterbook.streaming.sittings import SESSION_GAP, stream_observation_bursts
from tests.support import create_arrow_table, assert_same_rows, query_duckdb


def any_order(rows: list[dict]) -> list[dict]:
    return random.Random(1).sample(rows, len(rows))


def sort_by_observed_at_desc(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: str(row["observed_at"]), reverse=True)


def sort_by_landed_at(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: row["landed_at"])


def sort_by_loaded_at(rows: list[dict]) -> list[dict]:
    return sorted(any_order(rows), key=lambda row: row["loaded_at"])


@pytest.mark.parametrize("name", ["stream_observation_bursts", "stream_quota_reached"])
def test_extreme_event_times_do_not_block_stream(spark, tables, name):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime.max,
    ] * 3
    observations = [
        {
            "response_id": i,
            "questionnaire_id": 5,
            "observer_id": 1,
            "observed_at": ts,
            "landed_at": timestamps[2],
        }
        for i, ts in enumerate(timestamps)
    ]
    roster = [
        {
            "week_start": timestamps[2].date(),
            "employee_id": 1,
            "expected_observations_per_week": 2,
        }
    ]
    data_dir = tables(observations=observations, leader_roster=roster)
    assert_same_rows(
        JOBS[name](spark, data_dir),
        query_duckdb(data_dir, get_reference_sql(JOBS[name])),
    )


def test_late_row_merges_two_multi_week_sessions(spark, tables, tmp_path):
    start, count = datetime(2024, 1, 3), 5000
    rows = [
        {"response_id": i, "observer_id": 1, "observed_at": start + i * SESSION_GAP}
        for i in range(count)
    ]
    (tmp_path / "landing").mkdir()
    for name, batch in {
        "early": rows[:3000] + rows[3001:],
        "late": [rows[3000]],
    }.items():
        pq.write_table(
            create_arrow_table(layouts.TABLE_SCHEMAS["observations"], batch),
            tmp_path / "landing" / f"{name}.parquet",
        )
        bursts = stream_observation_bursts(
            spark, tables(), str(tmp_path / "landing"), str(tmp_path / "out")
        )
    assert_same_rows(bursts, [(1, start, rows[-1]["observed_at"], count)])


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_interrupted_backfill_resumes_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    allowed_calls = iter([running.catch_up])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(running, "catch_up", lambda writer: next(allowed_calls)(writer))
        job(spark, awkward_dir, output_dir=str(tmp_path))
    expected = (
        query_duckdb(awkward_dir, get_reference_sql(job))
        if get_reference_sql(job)
        else job(spark, awkward_dir)
    )
    assert_same_rows(job(spark, awkward_dir, output_dir=str(tmp_path)), expected)
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_alerts_are_unchanged_when_same_timestamp_spans_batches(
    spark, tables, tmp_path
):
    counts = [(19, 4, 100), (20, 4, 200), (20, 18, 200), (21, 4, 200)]
    rows = [
        (1, datetime(2024, 3, day), date(2024, 3, week), "any", count)
        for day, week, count in counts
    ]
    (tmp_path / "landing").mkdir()
    for batch_index, batch in enumerate([rows[:2], rows[2:3], rows[3:]]):
        pq.write_table(
            create_arrow_table(layouts.TABLE_SCHEMAS["load_history"], batch),
            tmp_path / "landing" / f"{batch_index}.parquet",
        )
        alerts = stream_drift_alerts(
            spark,
            tables(),
            landing_dir=f"{tmp_path}/landing",
            output_dir=f"{tmp_path}/out",
        )
        if batch_index:
            assert_same_rows(alerts, [(*rows[2][:3], 200, 100, 1.0)])
