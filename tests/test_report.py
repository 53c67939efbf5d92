"""Tests for the weekly report's aggregation rules and publishing strategies."""

import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, raise_error, when

from musterbook import filesystem
from musterbook.errors import MissingColumnError
from musterbook.plans.compliance.leaders import co_observer_credit
from musterbook.plans.observations.coverage import follow_up_visits
from musterbook.plans.report import commits
from musterbook.plans.report.controls import report_control_totals, restatement_impact
from musterbook.plans.report.drilldown import open_weeks_by_leader
from musterbook.plans.report.restatement import (
    trailing_restatement,
    workbook_report_refresh,
)
from musterbook.plans.report.weekly import ReportInputs, weekly_report
from musterbook.plans.roster.cleaning import roster_clean
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_final_plan,
    settings,
    build_workbook,
)

WEEKS = [date(2024, 3, 4) + timedelta(weeks=offset) for offset in range(4)]


def leader(week: date = WEEKS[0], **changes) -> dict:
    metrics = {
        "actual_weeks_compliant": "1",
        "expected_weeks_compliant": "1.0",
        "leader_compliance": "100%",
    }
    return {"unit_id": 1, "week_start": week, "employee_id": 1} | metrics | changes


def response(
    week: date = WEEKS[0], questionnaire: int = 5, days_late: float = 0
) -> dict:
    observed_at = datetime.fromordinal(week.toordinal())
    timestamps = {
        "observed_at": observed_at,
        "landed_at": observed_at + timedelta(days=days_late),
    }
    return {
        "response_id": 1,
        "questionnaire_id": questionnaire,
        "observer_id": 1,
    } | timestamps


@pytest.mark.parametrize(("fan_out", "paired"), [(True, 12), (False, 3)])
def test_join_fan_out_affects_only_paired_count(spark, tables, fan_out, paired):
    data_dir = tables(
        leader_roster=[leader(), leader(), leader(employee_id=2)],
        observations=[response()] * 3 + [response(questionnaire=11)] * 4,
        org_link=[(1, "u1"), (1, "U1"), (2, "u1 ")],
        leader_targets=[("U1", 2.0)],
    )
    report = weekly_report(spark, data_dir, fan_out).select(
        "employee_id", "paired", "pandemic", "req_covid"
    )
    assert_same_rows(report, [(1, paired, 4, 2.0), (2, 0, 0, None)])


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(spark, tables, tmp_path):
    invalid_rows = [
        leader(employee_id=2, leader_compliance="50%"),
        leader(employee_id=None),
    ]
    data_dir = tables(leader_roster=[leader(), *invalid_rows])
    assert_same_rows(
        weekly_report(spark, data_dir, output_dir=str(tmp_path)).select("employee_id"),
        [(1,)],
    )
    assert (tmp_path / "report" / "week_start=2024-03-04").is_dir()
    rejected = spark.read.parquet(f"{tmp_path}/roster_quarantine").select(
        "column_name", "raw_value", "reason"
    )
    assert_same_rows(
        rejected,
        [
            ("leader_compliance", "50%", "not_a_number"),
            ("employee_id", None, "missing"),
        ],
    )
    with pytest.raises(
        PySparkException, match="leader_compliance is not a number: 50%"
    ):
        roster_clean(spark, data_dir, strict=True)


def test_missing_column_fails_job(spark, tables):
    data_dir = tables()
    path = f"{data_dir}/leader_roster.parquet"
    pq.write_table(pq.read_table(path).drop_columns("email"), path)
    with pytest.raises(
        MissingColumnError, match="leader_roster lacks the columns email"
    ):
        roster_clean(spark, data_dir)


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            ReportInputs.read(spark, sample_dir).in_weeks(WEEKS[:3]).report()
        )
    filters = " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))
    assert (
        "GreaterThanOrEqual(observed_at" in filters
        and "In(questionnaire_id" in filters
        and "In(week_start" in filters
    )
    assert (
        "ReadSchema: struct<questionnaire_id:int,observer_id:bigint,observed_at:timestamp_ntz>"
        in plan
    )


def test_late_rows_restate_open_weeks_only(spark, tables, tmp_path):
    late_responses = [
        response(WEEKS[0], days_late=21),
        response(WEEKS[1], days_late=14),
    ]
    data_dir = tables(leader_roster=map(leader, WEEKS), observations=late_responses)
    trailing_restatement(spark, data_dir, [date(2024, 3, 20)], str(tmp_path))
    closed_week_files = list_data_files(tmp_path / "report" / "week_start=2024-03-04")
    report = trailing_restatement(spark, data_dir, [date(2024, 3, 27)], str(tmp_path))
    assert_same_rows(report.select("week_start", "paired"), zip(WEEKS, [0, 1, 0, 0]))
    assert closed_week_files and closed_week_files <= list_data_files(tmp_path)


def test_missing_export_is_logged_and_preserves_existing_partitions(
    spark, tables, tmp_path, caplog
):
    trailing_restatement(
        spark,
        tables(leader_roster=map(leader, WEEKS)),
        [date(2024, 3, 20)],
        str(tmp_path),
    )
    report = trailing_restatement(
        spark, tables(leader_roster=[leader()]), [date(2024, 3, 21)], str(tmp_path)
    )
    assert_same_rows(
        report.select("week_start", day("run_date")), zip(WEEKS, [21, 20, 20])
    )
    assert "no rows for the open week of 2024-03-11" in caplog.text


def test_restart_completes_run_that_failed_mid_partition(spark, tables, tmp_path):
    def collect_state(summary_df) -> list[tuple]:
        return (
            summary_df.orderBy("week_start")
            .select(day("run_at"), "row_count", "history_rows")
            .collect()
        )

    data_dir = tables(
        leader_roster=[leader(week, employee_id=i) for week in WEEKS for i in range(5)]
    )
    first_run_at = datetime(2024, 3, 20)
    second_run_at = datetime(2024, 3, 27)
    commits.publish_run(spark, data_dir, first_run_at, str(tmp_path))

    table = commits.report_table(spark, str(tmp_path))
    should_fail = (col("week_start") == WEEKS[2]) & (col("employee_id") == 4)
    report = commits.build_open_weeks_report(
        ReportInputs.read(spark, data_dir), second_run_at
    )
    failing_df = report.withColumn(
        "email", when(should_fail, raise_error("lost")).otherwise("")
    )
    with pytest.raises(PySparkException, match="lost"):
        commits.commit_weeks(table, failing_df, second_run_at)
    assert collect_state(commits.summarize_published_weeks(table)) == [
        (20, 5, 1),
        (20, 5, 1),
        (20, 5, 1),
        (27, 5, 1),
    ]

    restart_summary = commits.publish_run(spark, data_dir, second_run_at, str(tmp_path))
    assert collect_state(restart_summary) == [
        (20, 5, 1),
        (27, 5, 2),
        (27, 5, 2),
        (27, 5, 1),
    ]


def test_stale_run_does_not_overwrite_newer_run(spark, tables, tmp_path):
    data_dir = tables(leader_roster=[leader()], observations=[response(days_late=0.5)])
    for hour in (14, 6):
        summary_df = commits.publish_run(
            spark, data_dir, datetime(2024, 3, 4, hour), str(tmp_path)
        )
    assert_same_rows(
        summary_df.select(F.hour("run_at"), "paired_total", "history_rows"),
        [(14, 1, 2)],
    )


def test_reader_sees_only_complete_weeks_during_concurrent_runs(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(
        leader_roster=[leader(week, employee_id=i) for week in WEEKS for i in range(5)]
    )
    snapshots = []
    publish_text = filesystem.publish_text

    def read_before_commit(*args):
        snapshots.append(
            commits.summarize_published_weeks(
                commits.report_table(spark, str(tmp_path))
            ).collect()
        )
        publish_text(*args)

    monkeypatch.setattr(filesystem, "publish_text", read_before_commit)
    run_times = datetime(2024, 3, 20, 6), datetime(2024, 3, 20, 14)
    final_summary = commits.concurrent_run_publish(
        spark, data_dir, *run_times, str(tmp_path)
    )
    assert len(snapshots) >= 6 and {
        week.row_count for snapshot in snapshots for week in snapshot
    } == {5}
    assert all(
        len({week.week_start for week in snapshot}) == len(snapshot)
        for snapshot in snapshots
    )
    assert_same_rows(
        final_summary.select(F.hour("run_at"), "row_count", "history_rows"),
        [(14, 5, 2)] * 3,
    )


def test_workbook_refresh_updates_only_open_weeks_and_is_idempotent(
    spark, tables, tmp_path
):
    sheets = {
        "Target": [["User ID", "Dec2020 Requirement"], ["U1", 5]],
        "Org_Linked": [
            ["SAPID", "USER_ID"],
            [1, "U1"],
            [2, "u2"],
            [2, "U2"],
            [3, None],
        ],
    }
    data_dir = tables(
        leader_roster=[
            leader(week, employee_id=i) for week in WEEKS[:2] for i in (1, 2, 3)
        ],
        observations=map(response, WEEKS[:2]),
        org_link=[(1, "u1")],
        leader_targets=[
            {"user_id": user, "req_dec": 2.0} for user in ("u1", "u1", "u2")
        ],
        landed_files=[
            ("master.xlsx", datetime(2025, 1, 1), None, build_workbook(sheets))
        ],
    )
    closed_rows = [
        (WEEKS[0], 1, 2, 2.0, False),
        (WEEKS[0], 2, 0, None, False),
        (WEEKS[0], 3, 0, None, False),
    ]
    restated_rows = [
        (WEEKS[1], 1, 1, 5.0, True),
        (WEEKS[1], 2, 0, 2.0, True),
        (WEEKS[1], 3, 0, None, False),
    ]
    for _ in range(2):
        report = workbook_report_refresh(
            spark, data_dir, WEEKS[3], output_dir=str(tmp_path)
        )
        assert_same_rows(
            report.select(
                "week_start", "employee_id", "paired", "req_dec", "is_revised"
            ),
            closed_rows + restated_rows,
        )


def test_only_new_responses_count_toward_quota(spark, tables):
    late_row = response(days_late=10)
    data_dir = tables(
        leader_roster=[
            leader(employee_id=i, expected_observations_per_week=2) for i in (1, 2)
        ],
        observations=[
            response(),
            late_row,
            *[
                row | {"observer_id": 2, "response_id": key}
                for key, row in ((2, response()), (3, late_row))
            ],
        ],
    )
    impact = restatement_impact(spark, data_dir, date(2024, 3, 13), date(2024, 3, 20))
    assert_same_rows(
        impact, [(WEEKS[0], 1, 1, 2, 2, False), (WEEKS[0], 2, 1, 2, 2, True)]
    )


def test_update_moves_response_into_or_out_of_open_weeks(spark, tables):
    closed_week = date(2024, 1, 1)
    moved_in = [
        row | {"response_id": 2} for row in (response(closed_week), response(WEEKS[1]))
    ]
    data_dir = tables(
        leader_roster=map(leader, WEEKS[:2]),
        observations=[response(), response(closed_week, days_late=99), *moved_in],
    )
    assert_same_rows(
        open_weeks_by_leader(spark, data_dir, WEEKS[2]), [(1, 1, None, 1, 0, 1, 1)]
    )


def test_control_totals_reconcile_weekly_row_counts(spark, tables):
    data_dir = tables(
        leader_roster=[
            leader(),
            leader(),
            leader(employee_id=None),
            leader(employee_id=2, leader_compliance="50%"),
        ],
        observations=[
            response(),
            response(questionnaire=11),
            response(questionnaire=11) | {"observer_id": 9},
        ],
    )
    assert_same_rows(
        report_control_totals(spark, data_dir), [(WEEKS[0], 4, 3, 2, 1, 2, 1, 1, 2)]
    )


def test_co_observer_credit_would_cover_quota_shortfall(spark, tables):
    own_visit = {"co_observer_id": 1}
    co_observed_visit = {"response_id": 2, "observer_id": 2, "co_observer_id": 1}
    data_dir = tables(
        leader_roster=[leader(expected_observations_per_week=2)],
        observations=[response() | own_visit, response() | co_observed_visit],
    )
    assert_same_rows(
        co_observer_credit(spark, data_dir), [(WEEKS[0], 1, 2, 1, 1, True)]
    )


def test_follow_up_is_next_visit_for_same_worker(spark, tables):
    visits = [
        response(week)
        | {"response_id": week.day, "worker_id": 7, "follow_up": follow_up_flag}
        for week, follow_up_flag in zip(WEEKS, "yNY")
    ]
    follow_ups = follow_up_visits(spark, tables(observations=visits)).select(
        "response_id", "next_response_id", "days_until"
    )
    assert_same_rows(follow_ups, [(4, 11, 7), (18, None, None)])
