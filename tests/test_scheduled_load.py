"""End-to-end tests for the scheduled load: validation, output tables and reruns."""

import json
import re
from datetime import datetime, timedelta

import pytest

from musterbook import cli
from musterbook.errors import CommitConflictError, RunAbortedError
from musterbook.functions.weeks import open_weeks
from musterbook.plans.loads import execution, guard, outcomes, scheduled
from musterbook.sources import exports
from tests import by_hand
from tests.awkward import FEED_HEADER, ROSTER_HEADER
from tests.support import (
    assert_same_rows,
    bag,
    build_csv,
    read_rows,
    settings,
    build_workbook,
)

FRIDAY = datetime(2024, 4, 12, 22)


def write_daily_runs(tables, *rosters: list[str], baseline: int = 10) -> str:
    """Write input tables for one unit's consecutive daily runs, given the roster IDs for each run."""
    requests, files = [], []
    for day, sap_ids in enumerate(rosters):
        run_at = FRIDAY + timedelta(days=day)
        roster = build_csv(
            [
                ROSTER_HEADER,
                *(["Al", sap_id, *[""] * 6, "1", "1", "100%"] for sap_id in sap_ids),
            ]
        )
        feed = build_csv([FEED_HEADER, *[["7", "5", "0"]] * (day + 1)])
        files += [
            (f"{day}/roster.csv", run_at, roster),
            (f"{day}/feed.csv", run_at, feed),
        ]
        for week in open_weeks(run_at):
            for name, file in (
                ("compliance", "roster"),
                ("paired", "feed"),
                ("pandemic", "feed"),
            ):
                requests.append(
                    (
                        len(requests),
                        1,
                        run_at,
                        week,
                        name,
                        json.dumps({"url": f"{day}/{file}.csv"}),
                    )
                )
    history = [(1, FRIDAY - timedelta(days=1), open_weeks(FRIDAY)[0], "any", baseline)]
    return tables(export_requests=requests, landed_files=files, load_history=history)


def add_second_unit(tables, data_dir: str, baseline: int, **extra_tables) -> str:
    """Copy the input tables and add unit 2, which has the given baseline and requests the same files an hour later."""
    requests, history = read_rows(data_dir, "export_requests"), read_rows(
        data_dir, "load_history"
    )
    overrides = {"unit_id": 2, "run_at": FRIDAY + timedelta(hours=1)}
    requests += [
        row | overrides | {"request_id": row["request_id"] + 100} for row in requests
    ]
    history.append(history[0] | {"unit_id": 2, "record_count": baseline})
    files = read_rows(data_dir, "landed_files") + extra_tables.pop("landed_files", [])
    return tables(
        export_requests=requests,
        load_history=history,
        landed_files=files,
        **extra_tables,
    )


def ids(count: int) -> list[str]:
    return [str(i) for i in range(count)]


def read_output_table(spark, output_dir, table_name: str):
    return spark.read.parquet(f"{output_dir}/{table_name}").drop("append")


def test_outcomes_match_sequential_simulation(spark, data_dir):
    assert_same_rows(
        outcomes.weekly_load_outcomes(spark, data_dir),
        by_hand.simulate_scheduled_load(data_dir)[0],
    )


def test_report_matches_sequential_simulation(spark, data_dir, tmp_path):
    runs, report = by_hand.simulate_scheduled_load(data_dir)
    assert report
    assert_same_rows(
        scheduled.weekly_compliance_load(spark, data_dir, output_dir=str(tmp_path)),
        report,
    )
    assert_same_rows(read_output_table(spark, tmp_path, "run_log").drop("cause"), runs)
    assert read_output_table(spark, tmp_path, "load_history").count() == 3 * sum(
        run[-1] == "published" for run in runs
    )


def test_only_published_runs_update_baseline(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(outcomes, "RUNS_PER_PASS", 2)
    data_dir = write_daily_runs(
        tables,
        ids(11),
        ids(13),
        [*ids(11), "x"],
        ["NA"] * 11,
        [*ids(10), "", ""],
        ids(9),
    )
    outcomes.weekly_load_outcomes(spark, data_dir, output_dir=str(tmp_path))
    log = (
        read_output_table(spark, tmp_path, "dry_run_log")
        .orderBy("run_at")
        .select("baseline", "outcome", "cause")
    )
    assert log.collect() == [
        (10, "published", None),
        (11, "drift", "13 roster records against 11 before, a change of 18.18%"),
        (11, "bad_value", "compliance for 2024-03-25: record 12 has sap_id x"),
        (11, "empty_week", "compliance for 2024-04-01: no record has an id"),
        (11, "published", None),
        (10, "published", None),
    ]


def test_incremental_and_repeated_loads_match_full_load(spark, tables, tmp_path):
    data_dir = write_daily_runs(tables, ids(11), ids(12), ids(5), ids(13))
    runs, report = by_hand.simulate_scheduled_load(data_dir)
    for run_at in (FRIDAY, None, None):
        published_df = scheduled.weekly_compliance_load(
            spark, data_dir, run_at, output_dir=str(tmp_path)
        )
    assert_same_rows(published_df, report)
    assert_same_rows(read_output_table(spark, tmp_path, "run_log").drop("cause"), runs)
    assert bag(
        read_output_table(spark, tmp_path, "load_history").select("record_count")
    ) == {(11,): 3, (12,): 3, (13,): 3}


def test_rerun_recovers_from_failure_before_log_write(
    spark, tables, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    data_dir = write_daily_runs(tables, ids(11), ids(12), ids(13))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scheduled, "append_new", raise_interrupted)
        scheduled.weekly_compliance_load(spark, data_dir, output_dir=str(tmp_path))
    runs, report = by_hand.simulate_scheduled_load(data_dir)
    assert_same_rows(
        scheduled.weekly_compliance_load(spark, data_dir, output_dir=str(tmp_path)),
        report,
    )
    assert_same_rows(read_output_table(spark, tmp_path, "run_log").drop("cause"), runs)
    assert read_output_table(spark, tmp_path, "load_history").count() == 9


def test_higher_tolerance_accepts_headcount_change(spark, tables):
    outcomes_df = outcomes.weekly_load_outcomes(
        spark, write_daily_runs(tables, ids(15)), tolerance=0.5
    )
    assert_same_rows(outcomes_df.select("outcome"), [("published",)])


def test_drift_guard_writes_message_for_each_breach(spark, tables, tmp_path):
    latest_week, middle_week, oldest_week = open_weeks(FRIDAY)
    roster = [(1, latest_week)] * 11 + [(1, middle_week)] * 9 + [(1, oldest_week)] * 4
    history = [(1, FRIDAY, latest_week, "any", 3), (1, FRIDAY, oldest_week, "any", 10)]
    data_dir = tables(leader_roster=roster, load_history=history)
    check_results = guard.volume_drift_guard(
        spark, data_dir, FRIDAY.date(), output_dir=str(tmp_path)
    )
    assert bag(check_results.select("status", "unit_blocked")) == {
        ("pass", True): 2,
        ("breach", True): 1,
    }
    breaches = read_output_table(spark, tmp_path, "drift_breaches").select(
        "week_start", "message"
    )
    assert_same_rows(
        breaches,
        [(oldest_week, "4 roster records against 10 before, a change of 60.0%")],
    )
    with pytest.raises(RunAbortedError, match="drifted: 1"):
        guard.volume_drift_guard(spark, data_dir, FRIDAY.date(), fail_on_stop=True)


def test_cli_publishes_valid_unit_with_revised_targets_and_exits_nonzero(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    sheets = {
        "Target": [["User ID", "Dec2020 Requirement"], ["u0", 7]],
        "Org_Linked": [["SAPID", "USER_ID"], [0, "U0"]],
    }
    workbook_file = ("master.xlsx", FRIDAY, None, build_workbook(sheets))
    data_dir = add_second_unit(
        tables,
        write_daily_runs(tables, ids(10)),
        baseline=50,
        landed_files=[workbook_file],
    )
    assert (
        cli.main(
            [
                "weekly_compliance_load",
                data_dir,
                "--output-dir",
                str(tmp_path),
                "--use-workbooks",
            ]
        )
        == 1
    )
    published_df = scheduled.unit_report_table(spark, str(tmp_path)).read()
    assert bag(published_df.select("unit_id", "req_dec")) == {
        (1, 7.0): 3,
        (1, None): 27,
    }


def test_conflicting_load_fails_atomically_and_rerun_preserves_other_unit_files(
    spark, tables, tmp_path
):
    data_dir = add_second_unit(tables, write_daily_runs(tables, ids(10)), baseline=10)
    output_dir = str(tmp_path)
    stale_load = scheduled.ScheduledLoad.prepare(
        spark, data_dir, None, 0.1, None, output_dir, use_workbooks=False
    )
    files = scheduled.weekly_compliance_load(
        spark, data_dir, FRIDAY, output_dir=output_dir
    ).inputFiles()
    with pytest.raises(CommitConflictError):
        stale_load.publish(None, "unused")
    report = scheduled.weekly_compliance_load(spark, data_dir, output_dir=output_dir)
    assert_same_rows(report, by_hand.simulate_scheduled_load(data_dir)[1])
    assert set(files) < set(report.inputFiles())


def test_raw_csv_text_is_never_shuffled(spark, tables, monkeypatch, capsys):
    def explain_plan(df):
        df.explain("formatted")
        return df

    monkeypatch.setattr(exports, "stage", explain_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes.weekly_load_outcomes(spark, write_daily_runs(tables, ids(10)))
    shuffles = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffles and not any("csv_text" in columns for columns in shuffles)


def test_execution_log_records_replaced_rows_or_failure_point(spark, tables, tmp_path):
    data_dir = write_daily_runs(tables, ids(10), ids(15), [*ids(9), "x"], ids(11))
    execution.load_execution_log(spark, data_dir, FRIDAY, output_dir=str(tmp_path))
    log = execution.load_execution_log(spark, data_dir, output_dir=str(tmp_path))
    published = [
        (12, 8, 0, 10),
        (12, 1, 0, 10),
        (12, 25, 0, 10),
        (15, 15, 0, 11),
        (15, 8, 10, 11),
        (15, 1, 10, 11),
    ]
    expected = [
        (run, week, "published", None, *counts, None, None, None, 0)
        for run, week, *counts in published
    ]
    expected.append((13, 8, "drift", "compliance", 0, 0, 15, 10, 50.0, 1))
    expected.append((14, 8, "bad_value", "compliance", 0, 0, None, None, None, 1))
    assert_same_rows(
        log.selectExpr("day(run_at)", "day(week_start)", *log.columns[3:]), expected
    )
    assert bag(read_output_table(spark, tmp_path, "notices").select("exit_status")) == {
        (0,): 2,
        (1,): 2,
    }


def test_execution_log_reconciles_with_published_table(spark, data_dir):
    runs, report = by_hand.simulate_scheduled_load(data_dir)
    log = execution.load_execution_log(spark, data_dir).collect()
    expected = [
        (unit, ts, outcome)
        for unit, ts, _, outcome in runs
        for _ in range(3 if outcome == "published" else 1)
    ]
    assert_same_rows([(row.unit_id, row.run_at, row.outcome) for row in log], expected)
    assert sum(row.rows_committed - row.rows_deleted for row in log) == len(report)
