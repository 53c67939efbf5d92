"""Tests for the audit and summary jobs against hand-computed results for a small sample company."""

from datetime import date, datetime, timedelta

import pytest

from musterbook.jobs import JOBS
from tests.support import assert_same_rows, write_tables

W0, W1, W2, W3 = (date(2024, 3, 4) + timedelta(weeks=offset) for offset in range(4))

ROSTER_COLUMNS = [
    "unit_id",
    "employee_id",
    "week_start",
    "leader_compliance",
    "job_title",
]
ROSTER_ROWS = [
    (1, 1, W0, "0%", "Lead"),
    (1, 1, W1, "0%", "Lead"),
    (1, 1, W2, "100%", "Chief"),
    (1, 1, W3, "0%", "Lead"),
    (1, 2, W0, "100%"),
    (1, 2, W2, "Indeterminate"),
    (1, None, W0, "100%"),
    (2, 3, W0, "100%"),
    (2, 3, W0, "100%"),
]
RESPONSE_COLUMNS = [
    "response_id",
    "questionnaire_id",
    "observer_id",
    "worker_id",
    "observed_at",
    "landed_at",
]
FINDING_COLUMNS = ["site", "hazard", "at_risk_count"]
OBSERVATION_ROWS = [
    (1, 5, 1, 7, datetime(2024, 3, 4), datetime(2024, 3, 4), "Mill", "fall", 9),
    (1, 5, 1, 7, datetime(2024, 3, 4), datetime(2024, 3, 5), "Mill", "fall", 3),
    (2, 5, 1, 7, datetime(2024, 3, 4), datetime(2024, 3, 25), "Mill", "heat", 1),
    (3, 11, 2, 7, datetime(2024, 3, 11), datetime(2024, 3, 18), "Mill", "none", 1),
    (4, 11, 9, None, datetime(2024, 3, 11), datetime(2024, 3, 11)),
]
PERSON_COLUMNS = ["row_ord", "org_level", "user_id", "supervisor_id"]
PERSON_ROWS = [
    (1, 0, "top", None),
    (2, 1, "mid", "TOP"),
    (3, 5, "low", "mid"),
    (4, 1, "x", "y"),
    (5, 1, "y", "x"),
    (6, 2, "under", "x"),
    (7, 1, "lost", "gone"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    people = [dict(zip(PERSON_COLUMNS, row)) for row in PERSON_ROWS]
    data_dir = write_tables(
        tmp_path_factory.mktemp("company"),
        leader_roster=[
            dict(zip(ROSTER_COLUMNS, row), expected_observations_per_week=1)
            for row in ROSTER_ROWS
        ],
        observations=[
            dict(zip(RESPONSE_COLUMNS + FINDING_COLUMNS, row))
            for row in OBSERVATION_ROWS
        ],
        org_link=[(1, "a"), (7, "A"), (7, "b"), (8, None)],
        leader_targets=[{"user_id": "A", "req_jul": 1.0, "req_dec": 2.0}],
        load_history=[
            {
                "unit_id": 1,
                "loaded_at": datetime(2024, 3, day),
                "week_start": week,
                "record_count": count,
            }
            for day, week, count in [(4, W0, 3), (5, W0, 4), (26, W3, 1)]
        ],
        org_flat=people,
        org_previous=[
            person | {"supervisor_id": None} if person["user_id"] == "mid" else person
            for person in people
        ],
        org_names=[
            (1, "top", "HQ"),
            (2, "mid", ""),
            (3, "mid", "Too late"),
            (4, "y", "Ring"),
        ],
    )
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_roster_gap_counts_as_departure_and_return(run):
    unit_1_weeks = [
        (W0, None, 2, 0, 0, 2, 0),
        (W1, W0, 1, 1, 0, 0, 1),
        (W2, W1, 2, 1, 1, 0, 0),
        (W3, W2, 1, 1, 0, 0, 1),
    ]
    assert_same_rows(
        run("roster_turnover"),
        [*[(1, *week) for week in unit_1_weeks], (2, W0, None, 1, 0, 0, 1, 0)],
    )


def test_reverted_title_starts_new_version_but_roster_gap_does_not(run):
    versions = (
        run("roster_change_history")
        .filter("employee_id < 3")
        .drop("direct_supervisor", "director")
    )
    titles = [
        (1, 1, "Lead", W0, W2, 2),
        (1, 2, "Chief", W2, W3, 1),
        (1, 3, "Lead", W3, None, 1),
    ]
    assert_same_rows(versions, [*titles, (2, 1, None, W0, None, 2)])


def test_compliant_week_ends_noncompliance_streak(run):
    assert_same_rows(
        run("noncompliance_streaks"), [(1, W0, W1, 2, False), (1, W3, W3, 1, True)]
    )


def test_compliance_rates_count_distinct_leaders_with_known_status(run):
    trend = (
        run("compliance_trend")
        .filter("unit_id = 1")
        .drop("unit_id", "decided", "compliant")
    )
    expected = [
        (W0, 0.5, None, 0.5, 2),
        (W1, 0.0, 0.5, 1 / 3, 1),
        (W2, 1.0, 0.0, 0.5, 1),
        (W3, 0.0, 1.0, 0.4, 1),
    ]
    assert_same_rows(trend, expected)
    scorecard = run("compliance_scorecard").filter(
        f"week_start = '{W0}' AND tier IN ('company', 'unit')"
    )
    assert_same_rows(
        scorecard.select("unit_id", "decided", "compliant"),
        [(None, 3, 2), (1, 2, 1), (2, 1, 1)],
    )


def test_compliance_flags_and_targets_are_checked_against_distinct_responses(run):
    unsupported = [
        (week, leader, "100%", 1, 0, "unsupported")
        for week, leader in [(W2, 1), (W0, 2), (W0, 3)]
    ]
    assert_same_rows(
        run("compliance_flag_audit"), [(W0, 1, "0%", 1, 2, "uncredited"), *unsupported]
    )
    attainment = run("target_attainment").filter("employee_id = 1")
    assert_same_rows(attainment, [(1, 4, 1.0, 2.0, None, 2, 0, 1, 1, None, 0.25)])


def test_response_arriving_three_weeks_late_is_not_credited(run):
    arrivals = [
        (W0, "paired", 2, 1, 0, 0, 1, 0.5, 4),
        (W1, "pandemic", 2, 1, 1, 0, 0, 1.0, 2),
    ]
    assert_same_rows(run("late_arrival_profile"), arrivals)
    reasons = [
        (2, "landed_after_close"),
        (3, "not_listed_that_week"),
        (4, "never_listed"),
    ]
    assert_same_rows(
        run("unreported_observations").select("response_id", "reason"), reasons
    )


def test_coverage_and_hazards_use_latest_response_version(run):
    expected_coverage = [
        (1, 0, 0, None, None),
        (7, 3, 2, datetime(2024, 3, 11), 7),
        (8, 0, 0, None, None),
    ]
    assert_same_rows(run("worker_coverage"), expected_coverage)
    hazards = run("site_top_hazards").drop("site", "month_start")
    assert_same_rows(hazards, [(1, "fall", 1, 3, 0.75), (2, "heat", 1, 1, 0.25)])


def test_weeks_closed_during_outage_are_reported_as_stale(run):
    stale_weeks = [date(2024, 2, 19), date(2024, 2, 26), W0]
    assert_same_rows(
        run("load_schedule_gaps"),
        [(1, date(2024, 3, 5), date(2024, 3, 26), 20, stale_weeks)],
    )


def test_missing_export_has_zero_row_counts(run):
    counts = run("period_row_counts").filter(
        f"week_start = IF(unit_id = 1, DATE'{W0}', DATE'{W1}')"
    )
    assert_same_rows(
        counts,
        [
            (1, W0, 3, 2, 2, 2, datetime(2024, 3, 5), 4, -2),
            (2, W1, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_employees_sharing_an_account_form_one_cluster(run):
    assert_same_rows(
        run("identity_clusters"), [(1, 1, 2, 2), (7, 1, 2, 2), (8, 8, 1, 0)]
    )


def test_chain_audit_classifies_rooted_broken_and_cyclic_chains(run):
    rooted = [
        ("TOP", "rooted", 0, True),
        ("MID", "rooted", 1, True),
        ("LOW", "rooted", 2, False),
    ]
    cyclic = [
        ("X", "in_loop", None, False),
        ("Y", "in_loop", None, False),
        ("UNDER", "under_loop", None, False),
    ]
    audit = run("org_chain_audit").drop("top_key", "org_level")
    assert_same_rows(audit, [*rooted, *cyclic, ("LOST", "broken", 0, False)])


def test_node_in_cycle_is_not_its_own_ancestor_or_descendant(run):
    edges = [
        ("MID", "TOP", 1),
        ("LOW", "MID", 1),
        ("X", "Y", 1),
        ("Y", "X", 1),
        ("UNDER", "X", 1),
    ]
    assert_same_rows(
        run("org_ancestor_closure").drop("ancestor_name"),
        [*edges, ("LOW", "TOP", 2), ("UNDER", "Y", 2)],
    )
    teams = run("org_subtree_rollup").filter("team_size > 1").drop("paired", "pandemic")
    assert_same_rows(teams, [("TOP", 1, 3), ("MID", 1, 2), ("X", 2, 3), ("Y", 1, 3)])


def test_org_name_is_inherited_when_first_entry_is_blank(run):
    tree_rows = [
        ("TOP", "HQ", "TOP", 0),
        ("MID", "HQ", "TOP", 1),
        ("LOW", "HQ", "TOP", 2),
    ]
    cycle_rows = [
        ("Y", "Ring", "Y", 0),
        ("X", "Ring", "Y", 1),
        ("UNDER", "Ring", "Y", 2),
    ]
    assert_same_rows(
        run("inherited_org_names"), [*tree_rows, *cycle_rows, ("LOST", "", None, None)]
    )


def test_supervisor_change_updates_reporting_line_of_all_descendants(run):
    assert_same_rows(
        run("org_reporting_line_changes"),
        [("MID", [], ["TOP"], 1), ("LOW", ["MID"], ["MID", "TOP"], 2)],
    )
