"""Tests that tables that scale with the roster are never broadcast, even when the roster files are small."""

from datetime import date, datetime

import pytest

from musterbook.plans.compliance.leaders import co_observer_credit
from musterbook.plans.observations.timeliness import unreported_observations
from musterbook.plans.report.drilldown import leader_observation_detail
from musterbook.streaming import quota
from musterbook.workspace import materialize
from tests.support import assert_same_rows, get_final_plan

WEEK = date(2024, 3, 4)
TUESDAY = datetime(2024, 3, 5)


@pytest.fixture
def one_week(tables) -> str:
    """Write two responses: one by leader 1 with leader 2 as co-observer, and one by observer 3 (not on the roster)."""
    roster_row = {"unit_id": 1, "week_start": WEEK, "expected_observations_per_week": 1}
    response = {"questionnaire_id": 5, "observed_at": TUESDAY, "landed_at": TUESDAY}
    return tables(
        leader_roster=[
            roster_row | {"employee_id": 1},
            roster_row | {"employee_id": 2},
        ],
        observations=[
            response | {"response_id": 10, "observer_id": 1, "co_observer_id": 2},
            response | {"response_id": 11, "observer_id": 3},
        ],
    )


def test_drilldown_does_not_broadcast(spark, one_week):
    details = leader_observation_detail(spark, one_week)
    assert "BroadcastExchange" not in get_final_plan(details)
    assert_same_rows(details.select("employee_id", "response_id"), [(1, 10), (2, None)])


def test_co_observer_credit_does_not_broadcast(spark, one_week):
    credit = co_observer_credit(spark, one_week)
    assert "BroadcastExchange" not in get_final_plan(credit)
    assert_same_rows(credit.select("employee_id", "would_meet"), [(2, True)])


def test_quota_stream_does_not_broadcast(spark, one_week, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(quota, "materialize", materialize_spy)
    notifications = quota.stream_quota_reached(spark, one_week)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert_same_rows(notifications.select("employee_id", "reached_at"), [(1, TUESDAY)])


def test_unreported_observations_does_not_broadcast(spark, one_week):
    unreported_df = unreported_observations(spark, one_week)
    assert "BroadcastExchange" not in get_final_plan(unreported_df)
    assert_same_rows(
        unreported_df.select("response_id", "reason"), [(11, "never_listed")]
    )
