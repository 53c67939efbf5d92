"""Test that sketch estimates stay within their error bounds and that the audit sample is unbiased."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean

import pytest

from musterbook.layouts import REPORT_SCHEMA
from musterbook.plans.observations import sketches
from musterbook.plans.observations.coverage import observation_audit_sample
from musterbook.plans.reconciliation.details import approx_report_overlap
from tests.support import (
    LATEST_VERSIONS_SQL,
    assert_same_rows,
    bag,
    collect_dicts,
    read_rows,
    query_duckdb,
    write_tables,
)

FEED_SQL = "if(questionnaire_id = 5, 'paired', 'pandemic') AS feed"
FEED_WEEK_SQL = f"{FEED_SQL}, date_trunc('week', observed_at)::DATE AS week_start"
FEED_FILTER_SQL = "questionnaire_id IN (5, 11) AND observed_at IS NOT NULL"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write tables with enough distinct values in one week and one period to put every sketch in estimation mode."""
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    observations = [
        {
            "response_id": i,
            "questionnaire_id": 5,
            "observer_id": rng.choices([-1, -2, -3, i], [33, 2.2, 0.9, 63.9])[0],
            "worker_id": rng.randrange(10**6),
            "observed_at": start,
            "landed_at": start + timedelta(hours=rng.expovariate(0.1)),
        }
        for i in range(60_000)
    ]
    left, right = (
        [(line, None, line + offset) for line in range(150_000)]
        for offset in (0, 50_000)
    )
    tables_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        tables_dir, observations=observations, report_script=left, report_legacy=right
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[dict], num_key_columns: int) -> dict[tuple, dict]:
    return {tuple(row.values())[:num_key_columns]: row for row in rows}


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    agg_sql = "count(*) AS row_count, list(observer_id) AS observers, list(worker_id) AS workers"
    exact = index_by_key(
        query_duckdb(
            any_dir,
            f"SELECT {FEED_WEEK_SQL}, {agg_sql} FROM observations WHERE {FEED_FILTER_SQL} GROUP BY ALL",
        ),
        2,
    )
    estimates = index_by_key(
        collect_dicts(sketches.approx_active_observers(spark, any_dir)), 2
    )
    assert estimates.keys() == exact.keys()
    for (feed, week), row in estimates.items():
        assert row["row_count"] == exact[feed, week]["row_count"]
        for column, days in {
            "observers": 0,
            "workers": 0,
            "workers_4w": 21,
            "workers_to_date": math.inf,
        }.items():
            window = [
                week_row
                for key, week_row in exact.items()
                if key[0] == feed and 0 <= (week - key[1]).days <= days
            ]
            ids = {
                value
                for week_row in window
                for value in week_row[column.partition("_")[0]]
            } - {None}
            assert row[column] == pytest.approx(len(ids), rel=0.05, abs=2)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    earliest_sql = "SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1"
    delays_sql = "list_sort(list(date_diff('microsecond', observed_at, landed_at) / 3.6e9)) AS hours"
    exact = index_by_key(
        query_duckdb(
            any_dir,
            f"SELECT {FEED_WEEK_SQL}, {delays_sql} FROM ({earliest_sql}) WHERE {FEED_FILTER_SQL} GROUP BY ALL",
        ),
        2,
    )
    estimates = index_by_key(
        collect_dicts(sketches.approx_landing_delay(spark, any_dir)), 2
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        delays, count = exact[key]["hours"], row["responses"]
        assert count == len(delays)
        for column, quantile in {
            "p50_hours": 0.5,
            "p90_hours": 0.9,
            "p99_hours": 0.99,
        }.items():
            rank_bounds = (
                math.floor((quantile - 0.005) * count),
                math.ceil((quantile + 0.005) * count) + 1,
            )
            low, high = (delays[min(max(rank, 1), count) - 1] for rank in rank_bounds)
            assert low - 1e-9 <= row[column] <= high + 1e-9


def test_finds_all_heavy_hitters_and_excludes_infrequent_observers(spark, any_dir):
    counts_sql = """
        SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id, count(*) AS own,
               sum(count(*)) OVER (PARTITION BY week_start) AS total
        FROM observations WHERE observer_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(query_duckdb(any_dir, counts_sql), 2)
    estimates = index_by_key(
        collect_dicts(sketches.approx_heavy_observers(spark, any_dir)), 2
    )
    required, allowed = (
        {key for key, row in exact.items() if row["own"] >= threshold * row["total"]}
        for threshold in (0.02, 0.01)
    )
    assert required and required <= estimates.keys() <= allowed
    for key, row in estimates.items():
        assert row["week_rows"] == exact[key]["total"]
        assert (
            abs(row["estimated_rows"] - exact[key]["own"]) <= 0.005 * row["week_rows"]
        )


def test_report_overlap_is_within_three_percent(spark, any_dir):
    def count_row_occurrences(table: str) -> Counter:
        rows = read_rows(any_dir, table)
        return bag(
            [row[name] if row[name] == row[name] else None for name in REPORT_SCHEMA]
            for row in rows
        )

    reports = count_row_occurrences("report_script"), count_row_occurrences(
        "report_legacy"
    )
    estimates = collect_dicts(approx_report_overlap(spark, any_dir))
    assert {row["period_label"] for row in estimates} == {
        row[7] for report in reports for row in report
    }
    for estimate in estimates:
        left, right = (
            {row for row in report if row[7] == estimate["period_label"]}
            for report in reports
        )
        for side, report, rows in zip(("left", "right"), reports, (left, right)):
            assert estimate[f"{side}_rows"] == sum(report[row] for row in rows)
            assert estimate[f"{side}_distinct"] == pytest.approx(
                len(rows), rel=0.03, abs=2
            )
        assert estimate["similarity"] == pytest.approx(
            len(left & right) / len(left | right), abs=0.03
        )


def test_audit_sample_is_stratified_unbiased_and_deterministic(
    spark, sample_dir, tables
):
    strata_sql = f"""
        SELECT {FEED_SQL}, site, list_sort(list(response_id)) AS ids
        FROM ({LATEST_VERSIONS_SQL}) WHERE questionnaire_id IN (5, 11) GROUP BY ALL"""
    ids_by_stratum = {
        key: row["ids"]
        for key, row in index_by_key(query_duckdb(sample_dir, strata_sql), 2).items()
    }
    sample = collect_dicts(observation_audit_sample(spark, sample_dir))
    sample_counts = Counter((row["feed"], row["site"]) for row in sample)
    assert sample_counts == {
        stratum: min(10, len(ids)) for stratum, ids in ids_by_stratum.items()
    }
    percentile_ranks = []
    for response_id, feed, site, stratum_size, weight in map(dict.values, sample):
        assert (stratum_size, weight) == (
            len(ids_by_stratum[feed, site]),
            stratum_size / sample_counts[feed, site],
        )
        percentile_ranks.append(
            (ids_by_stratum[feed, site].index(response_id) + 0.5) / stratum_size
        )
    assert 0.44 < mean(percentile_ranks) < 0.56
    rows = read_rows(sample_dir, "observations")
    assert_same_rows(
        observation_audit_sample(spark, tables(observations=rows[::-1] + rows[::3])),
        sample,
    )
