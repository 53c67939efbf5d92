"""Test that each model beats its naive baseline on held-out data, avoids data leakage and handles edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
import pytest

from musterbook.jobs import JOBS_BY_CATEGORY
from musterbook.models.bands import load_count_bands
from musterbook.models.hazards import hazard_note_classifier
from musterbook.models.linkage import person_record_linkage
from musterbook.models.risk import noncompliance_risk
from musterbook.models.segments import OBSERVER_FEATURES, observer_segments
from musterbook.models.volumes import open_week_nowcast, site_volume_forecast
from tests.support import (
    LATEST_VERSIONS_SQL,
    assert_same_rows,
    collect_dicts,
    read_rows,
    query_duckdb,
)

CUTOFF = date(2024, 2, 26)
NON_NULL_COLUMNS = {
    "risk",
    "predicted_count",
    "predicted_hazard",
    "segment_no",
    "band_low",
    "band_high",
    "status",
}
FIRST_VERSIONS_SQL = LATEST_VERSIONS_SQL.replace(" DESC", "")
SITE_FILTER_SQL = "questionnaire_id IN (5, 11) AND site IS NOT NULL"

# Reference SQL for the rows each model must score, excluding prediction columns.
CASES = {
    noncompliance_risk: f"""
        SELECT week_start, employee_id, 1 - max(leader_compliance = '100%')::INT AS missed FROM leader_roster
        WHERE employee_id IS NOT NULL AND leader_compliance IN ('100%', '0%') AND week_start >= '{CUTOFF}'
        GROUP BY 1, 2""",
    open_week_nowcast: f"""
        SELECT site, week_start, count(*) FILTER (landed_at < week_start + 7) AS landed_count,
               count(*) FILTER (landed_at < week_start + 21) AS closed_count
        FROM (SELECT *, date_trunc('week', observed_at)::DATE AS week_start FROM ({FIRST_VERSIONS_SQL}))
        WHERE {SITE_FILTER_SQL} AND week_start >= '{CUTOFF}' GROUP BY 1, 2 HAVING landed_count > 0""",
    site_volume_forecast: f"""
        WITH days AS (SELECT site, observed_at::DATE AS made FROM ({LATEST_VERSIONS_SQL}) WHERE {SITE_FILTER_SQL})
        SELECT site, forecast_date, count(*) FILTER (made = forecast_date) AS actual_count
        FROM (SELECT *, DATE '2024-03-11' + unnest(range(14))::INT AS forecast_date FROM days)
        GROUP BY 1, 2 HAVING bool_or(made BETWEEN '2023-09-25' AND '2024-03-10')""",
    hazard_note_classifier: f"""
        SELECT response_id, hazard FROM ({LATEST_VERSIONS_SQL}) WHERE trim(notes, ' ') <> '' AND landed_at >= '{CUTOFF}'""",
    observer_segments: f"""
        SELECT observer_id, count(*) AS responses, avg(ln(duration_min)) AS log_duration,
               count(*) FILTER (at_risk_count > 0) / count(*) AS finding_share,
               count(*) FILTER (trim(notes, ' ') <> '') / count(*) AS note_share
        FROM ({LATEST_VERSIONS_SQL}) WHERE observer_id IS NOT NULL AND isfinite(duration_min) AND duration_min > 0
        GROUP BY 1 HAVING responses >= 5""",
    load_count_bands: f"""
        SELECT unit_id, loaded_at, week_start, record_count FROM load_history
        QUALIFY loaded_at >= '{CUTOFF}' AND count(*) FILTER (loaded_at < '{CUTOFF}') OVER (PARTITION BY unit_id) >= 30
        """,
    person_record_linkage: """
        SELECT employee_id FROM leader_roster WHERE employee_id IS NOT NULL
        EXCEPT SELECT employee_id FROM org_link l JOIN org_flat f ON upper(f.user_id) = upper(l.user_id)""",
}


def squared_error(actual, predicted) -> float:
    return float(((actual - predicted) ** 2).sum())


def read_rows_before(
    data_dir: str, table: str, column: str, cutoff: datetime
) -> list[dict]:
    return [row for row in read_rows(data_dir, table) if row[column] < cutoff]


@pytest.mark.parametrize(
    "job", JOBS_BY_CATEGORY["Models"], ids=lambda job: job.__name__
)
def test_model_returns_predictions_and_actuals_for_all_expected_rows(
    spark, data_dir, job
):
    expected = query_duckdb(data_dir, CASES[job])
    rows = collect_dicts(job(spark, data_dir))
    assert_same_rows([[row[name] for name in expected[0]] for row in rows], expected)
    assert all(
        row[name] is not None and row[name] == row[name]
        for row in rows
        for name in NON_NULL_COLUMNS & row.keys()
    )


def test_risk_beats_base_rate_on_auc_and_brier_score(spark, sample_dir):
    training_labels_sql = f"""
        SELECT NOT bool_or(leader_compliance = '100%') AS missed FROM leader_roster
        WHERE employee_id IS NOT NULL AND leader_compliance IN ('100%', '0%') AND week_start < '{CUTOFF}'
        GROUP BY employee_id, week_start"""
    base_rate = np.mean(
        [row["missed"] for row in query_duckdb(sample_dir, training_labels_sql)]
    )
    scored_pdf = noncompliance_risk(spark, sample_dir).toPandas()
    positive_scores, negative_scores = (
        scored_pdf.risk[scored_pdf.missed == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.68
    assert squared_error(scored_pdf.missed, scored_pdf.risk) <= 0.92 * squared_error(
        scored_pdf.missed, base_rate
    )


def test_risk_has_no_leakage_from_target_week(spark, sample_dir, tables):
    flipped_labels = {"100%": "0%", "0%": "100%"}
    roster = [
        (
            row | {"leader_compliance": flipped_labels.get(row["leader_compliance"])}
            if row["week_start"] >= CUTOFF
            else row
        )
        for row in read_rows(sample_dir, "leader_roster")
    ]
    past_observations = read_rows_before(
        sample_dir, "observations", "landed_at", datetime(2024, 2, 26)
    )
    risk_with_future, risk_without_future = (
        noncompliance_risk(spark, data_dir)
        .where(f"week_start = '{CUTOFF}'")
        .orderBy("employee_id")
        .toPandas()
        .risk
        for data_dir in (
            sample_dir,
            tables(leader_roster=roster, observations=past_observations),
        )
    )
    assert list(risk_with_future) == pytest.approx(list(risk_without_future), abs=1e-6)


def test_nowcast_halves_baseline_error_without_leakage(spark, sample_dir, tables):
    nowcast_df = open_week_nowcast(spark, sample_dir)
    nowcast_pdf = nowcast_df.toPandas()
    assert (nowcast_pdf.predicted_count >= nowcast_pdf.landed_count).all()
    baseline_error = squared_error(nowcast_pdf.closed_count, nowcast_pdf.landed_count)
    assert (
        squared_error(nowcast_pdf.closed_count, nowcast_pdf.predicted_count)
        <= 0.5 * baseline_error
    )
    past_observations = read_rows_before(
        sample_dir, "observations", "landed_at", datetime(2024, 3, 4)
    )
    as_of_df = open_week_nowcast(spark, tables(observations=past_observations))
    assert_same_rows(
        *(
            df.where(f"week_start = '{CUTOFF}'").drop("closed_count")
            for df in (as_of_df, nowcast_df)
        )
    )


def test_forecast_beats_site_mean_baseline(spark, sample_dir):
    site_means_sql = f"""
        SELECT site, count(*) / 168 AS mean FROM ({LATEST_VERSIONS_SQL})
        WHERE questionnaire_id IN (5, 11) AND site IS NOT NULL
          AND observed_at::DATE BETWEEN '2023-09-25' AND '2024-03-10'
        GROUP BY site"""
    site_means = {
        row["site"]: row["mean"] for row in query_duckdb(sample_dir, site_means_sql)
    }
    forecast_pdf = site_volume_forecast(spark, sample_dir).toPandas()
    assert (
        Counter(forecast_pdf.site) == dict.fromkeys(site_means, 14)
        and (forecast_pdf.predicted_count >= 0).all()
    )
    baseline_error = squared_error(
        forecast_pdf.actual_count, forecast_pdf.site.map(site_means)
    )
    assert (
        squared_error(forecast_pdf.actual_count, forecast_pdf.predicted_count)
        <= 0.7 * baseline_error
    )


def test_hazard_classifier_accuracy_on_held_out_notes(spark, sample_dir):
    scored_pdf = (
        hazard_note_classifier(spark, sample_dir).toPandas().dropna(subset="hazard")
    )
    assert (
        len(scored_pdf) >= 500
        and (scored_pdf.hazard == scored_pdf.predicted_hazard).mean() >= 0.7
    )


@pytest.mark.parametrize(
    ("classes", "expected"), [([], None), (["fall"], "fall"), (["fall", "ppe"], "ppe")]
)
def test_hazard_classifier_uses_full_note_and_ignores_case(
    spark, tables, classes, expected
):
    training_examples = zip(classes, ["loose ladder", "no helmet"])
    rows = [
        {"hazard": hazard, "notes": notes, "landed_at": datetime(2024, 1, 1)}
        for hazard, notes in training_examples
    ]
    rows.append(
        {"notes": "filler " * 5000 + "HELMET", "landed_at": datetime(2024, 3, 1)}
    )
    data_dir = tables(
        observations=[row | {"response_id": i} for i, row in enumerate(rows)]
    )
    assert hazard_note_classifier(spark, data_dir).first().predicted_hazard == expected


def test_segments_are_compact_and_numbered_by_duration(spark, sample_dir):
    observers_pdf = observer_segments(spark, sample_dir).toPandas()
    z_scores = (
        observers_pdf[OBSERVER_FEATURES] - observers_pdf[OBSERVER_FEATURES].mean()
    ) / observers_pdf[OBSERVER_FEATURES].std()
    centroids = z_scores.groupby(observers_pdf.segment_no).mean()
    distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.log_duration.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == observers_pdf.segment_no).mean() >= 0.95
    assert (
        distances[observers_pdf.index, observers_pdf.segment_no].sum()
        <= 0.4 * (z_scores.to_numpy() ** 2).sum()
    )


def test_bands_flag_extreme_counts_with_few_false_positives_and_no_leakage(
    spark, sample_dir, tables
):
    training_counts = defaultdict(list)
    for row in read_rows_before(
        sample_dir, "load_history", "loaded_at", datetime(2024, 2, 26)
    ):
        training_counts[row["unit_id"]].append(row["record_count"])
    bands_df = load_count_bands(spark, sample_dir)
    bands_pdf = bands_df.toPandas()
    is_extreme = (
        bands_pdf.record_count
        / bands_pdf.unit_id.map(lambda unit: median(training_counts[unit]))
        - 1
    ).abs() > 0.4
    assert (
        is_extreme.any()
        and bands_pdf.is_outlier[is_extreme].all()
        and bands_pdf.is_outlier.mean() <= 0.05
    )
    assert (bands_pdf.band_low <= bands_pdf.band_high).all()
    past_loads = read_rows_before(
        sample_dir, "load_history", "loaded_at", datetime(2024, 3, 6)
    )
    assert_same_rows(
        load_count_bands(spark, tables(load_history=past_loads)),
        bands_df.where("date(loaded_at) < '2024-03-06'"),
    )


def test_band_tracks_steady_growth_with_stable_relative_width(spark, tables):
    days = [datetime(2023, 9, 25) + timedelta(days=i) for i in range(270)]
    history = [
        (1, day, day.date(), "any", round(200 * 1.003**i)) for i, day in enumerate(days)
    ]
    bands_pdf = load_count_bands(spark, tables(load_history=history)).toPandas()
    assert len(bands_pdf) > 100 and not bands_pdf.is_outlier.any()
    assert (
        ((bands_pdf.band_high - bands_pdf.band_low) / bands_pdf.record_count)
        .between(0.05, 0.4)
        .all()
    )


def test_linkage_recovers_held_out_links(spark, sample_dir, tables):
    linked_leaders_sql = """
        SELECT employee_id, list(upper(user_id)) AS accounts FROM org_link
        WHERE employee_id IN (SELECT employee_id FROM leader_roster)
          AND upper(user_id) IN (SELECT upper(user_id) FROM org_flat)
        GROUP BY employee_id ORDER BY employee_id"""
    held_out = {
        row["employee_id"]: row["accounts"]
        for row in query_duckdb(sample_dir, linked_leaders_sql)[::3]
    }
    links = [
        row
        for row in read_rows(sample_dir, "org_link")
        if row["employee_id"] not in held_out
    ]
    data_dir = tables(
        org_link=links,
        **{name: read_rows(sample_dir, name) for name in ("leader_roster", "org_flat")},
    )
    suggestions = [
        row
        for row in collect_dicts(person_record_linkage(spark, data_dir))
        if row["employee_id"] in held_out
    ]
    is_correct = [
        row["user_key"] in held_out[row["employee_id"]]
        for row in suggestions
        if row["status"] == "matched"
    ]
    assert len(suggestions) == len(held_out)
    assert sum(is_correct) >= 0.98 * len(is_correct) and sum(is_correct) >= 0.9 * len(
        held_out
    )


def test_linkage_resolves_duplicate_names_or_flags_them_as_ambiguous(spark, tables):
    people = [(f"Last{number}, First{number}", "Lead") for number in range(300)]
    people += [("Lee, Ann", "Clerk")] * 5 + [("Lee, Ann", "Planner")]
    org_rows = [
        {
            "row_ord": row_ord,
            "user_id": f"u{row_ord}",
            "full_name": name,
            "job_title": title,
        }
        for row_ord, (name, title) in enumerate(people)
    ]
    unlinked = {
        -1: ("LEE,  Ann", "Planner"),
        -2: ("Lee, Ann", "Clerk"),
        -3: ("Nobody, Known", "Lead"),
    }
    roster = [
        {
            "week_start": CUTOFF,
            "employee_id": employee_id,
            "full_name": name,
            "job_title": title,
        }
        for employee_id, (name, title) in [*enumerate(people[:100]), *unlinked.items()]
    ]
    data_dir = tables(
        org_flat=org_rows,
        leader_roster=roster,
        org_link=[(number, f"u{number}") for number in range(100)],
    )
    suggestions_df = person_record_linkage(spark, data_dir).select(
        "employee_id", "status", "user_key"
    )
    assert_same_rows(
        suggestions_df,
        [(-1, "matched", "U305"), (-2, "ambiguous", None), (-3, "no_match", None)],
    )
