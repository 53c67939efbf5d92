"""Tests for merging landed batches into the current responses table."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from musterbook import layouts
from musterbook.plans.observations import store
from musterbook.plans.observations.store import (
    current_responses_table,
    feed_week_extract,
    merge_responses,
)
from musterbook.sinks.versioned import format_version
from tests.support import assert_same_rows, create_df, settings

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 20) for month in (1, 2, 3))


def create_observations_df(spark, *versions: tuple):
    rows = [
        dict(zip(("response_id", "landed_at", "notes"), version))
        for version in versions
    ]
    return create_df(spark, rows, **layouts.TABLE_SCHEMAS["observations"])


def get_shuffle_columns(table, batch, monkeypatch, capsys) -> list[str]:
    """Return the input columns of each shuffle in the plan a merge commits, with auto-broadcast joins disabled."""
    monkeypatch.setattr(
        table, "commit", lambda version, df, *args, **kwargs: df.explain("formatted")
    )
    with settings(table.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge_responses(table, batch)
    return re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)


def test_late_older_version_updates_only_first_landed_at(spark, tmp_path):
    table = current_responses_table(spark, str(tmp_path))
    merge_responses(table, create_observations_df(spark, (1, MARCH, None)))
    merge_responses(
        table,
        create_observations_df(spark, (1, JANUARY, "draft"), (1, FEBRUARY, "edited")),
    )
    assert_same_rows(
        table.read().select("landed_at", "first_landed_at", "notes"),
        [(MARCH, JANUARY, None)],
    )


def test_merge_rewrites_only_changed_partitions_and_replay_is_noop(spark, tmp_path):
    table = current_responses_table(spark, str(tmp_path))
    initial_batch = create_observations_df(
        spark, (1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, FEBRUARY, "c")
    )
    for batch in (
        initial_batch,
        create_observations_df(spark, (2, MARCH, "edited")),
        initial_batch,
    ):
        merge_responses(table, batch)
    partitions = {
        month: (partition.row_count, *partition.versions)
        for month, partition in table.parts().items()
    }
    assert partitions == {
        "2024-01-01": (1, format_version(0)),
        "2024-02-01": (2, format_version(1)),
    } and table.next_version() == format_version(2)
    assert_same_rows(
        table.read().select("response_id", "notes"), [(1, "a"), (2, "edited"), (3, "c")]
    )


def test_merge_shuffles_full_rows_only_once(spark, tmp_path, monkeypatch, capsys):
    table = current_responses_table(spark, str(tmp_path))
    merge_responses(
        table, create_observations_df(spark, (1, JANUARY, "a"), (2, JANUARY, "b"))
    )
    batch = create_observations_df(spark, (2, FEBRUARY, "edited"), (3, FEBRUARY, "c"))
    assert (
        sum(
            "notes#" in columns
            for columns in get_shuffle_columns(table, batch, monkeypatch, capsys)
        )
        == 1
    )


def test_skewed_key_is_reduced_before_shuffle(spark, tmp_path, monkeypatch, capsys):
    table = current_responses_table(spark, str(tmp_path))
    batch = (
        spark.range(store.CROWDED_ROWS + 1)
        .crossJoin(broadcast(create_observations_df(spark, (1, JANUARY, "a"))))
        .drop("id")
    )
    shuffles = get_shuffle_columns(table, batch, monkeypatch, capsys)
    assert shuffles and not any("notes#" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "exceeded", [(), ("BROADCAST_IDS", "CROWDED_ROWS")], ids=["usual", "beyond_bounds"]
)
def test_merge_handles_replayed_updated_and_new_responses_in_one_batch(
    spark, tmp_path, monkeypatch, exceeded
):
    for threshold_name in exceeded:
        monkeypatch.setattr(store, threshold_name, 0)
    table = current_responses_table(spark, str(tmp_path))
    unchanged_rows = [(1, JANUARY, "a"), (2, JANUARY, "b"), (3, FEBRUARY, "c")]
    upserted_rows = [(4, MARCH, None), (5, MARCH, "e")]
    merge_responses(
        table, create_observations_df(spark, *unchanged_rows, (4, FEBRUARY, "d"))
    )
    merge_responses(
        table,
        create_observations_df(
            spark, *unchanged_rows[1:], *upserted_rows, *upserted_rows
        ),
    )
    assert_same_rows(
        table.read().select("response_id", "landed_at", "notes"),
        unchanged_rows + upserted_rows,
    )
    assert table.parts()["2024-01-01"].versions == [format_version(0)]


def test_rerun_overwrites_staged_extract(spark, tables, tmp_path):
    rows = [
        {"questionnaire_id": 5, "observed_at": FEBRUARY},
        {"questionnaire_id": 11, "observed_at": MARCH},
    ]
    data_dir = tables(observations=rows)
    for run_at in (FEBRUARY, MARCH, MARCH):
        staged_df = feed_week_extract(spark, data_dir, run_at.date(), str(tmp_path))
    assert_same_rows(
        staged_df.select("feed", F.month("observed_at")), [("pandemic", 3)]
    )
    assert (
        tmp_path / "staged_feeds" / "feed=pandemic" / "week_start=2024-03-18"
    ).is_dir()
