"""Tests for name disambiguation, fuzzy name matching, ID recovery and the name-based org hierarchy."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from musterbook.plans.org import names
from musterbook.plans.org.hierarchy import org_hierarchy_build
from musterbook.plans.org.snapshots import org_sheet_check, org_snapshot_merge
from musterbook.plans.roster.identity import roster_id_recovery
from tests.by_hand import edit_distance
from tests.support import assert_same_rows, bag, read_rows


def build_sheet_rows(*people: tuple) -> list[dict]:
    columns = ("user_id", "full_name", "supervisor_id", "org_level")
    return [
        dict(zip(columns, person), row_ord=row_ord)
        for row_ord, person in enumerate(people)
    ]


def collect_ordered_values(df, column: str) -> list:
    return [row[column] for row in df.orderBy("row_ord").collect()]


def test_global_and_adjacent_numbering_of_duplicate_names(spark, tables):
    data_dir = tables(
        org_flat=build_sheet_rows(
            ("u2", "Al"), (None, "al"), ("u3", "Al1"), ("u1", "AL"), ("u4", None)
        )
    )
    assert collect_ordered_values(
        names.unique_names(spark, data_dir), "unique_name"
    ) == ["Al2", "al3", "Al1", "AL1", None]
    assert collect_ordered_values(
        names.adjacent_unique_names(spark, data_dir), "unique_name"
    ) == ["Al1", "al2", "Al1", "AL", None]


def test_levels_count_down_from_direct_supervisor(spark, tables):
    people = build_sheet_rows(
        ("r", "Root", None, 0),
        ("a", "Ann", "R", 1),
        ("b", "Ann", "a", 2),
        ("c", "Cy", "b", 3),
    )
    data_dir = tables(
        org_flat=people + [{"row_ord": 9, "org_level": 2, "supervisor_id": "gone"}]
    )
    hierarchy_df = org_hierarchy_build(spark, data_dir, levels=3).orderBy("row_ord")
    assert hierarchy_df.select(
        "level1_supv", "level2_supv", "level3_supv"
    ).collect() == [
        ("", "", ""),
        ("Root", "", ""),
        ("Root", "Ann1", ""),
        ("Root", "Ann1", "Ann2"),
        (None, None, ""),
    ]


def test_new_duplicate_name_renumbers_existing_names(spark, tables, tmp_path):
    data_dir = tables(
        org_flat=build_sheet_rows(("u1", "Al"), ("u2", "Al")),
        org_previous=build_sheet_rows(("u2", "Al")),
    )
    assert org_sheet_check(spark, data_dir, str(tmp_path)).first().renumbered == 1
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/differing_cells"),
        [("u2", 1, 0, "unique_name", "Al2", "Al")],
    )


def test_snapshot_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        org_snapshot_merge(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("change_kind"), first_df.drop("change_kind"))
    assert set(bag(second_df.select("change_kind"))) <= {("unchanged",), ("departed",)}


def test_similar_name_pairs_match_brute_force(spark, awkward_dir):
    name_counts = Counter(
        row["full_name"].lower()
        for row in read_rows(awkward_dir, "org_flat")
        if row["full_name"]
    )
    expected = [
        (a, b, name_counts[a], name_counts[b])
        for a, b in combinations(sorted(name_counts), 2)
        if edit_distance(a, b) == 1
    ]
    assert expected
    assert_same_rows(names.similar_name_pairs(spark, awkward_dir), expected)


def test_recovered_ids_match_brute_force_within_unit(spark, data_dir):
    missing_id_counts = Counter()
    candidates_by_unit = defaultdict(set)
    for row in read_rows(data_dir, "leader_roster"):
        name = (row["full_name"] or "").lower().strip(" ")
        if name and row["employee_id"] is None:
            missing_id_counts[row["unit_id"], name] += 1
        elif name:
            candidates_by_unit[row["unit_id"]].add((name, row["employee_id"]))
    expected = []
    for (unit, name), count in missing_id_counts.items():
        distances = [
            (edit_distance(name, candidate), employee_id)
            for candidate, employee_id in candidates_by_unit[unit]
        ]
        min_distance = min(
            (distance for distance, _ in distances if distance <= 2), default=None
        )
        ids = {
            employee_id
            for distance, employee_id in distances
            if distance == min_distance
        }
        expected.append(
            (
                unit,
                name,
                count,
                min_distance,
                len(ids),
                min(ids) if len(ids) == 1 else None,
            )
        )
    assert_same_rows(roster_id_recovery(spark, data_dir), expected)
