"""Row-by-row reference implementations of the file ingestion jobs, using Python's CSV and JSON parsers."""

import csv
import io
import json
import re
from collections import Counter
from datetime import datetime, timedelta

from musterbook import layouts
from tests.awkward import ROSTER_HEADER
from tests.support import read_rows

NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"}
FEEDS = ("compliance", "paired", "pandemic")


def parse_integer(text: str | None, bits: int = 64) -> int | None:
    if text is None or not re.fullmatch(r" *[+-]?[0-9]{1,18}(\.[0-9]+)? *", text):
        return None
    value = int(text.partition(".")[0])
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right, start=1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def downloads(data_dir: str) -> list[dict]:
    """Return the requests with a readable file, oldest run first, each with its ``file_path`` and ``records``."""
    csv_by_path = {
        file["file_path"]: file["csv_text"]
        for file in read_rows(data_dir, "landed_files")
    }
    parsed_downloads = []
    for request in read_rows(data_dir, "export_requests"):
        try:
            path = json.loads(request["envelope"])["url"]
            header, *rows = filter(
                None,
                csv.reader(
                    io.StringIO(csv_by_path[path].removeprefix("\ufeff"), newline="")
                ),
            )
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
        rows = [
            [None if field in NULL_MARKERS else field for field in row] + [None] * 20
            for row in rows
        ]
        if request["feed"] == "compliance" and set(ROSTER_HEADER) - {
            "Executive"
        } <= set(header):
            retained_indices = [
                i for i, column in enumerate(header) if column != ROSTER_HEADER[7]
            ]
            column_indices = [
                *map(header.index, ROSTER_HEADER[:6]),
                retained_indices[6],
                *map(header.index, ROSTER_HEADER[8:]),
            ]
            records = [tuple(row[i] for i in column_indices) for row in rows]
        elif request["feed"] in FEEDS[1:] and header[2:3] == ["Observer Employee ID"]:
            records = [
                tuple(map(_cast_text, row, layouts.RESPONSE_SCHEMA.values()))
                for row in rows
            ]
        else:
            continue
        parsed_downloads.append(request | {"file_path": path, "records": records})
    return sorted(parsed_downloads, key=lambda download: download["run_at"])


def simulate_scheduled_load(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return each run's outcome and the report after the last run."""
    history = read_rows(data_dir, "load_history")
    history.sort(key=lambda row: (row["loaded_at"], -row["week_start"].toordinal()))
    baselines = {row["unit_id"]: row["record_count"] for row in history}
    files = {
        (d["unit_id"], d["run_at"], d["week_start"], d["feed"]): d["records"]
        for d in downloads(data_dir)
    }
    targets = _load_targets(data_dir)
    outcomes = []
    published = {}
    for run_at, unit_id in sorted(
        {
            (row["run_at"], row["unit_id"])
            for row in read_rows(data_dir, "export_requests")
        }
    ):
        weeks = [
            run_at.date() - timedelta(days=run_at.weekday() + days)
            for days in (14, 7, 0)
        ]
        exports_by_week = {
            week: [files.get((unit_id, run_at, week, feed)) for feed in FEEDS]
            for week in weeks
        }
        outcome = _compute_outcome(
            list(exports_by_week.values()), baselines.get(unit_id)
        )
        outcomes.append((unit_id, run_at, baselines.get(unit_id), outcome))
        if outcome == "published":
            baselines[unit_id] = len(_parse_leaders(exports_by_week[weeks[0]][0]))
            for week, exports in exports_by_week.items():
                published[unit_id, week] = [
                    (unit_id, week, run_at, *row)
                    for row in _build_report(week, *exports, targets)
                ]
    return outcomes, [row for rows in published.values() for row in rows]


def _cast_text(text: str | None, data_type: str):
    if data_type in ("int", "bigint"):
        return parse_integer(text, 32 if data_type == "int" else 64)
    if data_type == "double":
        return None if parse_integer(text) is None else float(text)
    if data_type == "timestamp_ntz":
        try:
            return datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return text


def _parse_leaders(roster: list[tuple]) -> list[tuple]:
    codes = {"Indeterminate": "0", "0%": "0", "100%": "1"}
    return [
        (
            name,
            parse_integer(sap_id),
            *text_fields,
            parse_integer(actual),
            parse_integer(expected),
            parse_integer(codes.get(compliance, compliance)),
        )
        for name, sap_id, *text_fields, actual, expected, compliance in roster
        if sap_id is not None
    ]


def _compute_outcome(weekly_exports: list[list], baseline: int | None) -> str:
    if any(None in exports for exports in weekly_exports):
        return "bad_export"
    rosters = [exports[0] for exports in weekly_exports]
    if baseline is not None and any(
        10 * abs(len(roster) - baseline) > abs(baseline) for roster in rosters
    ):
        return "drift"
    if any(
        None in (leader[1], *leader[-3:])
        for roster in rosters
        for leader in _parse_leaders(roster)
    ):
        return "bad_value"
    return "published" if all(map(_parse_leaders, rosters)) else "empty_week"


def _load_targets(data_dir: str) -> dict[int, list[tuple]]:
    by_account, by_employee = {}, {}
    for user_id, *values in map(dict.values, read_rows(data_dir, "leader_targets")):
        if user_id is not None:
            by_account.setdefault(user_id.upper(), []).append(
                tuple(v if v == v else None for v in values)
            )
    for employee_id, user_id in map(dict.values, read_rows(data_dir, "org_link")):
        by_employee.setdefault(employee_id, []).extend(
            by_account.get(user_id and user_id.upper(), [(None,) * 4])
        )
    return by_employee


def _build_report(week, roster, paired, pandemic, targets) -> list[tuple]:
    label = " - ".join(
        f"{day.month}/{day.day}/{day.year}" for day in (week, week + timedelta(days=6))
    )
    paired, pandemic = (
        Counter(record[2] for record in feed) for feed in (paired, pandemic)
    )
    row_counts = Counter(
        (row, target)
        for row in _parse_leaders(roster)
        for target in targets.get(row[1], [(None,) * 4])
    )
    return [
        (
            *row[:7],
            label,
            *row[7:],
            paired[row[1]] * row_count,
            pandemic[row[1]],
            *target,
        )
        for (row, target), row_count in row_counts.items()
    ]
