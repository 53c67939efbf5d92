"""Small edge-case source tables that satisfy only their key constraints.

All names, ids and files are synthetic test data, and much of the text is deliberately malformed.
"""

import csv
import json
import random
from datetime import date, datetime, timedelta

from musterbook import layouts
from musterbook.functions.weeks import open_weeks
from tests.support import build_csv, build_workbook

NAN = float("nan")
WEEKS = [
    date(2023, 12, 25),
    *(date(2024, 2, 12) + timedelta(weeks=i) for i in range(7)),
]
EMPLOYEES = [None, -1, 0, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 4100001234]
ACCOUNTS = [
    None,
    "",
    "TBD",
    "tbd",
    "u1",
    "U1",
    "u1 ",
    " u2",
    "u2",
    "u3",
    "é4",
    "É4",
    "u5",
    "u6",
    "u7",
]
NAMES = [
    None,
    "",
    " ",
    "Al",
    "al",
    "AL",
    "Al1",
    "Al ",
    "o'NEIL mary-jo",
    "Zoë",
    "ZOË",
    "Zoe",
    'Bo "B",\r\nJr\\',
    "😀",
]
NUMBERS = ["0", "1"] * 14 + [
    None,
    "",
    " 2 ",
    "1.75",
    "-0.5",
    "+3",
    "1.",
    ".5",
    "1e3",
    "one",
    "1\n",
]
NUMBERS += ["9" * 18, "9" * 19]
VERDICTS = ["100%", "0%"] * 6 + [
    "Indeterminate",
    "indeterminate",
    "50%",
    " 0%",
    "1.0",
    None,
]
REQUIREMENTS = [None, NAN, 0.0, 0.25, 1.0, 2.0, -1.0, 12345678.5, 0.0005]
PERIODS = [
    None,
    "",
    "9/4/2023 - 9/10/2023",
    "9/4/2023 - 9/10/2023 ",
    "9%",
    "9_",
    "A",
    "a",
    "it's",
]

ROSTER_HEADER = [
    "Name",
    "Sap ID",
    "Email",
    "Title",
    "Direct Supervisor",
    "Director",
    "Executive",
]
ROSTER_HEADER += [
    "Expected Observations Per Week",
    "Actual Weeks Compliant",
    "Expected Weeks Compliant",
]
ROSTER_HEADER += ["Leader Compliance"]
FEED_HEADER = [
    "Response ID",
    "Questionnaire ID",
    "Observer Employee ID",
    *list(layouts.RESPONSE_SCHEMA)[3:],
    "Gear, ok?",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    requests, files = _generate_exports(rng)
    sheet = _generate_org_sheet(rng)
    report = _generate_report(rng)
    return {
        "observations": _generate_observations(rng),
        "leader_roster": _generate_roster(rng),
        "org_link": _sample_rows(
            rng, 24, employee_id=EMPLOYEES + list(range(8, 20)), user_id=ACCOUNTS
        ),
        "leader_targets": _add_duplicates(
            rng, _sample_rows(rng, 10, user_id=ACCOUNTS, **_target_value_choices())
        ),
        "org_flat": sheet,
        "org_previous": _add_row_numbers(
            rng, _mutate_rows(rng, sheet, _generate_org_sheet(rng))
        ),
        "org_names": _add_row_numbers(
            rng,
            _sample_rows(
                rng, 14, user_id=ACCOUNTS, org_name=[None, "", " ", "Fleet", "Grid"]
            ),
        ),
        "load_history": _generate_history(rng),
        "export_requests": requests,
        "landed_files": files + _generate_workbooks(rng),
        "report_script": _add_row_numbers(rng, report),
        "report_legacy": _add_row_numbers(
            rng, _mutate_rows(rng, report, _generate_report(rng))
        ),
        "org_workbooks": org_workbooks(
            sheet, [{"user_id": account, "org_name": account} for account in ACCOUNTS]
        ),
    }


def org_workbooks(employees: list[dict], org_names: list[dict]) -> list[dict]:
    """Build two workbooks, with the employees split between them and all organisation names in the second."""
    header = [["Level", "Cost Center", "USER_ID"]]
    employee_rows = [
        [
            row["org_level"],
            "x",
            row["user_id"],
            row["full_name"],
            *[None] * 5,
            row["supervisor_id"],
        ]
        for row in employees
    ]
    org_rows = [
        ["x", None, row["user_id"], *[None] * 7, row["org_name"]] for row in org_names
    ]
    workbooks = {
        "_head office.xlsx": {"Sheet 1": header + employee_rows[:9]},
        "units/north (1).xlsx": {
            "Org (2)": header + org_rows,
            "Sheet 1": header + employee_rows[9:],
        },
    }
    return [
        dict(
            file_path=path,
            modified_at=datetime(2024, 4, 1),
            workbook=build_workbook(sheets),
        )
        for path, sheets in workbooks.items()
    ]


def _sample_rows(rng: random.Random, count: int, **choices) -> list[dict]:
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(count)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 2, 3]))]


def _add_row_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    row_numbers = sorted(rng.sample(range(-5, len(rows) + 5), len(rows)))
    return [row | {"row_ord": row_number} for row, row_number in zip(rows, row_numbers)]


def _mutate_rows(
    rng: random.Random, rows: list[dict], replacements: list[dict]
) -> list[dict]:
    """Replace four of ``rows`` and overwrite one value in some rows, drawing both from ``replacements``."""
    mutated = []
    for row in rng.sample(rows, len(rows) - 4) + replacements[:4]:
        column = rng.choice(list(row))
        mutated.append(
            row | {column: rng.choice(replacements)[column]}
            if rng.random() < 0.4
            else row
        )
    return mutated


def _target_value_choices() -> dict[str, list]:
    flags = [None, "", "Y", "y"]
    return {
        "req_covid": REQUIREMENTS,
        "elevated": flags,
        "req_jul": REQUIREMENTS,
        "req_dec": REQUIREMENTS,
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    epsilon = timedelta(microseconds=1)
    interval = timedelta(minutes=10)
    boundaries = [datetime.fromordinal(week.toordinal()) for week in WEEKS]
    boundaries += [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 7),
        datetime(2023, 11, 5, 6),
    ]
    timestamps = [
        boundary + interval * step + epsilon * offset
        for boundary in boundaries
        for step in range(-2, 3)
        for offset in (-1, 0)
    ]
    delays = [
        timedelta(days=days) + epsilon * offset
        for days in (-8, 0, 0, 1, 7, 14, 21, 40)
        for offset in (-1, 0)
    ]
    rows = _sample_rows(
        rng,
        600,
        response_id=range(420),
        questionnaire_id=[5, 5, 11, 11, 14],
        observer_id=EMPLOYEES + [99],
        observed_at=timestamps + [None] * 5,
        worker_id=EMPLOYEES + list(range(8, 200)),
        co_observer_id=EMPLOYEES,
        site=[None, "", "YARD", "yard"],
        duration_min=[None, NAN, float("inf"), 0.0, -5.0, 1.0, 12.5, 40.0],
        at_risk_count=[None, -1, 0, 1, 2, 2**31 - 1],
        hazard=[None, "none", "None", "fall", "ppe", "Ppe", ""],
        follow_up=[None, "Y", "y", "N"],
        notes=[None, "", "  ", "...", "No hard hat.", "LADDER not tied\r\noff 😀"],
    )
    for row in rows:
        row["landed_at"] = (row["observed_at"] or boundaries[3]) + rng.choice(delays)
    return _add_duplicates(
        rng,
        list({(row["response_id"], row["landed_at"]): row for row in rows}.values()),
    )


def _generate_roster(rng: random.Random) -> list[dict]:
    rows = _sample_rows(
        rng,
        160,
        unit_id=[1, 1, 2, 3],
        week_start=WEEKS,
        full_name=NAMES,
        employee_id=EMPLOYEES + [None],
        job_title=[None, "", "Lead", "lead"],
        direct_supervisor=NAMES,
        director=[None, "Al", "Al "],
        expected_observations_per_week=[None, -1, 0, 1, 2, 3, 9],
        actual_weeks_compliant=NUMBERS,
        expected_weeks_compliant=NUMBERS,
        leader_compliance=VERDICTS,
    )
    return _add_duplicates(rng, rows)


def _generate_org_sheet(rng: random.Random) -> list[dict]:
    accounts = ACCOUNTS + [f"p{i}" for i in range(20)]
    rows = _sample_rows(
        rng,
        70,
        org_level=[None, -1, *range(12)],
        cost_center=[None, "CC1"],
        user_id=accounts,
        full_name=NAMES + ["Al"] * 6,
        job_title=[None, "Lead"],
        supervisor_id=accounts + [None, "nobody"],
    )
    for depth, row in enumerate(rows[:14]):
        row.update(
            user_id=f"p{depth}", supervisor_id=f"P{depth - 1}" if depth else None
        )
    return _add_row_numbers(rng, rows)


def _generate_history(rng: random.Random) -> list[dict]:
    days = (0, 0.5, 1, 2, 3, 6, 8, 15, 16, 17, 60, 69.1, 75, 82)
    timestamps = [datetime(2024, 1, 1) + timedelta(days=day) for day in days]
    rows = _sample_rows(
        rng,
        200,
        unit_id=[1] * 8 + [2, 4, 5],
        loaded_at=[*timestamps, datetime(2024, 3, 24, 23)],
        week_start=WEEKS[-4:],
        period_label=["any"],
        record_count=[0, -10, 9, 10, 10, 10, 10, 11, 12],
    )
    return list(
        {
            (row["unit_id"], row["loaded_at"], row["week_start"]): row for row in rows
        }.values()
    )


def _generate_report(rng: random.Random) -> list[dict]:
    counts = dict.fromkeys(
        ["completed", "expected", "leader_compliance", "paired", "pandemic"],
        [None, 0, 1, 1],
    )
    rows = _sample_rows(
        rng,
        90,
        full_name=NAMES,
        employee_id=EMPLOYEES,
        email=[None, "", "a", "A "],
        director=NAMES[:8],
        period_label=PERIODS,
        remark=[None] * 5 + ["checked"],
        **counts,
        **_target_value_choices(),
    )
    return _add_duplicates(rng, rows)


def _generate_exports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    requests, files = [], []
    run_times = [
        datetime(2024, 4, 12, 22),
        datetime(2024, 4, 14, 23, 59),
        datetime(2024, 4, 17, 22),
    ]
    for unit_id, run_at in (
        (unit_id, run_at) for unit_id in range(1, 9) for run_at in run_times
    ):
        required_exports = [
            (week, feed)
            for week in open_weeks(run_at)
            for feed in ("compliance", "paired", "pandemic")
        ]
        for week, feed in [
            *required_exports,
            (WEEKS[0], "compliance"),
            (required_exports[0][0], "other"),
        ]:
            if rng.random() < 0.004:
                continue
            request_id = len(requests)
            path = f"exports/unit {unit_id}/{feed} {request_id} {'(1)' if request_id else '[100% é+]'}.csv"
            text = (
                _generate_roster_file(rng)
                if feed == "compliance"
                else _generate_feed_file(rng)
            )
            envelope = json.dumps({"help": {"url": "elsewhere"}, "url": path})
            if rng.random() < 0.01:
                text = rng.choice(
                    [None, "", "<html>expired</html>", _generate_roster_file(rng)]
                )
            elif rng.random() < (0.01 if (week, feed) in required_exports else 0.3):
                envelope = rng.choice(
                    [
                        None,
                        envelope[:-1],
                        envelope + "}",
                        '{"url": 5}',
                        '{"url": "gone"}',
                        "[]",
                    ]
                )
            request = (request_id, unit_id, run_at, week, feed, envelope)
            requests.append(
                dict(zip(layouts.TABLE_SCHEMAS["export_requests"], request))
            )
            files.append(
                {
                    "file_path": path,
                    "modified_at": rng.choice(run_times),
                    "csv_text": text,
                }
            )
    return requests, files


def _serialize_csv(rng: random.Random, records: list[list]) -> str:
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    lines = [
        build_csv([record], rng.choice(["\n", "\r\n", "\r\n\r\n"]), quoting)
        for record in records
    ]
    return rng.choice(["", "\ufeff", "\n"]) + "".join(lines).rstrip(
        rng.choice(["", "\r\n"])
    )


def _generate_roster_file(rng: random.Random) -> str:
    ids = (
        ["NA"] if rng.random() < 0.03 else ["1", "1", "2.0", " 3", "4", "5", "", "#N/A"]
    )
    records = [
        [
            rng.choice(NAMES),
            rng.choice(ids),
            "n/a",
            "Lead",
            "Al",
            " Al",
            "Exec",
            "3",
            "1.0",
            "1",
            compliance,
        ]
        for compliance in rng.choices(
            ["100%", "0%", "Indeterminate"], k=rng.choice([10] * 30 + [9, 11, 20, 0])
        )
    ]
    if records and rng.random() < 0.05:
        records[0] = records[0][:-1]
    records.insert(
        0, [*ROSTER_HEADER[:6], rng.choice(["", "Executive"]), *ROSTER_HEADER[7:]]
    )
    if rng.random() < 0.5:
        records = [
            [*record[:6], record[7], record[6], *record[8:]] for record in records
        ]
    return _serialize_csv(rng, records)


def _generate_feed_file(rng: random.Random) -> str:
    choices = dict.fromkeys(FEED_HEADER, ["x"]) | {
        "Response ID": ["1", "2", "3.0", "4", "null"],
        "Questionnaire ID": ["5"],
        "Observer Employee ID": ["1", "1", "2.0", "contractor"],
        "observed_at": ["2024-03-10 02:30:00"] * 9
        + ["2024-02-30 00:00:00", "2024-04-08", "NA"],
        "crew_size": ["2"] * 9 + ["2147483648", "-2.9"],
        "duration_min": ["1.5"] * 9 + [" 1.50 ", "1e3", "Infinity"],
        "notes": ["", "NaN", 'one,\r\n\n"two"\\'],
    }
    records = [
        list(row.values())[: rng.choice([20] * 6 + [19, 3])]
        for row in _sample_rows(rng, 4, **choices)
    ]
    return _serialize_csv(rng, [FEED_HEADER, *records[: rng.randrange(5)]])


def _generate_workbooks(rng: random.Random) -> list[dict]:
    files = []
    for i in range(6):
        targets = [
            [rng.choice([1, 0.5, " 2 ", "two", None]), rng.choice(ACCOUNTS), "Y"]
            for _ in range(3)
        ]
        sheets = {
            "Target": [["Dec2020 Requirement", "User ID", "DO Elevated"], *targets]
        }
        if i % 2:
            sheets["Org_Linked"] = [
                ["SAPID", "USER_ID"],
                [4100001234, "u9"],
                [],
                ["12.0", 77],
            ]
        content = build_workbook(sheets)[: None if i else 200]
        modified_at = datetime(2024, 4, 1 + i // 3)
        files.append(
            {
                "file_path": f"workbooks/master ({i}).xlsx",
                "modified_at": modified_at,
                "workbook": content,
            }
        )
    return files
