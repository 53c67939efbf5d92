"""Edge-case tests for column expressions."""

import csv
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException
from pyspark.sql.functions import element_at, lit, transform

from musterbook.functions import clock, csv_text, json_text, numbers, text, weeks
from tests.support import build_csv, create_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
FIELDS = strategies.text('a ,"\\\r\n#😀', max_size=5)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, enumerate(values), place="int", value=data_type).select(
        "place", expression
    )
    return [result for _, result in sorted(df.collect())]


def assert_evaluates_to(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_weeks_run_from_monday_through_sunday(spark):
    cases = {
        datetime(2024, 1, 28, 23, 59, 59, 999999): "1/22/2024 - 1/28/2024",
        datetime(2024, 1, 29): "1/29/2024 - 2/4/2024",
        datetime(2025, 1, 1): "12/30/2024 - 1/5/2025",
        None: None,
    }
    assert_evaluates_to(
        spark, weeks.period_label(weeks.week_of("value")), cases, "timestamp_ntz"
    )
    assert weeks.open_weeks(datetime(2024, 1, 7, 23)) == [
        date(2024, 1, 1),
        date(2023, 12, 25),
        date(2023, 12, 18),
    ]


def test_week_closes_after_21_days(spark):
    cases = {
        datetime(2023, 1, 1): False,
        datetime(2024, 1, 21, 23, 59, 59): False,
        datetime(2024, 1, 22): True,
    }
    assert_evaluates_to(
        spark, weeks.is_closed(lit(date(2024, 1, 1)), "value"), cases, "timestamp_ntz"
    )


def test_local_times_follow_daylight_saving(spark):
    cases = {
        datetime(2024, 3, 10, 6, 59, 59, 999999): "2024-03-10T01:59:59.999-05:00",
        datetime(2024, 3, 10, 7): "2024-03-10T03:00:00.000-04:00",
        datetime(2023, 11, 5, 5, 30, 0, 50000): "2023-11-05T01:30:00.050-04:00",
        datetime(2023, 11, 5, 6, 30): "2023-11-05T01:30:00.000-05:00",
    }
    assert_evaluates_to(
        spark,
        clock.format_iso_timestamp("value", clock.to_local_time("value")),
        cases,
        "timestamp_ntz",
    )
    kolkata_cases = {datetime(2024, 3, 9, 21): "2024-03-10T02:30:00.000+05:30"}
    assert_evaluates_to(
        spark,
        clock.format_iso_timestamp(
            "value", clock.to_local_time("value", "Asia/Kolkata")
        ),
        kolkata_cases,
        "timestamp_ntz",
    )


def test_epoch_seconds_ignore_session_time_zone(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    assert_evaluates_to(
        spark, clock.to_epoch_seconds("value"), {timestamp: 1710037800}, "timestamp_ntz"
    )
    assert_evaluates_to(
        spark, clock.from_epoch_seconds("value"), {1710037800: timestamp}, "bigint"
    )


def test_to_integer_parses_only_valid_numeric_strings(spark):
    valid = {
        "1": 1,
        " +7 ": 7,
        "1.75": 1,
        "-0.5": 0,
        "-2.9": -2,
        "007": 7,
        "9" * 18 + ".9": int("9" * 18),
    }
    invalid = dict.fromkeys(
        [None, "", "1.", ".5", "1e3", "1,000", "50%", "1\n", "\t1", "٣", "1" * 19]
    )
    assert_evaluates_to(spark, numbers.to_integer("value"), valid | invalid)
    assert_evaluates_to(
        spark,
        numbers.to_integer("value", "int"),
        {"2147483647": 2147483647, "2147483648": None},
    )


@pytest.mark.parametrize("value", ["50%", None])
def test_to_integer_strict_raises_on_invalid_input(spark, value):
    with pytest.raises(PySparkException, match="verdict is not a number"):
        evaluate(spark, numbers.to_integer_strict("value", "verdict"), [value])


def test_drift_requires_more_than_ten_percent_change(spark):
    assert_evaluates_to(
        spark,
        numbers.has_drifted(lit(100), "value"),
        {89: True, 90: False, 110: False, 111: True},
        "bigint",
    )
    assert_evaluates_to(
        spark,
        numbers.has_drifted("value", lit(5)),
        {0: True, None: False, 5: False},
        "bigint",
    )
    assert_evaluates_to(
        spark, numbers.has_drifted("value", lit(0)), {0: False}, "bigint"
    )


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(
        strategies.text("aZ éÖß'-1ǆŁ中😀\n", max_size=10), min_size=30, max_size=30
    )
)
def test_title_case_matches_python(spark, names):
    assert evaluate(spark, text.title_case("value"), names) == [
        name.title() for name in names
    ]


def test_key_normalization_folds_case_and_preserves_spaces(spark):
    assert_evaluates_to(
        spark, text.user_key("value"), {"straße ": "STRASSE ", None: None}
    )
    assert_evaluates_to(spark, text.normalize_name("value"), {" ZOË": " zoë"})


def test_extracts_first_number_from_label(spark):
    assert_evaluates_to(
        spark,
        text.extract_first_number("value"),
        {"level2_supv": 2, "Level12Supv": 12, "top": None},
    )


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    # Synthetic responses, most of them intentionally malformed.
    valid = ['{"url": "a"}', " {}\n", '{"url": "a", "url": "b"}']
    invalid = [
        None,
        "",
        "null",
        '"a"',
        '[{"url": "a"}]',
        "{'url': 'a'}",
        '{"url": "a"',
        '{"url": NaN}',
        "<html>",
    ]
    invalid += [valid[0] + suffix for suffix in ("x", "}", "]", ",{}", ',"k": 1', "{}")]
    assert_evaluates_to(
        spark,
        json_text.is_json_object("value"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_get_string_field_returns_only_top_level_strings(spark):
    invalid_payloads = [
        {"url": 5},
        {"url": None},
        {"url": ["a"]},
        {"URL": "a"},
        {"help": {"url": "a"}},
    ]
    cases = {r'{"url": "a\/é"}': "a/é", '{"url": ""}': ""} | dict.fromkeys(
        map(json.dumps, invalid_payloads)
    )
    assert_evaluates_to(spark, json_text.get_string_field("value", "url"), cases)


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(strategies.lists(FIELDS, min_size=3, max_size=3), min_size=20),
    strategies.sampled_from(["\n", "\r\n", "\n\n"]),
    strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_text_round_trips(spark, records, line_terminator, quoting):
    content = "\ufeff" + build_csv(records, line_terminator, quoting)
    assert evaluate(
        spark, transform(csv_text.records("value"), csv_text.fields), [content]
    ) == [records]
    second_fields = transform(
        csv_text.records("value"),
        lambda record: csv_text.unquoted(csv_text.split_raw_fields(record)[1]),
    )
    assert evaluate(spark, second_fields, [content]) == [
        [record[1] for record in records]
    ]


def test_long_quoted_field_is_not_truncated(spark):
    note = 'said "ok",\n' * 200_000
    last_record = csv_text.fields(element_at(csv_text.records("value"), -1))
    assert evaluate(
        spark, last_record[1] == note, [build_csv([["id", "note"], ["1", note]])]
    ) == [True]
