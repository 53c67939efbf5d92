"""Reporting calendar helpers. Weeks run Monday through Sunday and stay open to restatement for three weeks."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    floor,
    isnotnull,
    lit,
    month,
    trunc,
    when,
    year,
)

from musterbook.functions import ColumnOrName, as_column

# Labels for a run's open weeks, newest first.
OPEN_WEEK_NAMES = ("ThisWeek", "LastWeek", "WeekBeforeLast")
OPEN_WEEKS = len(OPEN_WEEK_NAMES)


def open_weeks(run_date: date) -> list[date]:
    """Return the start dates (Mondays) of the weeks restated by a run on ``run_date``, newest first."""
    week_start = date.fromordinal(run_date.toordinal() - run_date.weekday())
    return [week_start - timedelta(weeks=weeks_ago) for weeks_ago in range(OPEN_WEEKS)]


def week_of(col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(as_column(col).cast("date"), "week")


def month_of(col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(col).cast("date"), "month")


def open_weeks_of(as_of: ColumnOrName) -> Column:
    """Return an array of the start dates of the weeks open at ``as_of``, newest first."""
    return array(
        *[date_sub(week_of(as_of), 7 * weeks_ago) for weeks_ago in range(OPEN_WEEKS)]
    )


def in_weeks(
    week_starts: Iterable[date], week_col: ColumnOrName = "week_start"
) -> Column:
    """Return whether ``week_col`` is in ``week_starts``.

    Dates are passed as strings because PySpark cannot convert dates in year 1, which unset clocks report.
    """
    return as_column(week_col).isin(
        *[lit(week_start.isoformat()).cast("date") for week_start in week_starts]
    )


def week_end(week_start: ColumnOrName) -> Column:
    """Return the end date (Sunday) of the week that begins on ``week_start``."""
    return date_add(week_start, 6)


def weeks_after(week_start: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the number of whole weeks from ``week_start`` to ``as_of``; 0 within the same week."""
    return floor(datediff(as_column(as_of).cast("date"), week_start) / 7).cast("int")


def is_closed(week_start: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return whether a week is past its restatement window at ``as_of``."""
    return weeks_after(week_start, as_of) >= OPEN_WEEKS


def period_label(week_start: ColumnOrName) -> Column:
    """Format a week as a report period label, such as ``1/8/2024 - 1/14/2024``."""
    start_label, end_label = (
        concat_ws("/", month(day), dayofmonth(day), year(day))
        for day in (week_start, week_end(week_start))
    )
    return when(isnotnull(week_start), concat(start_label, lit(" - "), end_label))
