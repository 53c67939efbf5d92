"""Arithmetic and formatting for UTC timestamps stored as ``timestamp_ntz``.

``date_format``, ``timestampdiff`` and ``datetime`` literals all convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These functions avoid them.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    hour,
    lit,
    lpad,
    make_dt_interval,
    minute,
    replace,
    rpad,
    second,
    split_part,
    substring_index,
    unix_date,
    when,
)

from musterbook.functions import ColumnOrName, as_column

REPORTING_ZONE = "America/Detroit"


def instant(moment: date) -> Column:
    """Create a ``timestamp_ntz`` literal from a ``datetime``, or from a ``date`` at the start of the day."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Convert a timestamp to whole Unix epoch seconds, rounding down even before 1970."""
    days = unix_date(as_column(moment).cast("date")).cast("bigint")
    return days * 86400 + hour(moment) * 3600 + minute(moment) * 60 + second(moment)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return instant(date(1970, 1, 1)) + make_dt_interval(secs=seconds)


def to_local_time(utc_ts: ColumnOrName, time_zone: str = REPORTING_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ts)


def format_timestamp(moment: ColumnOrName) -> Column:
    """Format a timestamp like ``2024-03-10 03:00:00``, truncating fractional seconds."""
    return substring_index(as_column(moment).cast("string"), ".", 1)


def format_iso_timestamp(utc_ts: ColumnOrName, local_ts: ColumnOrName) -> Column:
    """A UTC time by its ``local`` time from :func:`in_zone`, such as ``2024-03-10T03:00:00.000-04:00``."""
    offset = (as_column(local_ts) - as_column(utc_ts)).cast("bigint")
    return concat(
        replace(format_timestamp(local_ts), lit(" "), lit("T")),
        lit("."),
        rpad(split_part(as_column(local_ts).cast("string"), lit("."), lit(2)), 3, "0"),
        when(offset < 0, "-").otherwise("+"),
        _pad_two_digits(F.abs(offset) / 3600),
        lit(":"),
        _pad_two_digits(F.abs(offset) % 3600 / 60),
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted like ``2024-04-08 16:36:07``, returning null for any other input."""
    matches_format = as_column(text).rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(matches_format, as_column(text).try_cast("timestamp_ntz"))


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("int").cast("string"), 2, "0")
