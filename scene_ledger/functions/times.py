"""Arithmetic on `timestamp_ntz` columns, and duration formatting for the dashboard.

`timestampdiff`, `date_trunc` and `unix_micros` convert `timestamp_ntz` using the session time
zone, which gives wrong results around DST transitions. These functions avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from scene_ledger.functions.text import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
NO_DURATION = "N/A"

_MINUTES_AND_SECONDS = r"^([0-9]+):([0-9]+)\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return integer_divide(
        as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(date(1970, 1, 1)), ts)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = as_column(ts).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(ts))


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(as_column(ts).cast("date"), "month")


def format_month(ts: ColumnOrName) -> Column:
    """Format the timestamp as year and month, such as `2024-03`."""
    return F.substring_index(as_column(ts).cast("date").cast("string"), "-", 2)


def week_start(ts: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(as_column(ts).cast("date"), "week")


def _format_duration(seconds: ColumnOrName, fmt: str) -> Column:
    seconds = as_column(seconds)
    return F.when(
        seconds.isNotNull(),
        F.format_string(fmt, integer_divide(seconds, 60), seconds % 60),
    )


def duration_label(seconds: ColumnOrName) -> Column:
    """Format seconds for an axis label: `1:05` for 65."""
    return _format_duration(seconds, "%d:%02d")


def duration_text(seconds: ColumnOrName) -> Column:
    """Format seconds for a table cell: `01:05` for 65, `120:05` for 7205, `N/A` for null."""
    return F.coalesce(_format_duration(seconds, "%02d:%02d"), F.lit(NO_DURATION))


def parse_duration(text: ColumnOrName) -> Column:
    """Parse a `minutes:seconds` string into seconds. Stray dots, as in `04:9.`, are ignored."""
    cleaned = F.regexp_replace(text, r"^\s+|\s+\z|\.", "")
    minutes, seconds = (
        F.regexp_extract(cleaned, _MINUTES_AND_SECONDS, group).try_cast("bigint")
        for group in (1, 2)
    )
    return F.try_add(F.try_multiply(minutes, F.lit(60)), seconds)
