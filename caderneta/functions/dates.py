"""Calendar expressions. They use only DATE and TIMESTAMP_NTZ values, so they are independent of the time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_sub,
    expr,
    regexp_replace,
    rpad,
    sequence,
    substring,
    to_date,
    trunc,
    when,
)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a literal, so timestamp filters push down to the Parquet scan."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def start_of_next_day(day: date) -> Column:
    """Return the midnight after `day`, the exclusive upper bound for that day's timestamps."""
    return start_of_day(day + timedelta(days=1))


def truncate_to_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def truncate_to_quarter(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar quarter."""
    return trunc(to_date(moment), "quarter")


def quarter_end(quarter_start: Column | str) -> Column:
    """Return the last day of the quarter that begins on `quarter_start`."""
    return date_sub(add_months(quarter_start, 3), 1)


def quarters_between(first_quarter: Column, end_date: Column) -> Column:
    """Return the quarter start dates from `first_quarter` through the quarter containing `end_date`."""
    return sequence(first_quarter, end_date, expr("INTERVAL 3 MONTHS"))


def month_label(moment: Column | str) -> Column:
    """Format a date or timestamp as 'YYYY-MM'."""
    return substring(to_date(moment).cast("string"), 1, 7)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date with optional time and fractional seconds as TIMESTAMP_NTZ; return null if invalid."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), text).try_cast(
        "timestamp_ntz"
    )


def format_microseconds(moment: Column) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS.ffffff'."""
    with_decimal_point = regexp_replace(moment.cast("string"), r"(:[0-9]{2})\z", "$1.")
    return rpad(with_decimal_point, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")


def shift_months(start_date: date, months: int) -> date:
    """Add `months` to `start_date` and return the first day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def get_quarter_start(day: date) -> date:
    """Return the first day of the calendar quarter containing `day`."""
    return shift_months(day, -((day.month - 1) % 3))
