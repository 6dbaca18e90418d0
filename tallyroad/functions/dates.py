"""Date and timestamp helpers for months, days and cutoffs.

Timestamps are timezone-naive wall-clock values. No function depends on the session time zone.
"""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    months_between,
    replace,
    substring,
    timestamp_micros,
    trunc,
    unix_seconds,
    when,
)

from tallyroad.functions.text import as_column

_EPOCH = datetime(1970, 1, 1)


def cutoff_month(as_of: date, months_back: int = 1) -> str:
    """Return the month ``months_back`` months before ``as_of``, formatted as ``YYYY-MM``."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months_back, 12)
    return f"{year:04d}-{month + 1:02d}"


def month_start_datetime(month: str) -> datetime:
    """Return the start of a month. Only ``YYYY-MM`` is accepted because months are sorted as strings."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"a month is written YYYY-MM, not {month!r}")
    return datetime.strptime(month, "%Y-%m")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(date_col).cast("date"), "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return substring(as_column(date_col).cast("date").cast("string"), 1, 7)


def month_start_date(month: Column | str) -> Column:
    """Return the first day of a month given as ``YYYY-MM``."""
    return concat(month, lit("-01")).cast("date")


def cutoff_start_date(as_of: Column | str, months_back: int = 1) -> Column:
    """Return the first day of the month ``months_back`` months before each row's date."""
    return add_months(month_start(as_of), -months_back)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months between two dates or timestamps, ignoring the day of the month."""
    return months_between(month_start(end), month_start(start)).cast("int")


def format_compact_date(date_col: Column | str) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return replace(as_column(date_col).cast("string"), lit("-"), lit(""))


def parse_compact_day(text: Column | str) -> Column:
    """Parse eight ASCII digits as a ``YYYYMMDD`` date; return null for any other text or an invalid date."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A[0-9]{8}\z"), iso_date.try_cast("date"))


def periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    """Count the periods since the Unix epoch, rounding down. The result is negative before 1970."""
    elapsed = as_column(timestamp) - timestamp_ntz_literal(_EPOCH)
    truncated_quotient = call_function("div", elapsed, lit(period))
    return truncated_quotient - (lit(period) * truncated_quotient > elapsed).cast("int")


def to_utc_instant(timestamp: Column | str) -> Column:
    """Interpret a timezone-naive timestamp as UTC, since watermarks accept only instants."""
    return timestamp_micros(periods_since_epoch(timestamp, timedelta(microseconds=1)))


def to_utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant, inverting :func:`to_utc_instant` at day granularity."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))
