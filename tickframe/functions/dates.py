"""Strict date and timestamp parsing, and truncation helpers. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, trunc, when

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as yyyy-MM-dd, returning null for any other format or an invalid date."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def trading_date(bar_time: Column) -> Column:
    """Extract the local calendar date from the start of a bar timestamp string.

    The UTC offset is intentionally ignored: midnight in Tokyo belongs to that trading day, not to the
    previous day in UTC.
    """
    return parse_iso_date(bar_time.substr(1, 10))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``text`` as yyyy-MM-dd HH:mm:ss with optional fractional seconds, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d(\.\d+)?\z"),
        text.try_cast("timestamp_ntz"),
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all table timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain ``lit`` would shift the value by the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def week_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(date_col.cast("date"), "week")


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")
