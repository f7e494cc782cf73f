"""Date and time expressions that are independent of the session time zone and locale."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Russian month names in the genitive case, January to December.
RUSSIAN_MONTHS = (
    "января",
    "февраля",
    "марта",
    "апреля",
    "мая",
    "июня",
    "июля",
    "августа",
    "сентября",
    "октября",
    "ноября",
    "декабря",
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
_TIMESTAMP = rf"\A{_DATE}[ T]{_TIME}{_OFFSET}\z"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).try_cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(F.unix_seconds(timestamp))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def parse_timestamp(text: Column | str) -> Column:
    """The moment named by text like ``2024-03-07T00:00:00+03:00``, or null for any other form.

    Spark's own cast is more lenient: it would read text without an offset in the session's zone.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIMESTAMP), trimmed.try_cast("timestamp"))


def subtract_months(date: Column, months: Column | int) -> Column:
    """Subtract ``months`` from a date, clamping to the last day of a shorter month."""
    return F.add_months(date, -months)


def in_trailing_months(date: Column, as_of: Column | dt.date, months: int) -> Column:
    """Check whether ``date`` is in the ``months`` calendar months up to ``as_of``, inclusive."""
    return date.between(subtract_months(F.lit(as_of), months), as_of)


def year_and_month(date: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def month_code(year: Column, month: Column) -> Column:
    """Encode a year and month as a yyyymm integer, or 0 if either is null."""
    return F.coalesce(year * 100 + month, F.lit(0))


def month_code_of(date: Column | str) -> Column:
    """Return the ``month_code`` of a date."""
    return month_code(F.year(date), F.month(date))


def iso_date(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date.cast("string")


def format_date_label(
    date: Column | str, month_names: tuple[str, ...] = RUSSIAN_MONTHS
) -> Column:
    """Format a date as unpadded day, month name and year, such as ``7 марта 2024``."""
    month = F.element_at(F.lit(list(month_names)), F.month(date))
    space = F.lit(" ")
    return F.concat(
        F.day(date).cast("string"), space, month, space, F.year(date).cast("string")
    )


def step_count(start: Column, end: Column, interval: Column) -> Column:
    """Return the length of ``epoch_sequence`` without building it, or null for invalid input."""
    num_steps = floor_div(F.try_subtract(end, start) - 1, interval) + 1
    return F.when(interval > 0, F.when(end > start, num_steps).when(end <= start, 0))


def epoch_sequence(start: Column, end: Column, interval: Column) -> Column:
    """Generate epoch seconds from ``start`` to ``end`` (exclusive) in steps of ``interval``."""
    seconds = F.sequence(start, end - 1, interval.cast("bigint"))
    return F.when(end > start, seconds).otherwise(F.array())
