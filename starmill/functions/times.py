"""Parsing and comparison of timezone-naive timestamps."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions import ColumnOrName, as_column

ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?\z"

# The full years representable as nanosecond timestamps, so stored values stay compatible with downstream tools. This
# range also caps cardinality at about 213,000 days or 7,000 months.
FIRST_YEAR, LAST_YEAR = 1678, 2261

SECONDS_PER_HOUR, SECONDS_PER_DAY = 3600, 86400


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp with up to microsecond precision. Return null if invalid or out of range."""
    text = as_column(text)
    is_parseable = text.between(str(FIRST_YEAR), str(LAST_YEAR + 1)) & text.rlike(
        ISO_TIMESTAMP_PATTERN
    )
    return F.when(is_parseable, text.try_cast("timestamp_ntz"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed 24-hour days, rounded down: 0 for 23 hours and -1 for minus one hour."""
    return F.floor(
        F.floor(seconds_between(start, end)).cast("bigint") / SECONDS_PER_DAY
    ).cast("int")


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    return F.trunc(as_date(time), "month")


def date_key(time: ColumnOrName) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    day = as_date(time)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("bigint")


def is_weekend(time: ColumnOrName) -> Column:
    return F.weekday(time) >= 5


def date_sequence(start: date | None, end: date | None) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if either is None."""
    return F.sequence(
        *(F.lit(day and day.isoformat()).cast("date") for day in (start, end))
    )


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Build a date predicate that supports partition pruning. None in ``dates`` matches null."""
    date_literals = "".join(f", DATE '{day.isoformat()}'" for day in dates if day)
    return F.expr(
        f"{column} IN (NULL{date_literals}) OR {column} IS NULL AND {None in dates}"
    )
