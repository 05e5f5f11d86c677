"""Accounting periods, stored as yyyyMM integers. Period 13 holds year-end adjustments."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column

PeriodWindows = dict[str, tuple[int, int]]
"""Window names mapped to inclusive (start, end) period ranges."""

# The financial cube formats a period as year, M and month without a leading zero, e.g. 2026M2.
CUBE_PERIOD_PATTERN = r"^\d{4}M([1-9]|1[0-2])\z"


def period_at(day: date, months_ahead: int = 0) -> int:
    """Return the yyyyMM period of `day`, offset by `months_ahead`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_ahead, 12)
    return year * 100 + month + 1


def full_year_range(year: int) -> tuple[int, int]:
    """Return the period range of a full year, including adjustment periods."""
    return year * 100, year * 100 + 99


def calendar_windows(as_of: date, prefix: str, years_back: int = 0) -> PeriodWindows:
    """Return the month, year-to-date, quarter, next-month and full-year ranges for `as_of`.

    Year to date includes the current month. For December, the next month is January of the following year.
    """
    month_start = date(as_of.year - years_back, as_of.month, 1)
    current_period = period_at(month_start)
    next_period = period_at(month_start, 1)
    quarter_start = current_period - (month_start.month - 1) % 3
    return {
        f"{prefix}_month": (current_period, current_period),
        f"{prefix}_ytd": (month_start.year * 100, current_period),
        f"{prefix}_qtr": (quarter_start, quarter_start + 2),
        f"{prefix}_next": (next_period, next_period),
        f"{prefix}_year": full_year_range(month_start.year),
    }


def date_to_period(day: ColumnLike) -> Column:
    """Convert a date to its yyyyMM period."""
    day = as_column(day)
    return F.year(day) * 100 + F.month(day)


def period_year(period: ColumnLike) -> Column:
    """Extract the year from a period."""
    return F.floor(as_column(period) / 100).cast("int")


def period_start(period: ColumnLike) -> Column:
    """Return the first day of a period, or null if the period is not a calendar month."""
    return F.when(_is_calendar_month(period), _period_start_date(period))


def clamp_to_period(day: ColumnLike, period: ColumnLike) -> Column:
    """Clamp `day` to the date range of `period`, so that dates are consistent with posting periods."""
    day = as_column(day)
    start_date = _period_start_date(period)
    return F.when(
        F.isnotnull(day) & _is_calendar_month(period),
        F.least(F.greatest(day, start_date), F.last_day(start_date)),
    )


def parse_cube_period(time_period: ColumnLike) -> Column:
    """Parse a cube period such as 2026M2 into 202602, returning null for any other format."""
    text = as_column(time_period)
    period_key = F.substring(text, 1, 4).try_cast("int") * 100 + F.substring(
        text, 6, 2
    ).try_cast("int")
    return F.when(text.rlike(CUBE_PERIOD_PATTERN), period_key)


def format_cube_period(period: ColumnLike) -> Column:
    """Format a period such as 202602 as the cube period 2026M2."""
    return F.concat(period_year(period), F.lit("M"), as_column(period) % 100)


def _is_calendar_month(period: ColumnLike) -> Column:
    return (as_column(period) % 100).between(1, 12)


def _period_start_date(period: ColumnLike) -> Column:
    return F.make_date(period_year(period), as_column(period) % 100, F.lit(1))
