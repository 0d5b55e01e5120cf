"""Month and fiscal year helpers. A fiscal year runs July to June and is named by its end year."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index counted from year zero, for window frames in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def fiscal_year(date_col: Column | str) -> Column:
    return F.year(F.add_months(date_col, 6))


def fiscal_first_month(year: Column) -> Column:
    """Return the last day of the fiscal year's first month."""
    return F.make_date(year - 1, F.lit(7), F.lit(31))


def fiscal_last_month(year: Column) -> Column:
    """Return the last day of the fiscal year's last month."""
    return F.make_date(year, F.lit(6), F.lit(30))


def clamp_to_fiscal_year(month_end: Column, year: Column) -> Column:
    """Clamp a month-end date to the bounds of the fiscal year, preserving nulls."""
    clamped = F.least(
        F.greatest(month_end, fiscal_first_month(year)), fiscal_last_month(year)
    )
    return F.when(month_end.isNotNull(), clamped)


def end_of_month(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month + month_offset, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def last_closed_month(as_of: date) -> date:
    """Return the last day of the previous month, relative to `as_of`."""
    return end_of_month(as_of, -1)


def month_ends(start: date, end: date) -> list[date]:
    """Return month-end dates from the month of `start` through the month of `end`, inclusive."""
    month_count = (end.year - start.year) * 12 + end.month - start.month + 1
    return [end_of_month(start, offset) for offset in range(month_count)]


def date_array(dates: Sequence[date]) -> Column:
    """Build a literal date array that can be exploded into one row per date without a join."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return F.expr(f"array({literals})").cast("array<date>")
