"""Strict date parsing and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_strict_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats and invalid dates."""
    date_str = F.col(column)
    return F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def to_calendar_date(column: str) -> Column:
    """Cast a wall-clock timestamp to a date."""
    return F.col(column).cast("date")


def month_start(column: str) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return F.trunc(to_calendar_date(column), "month")


def fiscal_year(date_col: Column | str, year_end_month: int) -> Column:
    """Return the calendar year in which the date's fiscal year ends."""
    return F.year(date_col) + (F.month(date_col) > year_end_month).cast("int")


def period_number(date_col: Column | str, max_gap_days: int) -> Column:
    """Return the index of the fixed-width time bucket containing the date.

    Dates in the same bucket are at most ``max_gap_days`` apart, and any two dates within that gap
    fall in the same or adjacent buckets.
    """
    return F.floor(F.unix_date(date_col) / (max_gap_days + 1))
