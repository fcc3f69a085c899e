"""Exact monetary arithmetic, so threshold comparisons behave the same at every magnitude."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_money(column: str) -> Column:
    """Cast to ``MONEY_TYPE``, rounding half-up to cents. NaN and out-of-range values become null.

    Spark casts a double to a decimal via its string representation. Most amounts are already whole
    cents, and casting those via an integer gives the same result several times faster.
    """
    amount_sql = f"`{column}`"
    cents_sql = f"rint(`{column}` * 100)"
    return F.expr(
        f"if(abs({amount_sql}) < 1e13 AND {cents_sql} / 100 = {amount_sql},"
        f" CAST(CAST(bigint({cents_sql}) AS decimal(15,0)) * 0.01 AS {MONEY_TYPE}),"
        f" try_cast({amount_sql} AS {MONEY_TYPE}))"
    )


def to_cents(amount: Column) -> Column:
    """Convert an amount to bigint cents, for arithmetic that is slow on decimals."""
    return (amount * 100).cast("bigint")


def decimal_lit(value: float | Decimal) -> Column:
    """Create a decimal literal of ``value`` as written: 0.01 is exact, not the nearest double."""
    return F.lit(Decimal(str(value)))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(column: str) -> Column:
    """Fill nulls with 0 and keep the column name, e.g. for a count or total after an outer join."""
    return F.coalesce(column, F.lit(0)).alias(column)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimal places; null if ``denominator`` is 0.

    High-precision decimal division already rounds to six places, so double rounding would turn
    0.00499999 into 0.01. Subtracting the remainder first makes the single division exact.
    """
    abs_denominator = F.abs(denominator).cast("decimal(30,2)")
    dividend = F.abs(numerator).cast("decimal(31,2)") * 200 + abs_denominator
    magnitude = F.try_divide(
        dividend - F.try_mod(dividend, abs_denominator * 2), abs_denominator * 200
    )
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return (magnitude * sign).cast("decimal(28,2)")


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, as a two-place decimal for exact comparisons."""
    return rounded_ratio(part * 100, total)


def rounded_percent_as_double(part: Column, total: Column) -> Column:
    """Return ``rounded_percent`` cast to double for reporting."""
    return rounded_percent(part, total).cast("double")


def percent_difference(amount: Column, base: Column) -> Column:
    """Return the absolute difference between two amounts as an unrounded percentage of ``base``."""
    return F.try_divide(
        (F.abs(amount - base) * 10000).cast("double"), (base * 100).cast("double")
    )


def is_within_percent(amount: Column, base: Column, percent: float) -> Column:
    """Check with exact arithmetic whether ``amount`` is within ``percent`` of a positive ``base``."""
    return F.abs(amount - base) * 100 <= base * decimal_lit(percent)
