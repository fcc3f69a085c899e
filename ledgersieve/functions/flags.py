"""Row-level audit red flags. Each flag is false rather than null when an input is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersieve.functions.dates import SATURDAY
from ledgersieve.functions.money import decimal_lit, to_cents
from ledgersieve.thresholds import DEFAULTS, Thresholds


def holds(condition: Column) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def is_self_approved(
    creator_col: str = "created_by", approver_col: str = "approved_by"
) -> Column:
    """Flag documents created and approved by the same user."""
    return holds(F.col(creator_col) == F.col(approver_col))


def is_weekend(timestamp_col: str) -> Column:
    """Flag wall-clock timestamps that fall on a Saturday or Sunday."""
    return holds(F.weekday(timestamp_col) >= SATURDAY)


def is_after_hours(timestamp_col: str, thresholds: Thresholds = DEFAULTS) -> Column:
    """Flag wall-clock timestamps that fall within the configured night hours."""
    hour = F.hour(timestamp_col)
    return holds(
        (hour >= thresholds.night_start_hour) | (hour < thresholds.night_end_hour)
    )


def is_off_hours(timestamp_col: str, thresholds: Thresholds = DEFAULTS) -> Column:
    """Flag wall-clock timestamps that fall on a weekend or within the configured night hours."""
    return is_weekend(timestamp_col) | is_after_hours(timestamp_col, thresholds)


def is_round_amount(amount: str, thresholds: Thresholds = DEFAULTS) -> Column:
    """Flag amounts that are a positive multiple of ``thresholds.round_unit``."""
    cents = to_cents(F.col(amount))
    return holds((cents % round(thresholds.round_unit * 100) == 0) & (cents > 0))


def is_just_under_limit(amount: str, thresholds: Thresholds = DEFAULTS) -> Column:
    """Flag amounts strictly below the approval limit by at most ``thresholds.approval_band``."""
    value = F.col(amount)
    limit = decimal_lit(thresholds.approval_limit)
    return holds(
        (value >= limit - decimal_lit(thresholds.approval_band)) & (value < limit)
    )


def is_mismatch(
    amount: str, expected: str, thresholds: Thresholds = DEFAULTS
) -> Column:
    """Flag amounts whose absolute difference from ``expected`` exceeds the match tolerance."""
    return holds(
        F.abs(F.col(amount) - F.col(expected)) > decimal_lit(thresholds.match_tolerance)
    )


def count_true(*flag_cols: str) -> Column:
    """Count how many of the given boolean columns are true in each row."""
    first, *rest = (F.col(flag_col).cast("int") for flag_col in flag_cols)
    return sum(rest, first)
