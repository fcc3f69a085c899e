"""Duplicate payment detection: awards or invoices with similar amounts and nearby dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.dates import to_calendar_date, period_number
from ledgersieve.functions.flags import holds
from ledgersieve.functions.money import (
    percent_difference,
    rounded_percent_as_double,
    is_within_percent,
)
from ledgersieve.scaling.ordering import get_top_rows, with_lag
from ledgersieve.scaling.sizing import prefilter_by_batch_keys
from ledgersieve.schemas import AWARD_COLUMNS, SILVER_AWARD_COLUMNS
from ledgersieve.session import checkpoint
from ledgersieve.thresholds import DEFAULTS, Thresholds

# Columns reported in findings: the award and its comparison with the previous award.
AWARD_SUMMARY_COLUMNS = (
    "recipient_name_clean",
    "award_id",
    "award_amount",
    "start_date_parsed",
)
COMPARISON_COLUMNS = ("prev_amount", "prev_date", "days_since_prev", "pct_amount_diff")

# Row order within a day affects which awards are flagged, so sort by all columns for determinism.
_LEADING_SORT_COLUMNS = (
    "start_date_parsed",
    "award_id",
    "award_amount",
    "recipient_name",
)
HISTORY_SORT_COLUMNS = (
    *_LEADING_SORT_COLUMNS,
    *(column for column in AWARD_COLUMNS if column not in _LEADING_SORT_COLUMNS),
)

MIN_SERIES_DATES = 3
REGULAR_GAP_SPREAD_DAYS = 3


def previous_award_features(awards: DataFrame) -> DataFrame:
    """Add the amount and date of the recipient's previous award, and the difference from each."""
    lag_columns = {"prev_amount": "award_amount", "prev_date": "start_date_parsed"}
    return with_lag(
        awards, ["recipient_name_clean"], HISTORY_SORT_COLUMNS, lag_columns
    ).withColumns(
        {
            "days_since_prev": F.datediff("start_date_parsed", "prev_date"),
            "pct_amount_diff": percent_difference(
                F.col("award_amount"), F.col("prev_amount")
            ),
        }
    )


def mark_near_duplicates(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return dated awards with their previous-award features and an ``is_duplicate`` flag.

    Awards with a null date sort first and never match, so they can be filtered out up front.
    """
    is_near_duplicate = (
        F.col("days_since_prev") <= thresholds.duplicate_days
    ) & is_within_percent(
        F.col("award_amount"), F.col("prev_amount"), thresholds.duplicate_pct
    )
    dated_awards = awards.filter(F.isnotnull("start_date_parsed"))
    return previous_award_features(dated_awards).withColumn(
        "is_duplicate", holds(is_near_duplicate)
    )


def find_near_duplicate_awards(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return awards within the date and amount thresholds of the recipient's previous award.

    Only consecutive awards are compared.
    """
    return (
        mark_near_duplicates(awards, thresholds)
        .filter("is_duplicate")
        .drop("is_duplicate")
    )


def top_duplicate_awards(duplicates: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` largest awards from ``find_near_duplicate_awards``.

    The percentage difference is rounded for display.
    """
    tiebreakers = [
        "recipient_name_clean",
        "award_id",
        "start_date_parsed",
        "prev_amount",
        "prev_date",
    ]
    summaries = duplicates.select(*AWARD_SUMMARY_COLUMNS, *COMPARISON_COLUMNS)
    pct_diff = rounded_percent_as_double(
        F.expr("abs(award_amount - prev_amount)"), F.col("prev_amount")
    )
    return get_top_rows(
        summaries, n, [F.desc("award_amount"), *tiebreakers]
    ).withColumn("pct_amount_diff", pct_diff)


def find_recurring_award_series(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return interval statistics for each recipient and amount that occurs on three or more days.

    ``is_regular`` marks an evenly spaced series with at most one award a day, such as instalments.
    """
    series_keys = ["recipient_name_clean", "award_amount"]
    daily_counts = (
        mark_near_duplicates(awards, thresholds)
        .groupBy(*series_keys, F.col("start_date_parsed").alias("day"))
        .agg(F.count("*").alias("awards"), F.count_if("is_duplicate").alias("flagged"))
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of award count.
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy(*series_keys).orderBy("day"))
    )
    is_evenly_spaced = F.max("gap") - F.min("gap") <= REGULAR_GAP_SPREAD_DAYS
    return (
        daily_counts.withColumn("gap", gap_days)
        .groupBy(*series_keys)
        .agg(
            F.sum("awards").alias("award_count"),
            F.count("*").alias("date_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
            (is_evenly_spaced & (F.max("awards") == 1)).alias("is_regular"),
            F.sum("flagged").alias("flagged_count"),
        )
        .filter(F.col("date_count") >= MIN_SERIES_DATES)
    )


def compute_finding_changes(
    findings: DataFrame,
    awards: DataFrame,
    new_awards: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Compute the changes to stored ``findings`` after ``new_awards`` were added to ``awards``.

    Returns one row per award whose finding changed: its silver columns, the ``old`` and ``new``
    comparison structs (null when not flagged) and ``change_type``. A new award can only affect
    awards dated shortly after it, so only those periods are recomputed for each recipient.
    """
    period_keys = ["recipient_name_clean", "period"]
    period = period_number("start_date_parsed", thresholds.duplicate_days)
    # The period preceding each new award's period is read only to provide lag values.
    periods_to_scan = checkpoint(
        new_awards.filter(F.isnotnull("start_date_parsed"))
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("recipient_name_clean", (period + F.col("shift")).alias("period"))
        .agg((F.max("shift") >= 0).alias("is_affected"))
    )

    def filter_to_periods(df: DataFrame) -> DataFrame:
        with_period = df.withColumn("period", period)
        return prefilter_by_batch_keys(with_period, periods_to_scan, period_keys).join(
            periods_to_scan, period_keys
        )

    def select_affected_findings(df: DataFrame, alias: str) -> DataFrame:
        comparison = F.struct(*COMPARISON_COLUMNS).alias(alias)
        return df.filter("is_affected").select(*SILVER_AWARD_COLUMNS, comparison)

    old_findings = select_affected_findings(filter_to_periods(findings), "old")
    new_findings = select_affected_findings(
        find_near_duplicate_awards(checkpoint(filter_to_periods(awards)), thresholds),
        "new",
    )
    return (
        old_findings.unionByName(new_findings, allowMissingColumns=True)
        .groupBy(*SILVER_AWARD_COLUMNS)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_type", _change_type())
    )


def duplicate_invoices(
    invoices: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return invoices that repeat an earlier vendor and exact amount within ``duplicate_days``."""
    valid_invoices = invoices.filter(
        "vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND invoice_amount > 0"
    ).select("invoice_id", "vendor_id", "invoice_date", "invoice_amount", "po_id")
    lag_columns = {
        "prev_invoice_id": "invoice_id",
        "prev_date": "invoice_date",
        "prev_po_id": "po_id",
    }
    with_previous = with_lag(
        valid_invoices,
        ["vendor_id", "invoice_amount"],
        ["invoice_date", "invoice_id"],
        lag_columns,
    )
    days_since_prev = F.datediff(
        to_calendar_date("invoice_date"), to_calendar_date("prev_date")
    )
    return with_previous.filter(days_since_prev <= thresholds.duplicate_days).select(
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "invoice_amount",
        "prev_invoice_id",
        days_since_prev.alias("days_since_prev"),
        holds(F.col("po_id") == F.col("prev_po_id")).alias("same_po"),
    )


def _change_type() -> Column:
    return (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "withdrawn")
        .otherwise("changed")
    )
