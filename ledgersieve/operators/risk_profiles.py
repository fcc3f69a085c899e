"""Risk profiles that combine audit test results by user, by vendor, and by agency and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions import flags
from ledgersieve.functions.dates import fiscal_year
from ledgersieve.functions.money import (
    money_sum,
    rounded_percent_as_double,
    zero_if_null,
)
from ledgersieve.operators.benford import (
    digit_count_aggregates,
    leading_digit,
    max_digit_deviation,
)
from ledgersieve.operators.concentration import top_count
from ledgersieve.operators.duplicates import mark_near_duplicates
from ledgersieve.operators.matching import is_invoice_mismatch
from ledgersieve.operators.purchasing import with_order_amount
from ledgersieve.scaling.ordering import with_row_number
from ledgersieve.scaling.skew import with_group_aggregates
from ledgersieve.thresholds import DEFAULTS, Thresholds


def user_risk_profile(
    users: DataFrame,
    entries: DataFrame,
    orders: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Return risk indicators per known user for the entries they created and orders they requested."""
    entry_stats = (
        entries.withColumn("leading_digit", leading_digit())
        .groupBy(F.col("created_by").alias("user_id"))
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if(flags.is_self_approved()).alias("self_approved_count"),
            F.count_if(flags.is_off_hours("je_datetime", thresholds)).alias(
                "off_hours_count"
            ),
            F.count_if(flags.is_round_amount("amount", thresholds)).alias(
                "round_count"
            ),
            *digit_count_aggregates(),
        )
    )
    is_under_limit = flags.is_just_under_limit("po_amount", thresholds)
    order_stats = orders.groupBy(F.col("requested_by").alias("user_id")).agg(
        F.count("*").alias("order_count"),
        F.count_if(is_under_limit).alias("below_threshold_count"),
        F.count_if(flags.is_self_approved("requested_by")).alias(
            "self_approved_order_count"
        ),
    )
    has_enough_entries = F.col("segment_count") >= thresholds.benford_min_entries
    return (
        users.join(entry_stats, "user_id", "left")
        .join(order_stats, "user_id", "left")
        .select(
            "user_id",
            "role",
            *map(zero_if_null, entry_stats.columns[1:5]),
            F.when(has_enough_entries, F.abs(max_digit_deviation()["deviation"])).alias(
                "benford_max_deviation"
            ),
            *map(zero_if_null, order_stats.columns[1:]),
        )
    )


def vendor_risk_scorecard(
    vendors: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Return one row per known vendor with its order, invoice and exception metrics."""
    receipt_counts = receipts.groupBy("po_id").agg(
        F.count("gr_amount").alias("receipts")
    )
    is_under_limit = flags.is_just_under_limit("po_amount", thresholds)
    order_stats = (
        orders.join(receipt_counts, "po_id", "left")
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("po_amount").alias("order_total"),
            F.count_if(is_under_limit).alias("below_threshold_count"),
            F.count_if(~flags.holds(F.col("receipts") > 0)).alias("no_receipt_count"),
        )
    )
    variance = F.expr("invoice_amount - po_amount")
    is_mismatch = is_invoice_mismatch(thresholds)
    invoice_stats = (
        with_order_amount(invoices, orders)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if("has_no_po").alias("no_po_count"),
            F.count_if(is_mismatch).alias("mismatch_count"),
            money_sum(F.when(is_mismatch & (variance > 0), variance)).alias(
                "overbilled_total"
            ),
        )
    )
    metric_columns = [*order_stats.columns[1:], *invoice_stats.columns[1:]]
    return (
        vendors.join(order_stats, "vendor_id", "left")
        .join(invoice_stats, "vendor_id", "left")
        .select("vendor_id", "is_high_risk_flag", *map(zero_if_null, metric_columns))
    )


def agency_year_risk_profile(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute concentration, year-end share and duplicates per awarding sub-agency and fiscal year.

    Recipients of all groups are ranked in one distributed sort to avoid skew, since a single agency
    may have most of them.
    """
    group_keys = ["awarding_sub_agency", "fiscal_year"]
    year = fiscal_year("start_date_parsed", thresholds.year_end_month)
    is_year_end = F.month("start_date_parsed") == thresholds.year_end_month
    recipient_stats = (
        mark_near_duplicates(awards, thresholds)
        .groupBy(
            "awarding_sub_agency", year.alias("fiscal_year"), "recipient_name_clean"
        )
        .agg(
            F.count("*").alias("awards"),
            money_sum("award_amount").alias("spend"),
            money_sum(F.when(is_year_end, F.col("award_amount")).otherwise(0)).alias(
                "year_end"
            ),
            F.count_if("is_duplicate").alias("duplicates"),
        )
    )
    ranked = with_group_aggregates(
        with_row_number(
            recipient_stats,
            [*group_keys, F.desc("spend"), "recipient_name_clean"],
            "row",
        ),
        group_keys,
        F.min("row").alias("first_row"),
        top_count(F.count("*"), thresholds).alias("top_count"),
    )
    totals = ranked.groupBy(*group_keys).agg(
        F.sum("awards").alias("award_count"),
        money_sum("spend").alias("total_spend"),
        F.count("*").alias("recipient_count"),
        money_sum(F.expr("if(row - first_row < top_count, spend, 0)")).alias(
            "top_spend"
        ),
        money_sum("year_end").alias("year_end_spend"),
        F.sum("duplicates").alias("duplicate_count"),
    )
    return totals.select(
        *group_keys,
        "award_count",
        "total_spend",
        "recipient_count",
        rounded_percent_as_double(F.col("top_spend"), F.col("total_spend")).alias(
            "top_share_pct"
        ),
        rounded_percent_as_double(F.col("year_end_spend"), F.col("total_spend")).alias(
            "year_end_share_pct"
        ),
        "duplicate_count",
    )
