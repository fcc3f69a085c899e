"""Vendor concentration: measure how much of the total spend goes to the largest recipients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.money import (
    decimal_lit,
    money_sum,
    rounded_percent_as_double,
)
from ledgersieve.scaling.ordering import with_row_number, get_top_rows
from ledgersieve.thresholds import DEFAULTS, Thresholds

# Risk tier labels. The high and medium labels are format strings that take the tier's threshold.
HIGH_RISK = "HIGH — single vendor >{:g}% of total spend"
MEDIUM_RISK = "MEDIUM — single vendor >{:g}% of total spend"
LOW_RISK = "LOW"


def spend_aggregates() -> list[Column]:
    """Return the ``total_spend`` and ``award_count`` aggregate expressions for awards."""
    return [
        money_sum("award_amount").alias("total_spend"),
        F.count("*").alias("award_count"),
    ]


def aggregate_vendor_spend(awards: DataFrame) -> DataFrame:
    """Compute ``total_spend`` and ``award_count`` per normalized recipient name."""
    return awards.groupBy("recipient_name_clean").agg(*spend_aggregates())


def with_spend_share(df: DataFrame, vendor_spend: DataFrame) -> DataFrame:
    """Add ``pct_of_total_spend``: ``total_spend`` as a percentage of the ``vendor_spend`` total."""
    grand_total = vendor_spend.agg(money_sum("total_spend")).scalar()
    share = rounded_percent_as_double(F.col("total_spend"), F.col("_everyone"))
    return df.withColumn("_everyone", grand_total).select(
        *df.columns, share.alias("pct_of_total_spend")
    )


def vendor_share_rank(vendor_spend: DataFrame) -> DataFrame:
    """Add each recipient's spend share and ``rank`` by descending spend, breaking ties by name."""
    ranked = with_row_number(vendor_spend, _spend_sort_order(), "rank")
    return with_spend_share(ranked, ranked).select(
        *vendor_spend.columns, "pct_of_total_spend", F.col("rank").cast("int")
    )


def vendor_risk_tiers(
    vendor_shares: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Add ``risk_flag`` based on the rounded spend share. Thresholds are inclusive."""
    share = F.col("pct_of_total_spend")
    high_threshold = thresholds.high_share_pct
    medium_threshold = thresholds.medium_share_pct
    tier = (
        F.when(share >= high_threshold, HIGH_RISK.format(high_threshold))
        .when(share >= medium_threshold, MEDIUM_RISK.format(medium_threshold))
        .otherwise(LOW_RISK)
    )
    return vendor_shares.withColumn("risk_flag", tier)


def vendor_concentration(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the spend, share, rank and risk tier of each recipient."""
    return vendor_risk_tiers(
        vendor_share_rank(aggregate_vendor_spend(awards)), thresholds
    )


def top_vendors(vendor_spend: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` recipients with their share of total spend, avoiding a full sort."""
    return with_spend_share(
        get_top_rows(vendor_spend, n, _spend_sort_order(), "rank"), vendor_spend
    )


def top_count(vendor_count: Column, thresholds: Thresholds = DEFAULTS) -> Column:
    """Return ``top_vendor_pct`` percent of the count, rounded down but at least 1 if any exist."""
    rounded_down = F.floor(
        vendor_count * decimal_lit(thresholds.top_vendor_pct) * decimal_lit(0.01)
    )
    return F.least(F.greatest(rounded_down.cast("bigint"), F.lit(1)), vendor_count)


def top_vendor_concentration(
    vendor_spend: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row with overall and top-vendor counts and spend, and the top vendors' share."""
    ranked = with_row_number(
        vendor_spend.select("total_spend"), [F.desc("total_spend")], "rank"
    )
    rank_cutoff = ranked.agg(top_count(F.count("*"), thresholds)).scalar()
    totals = ranked.withColumn("is_top", F.col("rank") <= rank_cutoff).agg(
        F.count("*").alias("vendor_count"),
        money_sum("total_spend").alias("total_spend"),
        F.count_if("is_top").alias("top_count"),
        money_sum(F.when(F.col("is_top"), F.col("total_spend"))).alias("top_spend"),
    )
    share = rounded_percent_as_double(F.col("top_spend"), F.col("total_spend"))
    return totals.withColumn("top_share_pct", share)


def _spend_sort_order() -> list[Column]:
    return [F.desc("total_spend"), F.asc("recipient_name_clean")]
