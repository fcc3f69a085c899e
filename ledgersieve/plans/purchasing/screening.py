"""Purchasing control tests other than the three-way match, and vendor-level reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.models import peer_groups
from ledgersieve.operators import (
    duplicates,
    duties,
    purchasing,
    risk_profiles,
    sampling,
)
from ledgersieve.plans.layers import Silver
from ledgersieve.thresholds import DEFAULT_SEED, DEFAULTS, Thresholds


def vendor_names_clean(spark: SparkSession, source: str) -> DataFrame:
    """Return the vendor master with standardised names."""
    return Silver(spark, source).vendors


def below_threshold_documents(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find orders and invoices with amounts just under the approval limit."""
    silver = Silver(spark, source)
    limit = thresholds.approval_limit
    orders, invoices = (
        silver.priced_near(table, limit - thresholds.approval_band, limit)
        for table in ("fact_purchase_order", "fact_invoice")
    )
    return purchasing.below_threshold_documents(orders, invoices, thresholds)


def split_purchase_orders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find purchases split into several orders that each stay under the approval limit."""
    return purchasing.find_split_purchase_orders(
        Silver(spark, source).orders, thresholds
    )


def ghost_vendor_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices from high-risk vendors or without a purchase order."""
    silver = Silver(spark, source)
    return purchasing.ghost_vendor_invoices(
        silver.invoices, silver.orders, silver.vendors
    )


def duplicate_invoices(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find invoices with the same vendor and amount as a recent invoice."""
    return duplicates.duplicate_invoices(Silver(spark, source).invoices, thresholds)


def duplicate_vendor_records(spark: SparkSession, source: str) -> DataFrame:
    """Find vendors that appear under multiple IDs in the vendor master."""
    return purchasing.find_duplicate_vendor_records(Silver(spark, source).vendors)


def relative_size_factors(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find invoices many times larger than the same vendor's next-largest invoice."""
    return purchasing.relative_size_factors(Silver(spark, source).invoices, thresholds)


def monetary_unit_sample(
    spark: SparkSession, source: str, n: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample invoices for vouching, with probability proportional to amount."""
    return sampling.draw_monetary_unit_sample(Silver(spark, source).invoices, n, seed)


def procurement_sod_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find users who performed multiple duties on the same purchase order."""
    return duties.procurement_sod_conflicts(*Silver(spark, source).documents)


def vendor_risk_scorecard(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Aggregate spend and purchasing exceptions into one row per vendor."""
    silver = Silver(spark, source)
    return risk_profiles.vendor_risk_scorecard(
        silver.vendors, *silver.documents, thresholds
    )


def vendor_peer_groups(
    spark: SparkSession,
    source: str,
    thresholds: Thresholds = DEFAULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster vendors by ordering pattern and compute each vendor's distance from its peers."""
    silver = Silver(spark, source)
    return peer_groups.vendor_peer_groups(
        silver.orders, silver.receipts, thresholds, seed=seed
    )
