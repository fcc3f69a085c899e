"""Three-way matching of orders, receipts and invoices, and analysis of match exceptions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.models import overbilling
from ledgersieve.operators import accruals, matching, variances
from ledgersieve.plans.layers import GOLD_MATCH, Silver, write_gold
from ledgersieve.sources.warehouse import Output
from ledgersieve.thresholds import DEFAULTS, Thresholds


def three_way_match_audit(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """List invoices whose amount differs from their purchase order, with one row per receipt."""
    return write_gold(GOLD_MATCH, spark, source, output, thresholds)


def three_way_join(spark: SparkSession, source: str) -> DataFrame:
    """Join each purchase order to its receipts and invoices."""
    return matching.three_way_join(*Silver(spark, source).documents)


def missing_receipts(spark: SparkSession, source: str) -> DataFrame:
    """List purchase orders with no goods receipt."""
    return matching.missing_receipts(*Silver(spark, source).documents)


def missing_invoices(spark: SparkSession, source: str) -> DataFrame:
    """List purchase orders with no invoice."""
    return matching.missing_invoices(*Silver(spark, source).documents)


def match_summary(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the order count and the number of match exceptions of each type."""
    return matching.build_match_summary(*Silver(spark, source).documents, thresholds)


def top_variances(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS, n: int = 15
) -> DataFrame:
    """Return the top ``n`` overbilling variances by dollar amount."""
    return matching.get_top_variances(*Silver(spark, source).documents, thresholds, n)


def cumulative_three_way_match(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Reconcile each order with its receipt and invoice totals."""
    return matching.cumulative_three_way_match(
        *Silver(spark, source).documents, thresholds
    )


def document_sequence_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices dated before their order, or before any goods were received."""
    return matching.document_sequence_exceptions(*Silver(spark, source).documents)


def mismatch_drivers(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Break down mismatches by vendor, category and approver for root cause analysis."""
    silver = Silver(spark, source)
    return variances.mismatch_drivers(
        silver.orders, silver.invoices, silver.vendors, thresholds
    )


def variance_bands(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Bucket variances by percentage; clustering in one band suggests a systematic billing error."""
    silver = Silver(spark, source)
    return variances.compute_variance_bands(silver.orders, silver.invoices, thresholds)


def overbilling_risk_model(
    spark: SparkSession,
    source: str,
    thresholds: Thresholds = DEFAULTS,
    scoring_start_date: date = overbilling.SCORING_START_DATE,
) -> DataFrame:
    """Train an overbilling model and score invoices from ``scoring_start_date`` onwards."""
    silver = Silver(spark, source)
    return overbilling.overbilling_risk(
        silver.orders, silver.invoices, silver.vendors, thresholds, scoring_start_date
    )


def uninvoiced_receipts_aging(
    spark: SparkSession, source: str, cutoff: date = accruals.CUTOFF_DATE
) -> DataFrame:
    """Build a per-vendor aging report of goods received but not invoiced as of ``cutoff``."""
    orders, receipts, invoices = Silver(spark, source).documents
    return accruals.aging_by_vendor(
        accruals.find_open_receipts(receipts, invoices, cutoff), orders
    )
