"""Root cause analysis of invoice mismatches by vendor, category, approver and variance band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.money import money_sum, rounded_percent_as_double
from ledgersieve.operators.matching import compared_invoices, is_invoice_mismatch
from ledgersieve.thresholds import DEFAULTS, Thresholds

BAND_WIDTH_PCT = 5
OUTERMOST_BAND_PCT = 100


def mismatch_drivers(
    orders: DataFrame,
    invoices: DataFrame,
    vendors: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Compute mismatch count, rate and total variance per vendor, per category and per approver.

    Categories are rolled up from vendor totals to avoid joining invoices to the vendor master.
    """
    variance = F.when(is_invoice_mismatch(thresholds), F.col("variance_amount"))
    entity_stats = (
        compared_invoices(orders, invoices, ["vendor_id", "approved_by"])
        .select(
            variance.alias("variance"),
            F.expr(
                "stack(2, 'vendor', vendor_id, 'approver', approved_by) AS (kind, id)"
            ),
        )
        .groupBy("kind", "id")
        .agg(
            F.count("*").alias("invoices"),
            F.count("variance").alias("mismatches"),
            money_sum("variance").alias("variance"),
        )
    )
    categories = vendors.selectExpr("'vendor' AS kind", "vendor_id AS id", "category")
    mismatch_pct = rounded_percent_as_double(F.sum("mismatches"), F.sum("invoices"))
    return (
        entity_stats.join(categories, ["kind", "id"], "left")
        .selectExpr(
            "*",
            "stack(2, kind, string(id), 'category', category) AS (dimension, member)",
        )
        .filter("kind = 'vendor' OR dimension = kind")
        .groupBy("dimension", "member")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            F.sum("mismatches").alias("mismatch_count"),
            mismatch_pct.alias("mismatch_pct"),
            money_sum("variance").alias("total_variance"),
        )
        .filter(F.col("mismatch_count") > 0)
    )


def compute_variance_bands(
    orders: DataFrame, invoices: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Group mismatches into five-point variance bands, from -100% to 100% of the order amount."""
    # Floor division in exact decimal arithmetic, so exactly 5% falls in the band starting at 5.
    scaled = F.col("variance_amount") * 100
    step = F.col("po_amount") * BAND_WIDTH_PCT
    unclamped_band = (scaled - F.pmod(scaled, step)) / step * BAND_WIDTH_PCT
    band = F.greatest(
        F.least(unclamped_band, F.lit(OUTERMOST_BAND_PCT)), F.lit(-OUTERMOST_BAND_PCT)
    )
    bands = (
        compared_invoices(orders, invoices, ["vendor_id"])
        .filter(is_invoice_mismatch(thresholds) & (F.col("po_amount") > 0))
        .groupBy(band.cast("int").alias("band_start"))
        .agg(
            F.count("*").alias("mismatch_count"),
            F.count_distinct("vendor_id").alias("vendor_count"),
            money_sum("variance_amount").alias("total_variance"),
        )
    )
    # There are at most 41 bands, so an unpartitioned window is safe.
    total_mismatches = F.sum("mismatch_count").over(Window.partitionBy())
    return bands.withColumn(
        "share_pct",
        rounded_percent_as_double(F.col("mismatch_count"), total_mismatches),
    )
