"""Purchasing checks: near-limit amounts, split orders, invoices without an order and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.dates import to_calendar_date
from ledgersieve.functions.flags import holds, is_just_under_limit
from ledgersieve.functions.money import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    decimal_lit,
    money_sum,
    rounded_ratio,
)
from ledgersieve.functions.names import is_valid_entity_name, normalize_entity_name
from ledgersieve.functions.rows import union_all
from ledgersieve.scaling.skew import join_lookup, with_group_aggregates
from ledgersieve.thresholds import DEFAULTS, Thresholds


def below_threshold_documents(
    orders: DataFrame, invoices: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return orders and invoices whose individual amount is just under the approval limit."""
    sources = [("order", "po", orders), ("invoice", "invoice", invoices)]
    documents = union_all(
        df.selectExpr(
            f"'{document_type}' AS document_type",
            f"{prefix}_id AS document_id",
            "vendor_id",
            f"{prefix}_date AS document_date",
            f"{prefix}_amount AS amount",
        )
        for document_type, prefix, df in sources
    )
    gap_to_limit = (
        (decimal_lit(thresholds.approval_limit) - F.col("amount"))
        .cast(MONEY_TYPE)
        .alias("gap_to_limit")
    )
    return documents.filter(is_just_under_limit("amount", thresholds)).select(
        "*", gap_to_limit
    )


def find_split_purchase_orders(
    orders: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find rolling date windows in which orders below the approval limit together reach it.

    Orders are grouped by vendor and requester.
    """
    approval_limit = decimal_lit(thresholds.approval_limit)
    group_keys = ["vendor_id", "requested_by"]
    daily_totals = (
        orders.filter(
            "vendor_id IS NOT NULL AND requested_by IS NOT NULL AND po_date IS NOT NULL"
        )
        .filter((F.col("po_amount") > 0) & (F.col("po_amount") < approval_limit))
        .groupBy(*group_keys, to_calendar_date("po_date").alias("window_end"))
        .agg(F.count("*").alias("orders"), money_sum("po_amount").alias("amount"))
        .withColumn("day_number", F.unix_date("window_end"))
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of order count.
    rolling_window = (
        Window.partitionBy(*group_keys)
        .orderBy("day_number")
        .rangeBetween(1 - thresholds.split_window_days, Window.currentRow)
    )
    return daily_totals.select(
        *group_keys,
        "window_end",
        F.min("window_end").over(rolling_window).alias("first_date"),
        F.sum("orders").over(rolling_window).alias("order_count"),
        F.sum("amount")
        .over(rolling_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_amount"),
    ).filter(F.col("total_amount") >= approval_limit)


def with_order_amount(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each invoice's ``po_amount`` and a ``has_no_po`` flag, set when no order matches."""
    order_lookup = orders.select("po_id", "po_amount", F.lit(False).alias("has_no_po"))
    return join_lookup(invoices, order_lookup, ["po_id"], ["invoice_id"]).fillna(
        True, "has_no_po"
    )


def ghost_vendor_invoices(
    invoices: DataFrame, orders: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Return invoices with a high-risk vendor or no matching order, with a flag for each case."""
    high_risk_vendors = vendors.filter("is_high_risk_flag").select(
        "vendor_id", "is_high_risk_flag"
    )
    return (
        with_order_amount(invoices, orders)
        .join(high_risk_vendors, "vendor_id", "left")
        .select(
            "invoice_id",
            "po_id",
            "vendor_id",
            "invoice_amount",
            holds(F.col("is_high_risk_flag")).alias("is_high_risk_vendor"),
            "has_no_po",
        )
        .filter("is_high_risk_vendor OR has_no_po")
    )


def find_duplicate_vendor_records(vendors: DataFrame) -> DataFrame:
    """Find vendor records that share a normalized name, as one vendor could be paid under two IDs.

    ``evades_risk_flag`` marks a record that lacks the high-risk flag while a duplicate has it.
    """
    normalized_vendors = vendors.filter(is_valid_entity_name("vendor_name")).select(
        "vendor_id",
        "vendor_name",
        normalize_entity_name("vendor_name").alias("entity_name"),
        holds(F.col("is_high_risk_flag")).alias("is_risky"),
    )
    return (
        with_group_aggregates(
            normalized_vendors,
            ["entity_name"],
            F.min("vendor_id").alias("first_vendor_id"),
            F.count("*").alias("record_count"),
            F.bool_or("is_risky").alias("any_risky"),
        )
        .filter(F.col("record_count") > 1)
        .withColumn("evades_risk_flag", F.expr("any_risky AND NOT is_risky"))
        .drop("is_risky", "any_risky")
    )


def relative_size_factors(
    invoices: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return vendors whose ratio of largest to second-largest invoice reaches the threshold.

    A high ratio can indicate a misplaced decimal point. Spark applies the rank limit in each task
    before the shuffle, so few rows are shuffled even for a hot vendor key.
    """
    vendor_window = Window.partitionBy("vendor_id").orderBy(
        F.desc("invoice_amount"), "invoice_id"
    )
    largest = F.col("invoice_amount")
    second_largest = F.col("second_amount")
    return (
        invoices.filter("vendor_id IS NOT NULL AND invoice_amount > 0")
        .withColumn("place", F.row_number().over(vendor_window))
        .filter(F.col("place") <= 2)
        .withColumn("second_amount", F.lead(largest).over(vendor_window))
        .filter(
            largest >= second_largest * decimal_lit(thresholds.relative_size_factor)
        )
        .select(
            "vendor_id",
            "invoice_id",
            largest,
            second_largest,
            rounded_ratio(largest, second_largest).cast("double").alias("size_factor"),
        )
    )
