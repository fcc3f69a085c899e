"""Audit test evaluation: synthetic data generation, anomaly injection and recall measurement."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.rows import union_all
from ledgersieve.operators import profiling
from ledgersieve.plans.layers import Silver
from ledgersieve.schemas import ERP_TABLES, get_answer_key_columns
from ledgersieve.session import checkpoint_to_parquet
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Output, Warehouse
from ledgersieve.synthetic import anomalies, dataset, recall, tables
from ledgersieve.thresholds import DEFAULT_SEED, DEFAULTS, Thresholds

log = logging.getLogger(__name__)

DERIVED_RECEIPTS = "derived_goods_receipt"
DERIVED_INVOICES = "derived_invoice"


def erp_test_data_build(
    spark: SparkSession, source: str, output: Output = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write seeded synthetic versions of the six confidential ERP tables with matching row counts.

    Only row counts are taken from the real tables. Returns the total and injected-anomaly row
    counts for each table written. The output can be used as the source of any ERP job.
    """
    warehouse = Warehouse.at(spark, output)
    if warehouse.root == Warehouse.at(spark, source).root:
        raise ValueError(
            "the stand-in would replace the real tables; choose another output"
        )
    row_counts = dict(
        profiling.table_row_counts(
            Extract(spark, source).read_all(ERP_TABLES)
        ).collect()
    )
    synthetic_tables = dataset.generate_erp(spark, row_counts, seed)
    written_tables = warehouse.replace_all(
        {table: partial(synthetic_tables.get, table) for table in synthetic_tables}
    )
    return union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"{row_counts[table]}L AS source_row_count",
            "count(*) AS row_count",
            f"count_if({' OR '.join(get_answer_key_columns(df)) or 'false'}) AS planted_count",
        )
        for table, df in written_tables.items()
    )


def derive_order_documents(
    spark: SparkSession, source: str, output: Output = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write synthetic receipts and invoices matching the real orders; return them per order."""
    silver = Silver(spark, source)
    orders = silver.orders
    indexed_users = tables.index_users(silver.users)
    user_count = indexed_users.count()
    receipts = tables.derive_goods_receipts(orders, user_count, seed=seed)
    invoices = tables.derive_invoices(orders, user_count, seed=seed)
    written_tables = Warehouse.at(spark, output).replace_all(
        {
            DERIVED_RECEIPTS: partial(
                tables.seat_users, receipts, "received_by", indexed_users
            ),
            DERIVED_INVOICES: partial(
                tables.seat_users, invoices, "entered_by", indexed_users
            ),
        }
    )
    return (
        orders.join(written_tables[DERIVED_RECEIPTS], "po_id", "left")
        .join(written_tables[DERIVED_INVOICES].drop("vendor_id"), "po_id", "left")
        .select(
            *("po_id", "vendor_id", "po_date", "po_amount"),
            F.isnotnull("gr_id").alias("has_receipt"),
            *("gr_date", "gr_amount", "received_by"),
            F.isnotnull("invoice_id").alias("has_invoice"),
            *("invoice_date", "invoice_amount", "entered_by"),
        )
    )


def inject_below_threshold(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject labelled amounts just under the approval limit into a copy of the orders."""
    orders = Silver(spark, source).orders.withColumn(
        "original_amount", F.col("po_amount")
    )
    return anomalies.inject_below_threshold(orders, seed=seed).select(
        "po_id",
        "original_amount",
        "po_amount",
        F.col(anomalies.BELOW_THRESHOLD_KEY).alias("is_planted"),
    )


def inject_overbilling(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject labelled overbilling anomalies into a copy of the invoices."""
    invoices = Silver(spark, source).invoices.withColumn(
        "original_amount", F.col("invoice_amount")
    )
    return anomalies.inject_overbilling(invoices, seed=seed).select(
        "invoice_id",
        "po_id",
        "original_amount",
        "invoice_amount",
        F.col(anomalies.MISMATCH_KEY).alias("is_planted"),
    )


def inject_journal_anomalies(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject labelled self-approvals, off-hours postings and round amounts into a journal copy."""
    columns = ("je_id", "je_datetime", "amount", "created_by", "approved_by")
    entries = Silver(spark, source).entries.select(*columns).distinct()
    return anomalies.inject_journal_anomalies(entries, seed).withColumnsRenamed(
        {
            anomalies.SELF_APPROVAL_KEY: "planted_self_approval",
            anomalies.OFF_HOURS_KEY: "planted_off_hours",
            anomalies.ROUND_KEY: "planted_round",
        }
    )


def planted_anomaly_recall(
    spark: SparkSession,
    source: str,
    thresholds: Thresholds = DEFAULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject each anomaly type separately and measure the recall of its audit test."""
    silver = Silver(spark, source)
    return recall.compute_anomaly_recall(
        silver.orders, silver.invoices, silver.entries, thresholds, seed
    )


def ghost_vendor_recall(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject ghost vendors and invoices without a purchase order, and report which are detected."""
    silver = Silver(spark, source)
    results = checkpoint_to_parquet(
        recall.run_ghost_vendor_trial(
            silver.invoices, silver.orders, silver.vendors, seed
        )
    )
    for label_col in ("planted_vendor", "planted_no_po"):
        injected_count, detected_count = (
            results.filter(label_col)
            .agg(F.count("*"), F.count_if("flagged_after"))
            .first()
        )
        log.info(
            "%s: %d invoices planted, %d found",
            label_col,
            injected_count,
            detected_count,
        )
    return results
