"""Streaming three-way match for documents that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.money import to_money
from ledgersieve.functions.rows import union_all
from ledgersieve.operators.matching import is_invoice_mismatch
from ledgersieve.scaling.skew import join_lookup
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Output, Warehouse, get_unchanged_rows
from ledgersieve.streaming.runner import AVAILABLE_NOW, Pace, Sink, run_streams
from ledgersieve.thresholds import DEFAULTS, Thresholds

INVOICE_STATUS = "invoice_match_status"

_INVOICE_COLUMNS = ("invoice_id", "po_id", "invoice_amount")
# Orders with nearby ids tend to be updated together, so each range of 2 ** 10 shares a partition.
_ORDER_RANGE_BITS = 10


def stream_three_way_match(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each invoice's match status as orders, receipts and invoices arrive.

    A stream-stream join cannot retract "no_order" when the order arrives late. Instead, streaming
    state tracks each order's amount and receipt count, and each micro-batch re-evaluates the
    invoices of the affected orders.
    """
    warehouse = Warehouse.at(spark, output)
    extract = Extract(spark, source)
    orders, receipts, invoices = (
        extract.stream(table, pace.max_files_per_batch)
        for table in ("fact_purchase_order", "fact_goods_receipt", "fact_invoice")
    )
    # An invoice does not change its order's state, but makes the stream emit that state.
    documents = [
        orders.select(
            "po_id", F.lit(1).alias("orders"), to_money("po_amount").alias("price")
        ),
        receipts.select("po_id", to_money("gr_amount").alias("received")),
        invoices.select("po_id"),
    ]
    order_states = (
        union_all(documents)
        .filter(F.isnotnull("po_id"))
        .groupBy("po_id")
        .agg(
            (F.count("orders") > 0).alias("has_order"),
            F.max("price").alias("po_amount"),
            F.count("received").alias("receipt_count"),
        )
    )
    invoice_rows = invoices.withColumn(
        "invoice_amount", to_money("invoice_amount")
    ).select(*_INVOICE_COLUMNS)
    id_range = F.shiftright(F.coalesce("po_id", "invoice_id"), _ORDER_RANGE_BITS)
    buckets = warehouse.buckets(INVOICE_STATUS, id_range)

    def write_batch(news: DataFrame, batch: int) -> None:
        warehouse.revise(
            INVOICE_STATUS, news, buckets, partial(_compute_match_statuses, thresholds)
        )

    sink = Sink(INVOICE_STATUS, union_all([invoice_rows, order_states]), write_batch)
    run_streams(warehouse, "three_way_match", [sink], pace)
    return warehouse.read(INVOICE_STATUS).drop(buckets.name)


def _compute_match_statuses(
    thresholds: Thresholds, stored: DataFrame | None, news: DataFrame
) -> DataFrame:
    """Compute the match status of stored and new invoices.

    Uses the order state in the micro-batch ``news``, falling back to the stored order state.
    """
    invoices = news.filter(F.isnotnull("invoice_id")).selectExpr(
        *_INVOICE_COLUMNS,
        "false AS had_order",
        "NULL AS po_amount",
        "0L AS receipt_count",
    )
    if stored is not None:
        unchanged = get_unchanged_rows(stored, invoices, ["invoice_id"])
        unchanged = unchanged.withColumn("had_order", F.col("status") != "no_order")
        invoices = unchanged.select(*invoices.columns).union(invoices)
    state = F.struct("has_order", "po_amount", "receipt_count").alias("state")
    order_states = news.filter(F.isnull("invoice_id")).select("po_id", state)
    variance = F.col("invoice_amount") - F.col("po_amount")
    status = (
        F.when(~F.coalesce("state.has_order", "had_order"), "no_order")
        .when(variance.isNull(), "no_amount")
        .when(is_invoice_mismatch(thresholds), "mismatch")
        .when(F.col("receipt_count") == 0, "awaiting_receipt")
        .otherwise("matched")
    )
    order_columns = {
        name: F.coalesce(f"state.{name}", name)
        for name in ("po_amount", "receipt_count")
    }
    return (
        join_lookup(invoices, order_states, ["po_id"], ["invoice_id"])
        .withColumns(order_columns)
        .select(
            *_INVOICE_COLUMNS,
            *order_columns,
            variance.alias("variance_amount"),
            status.alias("status"),
        )
    )
