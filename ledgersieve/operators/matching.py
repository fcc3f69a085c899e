"""Three-way matching of purchase orders, goods receipts and invoices.

The line-level match joins each order to every combination of its receipts and invoices. Only
``three_way_join`` materializes all combinations; the other functions filter or aggregate first.
Joins are salted so that a blanket order with a large share of all documents spans many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.dates import to_calendar_date
from ledgersieve.functions.flags import holds, is_mismatch
from ledgersieve.functions.money import (
    money_sum,
    rounded_percent_as_double,
    zero_if_null,
)
from ledgersieve.functions.rows import union_all
from ledgersieve.scaling.ordering import get_top_rows
from ledgersieve.scaling.skew import (
    HotKeys,
    find_high_fanout_keys,
    find_hot_keys,
    salted_join,
)
from ledgersieve.session import checkpoint
from ledgersieve.thresholds import DEFAULTS, Thresholds

MATCH_COLUMNS = ("po_id", "po_amount", "gr_amount", "invoice_amount", "invoice_id")

_ORDER_JOIN_KEYS = ["po_id"]


def three_way_join(
    orders: DataFrame, receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Left join each order to its receipts and invoices."""
    return _join_order_lines(
        orders, _select_receipt_lines(receipts), _select_invoice_lines(invoices)
    )


def missing_receipts(
    orders: DataFrame, receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the rows of ``three_way_join`` with a null ``gr_amount``."""
    return _join_order_lines(
        orders,
        _select_receipt_lines(receipts),
        _select_invoice_lines(invoices),
        "gr_amount",
    )


def missing_invoices(
    orders: DataFrame, receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the rows of ``three_way_join`` with a null ``invoice_amount``."""
    return _join_order_lines(
        orders,
        _select_invoice_lines(invoices),
        _select_receipt_lines(receipts),
        "invoice_amount",
    )


def compared_invoices(
    orders: DataFrame, invoices: DataFrame, order_columns: Sequence[str] = ()
) -> DataFrame:
    """Join invoices to orders and add the signed ``variance_amount``, dropping null amounts."""
    invoice_lines = _select_invoice_lines(invoices)
    return _compute_variances(
        orders, invoice_lines, _find_hot_order_keys(invoice_lines), order_columns
    )


def mismatched_invoices(
    orders: DataFrame, invoices: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row per invoice whose amount is outside the tolerance of its order amount."""
    return compared_invoices(orders, invoices).filter(is_invoice_mismatch(thresholds))


def amount_mismatches(
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Return the rows of ``three_way_join`` with an invoice amount mismatch, and their variance."""
    invoice_lines = _select_invoice_lines(invoices)
    receipt_lines = _select_receipt_lines(receipts)
    invoice_hot_keys, receipt_hot_keys = _find_high_fanout_orders(
        invoice_lines, receipt_lines
    )
    mismatches = _compute_variances(orders, invoice_lines, invoice_hot_keys).filter(
        is_invoice_mismatch(thresholds)
    )
    return salted_join(
        mismatches,
        receipt_lines,
        _ORDER_JOIN_KEYS,
        "left",
        left_hot=invoice_hot_keys,
        right_hot=receipt_hot_keys,
    ).select(*MATCH_COLUMNS, "variance_amount", _variance_pct())


def is_invoice_mismatch(thresholds: Thresholds = DEFAULTS) -> Column:
    """Return whether ``invoice_amount`` is outside the tolerance of ``po_amount``."""
    return is_mismatch("invoice_amount", "po_amount", thresholds)


def get_top_variances(
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    n: int = 15,
) -> DataFrame:
    """Return the top ``n`` rows of ``amount_mismatches`` by descending variance.

    Only the top ``n`` invoices by variance can contribute, so receipts are counted just for those.
    """
    sort_order = [F.desc("variance_amount"), "po_id", "invoice_id"]
    mismatches = mismatched_invoices(orders, invoices, thresholds)
    top_mismatches = checkpoint(mismatches.orderBy(*sort_order).limit(n))
    matching_receipts = receipts.join(
        F.broadcast(top_mismatches.select("po_id")), _ORDER_JOIN_KEYS, "left_semi"
    )
    repeat_count = F.least(F.coalesce("count", F.lit(1)), F.lit(n))
    exploded = (
        top_mismatches.join(
            matching_receipts.groupBy("po_id").count(), _ORDER_JOIN_KEYS, "left"
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), repeat_count)))
        .select(
            "po_id",
            "invoice_id",
            "po_amount",
            "invoice_amount",
            "variance_amount",
            _variance_pct(),
        )
    )
    return get_top_rows(exploded, n, sort_order)


def build_match_summary(
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Return one row with the order count and the ``three_way_join`` row count per exception type.

    To avoid the join fan-out, each invoice line is weighted by its order's receipt count.
    """
    receipt_counts = receipts.groupBy("po_id").agg(
        F.count("*").alias("receipts"),
        F.count_if(F.isnull("gr_amount")).alias("blank_receipts"),
    )
    # An order without receipts counts as having one null receipt, as in a left join.
    orders_with_counts = orders.join(receipt_counts, _ORDER_JOIN_KEYS, "left").fillna(
        1, ["receipts", "blank_receipts"]
    )
    invoice_lines = _select_invoice_lines(invoices)
    joined = salted_join(
        orders_with_counts,
        invoice_lines,
        _ORDER_JOIN_KEYS,
        "left",
        right_hot=_find_hot_order_keys(invoice_lines),
    )
    exception_counts = {
        "missing_receipt_count": F.col("blank_receipts"),
        "missing_invoice_count": F.when(F.isnull("invoice_amount"), F.col("receipts")),
        "mismatch_count": F.when(is_invoice_mismatch(thresholds), F.col("receipts")),
    }
    totals = joined.agg(
        *(F.sum(count).alias(name) for name, count in exception_counts.items())
    )
    po_count = orders.agg(F.count("*")).scalar().alias("po_count")
    return totals.select(po_count, *map(zero_if_null, exception_counts))


def count_mismatches_per_order(
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Count each order's rows in ``amount_mismatches`` without materializing them."""
    mismatches = mismatched_invoices(orders, invoices, thresholds)
    documents = mismatches.selectExpr("po_id", "'invoice' AS kind").union(
        receipts.selectExpr("po_id", "'receipt'")
    )
    mismatch_count_sql = (
        "count_if(kind = 'invoice') * greatest(count_if(kind = 'receipt'), 1)"
    )
    return documents.groupBy("po_id").agg(
        F.expr(mismatch_count_sql).alias("mismatch_count")
    )


def cumulative_three_way_match(
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Compare the order amount with receipt and invoice totals for each ``po_id`` in any table.

    Unlike the line-level match, this handles partial deliveries and instalments.
    """
    kind = F.col("kind")
    totals = (
        _union_documents(orders, receipts, invoices)
        .groupBy("po_id")
        .agg(
            F.bool_or(kind == "order").alias("has_order"),
            F.max(_amount_for_kind("order")).alias("po_amount"),
            F.count_if(kind == "receipt").alias("receipt_count"),
            money_sum(_amount_for_kind("receipt")).alias("received_total"),
            F.count_if(kind == "invoice").alias("invoice_count"),
            money_sum(_amount_for_kind("invoice")).alias("invoiced_total"),
        )
    )
    status = (
        F.when(~F.col("has_order"), "no_order")
        .when(F.isnull("po_amount"), "no_order_amount")
        .when(F.isnull("invoiced_total"), "no_invoice")
        .when(F.isnull("received_total"), "no_receipt")
        .when(
            is_mismatch("invoiced_total", "po_amount", thresholds), "invoice_variance"
        )
        .when(
            is_mismatch("received_total", "po_amount", thresholds), "receipt_variance"
        )
        .otherwise("matched")
    )
    return totals.withColumn("status", status).drop("has_order")


def document_sequence_exceptions(
    orders: DataFrame, receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return invoices dated on an earlier calendar day than their order or its first receipt."""
    first_receipts = receipts.groupBy("po_id").agg(
        F.min("gr_date").alias("first_gr_date")
    )
    order_dates = orders.select("po_id", "po_date").join(
        first_receipts, _ORDER_JOIN_KEYS, "left"
    )
    invoice_lines = _select_document_lines(invoices, "invoice_id", "invoice_date")

    def is_invoiced_before(date_column: str) -> Column:
        return holds(to_calendar_date("invoice_date") < to_calendar_date(date_column))

    return (
        salted_join(
            invoice_lines,
            order_dates,
            _ORDER_JOIN_KEYS,
            left_hot=_find_hot_order_keys(invoice_lines),
        )
        .select(
            "invoice_id",
            "po_id",
            "po_date",
            "first_gr_date",
            "invoice_date",
            is_invoiced_before("po_date").alias("before_order"),
            is_invoiced_before("first_gr_date").alias("before_receipt"),
        )
        .filter("before_order OR before_receipt")
    )


def _select_document_lines(
    documents: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    """Select documents with a non-null ``po_id``, with the document ID as the first column."""
    return documents.filter(F.isnotnull("po_id")).select(
        id_column, "po_id", value_column
    )


def _select_receipt_lines(receipts: DataFrame) -> DataFrame:
    return _select_document_lines(receipts, "gr_id", "gr_amount")


def _select_invoice_lines(invoices: DataFrame) -> DataFrame:
    return _select_document_lines(invoices, "invoice_id", "invoice_amount")


def _find_hot_order_keys(lines: DataFrame) -> HotKeys | None:
    return find_hot_keys(lines, _ORDER_JOIN_KEYS, row_id=lines.columns[:1])


def _find_high_fanout_orders(
    left: DataFrame, right: DataFrame
) -> tuple[HotKeys | None, HotKeys | None]:
    """Return the keys to salt on each side for orders with too much join fan-out for one task."""
    return find_high_fanout_keys(
        left, right, _ORDER_JOIN_KEYS, left.columns[0], right.columns[0]
    )


def _join_order_lines(
    orders: DataFrame, left: DataFrame, right: DataFrame, null_column: str | None = None
) -> DataFrame:
    """Left join orders to both sets of document lines.

    If ``null_column`` is given, keep only rows where that column of ``left`` is null after joining.
    """
    row_filter = F.isnull(null_column) if null_column else F.lit(True)
    left_hot_keys, right_hot_keys = _find_high_fanout_orders(
        left.filter(row_filter), right
    )
    order_hot_keys = _find_hot_order_keys(left) if null_column else left_hot_keys
    joined = salted_join(
        orders.select("po_id", "po_amount"),
        left,
        _ORDER_JOIN_KEYS,
        "left",
        right_hot=order_hot_keys,
    )
    return salted_join(
        joined.filter(row_filter),
        right,
        _ORDER_JOIN_KEYS,
        "left",
        left_hot=left_hot_keys,
        right_hot=right_hot_keys,
    ).select(*MATCH_COLUMNS)


def _compute_variances(
    orders: DataFrame,
    invoice_lines: DataFrame,
    hot_keys: HotKeys | None,
    order_columns: Sequence[str] = (),
) -> DataFrame:
    order_amounts = orders.select("po_id", "po_amount", *order_columns)
    return (
        salted_join(invoice_lines, order_amounts, _ORDER_JOIN_KEYS, left_hot=hot_keys)
        .withColumn("variance_amount", F.col("invoice_amount") - F.col("po_amount"))
        .filter(F.isnotnull("variance_amount"))
    )


def _variance_pct() -> Column:
    return rounded_percent_as_double(
        F.col("variance_amount"), F.col("po_amount")
    ).alias("variance_pct")


def _union_documents(
    orders: DataFrame, receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Union the tables under a common schema so one pre-aggregated shuffle replaces two joins."""
    return union_all(
        [
            orders.selectExpr("po_id", "'order' AS kind", "po_amount AS amount"),
            receipts.selectExpr("po_id", "'receipt' AS kind", "gr_amount AS amount"),
            invoices.selectExpr(
                "po_id", "'invoice' AS kind", "invoice_amount AS amount"
            ),
        ]
    ).filter(F.isnotnull("po_id"))


def _amount_for_kind(kind: str) -> Column:
    return F.when(F.col("kind") == kind, F.col("amount"))
