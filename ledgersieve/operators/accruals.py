"""Goods received not invoiced (GRNI): the liability to accrue as of a cutoff date."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.dates import to_calendar_date
from ledgersieve.functions.money import MONEY_TOTAL_TYPE, money_sum
from ledgersieve.functions.rows import union_all
from ledgersieve.scaling.ordering import with_running_total
from ledgersieve.scaling.skew import join_lookup
from ledgersieve.session import checkpoint

CUTOFF_DATE = date(2025, 12, 31)
# Inclusive lower bound of each aging bucket, in days.
AGING_BUCKETS = (0, 31, 61, 91)


def find_open_receipts(
    receipts: DataFrame, invoices: DataFrame, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return receipts still open at the end of ``cutoff``, with ``open_amount`` and ``age_days``.

    An order's invoices, net of credit notes, are applied to its oldest receipts first (FIFO). They
    sort ahead of the receipts as one negative line, so a running total gives each open balance.
    """
    received = receipts.filter(
        (F.col("gr_amount") > 0) & (to_calendar_date("gr_date") <= cutoff)
    )
    invoiced = (
        invoices.filter(
            F.isnotnull("po_id") & (to_calendar_date("invoice_date") <= cutoff)
        )
        .groupBy("po_id")
        .agg((-money_sum("invoice_amount")).alias("gr_amount"))
        .filter("gr_amount < 0")
    )
    lines = union_all(
        [received.select("po_id", "gr_date", "gr_id", "gr_amount"), invoiced]
    )
    totals = with_running_total(
        lines, ["po_id"], ["gr_date", "gr_id"], F.col("gr_amount"), "owed"
    )
    return totals.filter("owed > 0").select(
        "gr_id",
        "po_id",
        F.least("gr_amount", "owed").cast(MONEY_TOTAL_TYPE).alias("open_amount"),
        F.datediff(F.lit(cutoff), to_calendar_date("gr_date")).alias("age_days"),
    )


def aging_by_vendor(open_receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_open_receipts`` by vendor and aging bucket.

    Receipts with no matching order are grouped under a null ``vendor_id``.
    """
    age, bucket_totals = F.col("age_days"), []
    for lower, upper in pairwise([*AGING_BUCKETS, None]):
        in_bucket = age.between(lower, upper - 1) if upper else age >= lower
        total = money_sum(F.when(in_bucket, F.col("open_amount")).otherwise(0))
        bucket_totals.append(
            total.alias(f"open_{lower}_{upper - 1 if upper else 'plus'}")
        )
    return (
        join_lookup(
            checkpoint(open_receipts),
            orders.select("po_id", "vendor_id"),
            ["po_id"],
            ["gr_id"],
        )
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("receipt_count"),
            F.max(age).alias("oldest_age_days"),
            money_sum("open_amount").alias("open_total"),
            *bucket_totals,
        )
    )
