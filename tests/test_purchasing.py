"""Tests for the three-way match and other purchasing checks, using hand-built documents."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgersieve import Thresholds
from ledgersieve.operators import duplicates, matching, purchasing, sampling, variances
from ledgersieve.plans.layers import Silver
from ledgersieve.session import checkpoint_to_parquet
from tests.support import assert_binomial, settings, silver, values


def documents(spark, *cases):
    """Build orders, receipts and invoices from (ordered, [received], [invoiced]) amounts.

    Order IDs start at 1.
    """
    orders, receipts, invoices = [], [], []
    for po_id, (ordered, received, invoiced) in enumerate(cases, start=1):
        orders.append({"po_amount": ordered})
        receipts += [{"po_id": po_id, "gr_amount": amount} for amount in received]
        invoices += [{"po_id": po_id, "invoice_amount": amount} for amount in invoiced]
    return (
        silver(spark, "fact_purchase_order", orders),
        silver(spark, "fact_goods_receipt", receipts),
        silver(spark, "fact_invoice", invoices),
    )


def test_one_cent_variance_is_within_tolerance_at_any_magnitude(spark):
    tables = documents(
        spark,
        (100, [50], [100, 100.01, 100.02, 90]),
        (200, [], [200.01]),
        (0, [], [10]),
    )
    assert values(
        matching.amount_mismatches(*tables), "variance_amount", "variance_pct"
    ) == [
        (-10, -10.0),
        (Decimal("0.02"), 0.02),
        (10, None),
    ]
    assert (
        matching.amount_mismatches(*tables, Thresholds(match_tolerance=10)).count() == 0
    )


def test_exception_types_count_joined_rows_and_can_overlap(spark):
    tables = documents(
        spark, (100, [50, None], [50, 50]), (100, [], [120]), (100, [], [])
    )
    assert matching.three_way_join(*tables).count() == 6
    assert values(matching.missing_receipts(*tables), "po_id") == [1, 1, 2, 3]
    assert values(matching.missing_invoices(*tables), "po_id") == [3]
    assert values(matching.build_match_summary(*tables)) == [(3, 4, 1, 5)]


def test_top_variances_rank_invoice_once_per_receipt(spark):
    tables = documents(
        spark, (100, [1, 1], [150]), (100, [], [190]), (100, [1, 1, 1], [10])
    )
    top = matching.get_top_variances(*tables, n=4)
    assert values(top, "position", "variance_amount") == [
        (1, 90),
        (2, 50),
        (3, 50),
        (4, -90),
    ]


def test_blanket_order_summary_avoids_join_explosion(spark):
    orders = silver(spark, "fact_purchase_order", [{"po_amount": 5.0}])
    lines = spark.range(100_000).selectExpr("id", "1L", "CAST(7 AS decimal(18,2))")
    receipts = lines.toDF("gr_id", "po_id", "gr_amount")
    invoices = lines.toDF("invoice_id", "po_id", "invoice_amount")
    assert values(matching.build_match_summary(orders, receipts, invoices)) == [
        (1, 0, 0, 10**10)
    ]
    assert matching.get_top_variances(orders, receipts, invoices).count() == 15
    assert matching.missing_receipts(orders, receipts, invoices).count() == 0
    assert matching.missing_invoices(orders, receipts, invoices).count() == 0


@pytest.mark.parametrize("receipt_count, invoice_count", [(100, 20_000), (20_000, 100)])
@pytest.mark.parametrize(
    "match, received, billed",
    [
        (matching.three_way_join, 7, 7),
        (matching.amount_mismatches, 7, 7),
        (matching.missing_receipts, "NULL", 7),
        (matching.missing_invoices, 7, "NULL"),
    ],
)
def test_blanket_order_join_is_balanced_across_partitions(
    spark, match, received, billed, receipt_count, invoice_count
):
    def make_lines(count, amount, *columns):
        df = spark.range(count).selectExpr("id", "1L", f"{amount}::decimal(18,2)")
        return checkpoint_to_parquet(df.toDF(*columns))

    orders = silver(spark, "fact_purchase_order", [{"po_amount": 5.0}])
    receipts = make_lines(receipt_count, received, "gr_id", "po_id", "gr_amount")
    invoices = make_lines(
        invoice_count, billed, "invoice_id", "po_id", "invoice_amount"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        partition_counts = (
            match(orders, receipts, invoices).groupBy(F.spark_partition_id()).count()
        )
        sizes = values(partition_counts, "count")
    assert sum(sizes) == 2_000_000 and max(sizes) <= 2 * sum(sizes) / 8


def test_instalments_match_cumulatively(spark):
    tables = documents(
        spark,
        (100, [60, 40], [70, 50, -20]),
        (100, [60], [100]),
        (100, [60], [90]),
        (100, [None], [100]),
        (100, [], []),
        (None, [], []),
    )
    statuses = values(matching.cumulative_three_way_match(*tables), "po_id", "status")
    assert [status for _, status in statuses] == [
        "matched",
        "receipt_variance",
        "invoice_variance",
        "no_receipt",
        "no_invoice",
        "no_order_amount",
    ]


def test_variance_bands_round_down_and_clamp_at_100_percent(spark):
    orders, _, invoices = documents(
        spark, (1000, [], [999, 1049.99, 1050, 9000, -9000])
    )
    assert values(variances.compute_variance_bands(orders, invoices), "band_start") == [
        -100,
        -5,
        0,
        5,
        100,
    ]


def test_split_orders_are_summed_within_seven_calendar_days(spark):
    orders_by_vendor = {
        1: [(1, 6000), (7, 4000)],
        2: [(1, 6000), (8, 4000)],
        3: [(1, 10_000), (1, 5)],
    }
    rows = [
        {
            "vendor_id": key,
            "requested_by": 1,
            "po_date": datetime(2025, 3, day),
            "po_amount": amount,
        }
        for key, orders in orders_by_vendor.items()
        for day, amount in orders
    ]
    splits = purchasing.find_split_purchase_orders(
        silver(spark, "fact_purchase_order", rows)
    )
    assert values(splits) == [(1, 1, date(2025, 3, 7), date(2025, 3, 1), 2, 10_000)]


def test_duplicate_invoice_window_uses_calendar_days(spark):
    times = [
        datetime(2025, 1, 1, 0, 5),
        datetime(2025, 1, 31, 23, 55),
        datetime(2025, 3, 3, 0, 5),
    ]
    rows = [
        {"vendor_id": 1, "invoice_amount": 80.0, "invoice_date": time} for time in times
    ]
    duplicates_df = duplicates.duplicate_invoices(silver(spark, "fact_invoice", rows))
    assert values(duplicates_df, "invoice_id", "days_since_prev", "same_po") == [
        (2, 30, False)
    ]


def test_detects_duplicate_vendor_record_evading_risk_flag(spark):
    risk_flags = {
        "Xo, Inc.": True,
        " xo  llc": None,
        "Xo Parts": False,
        "Inc.": False,
        "": False,
    }
    rows = [
        {"vendor_name": name, "is_high_risk_flag": flag}
        for name, flag in risk_flags.items()
    ]
    duplicates_df = purchasing.find_duplicate_vendor_records(
        silver(spark, "dim_vendor", rows)
    )
    assert values(duplicates_df, "vendor_id", "evades_risk_flag") == [
        (1, False),
        (2, True),
    ]


def test_relative_size_factor_flags_invoice_ten_times_next_largest(spark):
    amounts = {
        1: [12, 120, 1],
        2: [12, 119.99],
        3: [900],
        4: [900, 900, 1],
        5: [900, -5, 0],
    }
    rows = [
        {"vendor_id": key, "invoice_amount": amt}
        for key in amounts
        for amt in amounts[key]
    ]
    outliers = purchasing.relative_size_factors(silver(spark, "fact_invoice", rows))
    assert values(outliers) == [(1, 2, 120, 12, 10.0)]


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source", "empty_source"])
def test_invoice_hit_count_matches_sampling_intervals_spanned(spark, request, tables):
    invoices = Silver(spark, request.getfixturevalue(tables)).invoices
    amounts = dict(
        values(invoices.filter("invoice_amount > 0"), "invoice_id", "invoice_amount")
    )
    sampled = sampling.draw_monetary_unit_sample(invoices, n=5000)
    hits = dict(values(sampled, "invoice_id", "hit_count"))
    interval = sum(amounts.values()) / 5000
    assert set(hits) <= set(amounts) and sum(hits.values()) == (5000 if amounts else 0)
    assert all(
        abs(hits.get(key, 0) - amount / interval) < 1 for key, amount in amounts.items()
    )
    assert values(
        sampling.draw_monetary_unit_sample(invoices.repartition(3), n=5000)
    ) == values(sampled)


def test_invoices_are_sampled_in_proportion_to_amount(spark):
    invoices = silver(
        spark, "fact_invoice", [{"invoice_amount": amt} for amt in (1, 3) * 5000]
    )
    sampled = values(
        sampling.draw_monetary_unit_sample(invoices, n=1000), "invoice_amount"
    )
    assert_binomial(sampled.count(3), 1000, 0.75)


def test_sampling_points_are_not_lost_between_full_buckets(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_FAN_OUT", 5)
    invoices = silver(
        spark, "fact_invoice", [{"invoice_amount": amt} for amt in (2, 6) * 250]
    )
    sampled = sampling.draw_monetary_unit_sample(invoices, n=1000)
    assert (
        values(sampled, "invoice_amount", "hit_count")
        == [(2, 1)] * 250 + [(6, 3)] * 250
    )
