"""Tests for the double-entry ledger and unbilled goods accruals, using synthetic lines."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgersieve.operators import accruals, double_entry
from ledgersieve.scaling import sizing
from ledgersieve.scaling.skew import MAX_GROUP_ROWS_SETTING
from tests.support import get_executed_plan, raw, settings, silver, values


def ledger(spark, *documents):
    """Build valid lines from (posted_at, debit account, credit account) documents, IDs from 1."""
    lines = [
        {
            "document_id": doc_id,
            "posted_at": posted_at,
            "account": account,
            "side": side,
            "amount": 5,
        }
        for doc_id, (posted_at, *accounts) in enumerate(documents, start=1)
        for account, side in zip(accounts, "DC")
    ]
    validated = double_entry.validate_ledger_lines(
        raw(spark, "fact_journal_line", lines)
    )
    return double_entry.filter_valid_lines(validated)


def test_recurring_accruals_match_reversals_in_order_across_year_end(
    spark, as_if_large
):
    accrual_docs = [(datetime(2024, 12, 27), "COGS", "Cash")] * 100
    reversal_docs = [(datetime(2025, 1, 5, 23), "Cash", "COGS")] * 60
    out_of_window = [
        (datetime(2024, 12, 26), "COGS", "Cash"),
        (datetime(2025, 1, 6), "Cash", "COGS"),
    ]
    zero_net = [
        (datetime(2024, 12, 31), "Cash", "Cash"),
        (datetime(2025, 1, 1), "Cash", "Cash"),
    ]
    pairs = double_entry.journal_reversals(
        ledger(spark, *accrual_docs, *reversal_docs, *out_of_window, *zero_net)
    )
    assert values(pairs, "document_id", "reversal_document_id") == [
        (doc_id, doc_id + 100) for doc_id in range(1, 61)
    ]


@pytest.mark.parametrize("max_group_rows", [1, 3, 1000])
def test_reversals_ignore_duplicate_and_invalid_lines(spark, max_group_rows):
    early, month_end, month_start, late = (
        datetime(2025, *month_day) for month_day in ((3, 9), (3, 31), (4, 1), (4, 20))
    )
    # The data errors in these lines are synthetic.
    lines = [
        *[(1, 1, month_end, "COGS", "D", 2)] * 2,
        (2, 1, month_end, "COGS", "D", 2),
        (3, 1, late, "COGS", "D", 1),
        (4, 1, late, "Cash", "C", 5),
        (5, 1, None, "Cash", "C", 7),
        (6, 1, early, None, "C", 7),
        (7, 1, early, "Cash", "", 7),
        (8, 1, early, "Cash", None, 7),
        (9, 1, early, "Cash", "C", float("nan")),
        (10, 2, month_start, "COGS", "C", 5),
        (11, 2, month_start, "Cash", "C", -5),
        (12, None, month_end, "", "D", 9),
        (13, 3, early, "Cash", "D", 0),
        (14, 3, month_end, "", "D", 9),
        (15, 4, month_end, "", "D", 9),
        (16, 5, month_end, "", "D", 9),
        (17, 6, month_start, "", "C", 9),
    ]
    columns = ("line_id", "document_id", "posted_at", "account", "side", "amount")
    raw_lines = raw(
        spark, "fact_journal_line", (dict(zip(columns, line)) for line in lines)
    )
    valid_lines = double_entry.filter_valid_lines(
        double_entry.validate_ledger_lines(raw_lines)
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        assert values(double_entry.journal_reversals(valid_lines)) == [
            (1, month_end, 2, month_start, date(2025, 3, 31), 5),
            (4, month_end, 6, month_start, date(2025, 3, 31), 9),
        ]
        assert values(double_entry.journal_reversals(valid_lines.limit(0))) == []


def test_reversals_shuffle_once_each_for_deduplication_aggregation_and_pairing(
    spark, monkeypatch
):
    monkeypatch.setattr(double_entry, "checkpoint", lambda df: df)
    accrual = (datetime(2025, 1, 31), "COGS", "Cash")
    reversal = (datetime(2025, 2, 1), "Cash", "COGS")
    pairs = double_entry.journal_reversals(ledger(spark, accrual, reversal))
    assert get_executed_plan(pairs).count("Exchange ") == 3


@pytest.mark.parametrize(
    "broadcast_limit, gathers_short_ones", [(0, False), (1000, True)]
)
def test_large_document_is_split_across_partitions(
    spark, as_if_large, monkeypatch, broadcast_limit, gathers_short_ones
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_limit)
    original_nets = double_entry._nets
    doc_partitions = []

    def nets_spy(lines, *aggregates):
        doc_partitions.extend(
            values(lines.select("document_id", F.spark_partition_id().alias("task")))
        )
        return original_nets(lines, *aggregates)

    monkeypatch.setattr(double_entry, "_nets", nets_spy)
    accrual = {
        "document_id": 1,
        "posted_at": datetime(2025, 1, 31),
        "side": "D",
        "amount": 1,
    }
    reversal = {
        "document_id": 2,
        "posted_at": datetime(2025, 2, 1),
        "side": "C",
        "amount": 20,
    }
    lines = [{**line, "account": "Cash"} for line in [accrual] * 200 + [reversal] * 10]
    validated = double_entry.validate_ledger_lines(
        raw(spark, "fact_journal_line", lines)
    )
    pairs = double_entry.journal_reversals(double_entry.filter_valid_lines(validated))
    assert values(pairs, "document_id", "reversal_document_id", "amount") == [
        (1, 2, 200)
    ]
    partition_counts = Counter(doc_id for doc_id, _ in set(doc_partitions))
    assert partition_counts[1] > 4
    assert (partition_counts[2] == 1) == gathers_short_ones


@pytest.mark.parametrize(
    "usual, expected", [(49, []), (50, [(1, "A", "B", 5, 5, 1, 51, 61)])]
)
def test_unusual_pair_must_be_under_two_percent_for_both_accounts(
    spark, usual, expected
):
    pairs = [("A", "B"), *[("A", "X")] * usual, *[("Y", "B")] * 60, ("B", "A")]
    lines = ledger(spark, *((datetime(2025, 1, 1), *pair) for pair in pairs))
    assert values(double_entry.unusual_account_pairs(lines)) == expected


def test_invoices_are_allocated_to_receipts_fifo_per_purchase_order(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 12, 31, 23)
    after_cutoff = datetime(2026, 1, 1)
    receipt_rows = [
        (1, late),
        (1, early),
        (1, late),
        (1, after_cutoff),
        (1, None),
        (2, late),
        (None, late),
    ]
    invoice_rows = [
        (1, late, 20),
        (1, early, -5),
        (1, after_cutoff, 99),
        (2, late, -5),
        (None, late, 10),
    ]
    receipts = [
        {"po_id": po_id, "gr_date": day, "gr_amount": 10} for po_id, day in receipt_rows
    ]
    invoices = [
        dict(zip(("po_id", "invoice_date", "invoice_amount"), row))
        for row in invoice_rows
    ]
    open_receipts = accruals.find_open_receipts(
        silver(spark, "fact_goods_receipt", receipts),
        silver(spark, "fact_invoice", invoices),
    )
    assert values(open_receipts, "gr_id", "open_amount") == [
        (1, 5),
        (3, 10),
        (6, 10),
        (7, 10),
    ]
