"""Tests for synthetic tables and injected anomalies: rates, reproducibility and recall."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgersieve.operators import duties, matching
from ledgersieve.plans.layers import Silver
from ledgersieve.plans.overview import audit, rehearsal
from ledgersieve.schemas import ERP_TABLES, RAW_SCHEMAS
from ledgersieve.synthetic import anomalies, dataset, tables
from tests.support import (
    assert_binomial,
    get_executed_plan,
    silver,
    get_crosscheck_rows,
    values,
    write_tables,
)

TABLE_ROW_COUNTS = {
    "dim_vendor": 150,
    "dim_user": 60,
    "fact_purchase_order": 20_000,
    "fact_journal_entry": 40_000,
}


@pytest.fixture(scope="module")
def erp(spark):
    return dataset.generate_erp(spark, TABLE_ROW_COUNTS)


@pytest.mark.parametrize(
    "table, condition, probability",
    [
        ("dim_vendor", "is_high_risk_flag", 0.05),
        ("dim_vendor", "is_high_risk_flag = endswith(vendor_name, ' Trading LLC')", 1),
        ("dim_user", "role = 'Controller'", 1 / 5),
        (
            "fact_purchase_order",
            "po_amount BETWEEN 200 AND 60000 AND year(po_date) = 2025",
            1,
        ),
        ("fact_purchase_order", "hour(po_date) = 18", 1 / 11),
        ("fact_purchase_order", "requested_by = approved_by", 1 / 60),
        ("fact_purchase_order", anomalies.BELOW_THRESHOLD_KEY, 0.04),
        ("fact_invoice", anomalies.MISMATCH_KEY, 0.02),
        ("fact_journal_entry", "source = 'System'", 0.7),
        ("fact_journal_entry", "amount < 4000 * ln(2)", 0.5 * 0.96),
        ("fact_journal_entry", "created_by = approved_by", 0.015 + 0.985 / 60),
        ("fact_journal_entry", "hour(je_datetime) NOT BETWEEN 8 AND 18", 0.03),
    ],
)
def test_generated_tables_match_expected_rates(erp, table, condition, probability):
    count, trials = erp[table].selectExpr(f"count_if({condition})", "count(*)").first()
    assert_binomial(count, trials, probability)


def test_generation_requires_no_shuffle(erp):
    assert not any("Exchange" in get_executed_plan(df) for df in erp.values())
    assert_binomial(erp["fact_goods_receipt"].count(), 20_000, 0.97)
    assert_binomial(erp["fact_invoice"].count(), 20_000, 0.985)


@pytest.mark.parametrize("receipts", [0, 40, 130])
def test_documents_are_downsampled_or_padded_to_row_count(spark, receipts):
    row_counts = {
        **TABLE_ROW_COUNTS,
        "fact_purchase_order": 100,
        "fact_goods_receipt": receipts,
    }
    rows = dataset.generate_erp(spark, row_counts)["fact_goods_receipt"].collect()
    assert len({row.gr_id for row in rows}) == len(rows) == receipts
    assert all(row[anomalies.NO_ORDER_KEY] == (row.po_id > 100) for row in rows)


@pytest.mark.parametrize("real", ["sample_source", "empty_source"])
def test_synthetic_data_matches_source_row_counts_and_is_auditable(
    spark, request, real, warehouse
):
    source = request.getfixturevalue(real)
    row_counts = {
        row["table_name"]: row["row_count"]
        for row in get_crosscheck_rows(source, "table_row_counts")
    }
    summary = rehearsal.erp_test_data_build(spark, source, warehouse)
    assert values(summary, "table_name", "row_count") == [
        (name, row_counts[name]) for name in sorted(ERP_TABLES)
    ]
    for table in ERP_TABLES:
        expected_schema = RAW_SCHEMAS[table]
        assert warehouse.read(table).schema[: len(expected_schema)] == expected_schema

    audit.silver_erp_build(spark, warehouse.root, warehouse)
    synthetic = Silver(spark, warehouse)
    is_detectable = f"{anomalies.MISMATCH_KEY} AND NOT {anomalies.NO_ORDER_KEY}"
    injected = warehouse.read("fact_invoice").filter(is_detectable)
    detected = matching.amount_mismatches(*synthetic.documents)
    assert values(detected, "invoice_id") == values(injected, "invoice_id")
    injected = warehouse.read("fact_journal_entry").filter(anomalies.SELF_APPROVAL_KEY)
    assert set(values(injected, "je_id")) <= set(
        values(duties.sod_conflicts(synthetic.entries), "je_id")
    )


@pytest.mark.parametrize("real", ["sample_source", "awkward_source"])
def test_derived_documents_are_consistent_with_orders(spark, request, real, warehouse):
    source = request.getfixturevalue(real)
    rows = rehearsal.derive_order_documents(spark, source, warehouse).collect()
    erp = Silver(spark, source)
    orders = erp.orders
    user_ids = set(values(erp.users, "user_id"))
    assert sorted(row[:4] for row in rows) == values(orders, *orders.columns[:4])
    missing_both_count = sum(not (row.has_receipt or row.has_invoice) for row in rows)
    assert_binomial(missing_both_count, len(rows), 0.03 * 0.015)
    for offset, rate, (min_days, max_days) in [(4, 0.97, (1, 20)), (8, 0.985, (2, 25))]:
        assert_binomial(sum(row[offset] for row in rows), len(rows), rate)
        delays = {timedelta(days) for days in range(min_days, max_days + 1)}
        for row in rows:
            exists, doc_date, amount, user_id = row[offset : offset + 4]
            if exists:
                assert (
                    (doc_date - row.po_date in delays)
                    if row.po_date
                    else doc_date is None
                )
                assert amount == row.po_amount and user_id in user_ids
            else:
                assert (doc_date, amount, user_id) == (None, None, None)
    invoices = warehouse.read(rehearsal.DERIVED_INVOICES)
    assert invoices.columns == RAW_SCHEMAS["fact_invoice"].names
    assert invoices.join(orders, ["po_id", "vendor_id"], "left_anti").dropna().isEmpty()


@pytest.mark.parametrize("user_ids", [[], [-4, 70, 10**12]])
def test_received_by_is_sampled_from_existing_users(spark, tmp_path, user_ids):
    users = [{"user_id": user_id} for user_id in user_ids]
    source = write_tables(
        tmp_path, {"fact_purchase_order": [{}] * 300, "dim_user": users}
    )
    receipts = rehearsal.derive_order_documents(spark, source).filter("has_receipt")
    receiver_ids = values(receipts, "received_by")
    assert set(receiver_ids) == set(user_ids or [None])
    for user_id in user_ids:
        assert_binomial(receiver_ids.count(user_id), len(receiver_ids), 1 / 3)


def test_injected_order_amounts_are_just_below_threshold(spark, sample_source):
    rows = rehearsal.inject_below_threshold(spark, sample_source).collect()
    injected = [row.po_amount for row in rows if row.is_planted]
    assert_binomial(len(injected), len(rows), 0.04)
    assert_binomial(sum(amount < 9749.5 for amount in injected), len(injected), 0.5)
    assert 9500 <= min(injected) and max(injected) <= 9999
    assert all(row.is_planted or row.po_amount == row.original_amount for row in rows)


def test_overbilling_is_injected_only_into_positive_invoices(spark, sample_source):
    rows = rehearsal.inject_overbilling(spark, sample_source).collect()
    injected = [row for row in rows if row.is_planted]
    assert_binomial(
        len(injected), sum((row.original_amount or 0) > 0 for row in rows), 0.02
    )
    factors = [row.invoice_amount / row.original_amount for row in injected]
    assert_binomial(sum(factor < 1.225 for factor in factors), len(injected), 0.5)
    assert Decimal("1.049") < min(factors) and max(factors) < Decimal("1.401")
    assert all(row.original_amount > 0 for row in injected)
    assert all(
        row.is_planted or row.invoice_amount == row.original_amount for row in rows
    )


def test_journal_anomalies_modify_only_target_column(spark, sample_source):
    original = {
        entry["je_id"]: entry
        for entry in get_crosscheck_rows(sample_source, "silver_entries")
    }
    rows = rehearsal.inject_journal_anomalies(spark, sample_source).collect()
    assert sorted(row.je_id for row in rows) == sorted(original)
    expectations = {
        "planted_self_approval": (
            0.015,
            "approved_by",
            lambda row: row.approved_by == row.created_by,
        ),
        "planted_off_hours": (
            0.03,
            "je_datetime",
            lambda row: row.je_datetime.weekday() == 5,
        ),
        "planted_round": (
            0.04,
            "amount",
            lambda row: row.amount in anomalies.ROUND_AMOUNTS,
        ),
    }
    for flag, (rate, column, has_anomaly) in expectations.items():
        assert_binomial(sum(row[flag] for row in rows), len(rows), rate)
        for row in rows:
            assert (
                has_anomaly(row)
                if row[flag]
                else row[column] == original[row.je_id][column]
            )


def test_off_hours_injection_moves_posting_to_saturday_and_preserves_minutes(spark):
    rows = [{"je_datetime": datetime(2025, 12, 31, 9, 15, 7)}] * 60 + [{}]
    result = anomalies.inject_off_hours(
        silver(spark, "fact_journal_entry", rows), rate=1
    )
    assert set(values(result, "je_datetime", anomalies.OFF_HOURS_KEY)) == {
        (None, False),
        *((datetime(2026, 1, 3, hour, 15, 7), True) for hour in (23, 0, 1, 2)),
    }


@pytest.mark.parametrize(
    "table, step",
    [
        ("orders", anomalies.inject_below_threshold),
        ("orders", tables.derive_goods_receipts),
        ("orders", tables.derive_invoices),
        ("invoices", anomalies.inject_overbilling),
        ("entries", anomalies.inject_journal_anomalies),
    ],
)
def test_random_output_depends_on_seed_not_partitioning(sample, table, step):
    df = getattr(sample, table)
    assert (
        values(step(df)) == values(step(df.repartition(5))) != values(step(df, seed=1))
    )


@pytest.mark.parametrize("real", ["sample_source", "awkward_source", "empty_source"])
def test_audit_detects_injected_anomalies(spark, request, real):
    source = request.getfixturevalue(real)
    recall = {
        row.anomaly: row
        for row in rehearsal.planted_anomaly_recall(spark, source).collect()
    }
    checks = {
        "below_threshold": ("silver_orders", "po_id", "below_threshold_documents"),
        "overbilling": ("silver_invoices", "invoice_id", "three_way_match_audit"),
        "self_approval": ("silver_entries", "je_id", "sod_conflicts_audit"),
        "off_hours": ("silver_entries", "je_id", "off_hours_postings"),
        "round_amount": ("silver_entries", "je_id", "round_amount_entries"),
    }
    po_amounts = {
        row["po_id"]: row["po_amount"]
        for row in get_crosscheck_rows(source, "silver_orders")
    }
    undetectable = sum(
        po_amounts.get(row.po_id) is None
        or abs(row.invoice_amount - po_amounts[row.po_id]) * 100 <= 1
        for row in rehearsal.inject_overbilling(spark, source)
        .filter("is_planted")
        .collect()
    )
    assert set(recall) == set(checks)
    for anomaly, (table, key, check) in checks.items():
        row = recall[anomaly]
        flagged_ids = {
            record.get(key, record.get("document_id"))
            for record in get_crosscheck_rows(source, check)
            if record.get("document_type") != "invoice"
        }
        assert row.population_count == len(
            {record[key] for record in get_crosscheck_rows(source, table)}
        )
        assert row.flagged_before == len(flagged_ids)
        assert row.found_count == row.planted_count - (
            undetectable if anomaly == "overbilling" else 0
        )
        assert (
            row.found_count <= row.flagged_after <= row.flagged_before + row.found_count
        )


def test_detects_all_injected_ghost_vendors_and_missing_orders(
    spark, sample, sample_source
):
    result = rehearsal.ghost_vendor_recall(spark, sample_source)
    assert result.count() == sample.invoices.count()
    for invariant in (
        "flagged_after <=> (flagged_before OR planted_vendor OR planted_no_po)",
        "po_id <=> if(planted_no_po, NULL, original_po_id)",
    ):
        assert result.filter(f"NOT ({invariant})").isEmpty()
    assert_binomial(result.filter("planted_no_po").count(), result.count(), 0.005)
    vendors = result.select("vendor_id", "planted_vendor").distinct()
    assert vendors.count() == result.select("vendor_id").distinct().count()
    known_vendors = vendors.join(sample.vendors, "vendor_id")
    assert_binomial(
        vendors.filter("planted_vendor").count(), known_vendors.count(), 0.05
    )


def test_synthetic_build_rejects_overwriting_source(spark, warehouse):
    with pytest.raises(ValueError, match="real tables"):
        rehearsal.erp_test_data_build(spark, warehouse.root, warehouse)
