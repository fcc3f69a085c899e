"""End-to-end job tests on a small synthetic audit dataset with hand-calculated results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgersieve.jobs import discover_jobs
from ledgersieve.schemas import RAW_SCHEMAS
from tests.support import values, write_tables

HIGH = "HIGH — single vendor >5% of total spend"
AGENCY = "Department of Strategic Works"


def march_timestamp(day, hour=12):
    """Return a timestamp in March 2025. March 1 is a Saturday."""
    return datetime(2025, 3, day, hour)


def rows(table, *records, columns=None):
    column_names = columns.split() if columns else RAW_SCHEMAS[table].names
    return [dict(zip(column_names, row)) for row in records]


def page(response_id, status_code, *records):
    records_json = ", ".join(
        f'{{"Award ID": "{award_id}", "Recipient Name": "Acme Co", "Award Amount": {amount}}}'
        for award_id, amount in records
    )
    metadata = {
        "response_id": response_id,
        "pull_id": 1,
        "page_number": 1,
        "fetched_at": march_timestamp(1),
    }
    return {
        **metadata,
        "status_code": status_code,
        "body": f'{{"results": [{records_json}]}}',
    }


ACTIONS = rows(
    "award_actions",
    (1, march_timestamp(1), date(2023, 1, 5), "X", "Acme", 100, "2022-09-30"),
    (2, march_timestamp(2), date(2023, 3, 5), "X", "Bolt", 150, "2022-09-30"),
    (2, march_timestamp(2), date(2023, 3, 5), "X", "Bolt", 150, "2022-09-30"),
    (3, march_timestamp(3), date(2023, 2, 5), "X", "Acme", None, "2022-09-30"),
    (4, march_timestamp(1), date(2023, 1, 5), "Y", "Bolt Inc", 151, "2022-10-02"),
    (5, march_timestamp(1), date(2024, 10, 1), "Z", "Cork", 99, None),
    (6, march_timestamp(1), date(2023, 1, 5), None, "Acme", 7, None),
    columns="action_id received_at action_date award_id recipient_name award_amount start_date",
)
TABLES = {
    # Five awards remain after cleaning, totaling 1,000: 201 to ACME, 789 to BOLT and 10 to CORK.
    "bronze_awards": rows(
        "bronze_awards",
        ("A1", "Acme, Inc.", "2023-09-10", 100, "Roads"),
        ("A1", "Acme, Inc.", "2023-09-10", 100, "Roads"),
        ("A2", "ACME", "2023-10-10", 101, "Roads"),
        ("B1", "Bolt", "2023-09-01", 700, "Roads"),
        ("B2", "Bolt", "2024-01-15", 89, None),
        ("C1", "cork", "2023-10-01", 10, "Roads"),
        ("D1", "Dud", "2023-09-01", 0, "Roads"),
        ("E1", None, "2023-09-01", 5, "Roads"),
        columns="award_id recipient_name start_date award_amount awarding_sub_agency",
    ),
    "award_pages": [
        page(1, 200, ("P", 5), ("Q", 0)),
        page(2, 200, ("P", 5)),
        page(3, 500, ("R", 1)),
    ],
    "award_actions": [
        {**row, "awarding_agency": AGENCY, "award_type": "A"} for row in ACTIONS
    ],
    "dim_vendor": [
        {"category": "Logistics", "is_high_risk_flag": False},
        {"category": None, "is_high_risk_flag": True},
    ],
    "dim_user": [{"role": "Buyer"}, {"role": "Controller"}],
    "fact_purchase_order": rows(
        "fact_purchase_order",
        (1, 1, march_timestamp(10), 100, 1, 1),
        (2, 1, march_timestamp(10), 9500, 1, 2),
        (3, 2, march_timestamp(10), 50, 2, 9),
    ),
    "fact_goods_receipt": rows(
        "fact_goods_receipt",
        (1, 1, march_timestamp(12), 60, 2),
        (2, 1, datetime(2025, 12, 1), 80, 2),
        (3, 3, march_timestamp(12), None, 2),
    ),
    "fact_invoice": rows(
        "fact_invoice",
        (1, 1, 1, march_timestamp(11), 120, 2),
        (2, 2, 1, march_timestamp(9), 9500.01, None),
        (3, 3, 2, march_timestamp(12, 1), 40, 1),
        (4, 77, 1, march_timestamp(12), 5, 1),
    ),
    "fact_journal_entry": rows(
        "fact_journal_entry",
        (3, march_timestamp(1), "COGS", 1000, 1, 1, "Manual", " "),
        (3, march_timestamp(1), "COGS", 1000, 1, 1, "Manual", " "),
        (1, march_timestamp(3, 22), "COGS", 25.005, 1, 2, "System", "Rent"),
        (2, march_timestamp(4), "COGS", 0.5, 2, 1, None, "Fee"),
        (4, march_timestamp(4), "COGS", 19, 2, 1, "System", "Fee"),
    ),
    # Document 2 reverses 1, 3 spans two months, 4 is unbalanced by a cent,
    # and 5 has an invalid debit/credit indicator.
    "fact_journal_line": rows(
        "fact_journal_line",
        (1, 1, datetime(2025, 2, 24), 1, "COGS", "D", 10),
        (1, 1, datetime(2025, 2, 24), 1, "COGS", "D", 10),
        (2, 1, datetime(2025, 2, 24), 1, "Cash", "C", 10),
        (3, 2, march_timestamp(5), 1, "COGS", "D", -10),
        (4, 2, march_timestamp(5), 1, "Cash", "D", 10),
        (5, 3, datetime(2025, 2, 23), 1, "COGS", "D", 10),
        (6, 3, march_timestamp(1), 1, "Cash", "C", 10),
        (7, 4, march_timestamp(2), 1, "Tax", "D", 0.01),
        (8, 5, march_timestamp(2), 1, "Cash", "d", 3),
    ),
}

# Maps each job to the columns to compare (empty means all) and the expected rows.
EXPECTED = {
    "executive_summary": (
        "",
        ("awards_analyzed", 5),
        ("total_spend", 1000),
        ("top_vendor_share_pct", Decimal("78.9")),
        ("largest_vendor_share_pct", Decimal("78.9")),
        ("duplicate_awards", 1),
        ("year_end_spike_ratio", Decimal("2.4")),
        ("entries_analyzed", 4),
        ("benford_flagged_digits", 9),
        ("sod_conflicts", 2),
        ("match_exceptions", 3),
    ),
    "findings_by_category": (
        "",
        ("vendor_concentration", 2),
        ("duplicate_awards", 1),
        ("year_end_timing", 2),
    ),
    "top_vendor_concentration": ("", (3, 1000, 1, 789, 78.9)),
    "top_duplicate_awards": (
        "",
        (1, "ACME", "A2", 101, date(2023, 10, 10), 100, date(2023, 9, 10), 30, 1.0),
    ),
    "agency_year_risk_profile": (
        "",
        ("Roads", 2023, 2, 800, 2, 87.5, 100.0, 0),
        ("Roads", 2024, 2, 111, 2, 90.99, 0.0, 1),
        (None, 2024, 1, 89, 1, 100.0, 0.0, 0),
    ),
    "raw_recipient_names": (
        "",
        *enumerate([None, "ACME", "Acme, Inc.", "Bolt", "Dud", "cork"], 1),
    ),
    "recipient_name_variants": (
        "",
        ("Acme, Inc.", "ACME", 2, 2),
        ("ACME", "ACME", 1, 2),
        ("Bolt", "BOLT", 2, 1),
        ("cork", "CORK", 1, 1),
        ("Dud", "DUD", 1, 1),
    ),
    "table_row_counts": (
        "",
        *(
            ("bronze_awards", 8),
            ("dim_vendor", 2),
            ("dim_user", 2),
            ("fact_purchase_order", 3),
        ),
        *(("fact_goods_receipt", 3), ("fact_invoice", 4), ("fact_journal_entry", 5)),
    ),
    "journal_preview": (
        "je_id amount",
        *((1, Decimal("25.01")), (2, 0.5), (3, 1000), (3, 1000), (4, 19)),
    ),
    "user_risk_profile": (
        "",
        (1, "Buyer", 3, 2, 3, 2, None, 2, 1, 1),
        (2, "Controller", 2, 0, 0, 0, None, 1, 0, 0),
    ),
    "vendor_risk_scorecard": (
        "",
        (1, False, 2, 9600, 1, 1, 3, 1, 1, 20),
        (2, True, 1, 50, 0, 1, 1, 0, 1, 0),
    ),
    "mismatch_drivers": (
        "",
        ("vendor", "1", 2, 1, 50.0, 20),
        ("vendor", "2", 1, 1, 100.0, -10),
        ("category", "Logistics", 2, 1, 50.0, 20),
        ("category", None, 1, 1, 100.0, -10),
        ("approver", "1", 1, 1, 100.0, 20),
        ("approver", "9", 1, 1, 100.0, -10),
    ),
    "ghost_vendor_invoices": (
        "",
        (3, 3, 2, 40, True, False),
        (4, 77, 1, 5, False, True),
    ),
    "procurement_sod_conflicts": (
        "",
        (1, 1, True, True, False, False, 2, 100),
        (1, 2, False, False, True, True, 2, 100),
        (3, 2, True, False, True, False, 2, 50),
    ),
    "document_sequence_exceptions": (
        "",
        (
            1,
            1,
            march_timestamp(10),
            march_timestamp(12),
            march_timestamp(11),
            False,
            True,
        ),
        (2, 2, march_timestamp(10), None, march_timestamp(9), True, False),
    ),
    "uninvoiced_receipts_aging": ("", (1, 1, 30, 20, 20, 0, 0, 0)),
    "ledger_balance_audit": (
        "",
        (3, 2, 0, 10, 10, 0, "split_period"),
        (4, 1, 0, Decimal("0.01"), 0, Decimal("0.01"), "unbalanced"),
        (5, 1, 1, 0, 0, 0, "invalid_lines"),
    ),
    "trial_balance_build": (
        "",
        ("COGS", date(2025, 2, 1), 2, 0, 20, 0, 20),
        ("COGS", date(2025, 3, 1), 1, 20, -10, 0, 10),
        ("Cash", date(2025, 2, 1), 1, 0, 0, 10, -10),
        ("Cash", date(2025, 3, 1), 2, -10, 10, 10, -10),
        ("Tax", date(2025, 2, 1), 0, 0, 0, 0, 0),
        ("Tax", date(2025, 3, 1), 1, 0, Decimal("0.01"), 0, Decimal("0.01")),
    ),
    "journal_reversals": (
        "",
        (1, datetime(2025, 2, 24), 2, march_timestamp(5), date(2025, 2, 28), 10),
    ),
    "award_history_build": (
        "award_id version valid_to action_id amount_change",
        ("X", 1, date(2023, 2, 5), 1, 100),
        ("X", 2, date(2023, 3, 5), 3, None),
        ("X", 3, None, 2, 50),
        ("Y", 1, None, 4, 151),
        ("Z", 1, None, 5, 99),
    ),
    "scoped_award_audit": (
        "",
        ("X", "BOLT", 150, date(2022, 9, 30), 301, 100.0, 1, HIGH, False, True, True),
        ("Y", "BOLT", 151, date(2022, 10, 2), 301, 100.0, 1, HIGH, True, False, False),
    ),
    "stream_award_ingest": (
        "award_id recipient_name_clean award_amount",
        ("P", "ACME", 5),
    ),
    "stream_award_upsert": (
        "award_id recipient_name action_id action_count",
        *(("X", "Bolt", 2, 3), ("Y", "Bolt Inc", 4, 1), ("Z", "Cork", 5, 1)),
    ),
    "stream_vendor_concentration": (
        "",
        ("BOLT", 301, 2, 75.25, HIGH),
        ("CORK", 99, 1, 24.75, HIGH),
    ),
    "stream_duplicate_awards": (
        "",
        ("ACME", "A2", 101, date(2023, 10, 10), 100, date(2023, 9, 10), 30, 1.0),
    ),
    "stream_journal_alerts": (
        "je_id rule",
        *(
            (1, "after_hours"),
            (3, "self_approved"),
            (3, "weekend"),
            (3, "round_amount"),
        ),
    ),
    "stream_benford_monitor": ("", (date(2025, 3, 1), "COGS", 4, 1, 44.9, False)),
    "stream_three_way_match": (
        "invoice_id po_amount receipt_count variance_amount status",
        (1, 100, 2, 20, "mismatch"),
        (2, 9500, 0, Decimal("0.01"), "awaiting_receipt"),
        (3, 50, 0, -10, "mismatch"),
        (4, None, 0, None, "no_order"),
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


@pytest.fixture(scope="module")
def results(spark, source):
    """Run the jobs concurrently to save time and return their futures by job name."""

    def run_job(name):
        return (
            discover_jobs()[name](spark, source)
            .select(EXPECTED[name][0].split() or "*")
            .collect()
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert Counter(map(tuple, results[name].result())) == Counter(EXPECTED[name][1:])


def test_integrity_report_flags_only_expected_violations(spark, source):
    report_df = discover_jobs()["erp_integrity_report"](spark, source)
    assert report_df.count() == 25
    assert values(report_df.filter("null_count + invalid_count > 0")) == [
        ("fact_goods_receipt", "gr_amount", 3, 1, 0),
        ("fact_invoice", "entered_by", 4, 1, 0),
        ("fact_invoice", "po_id", 4, 0, 1),
        ("fact_journal_entry", "description", 5, 0, 2),
        ("fact_journal_entry", "je_id", 5, 0, 1),
        ("fact_journal_entry", "source", 5, 1, 0),
        ("fact_purchase_order", "approved_by", 3, 0, 1),
    ]


def test_table_previews_unpivot_values_into_typed_columns(spark, source):
    preview_job = discover_jobs()["table_previews"]
    first_receipt_df = preview_job(spark, source, ["silver_fact_goods_receipt"], n=1)
    assert values(first_receipt_df.drop("table_name")) == [
        (1, "gr_amount", None, 60.0, None),
        (1, "gr_date", None, None, march_timestamp(12)),
        (1, "gr_id", "1", None, None),
        (1, "po_id", "1", None, None),
        (1, "received_by", "2", None, None),
    ]
    cells = {row[:3]: row[3:] for row in preview_job(spark, source).collect()}
    assert len({table for table, _, _ in cells}) == 14
    assert [cells["bronze_awards", n, "award_id"][0] for n in (1, 2, 5)] == [
        "A1",
        "A1",
        "B2",
    ]
    assert ("bronze_awards", 6, "award_id") not in cells
    assert cells["silver_awards", 5, "start_date_parsed"] == (
        None,
        None,
        datetime(2023, 10, 1),
    )
    assert cells["dim_vendor", 2, "is_high_risk_flag"] == ("true", None, None)
    assert cells["dim_vendor", 2, "category"] == (None, None, None)
