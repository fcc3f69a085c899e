"""End-to-end job tests: report output, failure recovery and idempotency."""

import logging
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersieve import Thresholds
from ledgersieve.operators import duplicates, summary
from ledgersieve.plans import layers
from ledgersieve.plans.awards import findings, loading, maintenance, screening
from ledgersieve.plans.overview import audit, dashboard
from ledgersieve.schemas import RAW_SCHEMAS, SchemaMismatchError
from tests.support import (
    assert_matches_crosscheck,
    award,
    query_tables,
    raw,
    get_crosscheck_rows,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_history_were_long")

GOLD_CROSSCHECKS = {
    layers.GOLD_CONCENTRATION: "vendor_concentration_audit",
    layers.GOLD_DUPLICATES: "duplicate_awards_audit",
    layers.GOLD_TIMING: "year_end_timing_audit",
    layers.GOLD_BENFORD: "benford_audit",
    layers.GOLD_SOD: "sod_conflicts_audit",
    layers.GOLD_MATCH: "three_way_match_audit",
}


def test_interrupted_audit_can_be_rerun(
    spark, awkward_source, warehouse, stop_before_commit
):
    for table in ("silver_fact_invoice", layers.GOLD_SOD):
        stop_before_commit(table)
        with pytest.raises(OSError, match="power cut"):
            audit.full_audit_run(spark, awkward_source, warehouse)
        assert not warehouse.exists(table)
    totals_df = audit.full_audit_run(spark, awkward_source, warehouse)
    assert_matches_crosscheck(totals_df, awkward_source, "full_audit_run")
    for table, crosscheck_name in GOLD_CROSSCHECKS.items():
        assert_matches_crosscheck(
            warehouse.read(table), awkward_source, crosscheck_name
        )

    original_totals = values(totals_df)
    lenient_thresholds = Thresholds(match_tolerance=100)
    rerun_df = audit.full_audit_run(
        spark, awkward_source, warehouse, lenient_thresholds
    )
    assert [row[0] for row in set(values(rerun_df)) - set(original_totals)] == [
        layers.GOLD_MATCH
    ]
    for table, row_count, _ in values(rerun_df):
        assert spark.read.parquet(f"{warehouse.root}/{table}").count() == row_count


def test_reports_ignore_stale_silver_after_bronze_changes(spark, warehouse):
    warehouse.replace(
        layers.BRONZE_AWARDS, raw(spark, "bronze_awards", [award(5, name="Old")])
    )
    loading.silver_awards_build(spark, warehouse.root, warehouse)
    warehouse.replace(
        layers.BRONZE_AWARDS, raw(spark, "bronze_awards", [award(5, name="New")])
    )
    assert values(
        screening.top_vendors(spark, warehouse.root), "recipient_name_clean"
    ) == ["NEW"]


def test_schema_mismatch_fails_audit_before_any_write(spark, tmp_path, warehouse):
    source = write_tables(tmp_path / "raw", dict.fromkeys(RAW_SCHEMAS, []))
    pq.write_table(pa.table({"je_id": [1]}), f"{source}/fact_journal_entry.parquet")
    with pytest.raises(SchemaMismatchError, match="fact_journal_entry"):
        audit.full_audit_run(spark, source, warehouse)
    assert not (tmp_path / "warehouse").exists()


def test_dashboard_refresh_is_idempotent(spark, awkward_source, warehouse):
    first_result = values(dashboard.dashboard_refresh(spark, awkward_source, warehouse))
    assert (
        values(dashboard.dashboard_refresh(spark, awkward_source, warehouse))
        == first_result
    )
    assert_matches_crosscheck(
        warehouse.read("dashboard_summary"), awkward_source, "executive_summary"
    )
    assert_matches_crosscheck(
        warehouse.read("dashboard_duplicates"), awkward_source, "top_duplicate_awards"
    )


def test_executive_summary_returns_metrics_in_display_order(spark, awkward_source):
    rows = dashboard.executive_summary(spark, awkward_source).collect()
    assert tuple(row.metric for row in rows) == summary.METRICS


def test_silver_build_logs_row_counts(spark, awkward_source, caplog):
    with caplog.at_level(logging.INFO, "ledgersieve"):
        rows_written = loading.silver_awards_build(spark, awkward_source).count()
    assert "bronze_awards: 760 rows read" in caplog.messages
    assert f"silver_awards: {rows_written} rows written" in caplog.messages


def test_upsert_is_consistent_after_failure_replay_and_rebatching(
    spark, awkward_source, warehouse, stop_before_commit
):
    stop_before_commit(maintenance.QUARANTINED_ACTIONS)
    with pytest.raises(OSError, match="power cut"):
        maintenance.award_actions_upsert(
            spark, awkward_source, warehouse, [date(2023, 12, 31)]
        )
    for cutoffs in ([date(2024, 1, 1), date(2024, 1, 2)], []):
        current_df = maintenance.award_actions_upsert(
            spark, awkward_source, warehouse, cutoffs
        )
        assert_matches_crosscheck(current_df, awkward_source, "award_actions_upsert")
    null_key_actions = query_tables(
        awkward_source, "FROM award_actions WHERE award_id IS NULL"
    )
    quarantined_df = warehouse.read(maintenance.QUARANTINED_ACTIONS)
    assert values(quarantined_df, "action_id") == sorted(
        null_key_actions["action_id"].to_pylist()
    )


def test_award_history_is_consistent_after_failure_replay_and_rebatching(
    spark, awkward_source, warehouse, stop_before_commit
):
    stop_before_commit(maintenance.QUARANTINED_HISTORY_ACTIONS)
    with pytest.raises(OSError, match="power cut"):
        maintenance.award_history_build(spark, awkward_source, warehouse)
    for cutoffs in ([date(2024, 1, 2)], []):
        history_df = maintenance.award_history_build(
            spark, awkward_source, warehouse, cutoffs
        )
        assert_matches_crosscheck(history_df, awkward_source, "award_history_build")
    invalid_actions_sql = (
        "FROM award_actions WHERE award_id IS NULL OR action_date IS NULL"
    )
    quarantined_df = warehouse.read(maintenance.QUARANTINED_HISTORY_ACTIONS)
    assert quarantined_df.count() == len(
        query_tables(awkward_source, invalid_actions_sql)
    )


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward_source, warehouse, stop_before_commit
):
    loading.silver_awards_build(spark, awkward_source, warehouse)
    stop_before_commit(loading.QUARANTINED_RESPONSES)
    with pytest.raises(OSError, match="power cut"):
        maintenance.silver_awards_merge(spark, awkward_source, warehouse)
    for _ in range(2):
        merged_df = maintenance.silver_awards_merge(spark, awkward_source, warehouse)
        assert_matches_crosscheck(merged_df, awkward_source, "silver_awards_merge")
    quarantined_ids = values(
        warehouse.read(loading.QUARANTINED_RESPONSES), "response_id"
    )
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


def test_stored_findings_reflect_silver_and_threshold_changes(
    spark, awkward_source, warehouse
):
    def assert_findings_up_to_date(thresholds=Thresholds()):
        awards_df = layers.Silver(spark, warehouse).awards
        expected_df = duplicates.find_near_duplicate_awards(awards_df, thresholds)
        assert values(
            warehouse.read(layers.GOLD_DUPLICATES), *expected_df.columns
        ) == values(expected_df)

    changes_df = maintenance.duplicate_findings_refresh(
        spark, awkward_source, warehouse
    )
    assert set(values(changes_df, "change_type")) == {"added", "changed", "withdrawn"}
    assert_findings_up_to_date()
    assert maintenance.duplicate_findings_refresh(
        spark, awkward_source, warehouse
    ).isEmpty()
    assert_findings_up_to_date()

    strict_thresholds = Thresholds(duplicate_days=5)
    changes_df = maintenance.duplicate_findings_refresh(
        spark, awkward_source, warehouse, strict_thresholds
    )
    assert set(values(changes_df, "change_type")) == {"withdrawn"}
    assert_findings_up_to_date(strict_thresholds)

    landed_awards_df = warehouse.read(layers.SILVER_AWARDS).filter("load_batch > 0")
    warehouse.replace(layers.SILVER_AWARDS, landed_awards_df)
    findings.sync_findings(warehouse, strict_thresholds)
    assert_findings_up_to_date(strict_thresholds)


def test_refresh_records_changes_exactly_once_despite_commit_failures(
    spark, awkward_source, warehouse, stop_before_commit
):
    maintenance._ensure_silver_table(warehouse, awkward_source)
    findings.sync_findings(warehouse)
    for table in (
        layers.SILVER_AWARDS,
        findings.FINDING_CHANGES,
        layers.GOLD_DUPLICATES,
        findings.REFRESHES,
    ):
        stop_before_commit(table)
        with pytest.raises(OSError, match="power cut"):
            maintenance.duplicate_findings_refresh(spark, awkward_source, warehouse)
    changes_df = maintenance.duplicate_findings_refresh(
        spark, awkward_source, warehouse
    )
    assert_matches_crosscheck(changes_df, awkward_source, "duplicate_findings_refresh")
    expected = get_crosscheck_rows(awkward_source, "duplicate_findings_refresh")
    assert warehouse.read(findings.FINDING_CHANGES).count() == len(expected)
