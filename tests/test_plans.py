"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from ledgersieve.jobs import discover_jobs
from tests.support import get_executed_plan, settings

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, sample_source):
    """Return a function that gets a job's executed plan with automatic broadcast joins disabled."""

    def get_plan(job_name):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            return get_executed_plan(JOBS[job_name](spark, sample_source))

    return get_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("off_hours_postings", 0),
        ("inject_overbilling", 0),
        ("benford_by_segment", 1),
        ("scope_award_population", 1),
        ("cumulative_three_way_match", 1),
        ("duplicate_invoices", 1),
        ("previous_award_features", 1),
        ("journal_reversals", 1),
        ("three_way_join", 3),
        ("user_risk_profile", 3),
    ],
)
def test_reports_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<amount:double>" in plan("benford_deviation")
    assert "ReadSchema: struct<created_by:bigint,approved_by:bigint>" in plan(
        "sod_conflict_rate"
    )
    assert "PushedFilters: [IsNotNull(created_by), IsNotNull(approved_by)]" in plan(
        "sod_priority"
    )
    assert "GreaterThanOrEqual(po_amount,9499.0)" in plan("below_threshold_documents")


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject(limit=15" in plan("top_vendors")
    assert re.search("WindowGroupLimit .* Partial", plan("relative_size_factors"))


def test_aqe_splits_skewed_partitions_in_unsalted_lookup_join(
    spark, awkward_source, as_if_large, eager_to_split
):
    assert "skew=true" in get_executed_plan(
        JOBS["ghost_vendor_invoices"](spark, awkward_source)
    )
