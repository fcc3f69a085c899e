"""Tests for Benford's law, segregation of duties and the review queue on synthetic entries."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgersieve.operators import benford, duties, journal
from tests.support import silver, values


def entries(spark, rows):
    return silver(spark, "fact_journal_entry", rows)


def make_approval_entries(*approval_counts):
    """Build journal entry rows from (creator, approver, count) tuples."""
    return [
        {"created_by": creator, "approved_by": approver, "amount": 10.0}
        for creator, approver, count in approval_counts
        for _ in range(count)
    ]


def test_amounts_under_one_have_no_leading_digit(spark):
    amounts = [None, -5, 0, 0.5, 0.995, 999.99, 12_345_678.90]
    digits_df = benford.leading_digits(
        entries(spark, [{"amount": amount} for amount in amounts])
    )
    assert values(digits_df, "je_id", "leading_digit") == [(5, 1), (6, 9), (7, 1)]


@pytest.mark.parametrize(
    "ones, deviation, is_flagged", [(3310, 3.0, False), (3311, 3.01, True)]
)
def test_digit_is_flagged_only_when_deviation_exceeds_three_points(
    spark, ones, deviation, is_flagged
):
    entries_df = entries(
        spark, [{"amount": 1.0}] * ones + [{"amount": 2.0}] * (10_000 - ones)
    )
    results = values(
        benford.benford_deviation(entries_df),
        "leading_digit",
        "deviation",
        "is_flagged",
    )
    assert results[0] == (1, deviation, is_flagged)
    assert results[8] == (9, -4.6, True)
    assert values(benford.benford_distribution(entries_df), "leading_digit") == [1, 2]


def test_small_segments_are_reported_but_not_flagged(spark):
    rows = [{"account": "COGS", "created_by": 7, "amount": 5.0}] * 99
    rows.append({"account": "COGS", "amount": 5.0})
    segments_df = benford.benford_by_segment(entries(spark, rows))
    assert segments_df.count() == 18
    digit_five_df = segments_df.filter("leading_digit = 5")
    assert values(digit_five_df, "segment", "segment_count", "is_flagged") == [
        ("7", 99, False),
        ("COGS", 100, True),
    ]


def test_sod_conflicts_exclude_null_users_and_count_unknown_users_without_priority(
    spark,
):
    entries_df = entries(
        spark,
        make_approval_entries(
            (1, 1, 1), (2, 2, 2), (9, 9, 1), (1, 2, 3), (None, None, 1)
        ),
    )
    users_df = silver(
        spark, "dim_user", [{"user_name": "Ana Vell", "role": "Controller"}] * 2
    )
    conflicts_df = duties.sod_conflicts(entries_df)
    assert values(duties.sod_conflict_rate(entries_df)) == [(8, 4, 50.0)]
    assert values(duties.count_sod_conflicts_by_user(conflicts_df, users_df)) == [
        (1, "Ana Vell", "Controller", None, 3, 30)
    ]
    priorities = values(
        duties.sod_priority(conflicts_df, users_df), "created_by", "is_priority"
    )
    assert priorities == [(1, True), (2, True), (2, True), (9, False)]


def test_sod_priority_spreads_hot_key_across_partitions(spark, as_if_large):
    conflicts_df = entries(
        spark, make_approval_entries((1, 1, 1000), *((n, n, 5) for n in range(2, 402)))
    )
    users_df = silver(spark, "dim_user", [{"role": "Controller"}] * 401)
    by_partition = duties.sod_priority(conflicts_df, users_df).groupBy(
        F.spark_partition_id()
    )
    partition_sizes = values(by_partition.agg(F.count("role").alias("rows")), "rows")
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 2 * 3000 / 8


def test_approval_ring_requires_repeated_approvals_on_every_edge(spark):
    ring_edges = [(5, 6, 3), (6, 7, 4), (7, 5, 3)]
    non_ring_edges = [(7, 8, 5), (8, 7, 2), (5, 5, 9), (None, 5, 3)]
    duplicate_rows = [{"je_id": 100, "created_by": 1, "approved_by": 2}] * 3
    entries_df = entries(
        spark,
        make_approval_entries(*ring_edges, *non_ring_edges, (2, 1, 3)) + duplicate_rows,
    )
    assert values(duties.find_approval_rings(entries_df)) == [
        (user, 5, 3, 10) for user in (5, 6, 7)
    ]


def test_review_queue_ranks_by_flag_count_then_amount(spark):
    saturday = datetime(2025, 1, 4, 12)
    monday = datetime(2025, 1, 6, 12)
    rows = [
        {"je_id": 1, "je_datetime": saturday, "amount": None},
        {"je_id": 2, "je_datetime": saturday, "amount": -7.0},
        {"je_id": 3, "je_datetime": monday, "amount": 9000.0},
        {"je_id": 4, "je_datetime": saturday, "amount": 1000.0},
        {"je_id": 4, "je_datetime": saturday, "amount": 1000.0},
        {"je_id": 5, "je_datetime": monday, "amount": 12.0},
    ]
    queue_df = journal.build_journal_review_queue(entries(spark, rows))
    assert values(queue_df, "queue_position", "je_id") == [
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]


def test_first_two_digits_detect_spike_missed_by_first_digit(spark):
    benford_amounts = [10 ** (2 + i / 5000) for i in range(5000)]
    entries_df = entries(
        spark, [{"amount": amount} for amount in benford_amounts + [4950.0] * 60]
    )
    assert benford.benford_deviation(entries_df).filter("is_flagged").isEmpty()
    flagged_df = benford.benford_first_two_digits(entries_df).filter("is_flagged")
    assert values(flagged_df, "leading_digits") == [49]


def test_only_injected_spike_is_flagged_in_large_smooth_distribution(spark):
    row_count = 16_000_000
    baseline_df = spark.range(row_count).selectExpr(
        f"round(-4000 * ln((id + 0.5D) / {row_count})) AS amount"
    )
    spiked_df = baseline_df.union(spark.range(row_count // 200).selectExpr("4950D"))
    for entries_df, expected_digits in ((baseline_df, []), (spiked_df, [49])):
        flagged_df = benford.benford_first_two_digits(entries_df).filter("is_flagged")
        assert values(flagged_df, "leading_digits") == expected_digits
