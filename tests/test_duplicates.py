"""Tests for near-duplicate awards: consecutive awards, all pairs, clusters and recurring series."""

import random
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from ledgersieve import Thresholds
from ledgersieve.operators import duplicate_cases, duplicates
from ledgersieve.scaling.skew import MAX_GROUP_ROWS_SETTING
from tests.support import award, awards, find_connected_components, settings, values


def test_amount_and_date_thresholds_are_inclusive_and_exact(spark):
    histories = {
        "AT BOTH LIMITS": [(100, 0), (102, 30)],
        "AT A LIMIT THAT DOUBLES MISS": [(0.5, 0), (0.51, 0)],
        "FALLING": [(100, 0), (98, 1)],
        "NOT A DAY LATE": [(100, 0), (102, 31)],
        "NOT A CENT OVER": [(100, 0), (102.01, 30)],
        "NOT RISING": [(98, 0), (100, 1)],
        "NOT INTERRUPTED": [(100, 0), (500, 1), (100, 2)],
        "NOT UNDATED": [(100, None), (100, None), (100, 0)],
    }
    rows = (
        award(*args, name=name)
        for name, history in histories.items()
        for args in history
    )
    flagged_df = duplicates.find_near_duplicate_awards(awards(spark, *rows))
    assert values(flagged_df, "recipient_name_clean") == sorted(
        name for name in histories if not name.startswith("NOT")
    )


def test_three_equal_awards_yield_two_findings_three_pairs_and_one_cluster(spark):
    awards_df = awards(spark, *[award(100)] * 3)
    assert values(duplicates.find_near_duplicate_awards(awards_df), "award_id") == [
        "A0001",
        "A0002",
    ]
    assert duplicate_cases.near_duplicate_pairs(awards_df).count() == 3
    assert values(
        duplicate_cases.duplicate_award_clusters(awards_df), "award_count"
    ) == [3]


def test_award_id_order_determines_base_amount_for_same_day_awards(spark):
    same_day_df = awards(
        spark,
        award(100, name="Higher first", award_id=None),
        award(98, name="Higher first", award_id="1"),
        award(98, name="Lower first", award_id="1"),
        award(100, name="Lower first", award_id="2"),
        award(98, name="Equal ids", award_id="1"),
        award(100, name="Equal ids", award_id="1"),
        award(9801, name="Not the closest", award_id="1"),
        award(10000, name="Not the closest", award_id="2"),
        award(9800, name="Not the closest", award_id="3"),
    )
    clusters_df = duplicate_cases.duplicate_award_clusters(same_day_df)
    assert values(clusters_df, "recipient_name_clean", "award_count") == [
        ("HIGHER FIRST", 2),
        ("NOT THE CLOSEST", 3),
    ]


@pytest.mark.parametrize("days, percent", [(30, 2), (0, 10), (7, 0), (3, 45)])
def test_pairs_and_clusters_match_brute_force_reference(spark, days, percent):
    rng = random.Random(days)
    # Space amounts by roughly the threshold so that many pairs fall just inside or outside it.
    growth_factors = [1 + percent / 100, 1 / (1 - percent / 100)]
    rows = [
        award(
            500 * rng.choice(growth_factors) ** rng.randrange(25)
            + rng.choice([-0.01, 0, 0, 0.01]),
            day=rng.randrange(12) * max(days, 1) + rng.choice([0, 0, 1]),
            name=rng.choice(["One", "One", "Other"]),
            award_id=rng.choice([None, "1", "2", "3"]),
            funding_agency=str(i),
        )
        for i in range(400)
    ]
    awards_df = awards(spark, *rows)
    history = values(
        awards_df,
        "recipient_name_clean",
        "start_date_parsed",
        "award_id",
        "award_amount",
    )

    def is_near_duplicate(earlier, later):
        (name, day, _, amount), (later_name, later_day, _, later_amount) = (
            history[earlier],
            history[later],
        )
        is_close = (later_day - day).days <= days and abs(
            later_amount - amount
        ) * 100 <= amount * percent
        return name == later_name and is_close

    edges = [
        pair
        for pair in combinations(range(len(history)), 2)
        if is_near_duplicate(*pair)
    ]
    thresholds = Thresholds(duplicate_days=days, duplicate_pct=percent)
    pairs_df = duplicate_cases.near_duplicate_pairs(awards_df, thresholds)
    assert values(
        pairs_df, "earlier_date", "earlier_amount", "later_date", "later_amount"
    ) == sorted(
        history[earlier][1::2] + history[later][1::2] for earlier, later in edges
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        prefiltered_pairs = values(
            duplicate_cases.near_duplicate_pairs(awards_df, thresholds)
        )
    assert prefiltered_pairs == values(pairs_df)
    expected_clusters = [
        [history[i] for i in component]
        for component in find_connected_components(edges)
    ]
    assert len(expected_clusters) > 1
    clusters_df = duplicate_cases.duplicate_award_clusters(awards_df, thresholds)
    assert values(
        clusters_df, "first_date", "first_amount", "award_count", "total_amount"
    ) == sorted(
        (
            *min(row[1::2] for row in cluster),
            len(cluster),
            sum(row[3] for row in cluster),
        )
        for cluster in expected_clusters
    )


@pytest.fixture
def on_the_grid(monkeypatch):
    """Capture the award IDs that the pair search passes to the salted grid join."""
    original_join = duplicate_cases.salted_join
    award_ids = []

    def join_spy(earlier_df, later_df, *args, **kwargs):
        award_ids.extend(values(later_df, "later.award_id"))
        return original_join(earlier_df, later_df, *args, **kwargs)

    monkeypatch.setattr(duplicate_cases, "salted_join", join_spy)
    return award_ids


@pytest.fixture
def one_task(spark):
    """Use one shuffle partition so that no recipient in a tiny table counts as a hot key."""
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        yield


def test_isolated_awards_are_filtered_before_grid_join(spark, one_task, on_the_grid):
    isolated_rows = [
        award(500, 1),
        award(100, 200),
        award(100, 0, "Other"),
        award(100, None),
    ]
    pairs_df = duplicate_cases.near_duplicate_pairs(
        awards(spark, award(100, 0), award(98, 30), *isolated_rows)
    )
    assert values(pairs_df, "earlier_award_id", "later_award_id") == [
        ("A0000", "A0001")
    ]
    assert on_the_grid == ["A0000", "A0001"]


@pytest.mark.parametrize("tasks, max_group_rows", [(8, 1000), (1, 20)])
def test_hot_key_awards_bypass_prefilter_and_reach_grid_join(
    spark, on_the_grid, tasks, max_group_rows
):
    hot_key_rows = [
        award(100 * 1.1**i, name="Busy", award_id=f"B{i:02d}") for i in range(30)
    ]
    duplicate_row = award(100, name="Busy", award_id="B30")
    awards_df = awards(
        spark, award(100), award(100), award(500), *hot_key_rows, duplicate_row
    )
    overrides = {
        "spark.sql.shuffle.partitions": tasks,
        MAX_GROUP_ROWS_SETTING: max_group_rows,
    }
    with settings(spark, overrides):
        later_ids = values(
            duplicate_cases.near_duplicate_pairs(awards_df), "later_award_id"
        )
    assert later_ids == ["A0001", "B30"]
    assert on_the_grid == ["A0000", "A0001", *(f"B{i:02d}" for i in range(31))]


def test_isolated_pair_at_both_thresholds_is_found_for_any_start_date(spark, one_task):
    # The second range crosses the Unix epoch, where the date bucket indices change sign.
    start_days = [*range(62), *range(-19_790, -19_720)]
    rows = [
        award(amount, day + lag, f"Firm {day} {later_amount}")
        for day in start_days
        for later_amount in (98, 102)
        for amount, lag in ((100, 0), (later_amount, 30))
    ]
    pairs_df = duplicate_cases.near_duplicate_pairs(awards(spark, *rows))
    assert values(pairs_df, "days_apart", "pct_amount_diff") == [(30, 2)] * (
        len(rows) // 2
    )


@pytest.mark.parametrize("max_group_rows", [1, 4, 1000])
def test_pairs_keep_null_and_shared_ids_and_skip_invalid_awards(
    spark, one_task, max_group_rows
):
    # The data quality issues in these awards are synthetic.
    awards_df = awards(
        spark,
        *[award(100, award_id=None, funding_agency=agency) for agency in "XXY"],
        *[award(900, award_id="1", funding_agency=agency) for agency in "XYZ"],
        *[award(100, name="Twice", award_id="2")] * 2,
        *[
            award(100, name="Small", award_id=None, funding_agency=agency)
            for agency in "XY"
        ],
        *[award(100, day) for day in (None, "", "2024-02-30")],
        *[award(100, name=name) for name in (None, None, "", "")],
        *[award(amount) for amount in (None, 0, 0, -100, -100, float("nan"))],
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        pairs_df = duplicate_cases.near_duplicate_pairs(awards_df)
        assert values(
            pairs_df, "recipient_name_clean", "earlier_award_id", "later_award_id"
        ) == [
            ("ACME", None, None),
            *[("ACME", "1", "1")] * 3,
            ("SMALL", None, None),
        ]
        assert values(duplicate_cases.near_duplicate_pairs(awards_df.limit(0))) == []


def test_recurring_series_is_irregular_when_an_instalment_is_duplicated(spark):
    monthly = [award(700, day, "Lease") for day in (0, 31, 60, 91)]
    duplicated = [award(700, day, "Rent") for day in (0, 31, 31, 60)]
    irregular = [award(700, day, "Repairs") for day in (0, 40, 84)]
    too_short = [award(700, day, "Twice") for day in (0, 31)]
    series_df = duplicates.find_recurring_award_series(
        awards(spark, *monthly, *duplicated, *irregular, *too_short)
    )
    assert values(series_df, "recipient_name_clean", "is_regular", "flagged_count") == [
        ("LEASE", True, 1),
        ("RENT", False, 2),
        ("REPAIRS", False, 0),
    ]


def test_late_arriving_award_adds_changes_or_withdraws_findings(spark):
    names = ("Changed", "Untouched", "Withdrawn")
    existing_rows = [award(100, day, name) for name in names for day in (0, 30)]
    awards_df = awards(
        spark, *existing_rows, award(101, 10, "Changed"), award(500, 10, "Withdrawn")
    )
    is_late = awards_df.start_date_parsed == date(2024, 1, 11)
    findings_df = duplicates.find_near_duplicate_awards(awards_df.filter(~is_late))
    changes_df = duplicates.compute_finding_changes(
        findings_df, awards_df, awards_df.filter(is_late)
    )
    assert values(
        changes_df, "recipient_name_clean", "change_type", "new.prev_amount"
    ) == [
        ("CHANGED", "added", Decimal(100)),
        ("CHANGED", "changed", Decimal(101)),
        ("WITHDRAWN", "withdrawn", None),
    ]
