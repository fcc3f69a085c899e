"""Tests for year-end spending spikes, spend trends and award sampling."""

from collections import Counter
from datetime import date

import pytest

from ledgersieve import Thresholds
from ledgersieve.functions.rows import union_all
from ledgersieve.operators import timing
from ledgersieve.session import checkpoint
from tests.support import assert_binomial, award, awards, values

JANUARY = award(100, "2024-01-15")
SEPTEMBER = award(300, "2023-09-30")
UNDATED = award(50, None)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([JANUARY, SEPTEMBER], (200, 300, 1.5, 1.5)),
        ([JANUARY, SEPTEMBER, UNDATED], (150, 300, 2.0, 1.5)),
        ([JANUARY], (100, None, None, None)),
    ],
)
def test_spike_baseline_uses_only_months_with_data(spark, rows, expected):
    assert values(
        timing.compute_year_end_spike(timing.monthly_spend(awards(spark, *rows)))
    ) == [expected]


def test_fiscal_year_end_month_is_configurable(spark):
    silver = awards(spark, JANUARY, SEPTEMBER, UNDATED)
    flagged = timing.filter_year_end_awards(silver, Thresholds(year_end_month=1))
    assert values(flagged, "award_month", "award_day", "is_fy_end_period") == [
        (1, 15, True)
    ]


def test_spend_trend_supports_coarser_granularity(spark):
    silver = awards(spark, JANUARY, SEPTEMBER, UNDATED)
    assert values(
        timing.compute_spend_trend(silver, "quarter"), "quarter_start", "total_spend"
    ) == [
        (date(2023, 7, 1), 300),
        (date(2024, 1, 1), 100),
    ]
    with pytest.raises(ValueError):
        timing.compute_spend_trend(silver, "fortnight")


def test_sample_is_reproducible_subset_of_population(sample):
    population = values(
        timing.filter_year_end_awards(sample.awards), *sample.awards.columns
    )
    sampled = values(timing.sample_year_end_awards(sample.awards))
    assert [row[:2] for row in sampled] == [
        (number, len(population)) for number in range(1, 26)
    ]
    assert len({row[2:] for row in sampled} & set(population)) == 25
    assert (
        values(timing.sample_year_end_awards(sample.awards.repartition(5))) == sampled
    )
    assert values(timing.sample_year_end_awards(sample.awards, seed=1)) != sampled


def test_small_population_is_fully_sampled(spark):
    assert (
        timing.sample_year_end_awards(
            awards(spark, JANUARY, SEPTEMBER, SEPTEMBER)
        ).count()
        == 2
    )
    assert timing.sample_year_end_awards(awards(spark, JANUARY)).count() == 0


def test_awards_with_same_id_are_sampled_uniformly(spark):
    rows = [award(amount, "2023-09-01", award_id=None) for amount in (1, 10, 100, 1000)]
    silver = checkpoint(awards(spark, *rows))
    samples = union_all(
        timing.sample_year_end_awards(silver, n=2, seed=seed) for seed in range(30)
    )
    counts = Counter(values(samples, "award_amount"))
    assert len(counts) == 4
    for count in counts.values():
        assert_binomial(count, 30, 0.5)
