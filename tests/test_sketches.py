"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledgersieve.crosscheck import load_crosscheck_sql
from ledgersieve.operators import sketches
from ledgersieve.plans.awards import loading
from ledgersieve.plans.layers import Silver
from tests.support import query_tables, values


@pytest.fixture(
    params=["sample_source", "awkward_source", "empty_source", "many amounts"]
)
def entries(request, spark):
    if request.param != "many amounts":
        return Silver(spark, request.getfixturevalue(request.param)).entries
    # Cardinality far exceeds sketch capacity, and some amounts repeat near the frequency threshold.
    amount = "CAST(if(id < 45000, floor(sqrt(id)) * 1000, id / 100) AS decimal(18,2)) AS amount"
    return (
        spark.range(300_000)
        .repartition(8)
        .selectExpr("string(id % 2) AS account", amount)
    )


def test_quantiles_are_observed_amounts_within_rank_error(entries):
    amounts = defaultdict(list)
    for account, amount in values(entries.select("account", "amount").dropna()):
        amounts[account].append(amount)
    quantiles = values(sketches.approx_amount_quantiles(entries))
    assert [row[:2] for row in quantiles] == [
        (account, percentile)
        for account in amounts
        for percentile in (25, 50, 75, 90, 99)
    ]
    for account, percentile, count, amount in quantiles:
        ordered = amounts[account]
        min_rank = bisect_left(ordered, amount) + 1
        max_rank = bisect_right(ordered, amount)
        target_rank = count * percentile / 100
        tolerance = 0.001 * count + 1
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_reports_all_frequent_amounts_and_excludes_rare_amounts(entries):
    counts = Counter(values(entries.filter("amount > 0"), "amount"))
    total = counts.total()
    reported = {
        row.amount: row for row in sketches.approx_frequent_amounts(entries).collect()
    }
    assert {
        amount for amount, count in counts.items() if count >= 0.001 * total
    } <= set(reported)
    for amount, row in reported.items():
        assert counts[amount] >= 0.0005 * total
        assert abs(row.estimated_count - counts[amount]) <= 0.0005 * total
        assert (row.total_count, row.is_round) == (total, amount % 1000 == 0)


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source", "empty_source"])
def test_low_cardinality_recipient_counts_are_exact(spark, request, tables):
    source = request.getfixturevalue(tables)
    exact = query_tables(
        source,
        f"""SELECT if(grouping(awarding_sub_agency) = 1, 'all', 'sub_agency'), awarding_sub_agency,
            count(*), count(DISTINCT recipient_name),
            count(DISTINCT nullif({load_crosscheck_sql("cleaned_recipient_name")}, ''))
        FROM bronze_awards GROUP BY ROLLUP (awarding_sub_agency)""",
    )
    estimates = values(loading.approx_recipient_counts(spark, source))
    assert Counter(estimates) == Counter(zip(*exact.to_pydict().values()))


def test_high_cardinality_recipient_estimates_ignore_duplicates(spark):
    bronze = spark.range(0, 200_000, 1, 3).selectExpr(
        "'North' AS awarding_sub_agency",
        "concat('Firm ', id div 2, if(id % 2 = 0, ' Inc', '')) AS recipient_name",
    )
    estimates = values(
        sketches.approx_recipient_counts(bronze), "raw_names", "clean_names"
    )
    assert estimates == [pytest.approx((200_000, 100_000), rel=0.05)] * 2
    with_duplicates = sketches.approx_recipient_counts(
        bronze.union(bronze).repartition(7)
    )
    assert values(with_duplicates, "raw_names", "clean_names") == estimates
