"""Benford's law tests: detect fabricated or manipulated amounts from their leading digits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.flags import holds
from ledgersieve.functions.money import decimal_lit
from ledgersieve.thresholds import DEFAULTS, Thresholds

# Expected percentage of amounts with each leading digit from 1 to 9 under Benford's law.
EXPECTED_PCT = (30.1, 17.6, 12.5, 9.7, 7.9, 6.7, 5.8, 5.1, 4.6)
DIGITS = range(1, 10)

# Conforming data has about a 2% chance of exceeding this in any of the 90 two-digit bins.
SPIKE_Z_SCORE = 3.5
# In a large journal even a smooth deviation from Benford's law is significant, so a spike's
# observed-to-expected ratio must also exceed the average of the adjacent bins by this factor.
SPIKE_RATIO = 1.25

# Maps each segment type to its grouping column.
SEGMENTS = {"account": "account", "user": "created_by"}


def leading_digit(amount: str = "amount") -> Column:
    """Return the first digit of an amount. Amounts below 1.00 are not rescaled and yield null."""
    dollars = F.col(amount).cast("bigint")
    return F.when(dollars >= 1, F.ascii(dollars.cast("string")) - ord("0"))


def leading_digits(entries: DataFrame, amount: str = "amount") -> DataFrame:
    """Filter to entries with an amount of at least 1.00 and add ``leading_digit``."""
    return entries.withColumn("leading_digit", leading_digit(amount)).filter(
        F.col(amount) >= 1
    )


def digit_count_aggregates() -> list[Column]:
    """Return aggregates over ``leading_digit``: ``segment_count`` and the ``digit_counts`` array.

    Keeping all nine counts in one row per segment takes a single shuffle and retains zero counts.
    """
    count_exprs = ", ".join(f"count_if(leading_digit = {digit})" for digit in DIGITS)
    return [
        F.count("leading_digit").alias("segment_count"),
        F.expr(f"array({count_exprs})").alias("digit_counts"),
    ]


def digit_deviations() -> Column:
    """Return an array comparing each digit's actual and expected share.

    Requires the columns from ``digit_count_aggregates``.
    """
    # Use integer basis points so that rounding and subtraction are exact.
    expected_bps = F.lit([round(share * 100) for share in EXPECTED_PCT])
    total = F.col("segment_count")

    def build_digit_stats(entry_count: Column, index: Column) -> Column:
        actual_bps = F.call_function(
            "div", entry_count * 20_000 + total, F.nullifzero(total * 2)
        )
        return F.struct(
            (index + 1).alias("leading_digit"),
            entry_count.alias("entry_count"),
            (actual_bps / 100).alias("actual_pct"),
            (expected_bps[index] / 100).alias("expected_pct"),
            ((actual_bps - expected_bps[index]) / 100).alias("deviation"),
        )

    return F.transform("digit_counts", build_digit_stats)


def max_digit_deviation() -> Column:
    """Return the largest absolute deviation as a struct of ``leading_digit`` and ``deviation``.

    ``deviation`` is signed and ties go to the lowest digit. Requires the columns from
    ``digit_count_aggregates``.
    """

    def build_sort_key(digit_stats: Column) -> Column:
        return F.struct(
            -F.abs(digit_stats["deviation"]),
            digit_stats["leading_digit"].alias("leading_digit"),
            digit_stats["deviation"].alias("deviation"),
        )

    return F.array_min(F.transform(digit_deviations(), build_sort_key))


def is_segment_flagged(
    deviation_column: str, thresholds: Thresholds = DEFAULTS
) -> Column:
    """Check whether a segment meets the minimum sample size and exceeds the deviation threshold."""
    has_min_entries = F.col("segment_count") >= thresholds.benford_min_entries
    return has_min_entries & _exceeds_deviation_threshold(deviation_column, thresholds)


def benford_deviation(
    entries: DataFrame, thresholds: Thresholds = DEFAULTS, amount: str = "amount"
) -> DataFrame:
    """Return one row per digit 1-9 with its count, actual and expected share, deviation and flag."""
    digit_counts = entries.select(leading_digit(amount).alias("leading_digit")).agg(
        *digit_count_aggregates()
    )
    digit_stats = digit_counts.select(F.inline(digit_deviations()))
    return digit_stats.withColumn(
        "is_flagged", _exceeds_deviation_threshold("deviation", thresholds)
    )


def benford_distribution(entries: DataFrame, amount: str = "amount") -> DataFrame:
    """Return ``count`` and ``actual_pct`` for each observed leading digit."""
    return (
        benford_deviation(entries, amount=amount)
        .filter(F.col("entry_count") > 0)
        .select("leading_digit", F.col("entry_count").alias("count"), "actual_pct")
    )


def benford_by_segment(
    entries: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    segments: Mapping[str, str] = SEGMENTS,
) -> DataFrame:
    """Run the test per segment (account and user by default) to find patterns that totals mask."""
    stack_args = ", ".join(
        f"'{segment_type}', string(`{column}`)"
        for segment_type, column in segments.items()
    )
    return (
        leading_digits(entries)
        .selectExpr(
            "leading_digit",
            f"stack({len(segments)}, {stack_args}) AS (segment_type, segment)",
        )
        .filter(F.isnotnull("segment"))
        .groupBy("segment_type", "segment")
        .agg(*digit_count_aggregates())
        .select(
            "segment_type", "segment", "segment_count", F.inline(digit_deviations())
        )
        .select(
            "segment_type",
            "segment",
            "leading_digit",
            "segment_count",
            "entry_count",
            "actual_pct",
            "deviation",
            is_segment_flagged("deviation", thresholds).alias("is_flagged"),
        )
    )


def benford_first_two_digits(entries: DataFrame, amount: str = "amount") -> DataFrame:
    """Run the first-two-digits test on amounts of at least 10.00, with one row per bin (10-99).

    This detects narrow spikes that the first-digit test misses, such as 49 under a limit of 5,000.
    ``z_score`` is the excess over the expected count in standard deviations. A bin is flagged if
    its z-score is high and its observed-to-expected ratio is well above that of the adjacent bins.
    """
    digits = F.left(F.col(amount).cast("bigint").cast("string"), F.lit(2)).cast("int")
    observed = entries.filter(F.col(amount) >= 10).select(digits, F.lit(1))
    zero_counts = entries.sparkSession.range(10, 100, numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    counts = (
        observed.union(zero_counts)
        .toDF("leading_digits", "entries")
        .groupBy("leading_digits")
        .agg(F.sum("entries").alias("entry_count"))
    )
    # The unpartitioned window covers only 90 rows.
    count = F.col("entry_count")
    total = F.sum("entry_count").over(Window.partitionBy())
    probability = F.log10(1 + 1 / F.col("leading_digits"))
    z_score = F.try_divide(
        count - total * probability, F.sqrt(total * probability * (1 - probability))
    )
    normalized_count = count / probability
    digit_window = Window.orderBy("leading_digits")
    previous_count = F.lag(normalized_count).over(digit_window)
    next_count = F.lead(normalized_count).over(digit_window)
    is_spike = (
        normalized_count
        > SPIKE_RATIO
        * (
            F.coalesce(previous_count, next_count)
            + F.coalesce(next_count, previous_count)
        )
        / 2
    )
    return counts.withColumns(
        {"expected_count": total * probability, "z_score": z_score}
    ).withColumn("is_flagged", holds((F.col("z_score") > SPIKE_Z_SCORE) & is_spike))


def _exceeds_deviation_threshold(
    deviation_column: str, thresholds: Thresholds
) -> Column:
    return holds(F.abs(deviation_column) > decimal_lit(thresholds.benford_points))
