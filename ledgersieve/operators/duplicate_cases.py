"""Find all near-duplicate award pairs, including non-consecutive ones, and cluster them into cases.

Two awards to the same recipient match if the later one is within the date tolerance of the earlier
one and within the percentage tolerance of its amount. Awards are blocked by date period and
logarithmic amount band, so only those in the same or adjacent blocks are compared.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.dates import period_number
from ledgersieve.functions.money import (
    decimal_lit,
    money_sum,
    percent_difference,
    to_cents,
    is_within_percent,
)
from ledgersieve.scaling.graphs import connected_components
from ledgersieve.scaling.skew import (
    find_high_fanout_keys,
    repartition_non_hot_keys,
    max_group_rows,
    salted_join,
)
from ledgersieve.session import checkpoint, get_shuffle_partitions
from ledgersieve.thresholds import DEFAULTS, Thresholds

_RECIPIENT_COLUMN = "recipient_name_clean"
_BLOCKING_KEYS = [_RECIPIENT_COLUMN, "period", "band"]

# Well above the floating-point error of a double logarithm. Blocking only generates candidates;
# matches are confirmed with exact decimal arithmetic.
_EPSILON = 1e-9

# The optimizer underestimates the row count after exploding into blocks and might broadcast.
_SORT_MERGE_HINT = "merge"


def near_duplicate_pairs(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row per matching pair, with the ID, date and amount of both awards."""
    tolerance_days = thresholds.duplicate_days
    tolerance_pct = thresholds.duplicate_pct
    # Field order defines the chronological sort. The row ID breaks ties on the other three fields.
    award = F.struct(
        F.col("start_date_parsed").alias("date"),
        "award_id",
        F.col("award_amount").alias("amount"),
        F.monotonically_increasing_id().alias("row"),
    )
    candidates = checkpoint(
        _filter_candidate_awards(awards, thresholds).select(
            _RECIPIENT_COLUMN, award.alias("award")
        )
    )
    award_date = F.col("award.date")
    amount = F.col("award.amount")
    later = candidates.select(
        _RECIPIENT_COLUMN,
        period_number(award_date, tolerance_days).alias("period"),
        _amount_band(amount, 2 * tolerance_pct).alias("band"),
        F.col("award").alias("later"),
    )
    min_band = _amount_band(
        amount, 2 * tolerance_pct, scale=(1 - tolerance_pct / 100) * (1 - _EPSILON)
    )
    max_band = _amount_band(
        amount, 2 * tolerance_pct, scale=(1 + tolerance_pct / 100) * (1 + _EPSILON)
    )
    earlier = (
        candidates.withColumn(
            "period",
            _explode_periods(
                award_date, F.date_add(award_date, tolerance_days), tolerance_days
            ),
        )
        .withColumn("band", F.explode(F.sequence(min_band, max_band)))
        .withColumnRenamed("award", "earlier")
    )

    earlier_hot_keys, later_hot_keys = find_high_fanout_keys(
        earlier, later, _BLOCKING_KEYS, "earlier", "later"
    )
    days_apart = F.datediff("later.date", "earlier.date")
    earlier_amount = F.col("earlier.amount")
    later_amount = F.col("later.amount")
    return (
        salted_join(
            earlier,
            later,
            _BLOCKING_KEYS,
            left_hot=earlier_hot_keys,
            right_hot=later_hot_keys,
            hint=_SORT_MERGE_HINT,
        )
        .filter(F.col("earlier") < F.col("later"))
        .filter(
            (days_apart <= tolerance_days)
            & is_within_percent(later_amount, earlier_amount, tolerance_pct)
        )
        .select(
            _RECIPIENT_COLUMN,
            *(
                F.col(f"{side}.{field}").alias(f"{side}_{field}")
                for side in ("earlier", "later")
                for field in ("award_id", "date", "amount")
            ),
            days_apart.alias("days_apart"),
            percent_difference(later_amount, earlier_amount).alias("pct_amount_diff"),
        )
    )


def duplicate_award_clusters(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row per connected component of two or more matching awards.

    Award pairs are never materialized. All amounts within a band match, so awards are aggregated
    into daily groups per band, which are then sessionized into runs. This leaves a small graph
    whose edges link matching runs in different bands.
    """
    banded_awards = checkpoint(
        awards.filter(F.isnotnull("start_date_parsed")).select(
            _RECIPIENT_COLUMN,
            _amount_band(F.col("award_amount"), thresholds.duplicate_pct).alias("band"),
            F.col("start_date_parsed").alias("day"),
            F.col("award_amount").alias("amount"),
            "award_id",
        )
    )
    daily_groups = checkpoint(_sessionize_daily_groups(banded_awards, thresholds))
    candidate_pairs = checkpoint(_find_candidate_run_pairs(daily_groups, thresholds))
    edges = candidate_pairs.filter("undecided IS NULL").select("src", "dst")
    unresolved_pairs = candidate_pairs.filter("undecided IS NOT NULL").select(
        "src", "dst", "undecided.*"
    )
    if not unresolved_pairs.isEmpty():
        edges = edges.union(
            _resolve_links_by_award_order(unresolved_pairs, banded_awards, thresholds)
        )
    components = connected_components(edges).withColumnRenamed("node", "run")
    return (
        daily_groups.join(components, "run", "left")
        .groupBy(_RECIPIENT_COLUMN, F.coalesce("component", "run").alias("case"))
        .agg(
            F.min("day").alias("first_date"),
            F.min(F.struct("day", "min_amount"))["min_amount"].alias("first_amount"),
            F.max("day").alias("last_date"),
            F.sum("award_count").alias("award_count"),
            money_sum("total_amount").alias("total_amount"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
        )
        .filter(F.col("award_count") > 1)
        .drop("case")
    )


def _filter_candidate_awards(awards: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Prefilter to a superset of the matching awards, so fewer rows are exploded into blocks.

    Every pair falls within a two-period window starting on an even or an odd period. With that
    window sorted by amount, each award has an adjacent row at least as close as its match.
    """
    spark = awards.sparkSession
    tolerance_days = thresholds.duplicate_days
    tolerance_pct = thresholds.duplicate_pct
    period = period_number("start_date_parsed", tolerance_days)
    amount = F.col("award_amount")

    def has_close_neighbour(period_offset: int) -> Column:
        amount_window = Window.partitionBy(
            _RECIPIENT_COLUMN, F.floor((period + period_offset) / 2)
        ).orderBy(amount)
        previous_amount = F.lag(amount).over(amount_window)
        next_amount = F.lead(amount).over(amount_window)
        # Either award may be the earlier one, so the tolerance is relative to the higher amount.
        return is_within_percent(
            previous_amount, amount, tolerance_pct
        ) | is_within_percent(amount, next_amount, tolerance_pct)

    dated_awards = checkpoint(
        awards.filter(F.isnotnull("start_date_parsed"))
        .select(_RECIPIENT_COLUMN, "start_date_parsed", "award_id", "award_amount")
        .withColumn("row", F.monotonically_increasing_id())
    )
    # Hot recipients (larger than an average partition) skip this filter; blocking distributes them.
    num_partitions = get_shuffle_partitions(spark)
    hot_key_threshold = min(
        dated_awards.count() / num_partitions, max_group_rows(spark)
    )
    non_hot_awards, hot_awards = repartition_non_hot_keys(
        dated_awards,
        _RECIPIENT_COLUMN,
        "row",
        num_partitions,
        max_rows=hot_key_threshold,
    )
    flagged_awards = non_hot_awards.withColumn(
        "may_match", has_close_neighbour(0) | has_close_neighbour(1)
    )
    return (
        flagged_awards.filter("may_match")
        .drop("may_match")
        .unionByName(hot_awards)
        .drop("row")
    )


def _amount_band(amount: Column, width_pct: float, scale: float = 1.0) -> Column:
    """Return the band of ``amount * scale``. Amounts in a band differ by less than ``width_pct``."""
    if width_pct == 0:
        return to_cents(amount)
    log_width = math.log1p(width_pct / 100) * (1 - _EPSILON)
    return F.floor(F.ln(amount.cast("double") * scale) / log_width)


def _explode_periods(first_day: Column, last_day: Column, days: int) -> Column:
    return F.explode(
        F.sequence(period_number(first_day, days), period_number(last_day, days))
    )


def _sessionize_daily_groups(
    banded_awards: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Aggregate awards by recipient, band and day, and assign each group a session ID (``run``)."""
    daily_groups = banded_awards.groupBy(_RECIPIENT_COLUMN, "band", "day").agg(
        F.count("*").alias("award_count"),
        money_sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    # Each window partition has at most one row per day, regardless of the band's award count.
    band_window = Window.partitionBy(_RECIPIENT_COLUMN, "band").orderBy("day")
    continues_run = (
        F.datediff("day", F.lag("day").over(band_window)) <= thresholds.duplicate_days
    )
    return (
        daily_groups.withColumn("continues", F.coalesce(continues_run, F.lit(False)))
        .withColumn("run", F.when(~F.col("continues"), F.monotonically_increasing_id()))
        .withColumn("run", F.last("run", ignorenulls=True).over(band_window))
        .drop("continues")
    )


def _find_candidate_run_pairs(
    daily_groups: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Pair lower-band runs (``src``) with higher-band runs (``dst``) whose daily groups may match.

    The tolerance is relative to the earlier amount, so it is slightly wider when the higher award
    comes first. Same-day awards are ordered by award ID; when a match depends on that order,
    ``undecided`` holds both groups for later resolution.
    """
    tolerance_days = thresholds.duplicate_days
    tolerance_pct = thresholds.duplicate_pct
    max_band = _amount_band(
        F.col("max_amount"),
        tolerance_pct,
        scale=(1 + _EPSILON) / (1 - tolerance_pct / 100),
    )
    lower_groups = (
        daily_groups.filter(max_band > F.col("band"))
        .select(
            _RECIPIENT_COLUMN,
            F.col("run").alias("src"),
            F.col("band").alias("low_band"),
            F.col("day").alias("low_day"),
            F.col("max_amount").alias("low"),
            F.explode(F.sequence(F.col("band") + 1, max_band)).alias("band"),
        )
        .withColumn(
            "period",
            _explode_periods(
                F.date_sub("low_day", tolerance_days),
                F.date_add("low_day", tolerance_days),
                tolerance_days,
            ),
        )
    )
    higher_groups = daily_groups.select(
        _RECIPIENT_COLUMN,
        period_number("day", tolerance_days).alias("period"),
        "band",
        "day",
        F.col("run").alias("dst"),
        F.col("min_amount").alias("high"),
    )
    low_amount = F.col("low")
    high_amount = F.col("high")
    day_diff = F.datediff("low_day", "day")
    is_definite_match = (day_diff > 0) | is_within_percent(
        high_amount, low_amount, tolerance_pct
    )
    group_pair = F.struct(_RECIPIENT_COLUMN, "day", "low_band", "band", "low", "high")
    return (
        lower_groups.join(higher_groups.hint(_SORT_MERGE_HINT), _BLOCKING_KEYS)
        .filter(
            (F.abs(day_diff) <= tolerance_days)
            & is_within_percent(low_amount, high_amount, tolerance_pct)
        )
        .filter(is_definite_match | (day_diff == 0))
        .select("src", "dst", F.when(~is_definite_match, group_pair).alias("undecided"))
        .distinct()
    )


def _resolve_links_by_award_order(
    unresolved_pairs: DataFrame, banded_awards: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return edges for unresolved pairs where a higher award precedes a lower one within tolerance.

    Only amounts near the boundary between the two groups can qualify. These are aggregated to one
    row per amount and scanned in ascending order, with a running minimum ID of the higher awards
    whose tolerance covers the current amount.
    """
    tolerance_pct = thresholds.duplicate_pct
    pair_keys = ["src", "dst", "day"]
    pair_sides = unresolved_pairs.select(
        *pair_keys,
        _RECIPIENT_COLUMN,
        "low",
        "high",
        F.expr("stack(2, true, low_band, false, band) AS (is_low, band)"),
    )
    amount, is_low = F.col("amount"), F.col("is_low")
    is_near_boundary = F.when(
        is_low, is_within_percent(amount, F.col("high"), tolerance_pct)
    ).otherwise(is_within_percent(F.col("low"), amount, tolerance_pct))
    sort_key = F.when(is_low, amount * 100).otherwise(
        amount * (100 - decimal_lit(tolerance_pct))
    )
    # Wrap the ID in a struct so that nulls sort first instead of being ignored by min and max.
    award_id = F.struct("award_id")
    pair_window = Window.partitionBy(*pair_keys).orderBy("level")
    return (
        banded_awards.join(pair_sides, [_RECIPIENT_COLUMN, "band", "day"])
        .filter(is_near_boundary)
        .groupBy(*pair_keys, sort_key.alias("level"))
        .agg(
            F.max(F.when(is_low, award_id)).alias("last_low_id"),
            F.min(F.when(~is_low, award_id)).alias("first_high_id"),
        )
        .withColumn("first_high_id", F.min("first_high_id").over(pair_window))
        .filter(F.col("first_high_id") < F.col("last_low_id"))
        .select("src", "dst")
    )
