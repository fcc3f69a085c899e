"""Single-pass approximate aggregations for audit planning, based on fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.flags import is_round_amount
from ledgersieve.functions.names import normalize_entity_name
from ledgersieve.thresholds import DEFAULTS, Thresholds

PERCENTILES = (25, 50, 75, 90, 99)
FREQUENT_SHARE = 0.001

# A theta sketch of 2^14 hashes is exact up to that cardinality, with about 0.8% error above it.
_THETA_LOG_SIZE = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 4000
# A frequent-items sketch of size m has a count error of at most 3.5 / m of the row count.
_COUNTERS_PER_SHARE = 16


def approx_recipient_counts(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct raw and cleaned names, per sub-agency and overall."""

    def build_sketch(name: Column) -> Column:
        # Hash first, because the sketch would skip empty strings.
        return F.theta_sketch_agg(
            F.when(name.isNotNull(), F.xxhash64(name)), _THETA_LOG_SIZE
        )

    clean_name = F.nullif(normalize_entity_name("recipient_name"), F.lit(""))
    sketches = (
        bronze.withColumn("clean", clean_name)
        .groupBy("awarding_sub_agency")
        .agg(
            F.count("*").alias("row_count"),
            build_sketch(F.col("recipient_name")).alias("raw_names"),
            build_sketch(F.col("clean")).alias("clean_names"),
        )
        .withColumn("level", F.lit("sub_agency"))
    )
    sketch_columns = ("raw_names", "clean_names")
    overall = sketches.agg(
        F.lit("all").alias("level"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.theta_union_agg(name, _THETA_LOG_SIZE).alias(name)
            for name in sketch_columns
        ),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "level",
        "awarding_sub_agency",
        "row_count",
        *(F.theta_sketch_estimate(name).alias(name) for name in sketch_columns),
    )


def approx_amount_quantiles(
    entries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row per account and percentile, with an observed amount near that percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_account = (
        entries.filter(F.isnotnull("account"))
        .groupBy("account")
        .agg(
            F.count("amount").alias("entry_count"),
            F.percentile_approx("amount", fractions, _RANK_ACCURACY).alias("amount"),
        )
        .filter(F.col("entry_count") > 0)
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    return per_account.select(
        "account", "entry_count", F.inline(F.arrays_zip("percentile", "amount"))
    ).select("account", "percentile", "entry_count", "amount")


def approx_frequent_amounts(
    entries: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    min_share: float = FREQUENT_SHARE,
) -> DataFrame:
    """Find every amount that occurs in at least ``min_share`` of the positive entries.

    Amounts below half of ``min_share`` are never returned. The frequency error is under a quarter
    of ``min_share``, so the cutoff is set at three quarters of it.
    """
    max_items_tracked = math.ceil(_COUNTERS_PER_SHARE / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        entries.filter(F.col("amount") > 0)
        .agg(
            F.count("*").alias("total_count"),
            F.expr(f"approx_top_k(amount, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        .select("total_count", F.inline("frequent").alias("amount", "estimated_count"))
        .filter(F.col("estimated_count") >= F.col("total_count") * (0.75 * min_share))
        .select(
            "amount",
            "estimated_count",
            "total_count",
            is_round_amount("amount", thresholds).alias("is_round"),
        )
    )
