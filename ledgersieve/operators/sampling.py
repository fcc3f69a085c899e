"""Monetary-unit sampling: select invoices with probability proportional to their amount."""

import random

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.functions.money import (
    MONEY_TOTAL_TYPE,
    decimal_lit,
    money_sum,
    rounded_ratio,
)
from ledgersieve.scaling.skew import join_stored_lookup
from ledgersieve.session import checkpoint
from ledgersieve.thresholds import DEFAULT_SEED

# Number of hash buckets ("shelf"), and of sub-buckets ("box") per bucket.
_FAN_OUT = 4096


def draw_monetary_unit_sample(
    invoices: DataFrame, n: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the invoices at ``n`` evenly spaced points on the running total of positive amounts.

    ``hit_count`` is the number of sampling points that fall within an invoice. Any invoice of at
    least ``sampling_interval`` is always selected. To avoid a global running total, invoices are
    hashed into two levels of buckets, and only those containing a point (at most ``n`` per level)
    are expanded. A sub-bucket holds about one in 16 million invoices, and no larger set of invoices
    is sorted.
    """
    if n < 1:
        raise ValueError("a sample needs at least one point")
    rng = KeyedRandom("invoice_id", seed)
    bucket_columns = {name: rng.integer(name, 1, _FAN_OUT) for name in ("shelf", "box")}
    population = invoices.filter(F.col("invoice_amount") > 0).withColumns(
        bucket_columns
    )
    grand_total = F.col("whole")
    random_start = decimal_lit(random.Random(seed).randrange(10_000) / 10_000)

    def count_points_up_to(amount: Column) -> Column:
        return F.call_function(
            "div",
            amount.cast(MONEY_TOTAL_TYPE) * n + grand_total * random_start,
            grand_total,
        )

    def select_sampled_ranges(df: DataFrame, window: WindowSpec) -> DataFrame:
        """Accumulate ``total`` from ``start`` and keep rows whose range contains a sampling point."""
        start, end = F.col("start"), F.col("end")
        return (
            df.withColumn("end", start + F.sum("total").over(window))
            .withColumn("start", (end - F.col("total")).cast(MONEY_TOTAL_TYPE))
            .withColumn(
                "hit_count", count_points_up_to(end) - count_points_up_to(start)
            )
            .filter(F.col("hit_count") > 0)
        )

    def get_bucket_invoices(selected_buckets: DataFrame, *join_keys: str) -> DataFrame:
        lookup = checkpoint(selected_buckets.select(*join_keys, "start", "whole"))
        return join_stored_lookup(
            population, lookup, join_keys, ["invoice_id"], "inner"
        )

    bucket_total = money_sum("invoice_amount").alias("total")
    # These two unpartitioned windows hold only one row per top-level bucket.
    grand_total_expr = F.sum("total").over(Window.partitionBy()).cast(MONEY_TOTAL_TYPE)
    buckets = population.groupBy("shelf").agg(bucket_total, F.lit(0).alias("start"))
    buckets = select_sampled_ranges(
        buckets.withColumn("whole", grand_total_expr), Window.orderBy("shelf")
    )
    sub_buckets = (
        get_bucket_invoices(buckets, "shelf")
        .groupBy(*bucket_columns, "start", "whole")
        .agg(bucket_total)
    )
    sub_buckets = select_sampled_ranges(
        sub_buckets, Window.partitionBy("shelf").orderBy("box")
    )
    candidates = get_bucket_invoices(sub_buckets, *bucket_columns).withColumn(
        "total", F.col("invoice_amount")
    )
    return select_sampled_ranges(
        candidates, Window.partitionBy(*bucket_columns).orderBy("invoice_id")
    ).select(
        "invoice_id",
        "po_id",
        "vendor_id",
        "invoice_amount",
        "hit_count",
        rounded_ratio(grand_total, F.lit(n)).alias("sampling_interval"),
    )
