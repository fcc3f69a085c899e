"""Hot key detection and salted joins that spread a skewed key across tasks.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from their own
shuffle, never on the nullable side of an outer join, and by input size rather than output size.
Joins that AQE cannot handle use ``salted_join``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.scaling.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    measure_size_bytes,
    prefilter_by_batch_keys,
)
from ledgersieve.session import checkpoint, get_shuffle_partitions

MAX_GROUP_ROWS_SETTING = "spark.ledgersieve.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_AT_LIMIT = 50
# Sampling is skipped for tables too small to contain a hot key at this row size.
_MIN_BYTES_PER_ROW = 8
# Salt buckets are hash partitioned, so the load is balanced only if each task gets many.
_SALT_BUCKETS_PER_TASK = 32


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task.

    ``pieces`` holds the key columns and ``_pieces``, the number of salt buckets for each key.
    ``row_id`` lists the columns that identify a row within a key. ``size`` is the measured size of
    ``pieces`` in bytes, which determines whether it is broadcast.
    """

    keys: Sequence[str]
    row_id: Sequence[str]
    pieces: DataFrame
    size: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        bucket = F.pmod(F.xxhash64(*self.row_id), _salt_bucket_count())
        return self._join(df, "left").select(*df.columns, bucket.alias(salt_col))

    def replicate(self, df: DataFrame, salt_col: str, is_hot_col: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets; ``is_hot_col`` flags hot keys."""
        return self._join(df, "left").select(
            *df.columns,
            F.isnotnull("_pieces").alias(is_hot_col),
            F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1)).alias(salt_col),
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        join_key = F.struct(*self.keys)
        hot_keys_df = self.pieces.select(join_key.alias("_hot_key"), "_pieces")
        if fits_broadcast(self.size):
            hot_keys_df = F.broadcast(hot_keys_df)
        return df.join(hot_keys_df, join_key == F.col("_hot_key"), how)


def _salt_bucket_count() -> Column:
    return F.coalesce("_pieces", F.lit(1))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is spread across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> HotKeys | None:
    """Return the keys with more than roughly ``max_group_rows`` rows, or None if there are none.

    Row counts are estimated from a sample of the key columns. Sampling affects only how work is
    partitioned, never the query results.
    """
    spark = df.sparkSession
    max_rows = max_group_rows(spark)
    if estimate_size_bytes(df) < max_rows * _MIN_BYTES_PER_ROW:
        return None
    sample_rate = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    counts_df = df.select(*keys).sample(sample_rate, seed=0).groupBy(*keys).count()
    estimated_rows = F.col("count") / sample_rate
    buckets_df = counts_df.filter(estimated_rows > max_rows).select(
        *keys, _compute_salt_buckets(estimated_rows, spark).alias("_pieces")
    )
    return _build_hot_keys(keys, row_id, checkpoint(buckets_df))


def find_high_fanout_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> tuple[HotKeys | None, HotKeys | None]:
    """Return the keys to salt on each side of a many-to-many join.

    If a key produces more than ``max_group_rows`` output rows, its cross product is split into
    near-square tiles to minimize row replication. A single aggregation counts both sides.
    """
    spark = left.sparkSession
    combined_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count, right_count = (
        F.greatest(F.count_if(side_filter), F.lit(1)).cast("double")
        for side_filter in (F.col("_left"), ~F.col("_left"))
    )
    total_buckets = _compute_salt_buckets(left_count * right_count, spark)
    left_buckets = F.least(
        F.ceil(F.sqrt(total_buckets * left_count / right_count)),
        total_buckets,
        left_count.cast("bigint"),
    )
    right_buckets = F.least(
        F.ceil(total_buckets / left_buckets), right_count.cast("bigint")
    )
    high_fanout_df = checkpoint(
        combined_df.groupBy(*keys)
        .agg(
            (left_count * right_count).alias("_rows"),
            left_buckets.alias("_down"),
            right_buckets.alias("_across"),
        )
        .filter(F.col("_rows") > max_group_rows(spark))
    )
    if high_fanout_df.isEmpty():
        return None, None
    left_buckets_df, right_buckets_df = (
        high_fanout_df.select(*keys, F.col(buckets_col).alias("_pieces")).filter(
            "_pieces > 1"
        )
        for buckets_col in ("_down", "_across")
    )
    return _build_hot_keys(keys, [left_id], left_buckets_df), _build_hot_keys(
        keys, [right_id], right_buckets_df
    )


def _compute_salt_buckets(row_count: Column, spark: SparkSession) -> Column:
    tasks = F.least(
        F.ceil(row_count / max_group_rows(spark)), F.lit(get_shuffle_partitions(spark))
    )
    return tasks * _SALT_BUCKETS_PER_TASK


def _build_hot_keys(
    keys: Sequence[str], row_id: Sequence[str], buckets_df: DataFrame
) -> HotKeys | None:
    size_bytes = measure_size_bytes(buckets_df)
    return HotKeys(keys, row_id, buckets_df, size_bytes) if size_bytes else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of either side.

    Without hot keys this is a plain join. For a left join, ``right_hot`` must be computed from
    ``right`` itself, because every hot key is assumed to have a match. ``hint`` is a join strategy.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a {how} join")
    salt_cols = []
    if left_hot:
        salt_cols.append("_left_salt")
        left = left_hot.scatter(left, "_left_salt")
        right = left_hot.replicate(right, "_left_salt", "_left_is_hot")
    if right_hot:
        salt_cols.append("_right_salt")
        non_null_hot_keys = replace(right_hot, pieces=right_hot.pieces.dropna())
        right = non_null_hot_keys.scatter(right, "_right_salt").withColumn(
            "_matched", F.lit(True)
        )
        left = non_null_hot_keys.replicate(left, "_right_salt", "_right_is_hot")
    if salt_cols:
        # Set the partition count, or AQE would coalesce small partitions regardless of output size.
        tasks = get_shuffle_partitions(left.sparkSession)
        left, right = (
            side.repartition(tasks, *keys, *salt_cols) for side in (left, right)
        )
    joined_df = left.join(right.hint(hint) if hint else right, [*keys, *salt_cols], how)
    if right_hot:
        # Drop replicas that hit an empty salt bucket, since their key matches in other buckets.
        joined_df = joined_df.filter(F.isnotnull("_matched") | ~F.col("_right_is_hot"))
    return joined_df.drop(*salt_cols, "_left_is_hot", "_right_is_hot", "_matched")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the hot keys of ``df``."""
    return salted_join(
        df, lookup_df, keys, how, left_hot=find_hot_keys(df, keys, row_id)
    )


def join_stored_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast join a stored lookup table if its measured size allows, or use ``join_lookup``."""
    if fits_broadcast(measure_size_bytes(lookup_df)):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_lookup(df, lookup_df, keys, row_id, how)


def repartition_non_hot_keys(
    df: DataFrame, key: str, row_id: str, tasks: int, max_rows: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return rows with non-hot keys repartitioned by ``key``, and rows with hot keys unshuffled.

    Subsequent aggregations and windows on the key can reuse this shuffle. A key is hot above
    roughly ``max_rows`` rows (default ``max_group_rows``). If there are too many hot keys to
    broadcast, all rows are treated as hot.
    """
    max_rows = max_rows or max_group_rows(df.sparkSession)
    empty_df = df.limit(0)
    if estimate_size_bytes(df) < max_rows * _MIN_BYTES_PER_ROW:
        return df.repartition(tasks, key), empty_df
    sample_rate = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    # Unlike the sample in ``find_hot_keys``, a filter is pushed down below a distinct's shuffle.
    counts_df = (
        df.filter(KeyedRandom(row_id, seed=0).chance("hot keys", sample_rate))
        .groupBy(key)
        .count()
    )
    hot_keys_df = checkpoint(
        counts_df.filter(F.col("count") / sample_rate > max_rows).select(key)
    )
    size_bytes = measure_size_bytes(hot_keys_df)
    if not size_bytes:
        return df.repartition(tasks, key), empty_df
    if not fits_broadcast(size_bytes):
        return empty_df, df
    non_hot_df, hot_df = (
        df.join(F.broadcast(hot_keys_df), key, how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return non_hot_df.repartition(tasks, key), hot_df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window but without forcing a group into one task.

    The join key is a struct of the key columns. This makes the join null-safe and gives the
    aggregates their own shuffle, which lets AQE split a skewed group.
    """
    join_key = F.struct(*keys)
    aggregated_df = (
        df.groupBy(*keys).agg(*aggregates).withColumn("_group", join_key).drop(*keys)
    )
    return df.join(aggregated_df, join_key == F.col("_group")).drop("_group")


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys``, tolerating skew on both sides.

    The keys are deduplicated first and joined as a struct, as in ``with_group_aggregates``.
    """
    join_key = F.struct(*keys.columns)
    distinct_keys_df = keys.distinct().select(join_key.alias("_key"))
    return prefilter_by_batch_keys(df, keys, keys.columns).join(
        distinct_keys_df, join_key == F.col("_key"), "left_semi"
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows from a batch DataFrame or a stream in update mode.

    On a stream, ``distinct`` would shuffle every duplicate of a row to one task, whereas an
    aggregation combines them map-side. A row is new if all its occurrences are in one micro-batch.
    """
    if not df.isStreaming:
        return df.distinct()
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
