"""Size estimation and size-based broadcast, repartition and prefilter decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.session import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20

# Approximate minimum size of the file split that Spark assigns to a task.
_MIN_SPLIT_BYTES = 4 * 2**20
# Compressed text takes far longer to parse than to read, so a much smaller input justifies a task.
_PARSED_BYTES_PER_TASK = 128 * 2**10
# Below this ratio, shuffling the stored table costs little more than shuffling the batch.
_WORTHWHILE_RATIO = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(table: DataFrame) -> int:
    """Measure the JSON-serialized size of a stored table with a full scan."""
    return table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def fits_broadcast(size: int) -> bool:
    """Return whether a table measured at ``size`` bytes is small enough to broadcast."""
    return size <= MAX_BROADCAST_BYTES


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is expensive to process but too small to use the available cores.

    Larger inputs and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _PARSED_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * max(1, size_bytes // _MIN_SPLIT_BYTES)
        else df
    )


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored_df`` before a join, keeping at least the rows that match ``batch_df``.

    If the batch's distinct key hashes are small enough, they are broadcast so that the rest of a
    large table is never shuffled. Otherwise ``stored_df`` is returned unfiltered.
    """
    if estimate_size_bytes(stored_df) < _WORTHWHILE_RATIO * estimate_size_bytes(
        batch_df
    ):
        return stored_df
    key_hash = F.xxhash64(*keys)
    batch_hashes_df = checkpoint(batch_df.select(key_hash.alias("_wanted")).distinct())
    if not fits_broadcast(measure_size_bytes(batch_hashes_df)):
        return stored_df
    return stored_df.join(
        F.broadcast(batch_hashes_df), key_hash == F.col("_wanted"), "left_semi"
    )
