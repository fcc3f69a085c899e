"""Row numbers, running totals and lags that avoid sorting a table or hot key in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.scaling.skew import find_hot_keys, max_group_rows
from ledgersieve.session import checkpoint, get_shuffle_partitions

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
# Many small blocks hash evenly across partitions, and each adds only one overlapping row.
_BLOCK_ROWS = 2048


def get_top_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based row number as the first column.

    Each task keeps only its local top ``n`` rows, and only the global top ``n`` are numbered.
    """
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(output_col), "*"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based bigint row number ordered by ``order_by``, using a distributed sort.

    The sorted range partitions are checkpointed because their bounds are sampled and must not
    change between counting and numbering. One count per partition is collected to compute offsets.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id() % 2**_ROW_OFFSET_BITS)
    )
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    row_number = F.get(F.lit(list(offsets)), "_range") + F.col("_place")
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    shuffle_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of a non-null ``value`` per group, sorted ascending by ``order_by``.

    Non-hot keys use a single window; hot keys are split into blocks. ``shuffle_by`` may be a subset
    of ``group_by`` with only a few groups per value, so that a later step can reuse the shuffle.
    """

    def with_window_total(input_df: DataFrame) -> DataFrame:
        repartitioned_df = input_df.repartition(*(shuffle_by or group_by))
        return repartitioned_df.withColumn(
            output_col, _running_sum(value, group_by, order_by)
        )

    hot_keys = find_hot_keys(df, group_by, row_id=order_by)
    if hot_keys is None:
        return with_window_total(df)
    non_hot_df, hot_df = hot_keys.split(df)
    return with_window_total(non_hot_df).unionByName(
        _with_blockwise_running_total(hot_df, group_by, order_by, value, output_col)
    )


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row of each group, sorted ascending by ``order_by``.

    ``lag_cols`` maps each output column to its source column. ``order_by`` must be unique within
    a group. Non-hot keys use a single window; hot keys are split into blocks.
    """
    hot_keys = find_hot_keys(df, group_by, row_id=order_by)
    if hot_keys is None:
        return _with_window_lag(df, group_by, order_by, lag_cols)
    non_hot_df, hot_df = hot_keys.split(df)
    return _with_window_lag(non_hot_df, group_by, order_by, lag_cols).unionByName(
        _with_blockwise_lag(hot_df, group_by, order_by, lag_cols)
    )


def _running_sum(
    value: Column, group_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_blockwise_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add running totals for groups that are too large for one task.

    The sorted rows are split into blocks, each offset by the sum of the group's preceding blocks.
    A window partition therefore holds at most one block, or one row per block.
    """
    block_id = F.expr(
        f"monotonically_increasing_id() div {max_group_rows(df.sparkSession)}"
    )
    blocks_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumn(
            "_part", F.struct(F.struct(*group_by).alias("key"), block_id.alias("block"))
        )
    )
    offset_window = Window.partitionBy("_part.key").orderBy("_part.block")
    offsets_df = (
        blocks_df.groupBy("_part")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_part",
            (F.sum("_sum").over(offset_window) - F.col("_sum")).alias("_carried"),
        )
    )
    running_total = (
        _running_sum(value, ["_part"], order_by) + F.col("_carried")
    ).alias(output_col)
    # Set the partition count: sorted rows compress so well that AQE would coalesce the blocks.
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(df.sparkSession), "_part"
    )
    return repartitioned_df.join(offsets_df, "_part").select(*df.columns, running_total)


def _with_window_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {target: F.lag(source).over(window) for target, source in lag_cols.items()}
    )


def _with_blockwise_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add lag columns using equal-sized sorted blocks, each overlapping the previous by one row."""
    block_size = min(_BLOCK_ROWS, max_group_rows(df.sparkSession))
    block_id = F.expr(f"(_row - 1) div {block_size}")
    next_row_block_id = F.expr(f"_row div {block_size}")
    blocks_df = (
        with_row_number(df, [*group_by, *order_by], "_row").withColumn(
            "_block", F.explode(F.sequence(block_id, next_row_block_id))
        )
        # Set the partition count: sorted rows compress so well that AQE would coalesce the blocks.
        .repartition(get_shuffle_partitions(df.sparkSession), "_block")
    )
    return (
        _with_window_lag(blocks_df, ["_block", *group_by], ["_row"], lag_cols)
        .filter(F.col("_block") == block_id)
        .drop("_block", "_row")
    )
