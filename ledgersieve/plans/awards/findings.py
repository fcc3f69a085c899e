"""Incrementally refresh the stored duplicate findings to keep them in sync with the silver awards.

Both tables are partitioned by award start month, so a refresh reads and rewrites only the
partitions near the new awards. Changes are logged before they are applied.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.operators import duplicates
from ledgersieve.plans.layers import GOLD_DUPLICATES, SILVER_AWARDS
from ledgersieve.schemas import AWARD_COLUMNS, SILVER_AWARD_COLUMNS
from ledgersieve.sources.warehouse import (
    BATCH_COLUMN,
    Partitioning,
    Warehouse,
    get_unchanged_rows,
)
from ledgersieve.thresholds import DEFAULTS, Thresholds

FINDING_CHANGES = "duplicate_finding_changes"
REFRESHES = "duplicate_refreshes"
START_MONTH = "start_month"

_SHORTEST_MONTH_DAYS = 28


class _RefreshState(NamedTuple):
    """Thresholds and table versions of a refresh, and its latest silver and change log batches."""

    premises: str
    silver_batch: int
    changes_batch: int


def with_start_month(awards: DataFrame) -> DataFrame:
    """Add the partition column ``start_month``: an integer such as 202409, or 0 for a null date."""
    return awards.withColumn(START_MONTH, _month_key(F.col("start_date_parsed")))


def build_partition_filter(new_awards: DataFrame, days: int = 0) -> Column:
    """Build a partition filter covering all dates within ``days`` of any new award's start date."""
    max_month_offset = math.ceil(days / _SHORTEST_MONTH_DAYS)
    months = (
        new_awards.select(F.trunc("start_date_parsed", "month").alias("month"))
        .distinct()
        .withColumn(
            "shift",
            F.explode(F.sequence(F.lit(-max_month_offset), F.lit(max_month_offset))),
        )
        .select(_month_key(F.add_months("month", "shift")))
    )
    return F.col(START_MONTH).isin([row[0] for row in months.distinct().collect()])


def sync_findings(warehouse: Warehouse, thresholds: Thresholds = DEFAULTS) -> int:
    """Refresh the findings and return the number of the first new change batch.

    That is the batch after the last completed refresh. All findings are recomputed if the thresholds
    have changed since that refresh or a table has been replaced. Initial findings are not logged.
    """
    awards = warehouse.read(SILVER_AWARDS)
    last_state = _read_last_refresh(warehouse)
    if not warehouse.exists(GOLD_DUPLICATES):
        initial_findings = duplicates.find_near_duplicate_awards(
            awards.select(*SILVER_AWARD_COLUMNS), thresholds
        )
        warehouse.replace(
            GOLD_DUPLICATES, with_start_month(initial_findings), [START_MONTH]
        )
    elif last_state != _get_current_state(
        warehouse, thresholds
    ) or not warehouse.exists(FINDING_CHANGES):
        _refresh_findings(warehouse, awards, last_state, thresholds)
    if (state := _get_current_state(warehouse, thresholds)) != last_state:
        state_columns = (
            F.lit(value).alias(name) for name, value in state._asdict().items()
        )
        warehouse.append(
            REFRESHES, warehouse.spark.range(1, numPartitions=1).select(*state_columns)
        )
    return last_state.changes_batch + 1


def _refresh_findings(
    warehouse: Warehouse,
    awards: DataFrame,
    last_state: _RefreshState,
    thresholds: Thresholds,
) -> None:
    if START_MONTH not in (findings := warehouse.read(GOLD_DUPLICATES)).columns:
        warehouse.replace(GOLD_DUPLICATES, with_start_month(findings), [START_MONTH])
    is_incremental = (
        last_state.premises == _get_current_state(warehouse, thresholds).premises
    )
    # An interrupted refresh may have logged changes without applying all of them.
    last_applied_batch = _apply_changes(warehouse, after=last_state.changes_batch)
    findings = warehouse.read(GOLD_DUPLICATES)
    columns = list(SILVER_AWARD_COLUMNS)
    if is_incremental:
        awards_to_check = awards.filter(F.col(BATCH_COLUMN) > last_state.silver_batch)
    else:
        awards_to_check = awards.select(columns).union(findings.select(columns))
    partition_filter = build_partition_filter(
        awards_to_check, days=2 * (thresholds.duplicate_days + 1)
    )
    changes = duplicates.compute_finding_changes(
        findings.filter(partition_filter),
        awards.filter(partition_filter).select(columns),
        awards_to_check,
        thresholds,
    )
    warehouse.append(FINDING_CHANGES, changes)
    _apply_changes(warehouse, after=last_applied_batch)


def _apply_changes(warehouse: Warehouse, after: int) -> int:
    """Apply the latest change batch if it is newer than batch ``after``, and return its number."""

    def merge_changes(findings: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = changes.filter(F.isnotnull("new")).select(
            *SILVER_AWARD_COLUMNS, "new.*"
        )
        return get_unchanged_rows(findings, changes, AWARD_COLUMNS).unionByName(upserts)

    batch = warehouse.last_batch(FINDING_CHANGES)
    if batch > after and warehouse.exists(FINDING_CHANGES):
        changes = warehouse.read(FINDING_CHANGES).filter(F.col(BATCH_COLUMN) == batch)
        partitioning = Partitioning(START_MONTH, _month_key(F.col("start_date_parsed")))
        warehouse.revise(GOLD_DUPLICATES, changes, partitioning, merge_changes)
    return batch


def _get_current_state(warehouse: Warehouse, thresholds: Thresholds) -> _RefreshState:
    thresholds_label = (
        f"{thresholds.duplicate_days} days, {float(thresholds.duplicate_pct)}%"
    )
    silver_version, findings_version = map(
        warehouse.replaced_at, (SILVER_AWARDS, GOLD_DUPLICATES)
    )
    batches = map(warehouse.last_batch, (SILVER_AWARDS, FINDING_CHANGES))
    return _RefreshState(
        f"{thresholds_label}, silver of {silver_version}, findings of {findings_version}",
        *batches,
    )


def _read_last_refresh(warehouse: Warehouse) -> _RefreshState:
    if not warehouse.exists(REFRESHES):
        return _RefreshState("", -1, -1)
    sorted_refreshes = warehouse.read(REFRESHES).orderBy(F.desc(BATCH_COLUMN))
    return _RefreshState(*sorted_refreshes.select(*_RefreshState._fields).first())


def _month_key(date_column: Column) -> Column:
    return F.coalesce(F.year(date_column) * 100 + F.month(date_column), F.lit(0))
