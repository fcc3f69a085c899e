"""Incrementally update the stored award tables as new loads arrive.

Each step derives its changes from the stored state, so loads are idempotent: replaying one, or
retrying it after an interruption at any point, produces the same tables.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.operators import actions, cleaning, duplicates
from ledgersieve.plans.awards.findings import (
    FINDING_CHANGES,
    START_MONTH,
    build_partition_filter,
    sync_findings,
    with_start_month,
)
from ledgersieve.plans.awards.loading import QUARANTINED_RESPONSES
from ledgersieve.plans.layers import (
    BRONZE_AWARDS,
    GOLD_DUPLICATES,
    SILVER_AWARDS,
    Silver,
)
from ledgersieve.schemas import AWARD_COLUMNS, SILVER_AWARD_COLUMNS
from ledgersieve.session import checkpoint, run_concurrently
from ledgersieve.sources import pages
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import (
    BATCH_COLUMN,
    Output,
    Warehouse,
    get_unchanged_rows,
)
from ledgersieve.thresholds import DEFAULTS, Thresholds

CURRENT_AWARDS = "current_awards"
AWARD_HISTORY = "award_history"
QUARANTINED_ACTIONS = "quarantine_award_actions"
QUARANTINED_HISTORY_ACTIONS = "quarantine_award_history_actions"

# Each cutoff date starts a new load.
ACTION_CUTOFFS = (date(2024, 1, 1),)
PAGE_CUTOFFS = (date(2025, 1, 1),)


def award_actions_upsert(
    spark: SparkSession,
    source: str,
    output: Output = None,
    cutoffs: Sequence[date] = ACTION_CUTOFFS,
) -> DataFrame:
    """Keep a copy of the raw awards current by upserting the source's modifications."""
    extract = Extract(spark, source)
    warehouse = Warehouse.at(spark, output)
    change_feed = extract.read("award_actions")
    buckets = warehouse.buckets(CURRENT_AWARDS, "award_id")
    if not warehouse.exists(CURRENT_AWARDS):
        initial_awards = actions.build_initial_awards(extract.read(BRONZE_AWARDS))
        warehouse.replace(
            CURRENT_AWARDS, initial_awards.withColumn(*buckets), [buckets.name]
        )

    def upsert_awards(
        current_awards: DataFrame, latest_actions: DataFrame
    ) -> DataFrame:
        upserts = checkpoint(
            actions.build_award_upserts(current_awards, latest_actions)
        )
        return get_unchanged_rows(current_awards, upserts, ["award_id"]).unionByName(
            upserts
        )

    for batch_df in _split_into_loads(change_feed, "received_at", cutoffs):
        warehouse.revise(
            CURRENT_AWARDS, actions.get_latest_actions(batch_df), buckets, upsert_awards
        )
        warehouse.append_new(
            QUARANTINED_ACTIONS,
            actions.find_actions_missing_award_id(batch_df),
            "action_id",
        )
    return warehouse.read(CURRENT_AWARDS).select(
        *AWARD_COLUMNS, "action_id", "change_type"
    )


def award_history_build(
    spark: SparkSession,
    source: str,
    output: Output = None,
    cutoffs: Sequence[date] = ACTION_CUTOFFS,
) -> DataFrame:
    """Maintain each award's version history for point-in-time queries and tracking funding changes."""
    change_feed = Extract(spark, source).read("award_actions")
    warehouse = Warehouse.at(spark, output)
    buckets = warehouse.buckets(AWARD_HISTORY, "award_id")
    for batch_df in _split_into_loads(change_feed, "received_at", cutoffs):
        warehouse.revise(
            AWARD_HISTORY,
            actions.build_daily_states(batch_df),
            buckets,
            actions.award_versions,
        )
        rejected = actions.find_actions_missing_history_keys(batch_df)
        warehouse.append_new(QUARANTINED_HISTORY_ACTIONS, rejected, "action_id")
    return warehouse.read(AWARD_HISTORY).drop("received_at", buckets.name)


def silver_awards_merge(
    spark: SparkSession,
    source: str,
    output: Output = None,
    cutoffs: Sequence[date] = PAGE_CUTOFFS,
) -> DataFrame:
    """Merge records from newly landed pages into the silver awards, skipping duplicates."""
    warehouse = Warehouse.at(spark, output)
    responses = pages.read_responses(spark, source)
    _ensure_silver_table(warehouse, source)
    for load_batch, batch_df in enumerate(
        _split_into_loads(responses, "fetched_at", cutoffs), start=1
    ):
        merge_award_pages(warehouse, batch_df, load_batch)
    return warehouse.read(SILVER_AWARDS).select(*SILVER_AWARD_COLUMNS, "load_batch")


def merge_award_pages(
    warehouse: Warehouse, responses: DataFrame, load_batch: int
) -> None:
    """Append one load's new valid records to silver, and quarantine its unusable responses."""

    def append_new_awards() -> None:
        records = checkpoint(pages.extract_all_records(responses))
        existing = warehouse.read(SILVER_AWARDS).filter(
            build_partition_filter(cleaning.parse_dates(records))
        )
        new_awards = cleaning.find_new_silver_awards(records, existing).withColumn(
            "load_batch", F.lit(load_batch)
        )
        warehouse.append(
            SILVER_AWARDS, with_start_month(new_awards), partition_by=[START_MONTH]
        )

    def quarantine_responses() -> None:
        warehouse.append_new(
            QUARANTINED_RESPONSES,
            pages.get_unusable_responses(responses),
            "response_id",
        )

    run_concurrently(
        warehouse.spark, {"apply": append_new_awards, "reject": quarantine_responses}
    )


def duplicate_findings_refresh(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Load new pages, refresh the stored duplicate findings and return the changes.

    The result covers all changes since the last completed refresh, so none from an interrupted run
    are lost.
    """
    warehouse = Warehouse.at(spark, output)
    responses = pages.read_responses(spark, source)
    _ensure_silver_table(warehouse, source)
    if not warehouse.exists(GOLD_DUPLICATES):
        sync_findings(warehouse, thresholds)
    merge_award_pages(
        warehouse, responses, load_batch=warehouse.last_batch(SILVER_AWARDS) + 1
    )
    is_new_change = F.col(BATCH_COLUMN) >= sync_findings(warehouse, thresholds)
    changes = warehouse.read(FINDING_CHANGES).filter(is_new_change)
    return changes.select(
        "change_type",
        *duplicates.AWARD_SUMMARY_COLUMNS,
        *(
            F.col(f"{version}.{field}").alias(f"{version}_{field}")
            for version in ("old", "new")
            for field in ("prev_amount", "prev_date")
        ),
    )


def _ensure_silver_table(warehouse: Warehouse, source: str) -> None:
    """Ensure the silver table exists and has a ``load_batch`` column. Initial rows get batch 0."""
    existing = (
        warehouse.read(SILVER_AWARDS) if warehouse.exists(SILVER_AWARDS) else None
    )
    if existing is None or "load_batch" not in existing.columns:
        initial_awards = (
            Silver(warehouse.spark, source).awards if existing is None else existing
        )
        batch_df = with_start_month(initial_awards).withColumns(
            {"load_batch": F.lit(0), BATCH_COLUMN: F.lit(0)}
        )
        warehouse.replace(SILVER_AWARDS, batch_df, [BATCH_COLUMN, START_MONTH])


def _split_into_loads(
    df: DataFrame, timestamp_column: str, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive loads by arrival timestamp, with ``cutoffs`` as boundaries."""
    boundaries = [F.lit(cutoff).cast("timestamp_ntz") for cutoff in sorted(cutoffs)]
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = df if start is None else df.filter(F.col(timestamp_column) >= start)
        yield (
            batch_df if end is None else batch_df.filter(F.col(timestamp_column) < end)
        )
