"""Streaming jobs that update award tables and findings from API pages, records and modifications."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.money import money_sum
from ledgersieve.functions.names import normalize_entity_name
from ledgersieve.operators import actions, cleaning, concentration, duplicates
from ledgersieve.plans.awards.findings import (
    START_MONTH,
    sync_findings,
    with_start_month,
)
from ledgersieve.plans.awards.loading import QUARANTINED_RESPONSES
from ledgersieve.plans.awards.maintenance import QUARANTINED_ACTIONS
from ledgersieve.plans.layers import BRONZE_AWARDS, GOLD_DUPLICATES, SILVER_AWARDS
from ledgersieve.scaling.skew import deduplicate_rows
from ledgersieve.schemas import AWARD_COLUMNS, SILVER_AWARD_COLUMNS
from ledgersieve.sources import pages
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Output, Warehouse
from ledgersieve.streaming.runner import (
    AVAILABLE_NOW,
    LAST_BATCH,
    Pace,
    Sink,
    upsert_batch,
    run_streams,
)
from ledgersieve.thresholds import DEFAULTS, Thresholds

AWARD_STATES = "award_states"
CONTRIBUTIONS = "award_contributions"
RECIPIENT_TOTALS = "recipient_totals"

_RECIPIENT_COLUMN = "recipient_name_clean"


def stream_award_ingest(
    spark: SparkSession, source: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest and clean API responses as they arrive, writing each silver award exactly once."""
    warehouse = Warehouse.at(spark, output)
    responses = Extract(spark, source).stream("award_pages", pace.max_files_per_batch)
    sinks = [
        Sink(
            SILVER_AWARDS,
            _deduplicate_silver_awards(pages.extract_all_records(responses)),
        ),
        Sink(QUARANTINED_RESPONSES, pages.get_unusable_responses(responses)),
    ]
    run_streams(warehouse, "award_ingest", sinks, pace)
    return warehouse.read(SILVER_AWARDS).select(*SILVER_AWARD_COLUMNS)


def stream_award_upsert(
    spark: SparkSession, source: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each award's latest state and action count from a stream of modifications."""
    warehouse = Warehouse.at(spark, output)
    feed = Extract(spark, source).stream("award_actions", pace.max_files_per_batch)
    sinks = [
        Sink(AWARD_STATES, deduplicate_rows(feed), partial(_update_states, warehouse)),
        Sink(QUARANTINED_ACTIONS, actions.find_actions_missing_award_id(feed)),
    ]
    run_streams(warehouse, "award_upsert", sinks, pace)
    states = warehouse.read(AWARD_STATES)
    return states.select(*AWARD_COLUMNS, "action_id", "action_date", "action_count")


def stream_duplicate_awards(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag near-duplicate awards as they arrive, and update findings affected by late data."""
    warehouse = Warehouse.at(spark, output)
    bronze = Extract(spark, source).stream(BRONZE_AWARDS, pace.max_files_per_batch)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        warehouse.append(
            SILVER_AWARDS, with_start_month(batch_df), batch, [START_MONTH]
        )
        sync_findings(warehouse, thresholds)

    silver_sink = Sink(SILVER_AWARDS, _deduplicate_silver_awards(bronze), write_batch)
    run_streams(warehouse, "duplicate_awards", [silver_sink], pace)
    # Apply threshold changes even if no new files have arrived.
    sync_findings(warehouse, thresholds)
    return warehouse.read(GOLD_DUPLICATES).select(
        *duplicates.AWARD_SUMMARY_COLUMNS, *duplicates.COMPARISON_COLUMNS
    )


def stream_vendor_concentration(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update spend per recipient as awards are added, change amount or are reassigned.

    Any action changes every recipient's share, so totals are stored and shares computed on read.
    """
    warehouse = Warehouse.at(spark, output)
    feed = Extract(spark, source).stream("award_actions", pace.max_files_per_batch)
    sink = Sink(CONTRIBUTIONS, feed, partial(_update_totals, warehouse))
    run_streams(warehouse, "vendor_concentration", [sink], pace)
    totals = warehouse.read(RECIPIENT_TOTALS).filter("award_count > 0")
    spend = totals.select(_RECIPIENT_COLUMN, "total_spend", "award_count")
    return concentration.vendor_risk_tiers(
        concentration.with_spend_share(spend, spend), thresholds
    )


def _deduplicate_silver_awards(bronze: DataFrame) -> DataFrame:
    """Filter bronze awards to valid rows, deduplicate them and add the cleaned columns."""
    return cleaning.with_clean_columns(
        deduplicate_rows(cleaning.filter_valid_awards(bronze))
    )


def _update_states(warehouse: Warehouse, unseen: DataFrame, batch: int) -> None:
    latest = actions.get_latest_actions(unseen, F.count("*").alias("action_count"))
    state_columns = [
        name for name in latest.columns if name not in ("award_id", "action_count")
    ]
    agg_exprs = {
        name: F.max_by(name, F.struct(*actions.RECENCY_COLUMNS))
        for name in state_columns
    }
    agg_exprs["action_count"] = F.sum("action_count")
    upsert_batch(warehouse, AWARD_STATES, latest, batch, "award_id", agg_exprs)


def _update_totals(warehouse: Warehouse, feed: DataFrame, batch: int) -> None:
    """Add each award's current contribution to the recipient totals and retract its previous one."""
    recipient = F.when(
        cleaning.is_valid_award(), normalize_entity_name("recipient_name")
    )
    contribution = F.struct(
        *actions.RECENCY_COLUMNS, recipient.alias(_RECIPIENT_COLUMN), "award_amount"
    )
    latest = actions.get_latest_actions(
        feed, columns=["recipient_name", "award_amount"]
    )
    updates = latest.select("award_id", contribution.alias("now"))
    agg_exprs = {
        "now": F.max("now"),
        "before": F.max(F.when(F.col(LAST_BATCH) < batch, F.col("now"))),
    }
    awards = upsert_batch(
        warehouse, CONTRIBUTIONS, updates, batch, "award_id", agg_exprs
    )
    sum_exprs = {
        "total_spend": money_sum("total_spend"),
        "award_count": F.sum("award_count"),
    }
    deltas = (
        awards.selectExpr("stack(2, now, 1, before, -1) AS (award, award_count)")
        .selectExpr(
            f"award.{_RECIPIENT_COLUMN}",
            "award.award_amount * award_count AS total_spend",
            "*",
        )
        # Invalid awards have a null recipient and are excluded from the totals.
        .filter(F.isnotnull(_RECIPIENT_COLUMN))
        .groupBy(_RECIPIENT_COLUMN)
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
    )
    upsert_batch(
        warehouse, RECIPIENT_TOTALS, deltas, batch, _RECIPIENT_COLUMN, sum_exprs
    )
