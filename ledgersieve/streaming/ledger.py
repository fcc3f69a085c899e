"""Streaming jobs that monitor journal entries as they are posted."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.dates import month_start
from ledgersieve.operators import benford, cleaning, journal
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import BATCH_COLUMN, Output, Warehouse
from ledgersieve.streaming.runner import AVAILABLE_NOW, Pace, Sink, run_streams
from ledgersieve.thresholds import DEFAULTS, Thresholds

JOURNAL_ALERTS = "journal_alerts"
BENFORD_MONITOR = "benford_monitor"


def stream_journal_alerts(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per journal entry and red flag as entries are posted."""
    warehouse = Warehouse.at(spark, output)
    alerts = journal.journal_alerts(
        _read_journal_stream(spark, source, pace), thresholds
    )
    run_streams(warehouse, "journal_alerts", [Sink(JOURNAL_ALERTS, alerts)], pace)
    return warehouse.read(JOURNAL_ALERTS).drop(BATCH_COLUMN)


def stream_benford_monitor(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor each account's monthly fit to Benford's law. Late entries update their posting month.

    Streaming state is nine counters per account and month, regardless of the number of entries.
    """
    warehouse = Warehouse.at(spark, output)
    segment_keys = ["month_start", "account"]
    fit_stats = (
        benford.leading_digits(_read_journal_stream(spark, source, pace))
        .withColumn("month_start", month_start("je_datetime"))
        .dropna(subset=segment_keys)
        .groupBy(*segment_keys)
        .agg(*benford.digit_count_aggregates())
        .withColumn("worst", benford.max_digit_deviation())
        .withColumn(
            "is_flagged", benford.is_segment_flagged("worst.deviation", thresholds)
        )
        .selectExpr(
            *segment_keys,
            "segment_count AS entry_count",
            "worst.leading_digit AS worst_digit",
            "worst.deviation AS worst_deviation",
            "is_flagged",
        )
    )
    sink = Sink(
        BENFORD_MONITOR,
        fit_stats,
        lambda df, _: warehouse.upsert(sink.table, df, segment_keys),
    )
    run_streams(warehouse, "benford_monitor", [sink], pace)
    return warehouse.read(BENFORD_MONITOR).select(*fit_stats.columns)


def _read_journal_stream(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    raw = Extract(spark, source).stream("fact_journal_entry", pace.max_files_per_batch)
    return cleaning.build_silver_erp("fact_journal_entry", raw)
