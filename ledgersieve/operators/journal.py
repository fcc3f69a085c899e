"""Journal entry checks: off-hours postings, round amounts and a ranked review queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions import flags
from ledgersieve.scaling.ordering import with_row_number
from ledgersieve.scaling.skew import deduplicate_rows
from ledgersieve.thresholds import DEFAULTS, Thresholds

_POSTING_COLUMNS = ("je_id", "je_datetime", "account", "amount", "created_by", "source")


def off_hours_postings(
    entries: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return entries posted on a weekend or after hours, with a flag for each condition."""
    return entries.select(
        *_POSTING_COLUMNS,
        flags.is_weekend("je_datetime").alias("is_weekend"),
        flags.is_after_hours("je_datetime", thresholds).alias("is_after_hours"),
    ).filter("is_weekend OR is_after_hours")


def round_amount_entries(
    entries: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return entries whose amount is a positive multiple of the round unit.

    Round amounts suggest an estimate or a plug entry.
    """
    return entries.filter(flags.is_round_amount("amount", thresholds)).select(
        *_POSTING_COLUMNS
    )


def journal_alerts(entries: DataFrame, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """Return one alert per entry and matching ``rule``, deduplicating redelivered entries.

    In a streaming query, only the IDs of entries that match a rule are kept in state.
    """
    rules = {
        "self_approved": flags.is_self_approved(),
        "weekend": flags.is_weekend("je_datetime"),
        "after_hours": flags.is_after_hours("je_datetime", thresholds),
        "round_amount": flags.is_round_amount("amount", thresholds),
    }
    detail_columns = ("je_datetime", "created_by", "amount")
    rule_results = entries.withColumns(rules).select("je_id", *detail_columns, *rules)
    return (
        deduplicate_rows(rule_results.filter(" OR ".join(rules)))
        .unpivot(["je_id", *detail_columns], list(rules), "rule", "is_met")
        .filter("is_met")
        .select("je_id", "rule", *detail_columns)
    )


def build_journal_review_queue(
    entries: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return distinct flagged entries, ranked by flag count and then amount, both descending."""
    red_flags = {
        "is_self_approved": flags.is_self_approved(),
        "is_off_hours": flags.is_off_hours("je_datetime", thresholds),
        "is_round": flags.is_round_amount("amount", thresholds),
    }
    flagged_entries = (
        entries.withColumns(red_flags)
        .select("je_id", "created_by", "amount", *red_flags)
        .filter(" OR ".join(red_flags))
        .distinct()
        .withColumn("flag_count", flags.count_true(*red_flags))
    )
    priority_order = [F.desc("flag_count"), F.desc_nulls_last("amount"), F.asc("je_id")]
    return with_row_number(flagged_entries, priority_order, "queue_position")
