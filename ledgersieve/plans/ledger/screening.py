"""Journal audit tests: Benford's law, segregation of duties and entry-level risk flags."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.models import isolation_forest
from ledgersieve.operators import (
    benford,
    duties,
    journal,
    profiling,
    risk_profiles,
    sketches,
)
from ledgersieve.plans.layers import GOLD_BENFORD, GOLD_SOD, Silver, write_gold
from ledgersieve.sources.warehouse import Output
from ledgersieve.thresholds import DEFAULT_SEED, DEFAULTS, Thresholds

log = logging.getLogger(__name__)


def journal_preview(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` journal entries, ordered by ID."""
    return profiling.preview(Silver(spark, source).entries, "je_id", n)


def benford_audit(spark: SparkSession, source: str, output: Output = None) -> DataFrame:
    """Compute the leading-digit distribution of journal amounts."""
    distribution = write_gold(GOLD_BENFORD, spark, source, output, DEFAULTS)
    log.info("%d entries analysed", distribution.agg(F.sum("count")).first()[0] or 0)
    return distribution


def benford_deviation(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare leading-digit frequencies with Benford's law and flag excessive deviations."""
    return benford.benford_deviation(Silver(spark, source).entries, thresholds)


def benford_by_segment(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Run the Benford test per account and per user to find deviations masked in aggregate."""
    return benford.benford_by_segment(Silver(spark, source).entries, thresholds)


def benford_first_two_digits(spark: SparkSession, source: str) -> DataFrame:
    """Run the Benford test on the first two digits to detect narrow spikes."""
    return benford.benford_first_two_digits(Silver(spark, source).entries)


def approx_frequent_amounts(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find unusually frequent amounts, as a follow-up to a Benford flag."""
    return sketches.approx_frequent_amounts(Silver(spark, source).entries, thresholds)


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate amount percentiles per account, for setting thresholds and sampling strata."""
    return sketches.approx_amount_quantiles(Silver(spark, source).entries)


def sod_conflicts_audit(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """List the journal entries created and approved by the same user."""
    return write_gold(GOLD_SOD, spark, source, output, DEFAULTS)


def sod_conflict_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of entries that are self-approved."""
    return duties.sod_conflict_rate(Silver(spark, source).entries)


def sod_conflicts_by_user(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by number of self-approved entries."""
    silver = Silver(spark, source)
    return duties.count_sod_conflicts_by_user(
        duties.sod_conflicts(silver.entries), silver.users, n
    )


def sod_priority(spark: SparkSession, source: str) -> DataFrame:
    """Flag entries self-approved by users in senior roles for priority review."""
    silver = Silver(spark, source)
    return duties.sod_priority(duties.sod_conflicts(silver.entries), silver.users)


def approval_rings(spark: SparkSession, source: str) -> DataFrame:
    """Find cycles of users who approve each other's entries."""
    return duties.find_approval_rings(Silver(spark, source).entries)


def off_hours_postings(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the entries posted on weekends or at night."""
    return journal.off_hours_postings(Silver(spark, source).entries, thresholds)


def round_amount_entries(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the entries with suspiciously round amounts."""
    return journal.round_amount_entries(Silver(spark, source).entries, thresholds)


def journal_review_queue(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Build a review queue of all flagged entries, ranked by descending flag count."""
    return journal.build_journal_review_queue(Silver(spark, source).entries, thresholds)


def journal_outlier_scores(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute an Isolation Forest outlier score for each entry."""
    return isolation_forest.journal_outlier_scores(Silver(spark, source).entries, seed)


def user_risk_profile(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Aggregate ledger and purchasing risk flags into one row per user."""
    silver = Silver(spark, source)
    return risk_profiles.user_risk_profile(
        silver.users, silver.entries, silver.orders, thresholds
    )
