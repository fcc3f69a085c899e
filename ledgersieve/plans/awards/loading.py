"""Load landed API responses into the bronze and silver award tables, and report on data quality."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.operators import actions, cleaning, profiling, sketches
from ledgersieve.plans.layers import BRONZE_AWARDS, SILVER_AWARDS
from ledgersieve.session import run_concurrently
from ledgersieve.sources import pages
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Output, Warehouse, save_and_report
from ledgersieve.thresholds import DEFAULT_SCOPE, AwardScope

log = logging.getLogger(__name__)

QUARANTINED_RESPONSES = "quarantine_award_responses"
QUARANTINED_AWARDS = "quarantine_awards"
INCOMPLETE_PULLS = "incomplete_award_pulls"


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def award_pages_ingest(
    spark: SparkSession,
    source: str,
    output: Output = None,
    pull_pattern: str | None = None,
) -> DataFrame:
    """Overwrite the bronze awards with the records from each page's latest usable response.

    Unusable responses are quarantined with a reason.
    """
    responses = pages.read_responses(spark, source, pull_pattern)
    return load_bronze_awards(
        Warehouse.at(spark, output), responses, report_pulls=False
    )


def load_bronze_awards(
    warehouse: Warehouse, responses: DataFrame, report_pulls: bool
) -> DataFrame:
    """Write the bronze and quarantine tables, and optionally the table of incomplete pulls."""
    builders = {
        BRONZE_AWARDS: lambda: pages.extract_latest_records(responses),
        QUARANTINED_RESPONSES: lambda: pages.get_unusable_responses(responses),
    }
    if report_pulls:
        builders[INCOMPLETE_PULLS] = lambda: pages.find_incomplete_pulls(responses)
    written_tables = warehouse.replace_all(builders)
    for table, row_count in profiling.table_row_counts(written_tables).collect():
        log.info("%s: %d rows written", table, row_count)
    return written_tables[BRONZE_AWARDS]


def page_manifest(
    spark: SparkSession, source: str, pull_pattern: str | None = None
) -> DataFrame:
    """Return a per-page manifest showing whether each API pull is complete or truncated."""
    return pages.build_page_manifest(pages.read_responses(spark, source, pull_pattern))


def scope_award_population(
    spark: SparkSession, source: str, scope: AwardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Select one agency's prime awards whose latest action falls in the audit period."""
    return actions.select_in_scope_awards(
        Extract(spark, source).read("award_actions"), scope
    )


def silver_awards_build(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Overwrite the silver awards with the cleaned, validated and deduplicated bronze awards."""
    bronze = _read_bronze_awards(spark, source)
    log.info("%s: %d rows read", BRONZE_AWARDS, bronze.count())
    return save_and_report(output, SILVER_AWARDS, cleaning.build_silver_awards(bronze))


def rejected_awards(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Quarantine the raw awards that cleaning removes, and reconcile the row counts."""
    bronze = _read_bronze_awards(spark, source)
    rejected = Warehouse.at(spark, output).replace(
        QUARANTINED_AWARDS, cleaning.find_rejected_awards(bronze)
    )
    row_counts = run_concurrently(
        spark,
        {
            "read": bronze.count,
            "kept": cleaning.select_silver_award_columns(bronze, []).count,
            "removed": lambda: rejected.agg(F.sum("removed_count")).first()[0] or 0,
        },
    )
    if row_counts["kept"] + row_counts["removed"] != row_counts["read"]:
        raise ReconciliationError(
            f"kept and removed awards do not add up: {row_counts}"
        )
    log.info("%(read)d awards read, %(kept)d kept and %(removed)d removed", row_counts)
    return rejected


def cleaning_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the award rows and distinct names before and after cleaning."""
    bronze = _read_bronze_awards(spark, source)
    silver = cleaning.select_silver_award_columns(bronze, ["recipient_name_clean"])
    return profiling.build_cleaning_report(bronze, silver)


def raw_recipient_names(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """List the first ``n`` distinct raw recipient names in sort order, to inspect inconsistencies."""
    return profiling.get_distinct_values(
        _read_bronze_awards(spark, source), "recipient_name", n
    )


def recipient_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map every raw spelling to its cleaned name, to show which variants are merged."""
    return profiling.get_name_variants(_read_bronze_awards(spark, source))


def approx_recipient_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct raw and cleaned recipient names per sub-agency."""
    return sketches.approx_recipient_counts(_read_bronze_awards(spark, source))


def _read_bronze_awards(spark: SparkSession, source: str) -> DataFrame:
    return Extract(spark, source).read(BRONZE_AWARDS)
