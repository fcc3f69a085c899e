"""Audit summary metrics and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.rows import union_all
from ledgersieve.operators import concentration, duplicates, summary, timing
from ledgersieve.plans.layers import Silver
from ledgersieve.session import checkpoint, run_concurrently
from ledgersieve.sources.warehouse import Output, Warehouse
from ledgersieve.thresholds import DEFAULTS, Thresholds

TABLE_PREFIX = "dashboard_"
DASHBOARD_VENDORS = 10


def executive_summary(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the ten summary metrics for the full audit."""
    return _compute_summary_metrics(Silver(spark, source), thresholds)[0]


def findings_by_category(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Count the findings for each of the three award tests."""
    results = _compute_award_results(Silver(spark, source), thresholds)
    return summary.findings_by_category(results, thresholds)


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Overwrite the five dashboard tables, loading the awards once, and return their items."""
    silver = Silver(spark, source)
    metrics, results = _compute_summary_metrics(silver, thresholds)
    duplicate_awards = duplicates.find_near_duplicate_awards(
        silver.reusable_awards, thresholds
    )
    builders = {
        "summary": lambda: metrics,
        "findings": lambda: summary.findings_by_category(results, thresholds),
        "top_vendors": lambda: concentration.top_vendors(
            results.spend, DASHBOARD_VENDORS
        ),
        "monthly_spend": lambda: results.monthly,
        "duplicates": lambda: duplicates.top_duplicate_awards(duplicate_awards),
    }
    written_tables = Warehouse.at(spark, output).replace_all(
        {TABLE_PREFIX + widget: build for widget, build in builders.items()}
    )
    return summary.build_dashboard_items(
        {widget: written_tables[TABLE_PREFIX + widget] for widget in builders}
    )


def _compute_award_results(
    silver: Silver, thresholds: Thresholds
) -> summary.AwardResults:
    """Compute and checkpoint the three award results from the same materialised awards."""
    awards = silver.reusable_awards

    def find_duplicates() -> DataFrame:
        return duplicates.find_near_duplicate_awards(awards, thresholds)

    tasks = {
        "spend": lambda: checkpoint(concentration.aggregate_vendor_spend(awards)),
        "monthly": lambda: checkpoint(timing.monthly_spend(awards)),
        "duplicates": lambda: checkpoint(find_duplicates().groupBy().count()),
    }
    return summary.AwardResults(**run_concurrently(silver.spark, tasks))


def _compute_summary_metrics(
    silver: Silver, thresholds: Thresholds
) -> tuple[DataFrame, summary.AwardResults]:
    """Compute award, ledger and match metrics concurrently; return them with the award results."""

    def summarise_awards() -> tuple[DataFrame, summary.AwardResults]:
        results = _compute_award_results(silver, thresholds)
        return summary.compute_award_metrics(results, thresholds), results

    tasks = {
        "awards": summarise_awards,
        "ledger": lambda: checkpoint(
            summary.compute_ledger_metrics(silver.entries, thresholds)
        ),
        "match": lambda: checkpoint(
            summary.compute_match_metrics(*silver.documents, thresholds)
        ),
    }
    (award_metrics, results), *other_metrics = run_concurrently(
        silver.spark, tasks
    ).values()
    return union_all([award_metrics, *other_metrics]), results
