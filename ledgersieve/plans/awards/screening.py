"""Award audit tests (concentration, duplicates and timing) and their follow-up reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.flags import holds
from ledgersieve.functions.money import zero_if_null
from ledgersieve.models.year_end_effect import year_end_effect
from ledgersieve.operators import (
    actions,
    cleaning,
    concentration,
    duplicate_cases,
    duplicates,
    entities,
    risk_profiles,
    timing,
)
from ledgersieve.plans.awards.loading import load_bronze_awards
from ledgersieve.plans.layers import (
    GOLD_CONCENTRATION,
    GOLD_DUPLICATES,
    GOLD_TIMING,
    SILVER_AWARDS,
    Silver,
    get_gold_builders,
    write_gold,
)
from ledgersieve.scaling.skew import join_lookup
from ledgersieve.schemas import AWARD_COLUMNS
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.pages import read_responses
from ledgersieve.sources.warehouse import Output, Warehouse, save_and_report
from ledgersieve.thresholds import (
    DEFAULT_SCOPE,
    DEFAULT_SEED,
    DEFAULTS,
    AwardScope,
    Thresholds,
)

SCOPED_BRONZE = "scoped_bronze_awards"
SCOPED_SILVER = "scoped_silver_awards"

_RECIPIENT = "recipient_name_clean"
_START = "start_date_parsed"


def award_audit_from_pages(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
    pull_pattern: str | None = None,
) -> DataFrame:
    """Run the award audit from raw API responses to gold and aggregate findings by recipient."""
    warehouse = Warehouse.at(spark, output)
    responses = read_responses(spark, source, pull_pattern)
    bronze = load_bronze_awards(warehouse, responses, report_pulls=True)
    silver = warehouse.replace(SILVER_AWARDS, cleaning.build_silver_awards(bronze))
    gold = _write_award_findings(warehouse, silver, thresholds)
    count_tables = {"duplicate_count": GOLD_DUPLICATES, "year_end_count": GOLD_TIMING}
    recipients = gold[GOLD_CONCENTRATION]
    for count_col, table in count_tables.items():
        finding_counts = (
            gold[table]
            .groupBy("recipient_name_clean")
            .agg(F.count("*").alias(count_col))
        )
        recipients = recipients.join(finding_counts, "recipient_name_clean", "left")
    return recipients.select(
        *gold[GOLD_CONCENTRATION].columns, *map(zero_if_null, count_tables)
    )


def scoped_award_audit(
    spark: SparkSession,
    source: str,
    output: Output = None,
    scope: AwardScope = DEFAULT_SCOPE,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Audit one agency's prime awards for a period and return the findings for each award.

    Awards are scoped by their latest action date, so they may have started long before the period.
    """
    scoped_awards = actions.select_in_scope_awards(
        Extract(spark, source).read("award_actions"), scope
    )
    warehouse = Warehouse.at(spark, output)
    bronze = save_and_report(
        warehouse, SCOPED_BRONZE, scoped_awards.select(*AWARD_COLUMNS)
    )
    silver = save_and_report(
        warehouse, SCOPED_SILVER, cleaning.build_silver_awards(bronze)
    )
    gold = _write_award_findings(warehouse, silver, thresholds)
    columns = ("award_id", _RECIPIENT, "award_amount", _START)
    awards = join_lookup(
        silver.select(*columns), gold[GOLD_CONCENTRATION], [_RECIPIENT], ["award_id"]
    )
    flag_tables = {"is_duplicate": GOLD_DUPLICATES, "is_year_end": GOLD_TIMING}
    for flag, table in flag_tables.items():
        awards = awards.join(
            gold[table].selectExpr("award_id", f"true {flag}"), "award_id", "left"
        )
    return awards.fillna(False, list(flag_tables)).select(
        *columns,
        *("total_spend", "pct_of_total_spend", "rank", "risk_flag"),
        *flag_tables,
        holds(F.col(_START) < scope.first_day).alias("started_before_period"),
    )


def vendor_concentration_audit(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Rank recipients by spend and flag concentration risk."""
    return write_gold(GOLD_CONCENTRATION, spark, source, output, thresholds)


def top_vendors(spark: SparkSession, source: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` recipients by spend."""
    return concentration.top_vendors(_compute_vendor_spend(spark, source), n)


def top_vendor_concentration(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute the top-ranked recipients' share of total spend."""
    return concentration.top_vendor_concentration(
        _compute_vendor_spend(spark, source), thresholds
    )


def recipient_entity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve names that differ by a typo or an extra suffix and report spend per entity."""
    return entities.resolve_recipient_entities(
        Silver(spark, source).award_amounts(_RECIPIENT)
    )


def duplicate_awards_audit(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Flag awards close in date and amount to the same recipient's previous award."""
    return write_gold(GOLD_DUPLICATES, spark, source, output, thresholds)


def previous_award_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute each award's differences from the previous one, for tuning duplicate thresholds."""
    features = duplicates.previous_award_features(_read_reusable_awards(spark, source))
    return features.select(
        *duplicates.AWARD_SUMMARY_COLUMNS, *duplicates.COMPARISON_COLUMNS
    )


def top_duplicate_awards(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS, n: int = 15
) -> DataFrame:
    """Return the ``n`` largest near-duplicate awards."""
    duplicate_awards = duplicates.find_near_duplicate_awards(
        _read_reusable_awards(spark, source), thresholds
    )
    return duplicates.top_duplicate_awards(duplicate_awards, n)


def near_duplicate_pairs(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find all near-duplicate award pairs per recipient, including non-consecutive awards."""
    awards = Silver(spark, source).award_amounts(_RECIPIENT, _START, "award_id")
    return duplicate_cases.near_duplicate_pairs(awards, thresholds)


def duplicate_award_clusters(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Cluster transitively linked near-duplicate awards into audit cases."""
    awards = Silver(spark, source).award_amounts(_RECIPIENT, _START, "award_id")
    return duplicate_cases.duplicate_award_clusters(awards, thresholds)


def recurring_award_series(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Classify a recipient's same-amount awards as recurring instalments or likely duplicates."""
    return duplicates.find_recurring_award_series(
        _read_reusable_awards(spark, source), thresholds
    )


def year_end_timing_audit(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """List the awards that start in the last month of a fiscal year."""
    return write_gold(GOLD_TIMING, spark, source, output, thresholds)


def monthly_spend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate spend by month of the year, across all years."""
    return _compute_monthly_spend(spark, source).orderBy(F.asc_nulls_last("month"))


def spend_trend(spark: SparkSession, source: str, grain: str = "month") -> DataFrame:
    """Aggregate spend at the given time grain (calendar month by default)."""
    awards = Silver(spark, source).award_amounts(_START)
    return timing.compute_spend_trend(awards, grain).orderBy(f"{grain}_start")


def year_end_spike(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare spend in the last month of the fiscal year with average monthly spend."""
    return timing.compute_year_end_spike(
        _compute_monthly_spend(spark, source), thresholds
    )


def year_end_sample(
    spark: SparkSession,
    source: str,
    thresholds: Thresholds = DEFAULTS,
    n: int = 25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible random sample of year-end awards for manual review."""
    return timing.sample_year_end_awards(
        Silver(spark, source).awards, thresholds, n, seed
    )


def year_end_effect_model(
    spark: SparkSession,
    source: str,
    thresholds: Thresholds = DEFAULTS,
    scope: AwardScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Estimate each sub-agency's year-end spending effect, controlling for its overall trend."""
    awards = Silver(spark, source).award_amounts("awarding_sub_agency", _START)
    return year_end_effect(awards, thresholds, scope)


def award_cost_growth(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find awards whose modifications substantially increased the initial amount."""
    return actions.award_cost_growth(
        Extract(spark, source).read("award_actions"), thresholds
    )


def agency_year_risk_profile(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare the results of the three award tests by sub-agency and fiscal year."""
    return risk_profiles.agency_year_risk_profile(
        _read_reusable_awards(spark, source), thresholds
    )


def _write_award_findings(
    warehouse: Warehouse, awards: DataFrame, thresholds: Thresholds
) -> dict[str, DataFrame]:
    silver = Silver(warehouse.spark, warehouse, written={SILVER_AWARDS: awards})
    builders = get_gold_builders(silver, thresholds)
    return warehouse.replace_all(
        {
            table: builders[table]
            for table in (GOLD_CONCENTRATION, GOLD_DUPLICATES, GOLD_TIMING)
        }
    )


def _compute_vendor_spend(spark: SparkSession, source: str) -> DataFrame:
    return concentration.aggregate_vendor_spend(
        Silver(spark, source).award_amounts(_RECIPIENT)
    )


def _compute_monthly_spend(spark: SparkSession, source: str) -> DataFrame:
    return timing.monthly_spend(Silver(spark, source).award_amounts(_START))


def _read_reusable_awards(spark: SparkSession, source: str) -> DataFrame:
    return Silver(spark, source).reusable_awards
