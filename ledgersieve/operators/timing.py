"""Spend timing analysis: detect spikes at fiscal year-end, when budgets are about to expire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.functions.money import money_sum, rounded_ratio
from ledgersieve.functions.rows import fingerprint
from ledgersieve.operators.concentration import spend_aggregates
from ledgersieve.scaling.ordering import get_top_rows
from ledgersieve.schemas import AWARD_COLUMNS
from ledgersieve.thresholds import DEFAULT_SEED, DEFAULTS, Thresholds

TREND_GRAINS = ("week", "month", "quarter", "year")


def tag_fiscal_period(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Add ``award_month``, ``award_day`` and a fiscal year-end month flag from the start date."""
    month = F.month("start_date_parsed")
    return awards.withColumns(
        {
            "award_month": month,
            "award_day": F.dayofmonth("start_date_parsed"),
            "is_fy_end_period": month == thresholds.year_end_month,
        }
    )


def filter_year_end_awards(
    awards: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return awards that start in the last month of any fiscal year, whether or not spend spiked."""
    return tag_fiscal_period(awards, thresholds).filter("is_fy_end_period")


def monthly_spend(awards: DataFrame) -> DataFrame:
    """Aggregate spend and award counts by calendar ``month`` across years (null if undated)."""
    return awards.groupBy(F.month("start_date_parsed").alias("month")).agg(
        *spend_aggregates()
    )


def compute_spend_trend(awards: DataFrame, grain: str = "month") -> DataFrame:
    """Aggregate spend and award counts by calendar period, keyed by its first day, ``<grain>_start``."""
    if grain not in TREND_GRAINS:
        raise ValueError(f"grain must be one of {', '.join(TREND_GRAINS)}")
    period = F.trunc("start_date_parsed", grain).alias(f"{grain}_start")
    return (
        awards.filter(F.isnotnull("start_date_parsed"))
        .groupBy(period)
        .agg(*spend_aggregates())
    )


def compute_year_end_spike(
    monthly: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row comparing the year-end month of ``monthly_spend`` with the monthly mean.

    The mean covers only the groups present in the input. ``spike_ratio`` treats undated awards as
    an additional group, and ``spike_ratio_dated`` excludes them.
    """
    month = F.col("month")
    spend = F.col("total_spend")
    totals = monthly.agg(
        money_sum(F.when(month == thresholds.year_end_month, spend)).alias(
            "year_end_spend"
        ),
        money_sum(spend).alias("spend"),
        F.count("*").cast("tinyint").alias("groups"),
        money_sum(F.when(month.isNotNull(), spend)).alias("dated_spend"),
        F.count(month).cast("tinyint").alias("dated_groups"),
    )
    ratio_prefixes = {"spike_ratio": "", "spike_ratio_dated": "dated_"}
    return totals.select(
        F.try_divide(F.col("spend").cast("double"), "groups").alias(
            "mean_monthly_spend"
        ),
        "year_end_spend",
        *(
            rounded_ratio(
                F.expr(f"year_end_spend * {prefix}groups"), F.col(f"{prefix}spend")
            )
            .cast("double")
            .alias(name)
            for name, prefix in ratio_prefixes.items()
        ),
    )


def sample_year_end_awards(
    awards: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    n: int = 25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a simple random sample of ``n`` year-end awards, with the population size."""
    population = filter_year_end_awards(awards, thresholds).select(*awards.columns)
    random_sort_key = KeyedRandom(F.struct(*fingerprint(AWARD_COLUMNS)), seed).bits(
        "year-end sample"
    )
    sample = get_top_rows(
        population.withColumn("_ticket", random_sort_key),
        n,
        ["_ticket", *AWARD_COLUMNS],
        "sample_no",
    )
    population_count = population.agg(F.count("*")).scalar().alias("population_count")
    return sample.select("sample_no", population_count, *awards.columns)
