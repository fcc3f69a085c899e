"""Audit summary metrics and dashboard items."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.money import MONEY_TOTAL_TYPE, money_sum, rounded_percent
from ledgersieve.functions.rows import union_all
from ledgersieve.operators import concentration, timing
from ledgersieve.operators.benford import benford_deviation
from ledgersieve.operators.duties import sod_conflicts
from ledgersieve.operators.matching import count_mismatches_per_order
from ledgersieve.scaling.ordering import get_top_rows
from ledgersieve.thresholds import DEFAULTS, Thresholds

# Row labels of the two summaries, in display order.
METRICS = (
    "awards_analyzed",
    "total_spend",
    "top_vendor_share_pct",
    "largest_vendor_share_pct",
    "duplicate_awards",
    "year_end_spike_ratio",
    "entries_analyzed",
    "benford_flagged_digits",
    "sod_conflicts",
    "match_exceptions",
)
CATEGORIES = ("vendor_concentration", "duplicate_awards", "year_end_timing")


@dataclass(frozen=True)
class AwardResults:
    """Results of ``aggregate_vendor_spend`` and ``monthly_spend``, and the near-duplicate ``count``."""

    spend: DataFrame
    monthly: DataFrame
    duplicates: DataFrame


def compute_award_metrics(
    results: AwardResults, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute the six award ``METRICS`` as rows of ``metric`` and ``value``."""
    largest_share = rounded_percent(F.max("total_spend"), money_sum("total_spend"))
    top_vendor_stats = concentration.top_vendor_concentration(results.spend, thresholds)
    spike = timing.compute_year_end_spike(results.monthly, thresholds)
    return union_all(
        [
            _aggregate_metrics(results.monthly, awards_analyzed=_count("award_count")),
            _aggregate_metrics(
                top_vendor_stats,
                total_spend=F.col("total_spend"),
                top_vendor_share_pct=F.col("top_share_pct"),
            ),
            _aggregate_metrics(results.spend, largest_vendor_share_pct=largest_share),
            _aggregate_metrics(results.duplicates, duplicate_awards=F.col("count")),
            _aggregate_metrics(spike, year_end_spike_ratio=F.col("spike_ratio")),
        ]
    )


def compute_ledger_metrics(
    entries: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute the three journal entry ``METRICS``."""
    benford_metrics = _aggregate_metrics(
        benford_deviation(entries, thresholds),
        entries_analyzed=_count("entry_count"),
        benford_flagged_digits=F.count_if("is_flagged"),
    )
    return benford_metrics.union(
        _aggregate_metrics(sod_conflicts(entries), sod_conflicts=F.count("*"))
    )


def compute_match_metrics(
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Compute the ``match_exceptions`` metric for the three-way match."""
    mismatch_counts = count_mismatches_per_order(orders, receipts, invoices, thresholds)
    return _aggregate_metrics(
        mismatch_counts, match_exceptions=_count("mismatch_count")
    )


def findings_by_category(
    results: AwardResults, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return ``flagged_count`` for each of the three award tests in ``CATEGORIES``."""
    shares = concentration.with_spend_share(results.spend, results.spend)
    is_risky = F.col("risk_flag") != concentration.LOW_RISK
    is_year_end = F.col("month") == thresholds.year_end_month
    count_dfs = [
        concentration.vendor_risk_tiers(shares, thresholds).agg(F.count_if(is_risky)),
        results.duplicates,
        results.monthly.agg(_count(F.when(is_year_end, F.col("award_count")))),
    ]
    return union_all(
        count_df.toDF("flagged_count").select(
            F.lit(category).alias("category"), "flagged_count"
        )
        for category, count_df in zip(CATEGORIES, count_dfs)
    )


def build_dashboard_items(widgets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dashboard tables into rows of ``widget``, ``position``, ``label`` and ``value``."""
    month_label = F.coalesce(F.col("month").cast("string"), F.lit("unknown"))
    # Twelve months, plus one row for undated awards.
    months = get_top_rows(widgets["monthly_spend"], 13, [F.asc_nulls_last("month")])
    widgets = {**widgets, "monthly_spend": months}
    widget_columns = {
        "summary": (_position_in(METRICS, "metric"), "metric", "value"),
        "findings": (_position_in(CATEGORIES, "category"), "category", "flagged_count"),
        "top_vendors": ("rank", "recipient_name_clean", "total_spend"),
        "monthly_spend": ("position", month_label, "total_spend"),
        "duplicates": ("position", "recipient_name_clean", "award_amount"),
    }
    return union_all(
        widgets[widget]
        .select(*columns)
        .toDF("position", "label", "value")
        .select(
            F.lit(widget).alias("widget"),
            F.col("position").cast("int"),
            "label",
            F.col("value").cast(MONEY_TOTAL_TYPE),
        )
        for widget, columns in widget_columns.items()
    )


def _aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    """Return one row per named metric. The expressions must reduce ``df`` to a single row."""
    wide_df = df.select(
        *(expr.cast(MONEY_TOTAL_TYPE).alias(name) for name, expr in metrics.items())
    )
    return wide_df.unpivot([], list(metrics), "metric", "value")


def _count(count_column: Column | str) -> Column:
    return F.coalesce(F.sum(count_column), F.lit(0))


def _position_in(ordered_values: tuple[str, ...], column: str) -> Column:
    return F.array_position(F.lit(list(ordered_values)), F.col(column))
