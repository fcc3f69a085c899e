"""Estimate each sub-agency's year-end spend in excess of its linear trend."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.money import money_sum
from ledgersieve.thresholds import DEFAULT_SCOPE, DEFAULTS, AwardScope, Thresholds

COEFFICIENTS = ("base_spend", "monthly_trend", "september_effect")


def year_end_effect(
    awards: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    scope: AwardScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Regress each sub-agency's monthly spend on an intercept, trend and year-end indicator (OLS).

    All sub-agencies share one design matrix, built from the months in ``scope``. Each coefficient
    is therefore a fixed weighted sum of monthly spend, so all models are fitted in a single
    aggregation. Months without awards count as zero spend.
    """
    first_month, last_month = (
        day.year * 12 + day.month for day in (scope.first_day, scope.last_day)
    )
    months = np.arange(last_month - first_month + 1)
    is_year_end = (first_month + months - thresholds.year_end_month) % 12 == 0
    design = np.column_stack([np.ones(len(months)), months, is_year_end])
    if np.linalg.matrix_rank(design) < len(COEFFICIENTS):
        raise ValueError(
            "the period needs at least three months, one of them a fiscal year's last"
        )
    # Drop the intercept vector so the orthonormal basis spans only variation around the mean.
    basis = np.linalg.qr(design).Q.T[1:]

    start_date = F.col("start_date_parsed")
    monthly = (
        awards.filter(start_date.between(scope.first_day, scope.last_day))
        .filter(F.isnotnull("awarding_sub_agency"))
        .groupBy(
            "awarding_sub_agency",
            (F.year(start_date) * 12 + F.month(start_date) - first_month).alias("step"),
        )
        .agg(money_sum("award_amount").alias("spend"))
    )
    spend = F.col("spend").cast("double")
    n_observed = F.count("*")

    def weighted_sum(weights: np.ndarray) -> Column:
        return F.sum(spend * F.get(F.lit(np.ascontiguousarray(weights)), "step"))

    explained_ss = sum(weighted_sum(vector) ** 2 for vector in basis)
    # Total sum of squares: within months that have awards, plus between those and the empty months.
    total_ss = n_observed * (
        F.var_pop(spend) + F.avg(spend) ** 2 * (1 - n_observed / len(months))
    )
    is_constant = (n_observed == len(months)) & (F.min("spend") == F.max("spend"))
    return monthly.groupBy("awarding_sub_agency").agg(
        money_sum("spend").alias("total_spend"),
        *(
            weighted_sum(row).alias(name)
            for name, row in zip(COEFFICIENTS, np.linalg.pinv(design))
        ),
        F.when(~is_constant, F.try_divide(explained_ss, total_ss)).alias("r_squared"),
    )
