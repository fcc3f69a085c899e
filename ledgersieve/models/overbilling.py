"""Predict the probability that an invoice exceeds its order, using features known at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.dates import to_calendar_date
from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.functions.flags import holds, is_self_approved
from ledgersieve.functions.money import decimal_lit
from ledgersieve.scaling.skew import join_lookup, join_stored_lookup
from ledgersieve.session import checkpoint
from ledgersieve.thresholds import DEFAULT_SEED, DEFAULTS, Thresholds

SCORING_START_DATE = date(2025, 10, 1)

# These features are target-encoded because their cardinality is too high for one-hot encoding.
CATEGORICAL_FEATURES = ("vendor_id", "category", "approved_by", "requested_by")

_FOLDS = 5
# Smoothing prior: a pseudo-count of overbillings at the base rate, so rare values stay neutral.
_PRIOR_CASES = 1.0
# L2 penalty, in units of examples. It keeps coefficients finite and weakens as the data grows.
_REGULARIZATION_WEIGHT = 1.0
# Round coefficients so that scores do not depend on task completion order.
_COEFFICIENT_DECIMALS = 6
_MAX_LOG_ODDS = 20.0


def overbilling_risk(
    orders: DataFrame,
    invoices: DataFrame,
    vendors: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    first_scored_day: date = SCORING_START_DATE,
) -> DataFrame:
    """Train on invoices before ``first_scored_day`` and predict ``risk`` for those on or after it.

    The model is a logistic regression. Training invoices use out-of-fold target encodings, with
    folds assigned by order, to prevent target leakage.
    """
    examples = checkpoint(
        _build_examples(orders, invoices, vendors, thresholds, first_scored_day)
    )
    training = examples.filter("is_training")
    n_examples, n_positives = training.agg(
        F.count("*"), F.count_if("is_overbilled")
    ).first()
    base_rate = (n_positives + 0.5) / (n_examples + 1)
    risk = F.lit(base_rate)
    if 0 < n_positives < n_examples:
        encodings = checkpoint(_fit_target_encodings(training, base_rate))
        examples = checkpoint(_with_target_encodings(examples, encodings))
        risk = _fit_risk_expression(examples.filter("is_training"), n_examples)
    return examples.filter("NOT is_training").select(
        "invoice_id", "po_id", "is_overbilled", risk.alias("risk")
    )


def _order_features() -> dict[str, Column]:
    score = F.col("baseline_risk_score")
    return {
        "order_size": F.log1p(F.abs("po_amount").cast("double")),
        "self_approved": is_self_approved("requested_by").cast("double"),
        "high_risk_vendor": holds(F.col("is_high_risk_flag")).cast("double"),
        "vendor_score": F.when(score.between(0, 1), score).otherwise(0.5),
    }


def _build_examples(
    orders: DataFrame,
    invoices: DataFrame,
    vendors: DataFrame,
    thresholds: Thresholds,
    first_scored_day: date,
) -> DataFrame:
    """Build one example per invoice comparable to its order. Scoring rows get a holdout fold."""
    excess = F.col("invoice_amount") - F.col("po_amount")
    is_training = to_calendar_date("invoice_date") < F.lit(first_scored_day)
    fold = KeyedRandom("po_id", DEFAULT_SEED).integer("fold", 0, _FOLDS - 1).cast("int")
    invoice_amounts = invoices.select(
        "invoice_id", "po_id", "invoice_date", "invoice_amount"
    )
    enriched_orders = join_lookup(orders, vendors, ["vendor_id"], ["po_id"])
    return (
        join_lookup(
            invoice_amounts, enriched_orders, ["po_id"], ["invoice_id"], "inner"
        )
        .filter(F.isnotnull("invoice_date") & excess.isNotNull())
        .select(
            "invoice_id",
            "po_id",
            (excess > decimal_lit(thresholds.match_tolerance)).alias("is_overbilled"),
            is_training.alias("is_training"),
            F.when(is_training, fold).otherwise(_FOLDS).alias("fold"),
            *(F.col(feature).cast("string") for feature in CATEGORICAL_FEATURES),
            *(value.alias(name) for name, value in _order_features().items()),
        )
    )


def _fit_target_encodings(training: DataFrame, base_rate: float) -> DataFrame:
    """Compute the out-of-fold log ratio of observed to expected overbillings per feature value."""
    stack_args = ", ".join(
        f"'{feature}', {feature}" for feature in CATEGORICAL_FEATURES
    )
    lifts = ", ".join(
        f"ln((count_if(fold != {fold} AND is_overbilled) + {_PRIOR_CASES}D)"
        f" / (count_if(fold != {fold}) * {base_rate}D + {_PRIOR_CASES}D))"
        for fold in range(_FOLDS + 1)
    )
    return (
        training.selectExpr(
            "fold",
            "is_overbilled",
            f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (factor, value)",
        )
        .groupBy("factor", "value")
        .agg(F.expr(f"array({lifts})").alias("lifts"))
    )


def _with_target_encodings(examples: DataFrame, encodings: DataFrame) -> DataFrame:
    """Replace each categorical feature with its target encoding, or 0 for null or unseen values."""
    for feature in CATEGORICAL_FEATURES:
        lookup = encodings.filter(F.col("factor") == feature).selectExpr(
            f"value AS {feature}", "lifts"
        )
        lift = F.coalesce(F.get("lifts", "fold"), F.lit(0.0))
        joined = join_stored_lookup(examples, lookup, [feature], ["invoice_id"])
        examples = joined.withColumn(feature, lift).drop("lifts")
    return examples


def _fit_risk_expression(training: DataFrame, n_examples: int) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression."""
    feature_names = [*CATEGORICAL_FEATURES, *_order_features()]
    labelled = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        training.withColumn("label", F.col("is_overbilled").cast("double"))
    )
    model = LogisticRegression(regParam=_REGULARIZATION_WEIGHT / n_examples).fit(
        labelled
    )
    log_odds = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for name, coefficient in zip(feature_names, model.coefficients):
        log_odds += F.col(name) * round(float(coefficient), _COEFFICIENT_DECIMALS)
    clipped = F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
    return 1 / (1 + F.exp(-clipped))
