"""Measure the audit tests' recall on injected anomalies, with ground-truth labels withheld."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.rows import union_all
from ledgersieve.operators import duties, journal, matching, purchasing
from ledgersieve.operators.cleaning import drop_anomaly_labels
from ledgersieve.scaling.skew import join_lookup
from ledgersieve.schemas import get_answer_key_columns
from ledgersieve.synthetic import anomalies
from ledgersieve.thresholds import DEFAULT_SEED, DEFAULTS, Thresholds


@dataclass(frozen=True)
class _RecallTrial:
    """A table, its ``key`` column, an anomaly injector and the audit test that should detect it."""

    documents: DataFrame
    key: str
    plant: Callable[..., DataFrame]
    test: Callable[[DataFrame], DataFrame]


def compute_anomaly_recall(
    orders: DataFrame,
    invoices: DataFrame,
    entries: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count documents per anomaly type: total, injected, detected, and flagged before and after."""

    def find_below_threshold_orders(df: DataFrame) -> DataFrame:
        flagged = purchasing.below_threshold_documents(df, invoices, thresholds)
        return flagged.filter("document_type = 'order'").withColumnRenamed(
            "document_id", "po_id"
        )

    trials = {
        "below_threshold": _RecallTrial(
            orders,
            "po_id",
            anomalies.inject_below_threshold,
            find_below_threshold_orders,
        ),
        "overbilling": _RecallTrial(
            invoices,
            "invoice_id",
            anomalies.inject_overbilling,
            partial(matching.mismatched_invoices, orders, thresholds=thresholds),
        ),
        "self_approval": _RecallTrial(
            entries, "je_id", anomalies.inject_self_approval, duties.sod_conflicts
        ),
        "off_hours": _RecallTrial(
            entries,
            "je_id",
            anomalies.inject_off_hours,
            partial(journal.off_hours_postings, thresholds=thresholds),
        ),
        "round_amount": _RecallTrial(
            entries,
            "je_id",
            anomalies.inject_round_amounts,
            partial(journal.round_amount_entries, thresholds=thresholds),
        ),
    }
    return union_all(
        _run_trial(anomaly, trial, seed) for anomaly, trial in trials.items()
    )


def run_ghost_vendor_trial(
    invoices: DataFrame, orders: DataFrame, vendors: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each invoice's anomaly labels and whether it is flagged before and after injection."""
    injected_vendors = anomalies.inject_ghost_vendors(vendors, seed=seed)
    with_original_po = invoices.withColumn("original_po_id", F.col("po_id"))
    injected_invoices = anomalies.inject_missing_orders(with_original_po, seed=seed)
    findings = {
        "flagged_before": purchasing.ghost_vendor_invoices(invoices, orders, vendors),
        "flagged_after": purchasing.ghost_vendor_invoices(
            drop_anomaly_labels(injected_invoices).drop("original_po_id"),
            orders,
            drop_anomaly_labels(injected_vendors),
        ),
    }
    result = join_lookup(
        injected_invoices, injected_vendors, ["vendor_id"], ["invoice_id"]
    )
    for flag, flagged in findings.items():
        result = result.join(
            flagged.selectExpr("invoice_id", f"true AS {flag}"), "invoice_id", "left"
        )
    return result.select(
        *("invoice_id", "vendor_id", "original_po_id", "po_id"),
        F.col(anomalies.GHOST_VENDOR_KEY).alias("planted_vendor"),
        F.col(anomalies.NO_ORDER_KEY).alias("planted_no_po"),
        *findings,
    ).fillna(False)


def _run_trial(anomaly: str, trial: _RecallTrial, seed: int) -> DataFrame:
    """Compute the recall counts for one trial, shuffling only injected or flagged ids."""
    injected = trial.plant(trial.documents, seed=seed)
    (label_column,) = get_answer_key_columns(injected)
    stages = {
        "before": trial.test(trial.documents),
        "planted": injected.filter(F.col(label_column)),
        "after": trial.test(drop_anomaly_labels(injected)),
    }
    ids_by_stage = union_all(
        df.select(trial.key, F.lit(stage).alias("stage"))
        for stage, df in stages.items()
    )
    counts = (
        ids_by_stage.groupBy(trial.key)
        .agg(*(F.expr(f"bool_or(stage = '{stage}') AS {stage}") for stage in stages))
        .selectExpr(
            "count_if(before) AS flagged_before",
            "count_if(planted) AS planted_count",
            "count_if(planted AND after) AS found_count",
            "count_if(after) AS flagged_after",
        )
    )
    # Only journal entries can be delivered twice, so only they need a distinct count.
    count_expr = F.count_distinct("je_id") if trial.key == "je_id" else F.count("*")
    population = trial.documents.agg(count_expr).scalar()
    return counts.select(
        F.lit(anomaly).alias("anomaly"), population.alias("population_count"), "*"
    )
