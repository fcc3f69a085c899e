"""Tests for fitted models against NumPy reference implementations and held-out data."""

import math
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgersieve.models import isolation_forest, overbilling, peer_groups
from ledgersieve.models.year_end_effect import year_end_effect
from ledgersieve.plans.layers import Silver
from tests.support import award, awards, silver, get_crosscheck_rows, values


def reference_isolation_forest_scores(points, rng):
    """Score points with a standard recursive Isolation Forest, drawing one subsample per tree."""

    def average_path_length(size):
        harmonic = sum(1 / i for i in range(1, size))
        return 2 * harmonic - 2 * (size - 1) / size

    def add_path_lengths(subsample, indices, depth, path_lengths):
        varying_features = np.flatnonzero(np.ptp(subsample, axis=0))
        if depth == 8 or not len(varying_features):
            path_lengths[indices] += depth + average_path_length(len(subsample))
            return
        feature = rng.choice(varying_features)
        split_value = rng.uniform(
            subsample[:, feature].min(), subsample[:, feature].max()
        )
        for compare in (np.less_equal, np.greater):
            child_indices = indices[compare(points[indices, feature], split_value)]
            add_path_lengths(
                subsample[compare(subsample[:, feature], split_value)],
                child_indices,
                depth + 1,
                path_lengths,
            )

    path_lengths = np.zeros(len(points))
    for _ in range(100):
        add_path_lengths(
            rng.choice(points, 256, replace=False),
            np.arange(len(points)),
            0,
            path_lengths,
        )
    return 2 ** (-path_lengths / 100 / average_path_length(256))


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source"])
def test_outlier_score_ranks_correlate_with_reference_forest(spark, request, tables):
    source = request.getfixturevalue(tables)
    entries_by_id = {
        entry["je_id"]: entry for entry in get_crosscheck_rows(source, "marked_entries")
    }
    features_by_id = {
        je_id: (
            math.copysign(math.log1p(abs(entry["amount"])), entry["amount"]),
            entry["je_datetime"].hour,
            entry["je_datetime"].weekday(),
            entry["source"] == "Manual",
            entry["is_self_approved"],
        )
        for je_id, entry in entries_by_id.items()
        if entry["amount"] is not None and entry["je_datetime"]
    }
    entries_df = Silver(spark, source).entries
    scored_rows = values(isolation_forest.journal_outlier_scores(entries_df))
    assert [je_id for je_id, _ in scored_rows] == sorted(entries_by_id)
    scores = pd.Series(dict(scored_rows), dtype=float).dropna()
    assert (
        set(scores.index) == set(features_by_id) and scores.between(0, 1, "right").all()
    )
    assert scores.groupby(features_by_id).nunique().max() == 1

    reference_scores = reference_isolation_forest_scores(
        np.array(list(features_by_id.values())), np.random.default_rng(0)
    )
    assert (
        scores.rank().corr(pd.Series(reference_scores, list(features_by_id)).rank())
        > 0.9
    )
    assert scores.mean() == pytest.approx(reference_scores.mean(), abs=0.02)
    assert (
        values(isolation_forest.journal_outlier_scores(entries_df.repartition(5)))
        == scored_rows
    )


def test_injected_outlier_scores_highest(spark):
    features_df = spark.range(2000).selectExpr(
        "id", "if(id = 7, 90, id % 10) AS x", "if(id = 7, -40, id % 7) AS y"
    )
    scores_df = isolation_forest.outlier_scores(features_df, "id", ["x", "y"])
    assert scores_df.orderBy(F.desc("outlier_score")).first().id == 7


@pytest.mark.parametrize("complete, expected", [(0, []), (1, [0.5]), (3, [0.5] * 3)])
def test_entries_with_identical_features_score_one_half(spark, complete, expected):
    rows = [{"amount": 5.0}] + [
        {"amount": 5.0, "je_datetime": datetime(2025, 1, 1)}
    ] * complete
    scores_df = isolation_forest.journal_outlier_scores(
        silver(spark, "fact_journal_entry", rows)
    )
    assert values(scores_df, "outlier_score") == [None, *expected]


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_overbilling_risk_generalizes_to_holdout_without_label_leakage(
    sample, sample_source
):
    invoices_pdf = pd.DataFrame(get_crosscheck_rows(sample_source, "silver_invoices"))
    dates_pdf = invoices_pdf[["invoice_id", "invoice_date"]]
    labelled_pdf = pd.DataFrame(
        get_crosscheck_rows(sample_source, "compared_invoices")
    ).merge(dates_pdf.dropna())
    labelled_pdf["outcome"] = labelled_pdf.variance * 100 > 1
    is_training = labelled_pdf.invoice_date < "2025-10-01"
    train_pdf = labelled_pdf[is_training]
    holdout_pdf = labelled_pdf[~is_training]

    risks_df = overbilling.overbilling_risk(
        sample.orders, sample.invoices, sample.vendors
    )
    scored_pdf = holdout_pdf.merge(
        risks_df.toPandas(), on="invoice_id", how="outer", validate="1:1"
    )
    assert (
        len(scored_pdf) == len(holdout_pdf)
        and (scored_pdf.outcome == scored_pdf.is_overbilled).all()
    )
    base_rate = train_pdf.outcome.mean()
    vendor_rate = scored_pdf.vendor_id.map(
        train_pdf.groupby("vendor_id").outcome.mean()
    )
    vendor_baseline_auc = area_under_roc(
        scored_pdf.outcome, vendor_rate.fillna(base_rate)
    )
    assert log_loss(scored_pdf.outcome, scored_pdf.risk) < log_loss(
        scored_pdf.outcome, base_rate
    )
    assert (
        area_under_roc(scored_pdf.outcome, scored_pdf.risk) > vendor_baseline_auc - 0.03
    )

    perturbed_amount = F.expr("invoice_amount * if(invoice_date >= '2025-10-01', 2, 1)")
    perturbed_df = sample.invoices.withColumn("invoice_amount", perturbed_amount)
    rescored_df = overbilling.overbilling_risk(
        sample.orders, perturbed_df, sample.vendors
    )
    assert values(rescored_df, "invoice_id", "risk") == values(
        risks_df, "invoice_id", "risk"
    )


@pytest.mark.parametrize("first_scored_day", [date(2000, 1, 1), date(2025, 10, 1)])
def test_overbilling_risk_scores_every_invoice_with_dirty_or_missing_history(
    spark, awkward_source, first_scored_day
):
    tables = Silver(spark, awkward_source)
    risks_df = overbilling.overbilling_risk(
        tables.orders,
        tables.invoices,
        tables.vendors,
        first_scored_day=first_scored_day,
    )
    compared_ids = {
        row["invoice_id"]
        for row in get_crosscheck_rows(awkward_source, "compared_invoices")
    }
    holdout_ids = values(
        tables.invoices.where(f"invoice_date >= '{first_scored_day}'"), "invoice_id"
    )
    scored_rows = values(risks_df, "invoice_id", "risk")
    assert [invoice_id for invoice_id, _ in scored_rows] == sorted(
        compared_ids.intersection(holdout_ids)
    )
    assert all(0 < risk < 1 for _, risk in scored_rows)


def reference_kmeans_cost(points, rng):
    centroids = rng.choice(points, 5, replace=False)
    for _ in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_peer_group_cost_is_close_to_best_of_ten_kmeans_runs(sample, sample_source):
    received_po_ids = {
        row["po_id"] for row in get_crosscheck_rows(sample_source, "silver_receipts")
    }
    orders_pdf = pd.DataFrame(
        get_crosscheck_rows(sample_source, "silver_orders")
    ).astype({"po_amount": float})
    orders_pdf = orders_pdf[orders_pdf.po_amount > 0].assign(
        under=lambda pdf: pdf.po_amount.between(9500, 10_000, "left"),
        unreceived=lambda pdf: ~pdf.po_id.isin(received_po_ids),
    )
    by_vendor = orders_pdf.groupby("vendor_id")
    features = by_vendor[["under", "unreceived"]].mean()
    features = features.assign(
        size=np.log(by_vendor.size()), mean=np.log(by_vendor.po_amount.mean())
    )
    points = (features - features.mean()) / features.std(ddof=0)

    groups_pdf = peer_groups.vendor_peer_groups(
        sample.orders, sample.receipts
    ).toPandas()
    groups_pdf = groups_pdf.set_index("vendor_id").sort_index()
    assert groups_pdf.order_count.to_dict() == by_vendor.size().to_dict()
    centroids = points.groupby(groups_pdf.peer_group).mean()
    assert list(centroids.index) == list(
        groups_pdf.reset_index().groupby("peer_group").vendor_id.min()
    )
    assert len(centroids) == 5
    assigned_distances = np.linalg.norm(
        points.values - centroids.loc[groups_pdf.peer_group].values, axis=1
    )
    assert groups_pdf.distance.values == pytest.approx(assigned_distances, abs=1e-9)
    min_distances = np.linalg.norm(
        points.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert np.isclose(assigned_distances, min_distances).mean() > 0.95
    rng = np.random.default_rng(0)
    assert (assigned_distances**2).sum() < 1.25 * min(
        reference_kmeans_cost(points.values, rng) for _ in range(10)
    )


@pytest.mark.parametrize(
    "patterns, copies", [(0, 0), (1, 1), (1, 4), (2, 1), (3, 4), (6, 4)]
)
def test_one_peer_group_per_distinct_feature_vector_up_to_five(spark, patterns, copies):
    amounts = [1e9, 100.0, 100.01, 100.02, 100.03, 100.04][:patterns] * copies
    rows = [
        {"vendor_id": vendor, "po_amount": amount}
        for vendor, amount in enumerate(amounts)
    ]
    groups_df = peer_groups.vendor_peer_groups(
        silver(spark, "fact_purchase_order", rows),
        silver(spark, "fact_goods_receipt", []),
    )
    assert len(set(values(groups_df, "peer_group"))) == min(patterns, 5)


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source", "empty_source"])
def test_year_end_effect_matches_numpy_least_squares(spark, request, tables):
    source = request.getfixturevalue(tables)
    spend_by_agency = defaultdict(lambda: np.zeros(24))
    for row in get_crosscheck_rows(source, "silver_awards_build"):
        agency = row["awarding_sub_agency"]
        start = row["start_date_parsed"]
        if (
            agency is not None
            and start
            and date(2022, 10, 1) <= start <= date(2024, 9, 30)
        ):
            month_index = (start.year - 2022) * 12 + start.month - 10
            spend_by_agency[agency][month_index] += float(row["award_amount"])
    design_matrix = np.array(
        [[1, month_index, month_index % 12 == 11] for month_index in range(24)],
        dtype=float,
    )
    fits = values(year_end_effect(Silver(spark, source).awards))
    assert [fit[0] for fit in fits] == sorted(spend_by_agency)
    for agency, total, *coefficients, r_squared in fits:
        spend = spend_by_agency[agency]
        expected, (residual,), *_ = np.linalg.lstsq(design_matrix, spend)
        assert [float(total), *coefficients] == pytest.approx(
            [spend.sum(), *expected], rel=1e-9
        )
        assert r_squared == pytest.approx(1 - residual / (24 * spend.var()), rel=1e-9)


def test_constant_series_has_null_r_squared(spark):
    months = pd.date_range("2022-10-01", periods=24, freq="MS").strftime("%Y-%m-%d")
    awards_df = awards(
        spark, *(award(0.1, month, awarding_sub_agency="North") for month in months)
    )
    (fit,) = year_end_effect(awards_df).collect()
    assert fit[2:5] == pytest.approx((0.1, 0, 0)) and fit.r_squared is None


def test_overbilling_risk_spreads_hot_keys_across_partitions(spark, as_if_large):
    vendors_df = silver(spark, "dim_vendor", [{"category": "Logistics"}] * 2000)
    order_rows = [
        {"vendor_id": n if n % 3 else 1, "po_amount": 5} for n in range(1, 2001)
    ]
    invoice_rows = [
        {
            "po_id": n % 2000 + 1 if n % 3 else 1,
            "invoice_date": datetime(2025, 11 if n % 2 else 1, 1),
            "invoice_amount": 5 if n % 10 else 9,
        }
        for n in range(6000)
    ]
    orders_df = silver(spark, "fact_purchase_order", order_rows)
    risks_df = overbilling.overbilling_risk(
        orders_df, silver(spark, "fact_invoice", invoice_rows), vendors_df
    )
    partition_sizes = values(risks_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 2 * 3000 / 8
