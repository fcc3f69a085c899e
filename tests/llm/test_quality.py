"""Tests for quality rules and robust covariance. Low-quality texts are deliberately corrupted."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import quality, queries, robust_covariance
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def compute_reference_counts(text):
    pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(pattern, text)
    lines = text.split("\n")
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(pattern, line)
        ),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*" \n\r\x0b\x1c\u00a0#|é𝔸", "a ", "a b c ", "a a a a a\n"])
    )
)
def test_base_counts_match_reference_implementation(fragments):
    text = "".join(fragments)
    assert quality.text_statistics(text.encode())[:5] == compute_reference_counts(text)


@pytest.mark.parametrize(
    "probability, freedom, quantile",
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 7, 24.322)],
)
def test_chi_square_quantiles(probability, freedom, quantile):
    assert (
        round(robust_covariance.chi_square_quantile(probability, freedom), 3)
        == quantile
    )


def test_mcd_fits_inliers_of_each_cohort(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    clean = rng.multivariate_normal([1, -2], covariance, 12_000)
    contaminated = np.vstack([clean[:4000], rng.normal([4, -12], 0.3, (2000, 2))])
    cohorts = enumerate([clean, contaminated, clean[:50]])
    rows = [
        (cohort, vector) for cohort, vectors in cohorts for vector in vectors.tolist()
    ]
    df = spark.createDataFrame(rows, "cohort bigint, vector array<double>")
    estimates = dict(robust_covariance.fit_mcd(df, dimensions=2).collect())
    assert set(estimates) == {0, 1}
    assert all(
        np.allclose(estimate.center, [1, -2], atol=0.2)
        for estimate in estimates.values()
    )

    def build_covariance(estimate):
        axes = np.reshape(estimate.axes, (2, 2))
        return axes.T @ np.diag(estimate.variances) @ axes

    assert np.allclose(build_covariance(estimates[0]), covariance, rtol=0.1)
    offsets = contaminated - estimates[1].center
    distances = (offsets @ np.linalg.inv(build_covariance(estimates[1])) * offsets).sum(
        axis=1
    )
    assert distances[:4000].max() < distances[4000:].min()


def test_frequent_vector_does_not_skew_block_sizes(spark):
    df = spark.range(60_000).selectExpr(
        "0L AS cohort", "array(double(if(id % 3 = 0, 0, id)), 1D) AS vector"
    )
    blocks = values(robust_covariance.build_weighted_blocks(df, min_rows=1), "values")
    weights = [block[::3] for block in blocks]
    assert max(map(len, weights)) < 2500
    assert sum(map(sum, weights)) == 60_000 and max(map(max, weights)) == 20_000


def test_duplicate_vectors_are_weighted_by_frequency(spark):
    rows = (
        [(0, [0.0])] * 450 + [(0, [1.0])] * 150 + [(0, [10.0 + n]) for n in range(400)]
    )
    df = spark.createDataFrame(rows, "cohort bigint, vector array<double>")
    (fit,) = robust_covariance.fit_mcd(df, dimensions=1, support=0.6).collect()
    assert fit.estimate.center == pytest.approx([150 / 600])


def test_documents_are_scored_against_their_cohort(spark):
    def make_uppercase_text(seed):
        return generate_text(seed).upper()

    rows = [(n, generate_text(n), "aa", "web") for n in range(300)]
    rows += [(n, make_uppercase_text(n), "aa", "web") for n in range(300, 400)]
    rows += [(n, make_uppercase_text(n), "aa", "telegrams") for n in range(400, 500)]
    rows += [
        (n, generate_text(0).replace(" ", " | "), "aa", "web") for n in range(500, 1000)
    ]
    rows += [
        (1000, generate_text(-1), "aa", "tiny"),
        (1001, generate_text(-2).replace(" ", "$$$ "), "zz", None),
    ]
    rows += [
        (1002, generate_text(-3, words=20_000)),
        (1003, generate_text(-4, words=12)),
    ]
    rejected = quality.score_quality(documents(spark, rows)).where(
        "NOT kept AND NOT base_failed"
    )
    assert values(rejected, "doc_id") == [*range(300, 400), *range(500, 1000), 1001]


def test_base_rules_at_threshold_boundaries(spark):
    repeat_template = "a b c d e {} a b c d e"
    fillers = [" ".join(f"w{i}" for i in range(count)) for count in (9, 10, 39, 40)]
    texts = [*fillers[:2], *map(repeat_template.format, fillers[2:])]
    scored = quality.score_quality(documents(spark, texts))
    assert values(scored.where("kept AND distance IS NULL"), "doc_id") == [1, 3]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id)) for doc_id in range(100, 200)),
    ]
    scored = quality.score_quality(with_conflicting_columns(documents(spark, rows)))
    assert scored.count() == len(rows)
    assert values(scored.where("NOT kept"), "doc_id") == [None, 5, 6, 7, 9, 10]
    assert values(quality.score_quality(documents(spark, []))) == []


def test_rejects_low_quality_documents_and_keeps_clean_documents(spark, sample_source):
    labels = queries.read_table(spark, sample_source, "labels")
    scored = queries.document_quality(spark, sample_source).join(labels, "doc_id")
    retention_rate = (
        scored.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.98
