"""Tests for mixing sources to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgersieve.llm import mixing, queries
from ledgersieve.llm.documents import word_count
from ledgersieve.scaling import sizing
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_binomial, get_executed_plan, values


def make_source_documents(spark, **doc_counts):
    """Create the given number of single-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, "word", "aa", source) for doc_id, source in enumerate(sources)]
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_source_documents(spark, a=2, b=11, c=50, d=57)
    plan = mixing.plan_mix(docs, mixing.explicit_weights({}, others=1))
    # Equal shares of 30 exceed a's cap, then shares of 38 exceed b's; c and d split the other 81.
    assert values(plan, "source", "target") == [
        ("a", 6),
        ("b", 33),
        ("c", 40.5),
        ("d", 40.5),
    ]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["b10", "B", None, "é", "b2"]
    docs = documents(spark, [(0, "word", "aa", source) for source in sources])
    plan = mixing.plan_mix(docs, mixing.round_robin_weights((1, 2, 3)))
    assert dict(values(plan, "source", "weight")) == {
        "B": 1,
        "b10": 2,
        "b2": 3,
        "é": 1,
        None: 2,
    }


def test_copy_count_is_stochastically_rounded_sampling_rate(spark):
    docs = make_source_documents(spark, rare=2000, common=4000, unwanted=10)
    weighting = mixing.explicit_weights({"rare": 3, "common": 1})
    plan = mixing.plan_mix(docs, weighting)
    copy_histogram = Counter(
        values(mixing.count_copies(docs, plan), "source", "copies")
    )
    assert set(copy_histogram) == {
        ("rare", 2),
        ("rare", 3),
        ("common", 0),
        ("common", 1),
        ("unwanted", 0),
    }
    assert_binomial(copy_histogram["rare", 3], 2000, 6010 * 0.75 / 2000 - 2)
    assert_binomial(copy_histogram["common", 1], 4000, 6010 * 0.25 / 4000)

    mixed_docs = mixing.mix_sources(docs, plan)
    assert mixed_docs.count() == sum(
        copies * count for (_, copies), count in copy_histogram.items()
    )
    assert values(mixed_docs) == values(mixing.mix_sources(docs.repartition(3), plan))
    reseeded_plan = mixing.plan_mix(docs, weighting, seeds=[100])
    assert values(mixed_docs) != values(mixing.mix_sources(docs, reseeded_plan))
    assert "hashpartitioning" not in get_executed_plan(mixed_docs)


def test_selects_seed_with_lowest_target_error_per_source(spark):
    rows = [
        (n, "word " * (1 + n**3 % 97), "aa", ("a", "b", None)[n % 3]) for n in range(60)
    ]
    docs = documents(spark, rows)
    weighting = mixing.round_robin_weights((1, 3, 4))

    def compute_target_errors(seeds):
        docs_with_copies = mixing.count_copies(
            docs, mixing.plan_mix(docs, weighting, seeds=seeds)
        )
        abs_error = F.abs(F.sum(word_count() * F.col("copies")) - F.first("target"))
        return dict(docs_with_copies.groupBy("source").agg(abs_error).collect())

    errors_by_seed = [compute_target_errors([seed]) for seed in range(3)]
    assert compute_target_errors(range(3)) == {
        source: min(errors[source] for errors in errors_by_seed)
        for source in errors_by_seed[0]
    }


def test_mix_is_unchanged_when_plan_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    docs = make_source_documents(spark, hot=300, **{f"site{n}": 6 for n in range(100)})
    plan = mixing.plan_mix(docs, mixing.round_robin_weights((1, 2, 3)))
    broadcast_result = values(mixing.mix_sources(docs, plan))
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 100)
    assert values(mixing.mix_sources(docs, plan)) == broadcast_result


def test_upsampling_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    plan = mixing.plan_mix(
        docs, mixing.explicit_weights({}, others=1), share=5, max_rate=2
    )
    mixed_docs = mixing.mix_sources(docs, plan)
    assert mixed_docs.dtypes == docs.dtypes
    assert Counter(map(str, mixed_docs.collect())) == Counter(
        map(str, 2 * docs.collect())
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs = documents(spark, texts)
    assert mixing.mix_sources(
        docs, mixing.plan_mix(docs, mixing.round_robin_weights([1]))
    ).isEmpty()


def test_report_word_counts_match_corpus_and_targets(spark, sample_source):
    docs = queries.read_table(spark, sample_source, "documents")
    report = queries.source_mix(spark, sample_source).join(docs, "doc_id").toPandas()
    assert list(report["size"]) == [len(text.encode().split()) for text in report.text]
    assert (report.taken <= 3 * report["size"]).all()
    assert report.groupby("source").target.first().sum() == pytest.approx(
        report["size"].sum()
    )
    for _, source_rows in report.groupby("source"):
        max_stddev = (source_rows["size"] ** 2).sum() ** 0.5 / 2
        assert (
            abs(source_rows.taken.sum() - source_rows.target.iloc[0]) <= 4 * max_stddev
        )
        assert source_rows.taken.sum() == pytest.approx(
            source_rows.target.iloc[0], rel=0.05
        )
