"""Tests for substring deduplication against a brute-force sliding window search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.crosscheck import load_crosscheck_sql
from ledgersieve.llm import queries, recompression
from ledgersieve.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, get_executed_plan, query_tables, values

WORD_HASHES = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)


def deduplicate_brute_force(rows, window):
    """Return each row's ID, original word count and words remaining after deduplication."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id, text] = len(words), [
            w for i, w in enumerate(words) if i not in removed
        ]
    return sorted(((row[0], *results[row]) for row in rows), key=str)


def assert_matches_brute_force(docs, window):
    actual = []
    for row in remove_repeated_passages(docs, window).collect():
        words = (row.text or "").encode().split()
        assert (
            row.n_words - len(words)
            == row.n_removed
            == sum(b - a for a, b in row.removed)
        )
        actual.append((row.doc_id, row.n_words, words))
    assert sorted(actual, key=str) == deduplicate_brute_force(
        values(docs, "doc_id", "text"), window
    )


@settings(max_examples=300)
@given(st.data(), st.sampled_from([1, 2, 3, 30]), st.integers(1, 40))
def test_window_anchor_is_independent_of_surrounding_text(data, vocab_size, window):
    words = st.integers(0, vocab_size - 1)
    prefix = data.draw(st.lists(words, max_size=30))
    suffix = data.draw(st.lists(words, max_size=30))
    passage = data.draw(st.lists(words, min_size=window, max_size=window))
    isolated_anchor = recompression.window_anchors(WORD_HASHES[passage], window)[:, 0]
    context_anchors = recompression.window_anchors(
        WORD_HASHES[prefix + passage + suffix], window
    )
    assert list(context_anchors[:, len(prefix)] - len(prefix)) == list(isolated_anchor)
    assert 0 <= isolated_anchor[0] < isolated_anchor[1] <= window


def test_recompression_merges_symbols_and_adjacent_windows_share_anchors():
    levels = list(recompression.build_levels(WORD_HASHES, 12))
    assert all(level.length.sum() == len(WORD_HASHES) for level in levels)
    assert len(levels[-1].name) < len(WORD_HASHES) / 10
    anchors = np.unique(recompression.window_anchors(WORD_HASHES, 20), axis=1)
    assert anchors.shape[1] < len(WORD_HASHES) / 5


def test_preserves_first_occurrence_and_whitespace(spark):
    docs = documents(
        spark, [(2, "new\n\na b  c\td  end"), (1, "a b c d"), (3, "x y z x y z x")]
    )
    deduplicated = remove_repeated_passages(docs, window=3)
    assert values(deduplicated, "doc_id", "text", "removed") == [
        (1, "a b c d", []),
        (2, "new\n\nend", [(1, 5)]),
        (3, "x y z ", [(3, 7)]),
    ]


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_spliced_edited_and_periodic_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    words = (
        generate_text("stock", 600).split()
        + ["la"] * 70
        + ["tick", "tock"] * 40
        + ["a", "b", "c"] * 30
    )
    texts = [" ".join(rng.choices("01", k=400)) for _ in range(10)]
    for seed in range(200):
        spans = [
            (rng.randrange(len(words)), window + rng.randint(-2, 40)) for _ in range(3)
        ]
        passages = [" ".join(words[start : start + length]) for start, length in spans]
        texts.append(f" {generate_text(seed, rng.randrange(4))} ".join(passages))
    texts += texts[-3:] * 20
    ids = rng.sample(range(-500, 500), len(texts))
    assert_matches_brute_force(documents(spark, zip(ids, texts)), window)


def test_deduplicates_shared_passage_across_partitions_with_one_text_shuffle(
    spark, as_if_large
):
    shared = generate_text("shared", 60)
    docs = documents(
        spark,
        [
            f"{generate_text(n, 30)} {shared} {generate_text(-n, 30)}"
            for n in range(1, 300)
        ],
    )
    assert_matches_brute_force(docs, 20)
    assert (
        get_executed_plan(remove_repeated_passages(docs)).count("ReusedExchange") == 2
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(2)),
        (2, generate_text(3) + " more"),
        (11, generate_text(8, words=50_000)),
    ]
    assert_matches_brute_force(with_conflicting_columns(documents(spark, rows)), 20)
    assert values(remove_repeated_passages(documents(spark, [None]))) == [
        (0, None, 0, 0, [])
    ]
    assert values(remove_repeated_passages(documents(spark, []))) == []


def test_report_matches_crosscheck_sql(spark, sample_source):
    cte = f"WITH documents AS (FROM '{sample_source}/documents.parquet')"
    expected = query_tables(
        sample_source, f"{cte} FROM ({load_crosscheck_sql('repeated_passages')})"
    )
    assert_tables_equal(
        queries.repeated_passages(spark, sample_source).toArrow(), expected
    )
