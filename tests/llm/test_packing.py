"""Tests for sequence packing: bucket bound optimality and lossless token round trips."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersieve.llm import packing, queries
from ledgersieve.llm.tokens import Vocabulary, tokenize
from tests import support
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

BYTE_VOCABULARY = Vocabulary({bytes([code]): code for code in range(256)})


def padded_size(histogram, bounds):
    return sum(
        count * min(b for b in bounds if b >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), max_size=9),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, buckets):
    bounds = packing.optimal_bucket_bounds(histogram, buckets)
    lengths = sorted(histogram)
    candidates = (
        subset for size in range(buckets) for subset in combinations(lengths[:-1], size)
    )
    min_size = min(
        padded_size(histogram, [*subset, *lengths[-1:]]) for subset in candidates
    )
    assert len(bounds) <= buckets and padded_size(histogram, bounds) == min_size


def test_batches_fill_token_budget_and_are_independent_of_partitioning(spark):
    docs = documents(spark, [generate_text(seed, 1 + seed % 40) for seed in range(400)])
    options = {
        "max_length": 128,
        "buckets": 4,
        "batch_tokens": 512,
        "shard_batches": 1000,
    }
    packed = packing.pack_documents(docs, BYTE_VOCABULARY, **options)
    assert values(packed) == values(
        packing.pack_documents(docs.repartition(3), BYTE_VOCABULARY, **options)
    )
    histogram = Counter(values(packed, "length"))
    partial_batches = Counter()
    min_size = padded_size(histogram, packing.optimal_bucket_bounds(histogram, 4))
    assert sum(values(packed, "padded_length")) == min_size
    for batch in packing.build_padded_batches(packed, BYTE_VOCABULARY).collect():
        matrix = np.frombuffer(batch.token_ids, BYTE_VOCABULARY.dtype).reshape(
            -1, batch.padded_length
        )
        assert len(matrix) == len(batch.doc_ids) and matrix.size <= 512
        assert all(
            (row[length:] == 256).all() for row, length in zip(matrix, batch.lengths)
        )
        partial_batches[batch.padded_length] += matrix.size + batch.padded_length <= 512
    assert len(partial_batches) == 4 and max(partial_batches.values()) <= 1


def test_bucket_of_duplicate_rows_is_balanced_across_partitions(spark, as_if_large):
    docs = documents(spark, [(1, "again")] * 6000)
    packed = packing.pack_documents(
        docs, BYTE_VOCABULARY, max_length=12, batch_tokens=24, shard_batches=8
    )
    sizes = values(
        packed.groupBy(F.spark_partition_id()).agg(F.count("slot").alias("n")), "n"
    )
    assert sum(sizes) == 6000 and max(sizes) < 2 * 6000 / 8
    assert packed.select("batch_id", "slot").distinct().count() == 6000


def test_duplicates_are_numbered_consecutively_across_arrow_batches(spark):
    docs = documents(spark, [(1, "again")] * 5).coalesce(1)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert values(tokenize(docs, BYTE_VOCABULARY, 12), "copy") == [0, 1, 2, 3, 4]


def test_preserves_token_counts_for_edge_case_rows(spark):
    packed = packing.pack_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        BYTE_VOCABULARY,
    )
    actual, expected = Counter(), Counter()
    for doc_id, length in values(packed, "doc_id", "length"):
        actual[doc_id] += length
    for doc_id, text, *_ in make_edge_case_rows():
        expected[doc_id] += len((text or "").encode()) + 1
    assert actual == expected
    assert values(packing.pack_documents(documents(spark, []), BYTE_VOCABULARY)) == []


def test_concatenated_sequences_match_tokenizer_output(spark, sample_source):
    vocabulary = Vocabulary.load()
    tokens = defaultdict(list)
    packed = queries.training_batches(spark, sample_source)
    encoding = vocabulary.encoding()
    dtype = vocabulary.dtype
    eot_token = vocabulary.end_of_text
    for doc_id, _, token_ids in values(packed, "doc_id", "start", "token_ids"):
        tokens[doc_id] += np.frombuffer(token_ids, dtype).tolist()
    texts = values(
        queries.read_table(spark, sample_source, "documents"), "doc_id", "text"
    )
    assert tokens == {
        doc_id: [*encoding.encode_ordinary(text), eot_token] for doc_id, text in texts
    }
