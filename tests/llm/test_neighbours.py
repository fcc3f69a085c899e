"""Tests for nearest neighbour search, checked against brute-force inner products."""

import numpy as np
import pytest

from ledgersieve.llm import neighbours, queries
from tests.llm.corpus import with_conflicting_columns
from tests.support import values


def vectors(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def assert_recall(results, embeddings, k):
    """Assert that the top-k results are complete and sorted, with exact scores and recall >= 98%."""
    ids, matrix = map(np.array, zip(*values(embeddings, "vec_id", "embedding")))
    results_by_query = results.toPandas().sort_values("rank").groupby("query_id")
    hits = []
    assert sorted(results_by_query.groups) == [
        vec_id for vec_id in ids if vec_id % 20 == 0
    ]
    for query_id, top_k in results_by_query:
        scores = np.where(ids == query_id, -np.inf, matrix @ matrix[ids == query_id][0])
        assert (
            list(top_k["rank"]) == list(range(1, k + 1))
            and top_k.score.is_monotonic_decreasing
        )
        assert np.allclose(
            top_k.score, scores[np.searchsorted(ids, top_k.vec_id)], rtol=1e-12
        )
        hits += list(np.isin(top_k.vec_id, ids[np.argsort(-scores)[:k]]))
    assert np.mean(hits) >= 0.98


def test_estimates_are_unbiased_and_within_error_bounds(spark):
    rng = np.random.default_rng(0)
    embeddings = vectors(spark, enumerate((3 + rng.normal(size=(2000, 48))).tolist()))
    index = neighbours.build_index(embeddings, code_bits=64)
    query = rng.normal(size=48)
    rows, (center, rotation) = index.rows.toPandas(), index.quantizer
    signs = (
        2.0
        * np.unpackbits(np.frombuffer(b"".join(rows.code), np.uint8)).reshape(-1, 64)
        - 1
    )
    estimates = center @ query + rows.scale * (signs @ (query @ rotation))
    errors = (estimates - np.stack(rows.embedding) @ query) / (
        rows.error * np.linalg.norm(query)
    )
    assert abs(errors.mean()) < 0.1 and (abs(errors) > 2.5).mean() < 0.025


def test_recall_with_varying_vector_norms_across_many_tiles(spark):
    rng = np.random.default_rng(1)
    matrix = (0.5 + rng.normal(size=(3000, 100))) * rng.lognormal(0, 0.3, (3000, 1))
    embeddings = vectors(spark, enumerate(matrix.tolist(), start=-1000))
    index = neighbours.build_index(embeddings)
    query_vectors = embeddings.where("vec_id % 20 = 0")
    assert_recall(
        neighbours.search(index, query_vectors, k=5, tile_rows=100), embeddings, 5
    )


@pytest.mark.parametrize("tile_rows", [16_384, 5], ids=["one wave", "three waves"])
def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark, tile_rows):
    embeddings = vectors(
        spark, ((n, [0.6, 0.8] if n % 3 == 0 else [0.1, -0.3]) for n in range(900))
    )
    index = neighbours.build_index(embeddings)
    query_vectors = embeddings.where("vec_id = 3")
    results = neighbours.search(index, query_vectors, k=3, tile_rows=tile_rows)
    assert values(results, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [-(2.0**127), 1.0]),
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=3)]
    embeddings = with_conflicting_columns(vectors(spark, rows))
    results = neighbours.search(
        neighbours.build_index(embeddings), embeddings.where("vec_id NOT IN (1, 2)")
    )
    assert values(results) == [(0, 1, 1, 2.0), (0, 2, 2, -(2.0**127))]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    embeddings = vectors(spark, rows)
    assert (
        values(neighbours.search(neighbours.build_index(embeddings), embeddings)) == []
    )


def test_report_meets_recall_target(spark, sample_source):
    embeddings = queries.read_table(spark, sample_source, "embeddings")
    assert_recall(queries.nearest_embeddings(spark, sample_source), embeddings, 20)
