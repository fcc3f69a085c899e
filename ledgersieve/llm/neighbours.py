"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

Each vector is centred, rotated and quantized to its sign bits plus two scalars: a scale that makes
the inner product with the signs an unbiased estimate, and an error bound (RaBitQ, Gao and Long,
SIGMOD 2024). Search estimates a score for every candidate, and computes exact scores only for those
whose upper bound reaches the current top k. The index and queries are cogrouped into tiles of
bounded size.

Shards are searched in rounds of increasing size, and each query's k-th best neighbour so far is its
pruning threshold for the next round. The rows shuffled to rank a query therefore grow
logarithmically with the index size instead of linearly with the number of shards.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgersieve.session import checkpoint, get_shuffle_partitions

# Limits the size of the rotation matrix, which every task holds in memory.
MAX_DIMENSIONS = 4096

_MIN_SHARDS = 16
_ROUND_GROWTH_FACTOR = 8
_NO_SCORE_THRESHOLD = {"bar_score": -math.inf, "bar_id": 0}
_QUERY_BATCH_SIZE = 128
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


class Quantizer(NamedTuple):
    """The centroid of the indexed vectors and a rotation with one output dimension per code bit."""

    center: np.ndarray
    rotation: np.ndarray


class BitIndex(NamedTuple):
    """A binary-quantized vector index.

    Holds ``size`` checkpointed rows of ``vec_id``, ``embedding``, ``code``, ``scale`` and ``error``.
    """

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(vectors: DataFrame, code_bits: int = 256, seed: int = 0) -> BitIndex:
    """Quantize each valid ``embedding`` to ``code_bits`` bits, or one per dimension if larger.

    Rows are dropped if ``vec_id`` is null, or if the vector is null, is all zeros, contains a null
    or non-finite value, or does not have the most common dimension. Ids are deduplicated, keeping
    the lexicographically smallest vector. Other columns are ignored, and empty input returns an
    empty index.
    """
    valid_df = checkpoint(_clean_vectors(vectors))
    length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimensions, num_vectors = length_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    if max(dimensions, code_bits) > MAX_DIMENSIONS:
        raise ValueError(f"vectors and codes may have at most {MAX_DIMENSIONS} entries")
    valid_df = valid_df.filter(F.size("embedding") == dimensions)
    means = dict(
        valid_df.select(F.posexplode("embedding")).groupBy("pos").avg("col").collect()
    )
    center = np.array([means.get(position, 0.0) for position in range(dimensions)])
    num_bits = 8 * math.ceil(max(code_bits, dimensions) / 8)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )
    quantizer = Quantizer(center, (q * np.sign(np.diag(r))).T.astype(np.float32))
    schema = f"{valid_df.schema.toDDL()}, code binary, scale double, error double"
    encoded_df = valid_df.mapInArrow(partial(_encode, quantizer=quantizer), schema)
    return BitIndex(checkpoint(encoded_df), num_vectors, quantizer)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. Queries that ``build_index`` would
    drop return no results, and a query never matches its own id. The output has ``query_id``,
    ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision. Ties go to the
    smaller id. If there are fewer than ``k`` candidates, all are returned, which may be no rows.

    A candidate is pruned only if its estimate is more than ``confidence`` standard errors below the
    threshold. Each task holds about ``tile_rows`` vectors and as many queries.
    """
    quantizer = index.quantizer
    queries = checkpoint(
        _clean_vectors(queries).filter(F.size("embedding") == len(quantizer.center))
    )
    num_shards = max(_MIN_SHARDS, math.ceil(index.size / tile_rows))
    num_blocks = max(1, math.ceil(queries.count() / tile_rows))
    index_df = index.rows.withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(range(num_blocks)),
        }
    )
    search_tile = partial(_search_tile, quantizer=quantizer, k=k, confidence=confidence)

    def search_shards(shard_ids: range, query_df: DataFrame) -> DataFrame:
        shards_df = index_df.filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        query_df = query_df.withColumns(
            {
                "shard": _explode_partition_ids(shard_ids),
                "block": _hash_partition_id(num_blocks),
            }
        )
        tiles = _group_by_tile(shards_df).cogroup(_group_by_tile(query_df))
        return tiles.applyInArrow(
            lambda shard, block: search_tile(shard, block), _NEIGHBOURS_SCHEMA
        )

    shard_ids = range(_MIN_SHARDS)
    initial_queries_df = queries.withColumns(
        {name: F.lit(value) for name, value in _NO_SCORE_THRESHOLD.items()}
    )
    top_k_df = _select_top_k(search_shards(shard_ids, initial_queries_df), k)
    while shard_ids := range(
        shard_ids.stop, min(shard_ids.stop * _ROUND_GROWTH_FACTOR, num_shards)
    ):
        top_k_df = checkpoint(top_k_df)
        thresholds_df = top_k_df.filter(F.col("rank") == k).select(
            "query_id", "score", "vec_id"
        )
        round_queries_df = queries.join(
            thresholds_df.toDF("vec_id", *_NO_SCORE_THRESHOLD), "vec_id", "left"
        ).fillna(_NO_SCORE_THRESHOLD)
        top_k_df = _select_top_k(
            top_k_df.drop("rank").union(search_shards(shard_ids, round_queries_df)), k
        )
    return top_k_df


def _group_by_tile(rows: DataFrame) -> GroupedData:
    """Group rows by tile, using an explicit partition count.

    Tiles are compute-heavy for their size, so Spark must not coalesce small partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartition(num_partitions, "shard", "block").groupBy("shard", "block")


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return (
        vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1])))


def _to_matrix(embeddings: pa.ListArray, quantizer: Quantizer) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, len(quantizer.center))


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors, which fit safely in float32, and the L2 norms. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors / np.where(norms, norms, 1)[:, None]).astype(np.float32), norms


def _encode(
    batches: Iterable[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    num_bits = quantizer.rotation.shape[1]
    for batch in batches:
        unit_vectors, norms = _normalize_vectors(
            _to_matrix(batch["embedding"], quantizer) - quantizer.center
        )
        rotated = unit_vectors @ quantizer.rotation
        # Cosine similarity between a unit vector and its signs, always at least 1 / sqrt(num_bits).
        cosine = np.maximum(
            np.abs(rotated).sum(axis=1, dtype=np.float64), 1
        ) / math.sqrt(num_bits)
        error = norms * np.sqrt(np.maximum(1 - cosine**2, 0) / (num_bits - 1)) / cosine
        codes = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
        columns = [*batch.columns, codes, norms / (cosine * math.sqrt(num_bits)), error]
        yield pa.record_batch(columns, [*batch.column_names, "code", "scale", "error"])


def _search_tile(
    rows: pa.Table, queries: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    vec_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"].combine_chunks(), quantizer)
    query_vectors = _to_matrix(queries["embedding"].combine_chunks(), quantizer).astype(
        np.float64
    )
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8)
    signs = (
        np.unpackbits(codes).reshape(-1, quantizer.rotation.shape[1]) * np.float32(2)
        - 1
    )
    scale = rows["scale"].to_numpy()
    error_margin = confidence * rows["error"].to_numpy()
    threshold_scores, threshold_ids = (
        queries[name].to_numpy() for name in _NO_SCORE_THRESHOLD
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        unit_vectors, norms = _normalize_vectors(
            query_vectors[start : start + _QUERY_BATCH_SIZE]
        )
        batch_sign_products = unit_vectors @ quantizer.rotation @ signs.T
        for i, (norm, sign_products) in enumerate(
            zip(norms, batch_sign_products), start
        ):
            query = query_vectors[i]
            threshold = threshold_scores[i]
            upper_bounds = query @ quantizer.center + norm * (
                sign_products * scale + error_margin
            )
            candidates = np.flatnonzero(
                (vec_ids != query_ids[i]) & ~(upper_bounds < threshold)
            )
            shortlist = candidates[
                _select_rerank_candidates(
                    upper_bounds[candidates], vectors, candidates, query, k
                )
            ]
            scores = _inner_products(vectors[shortlist], query)
            passes_threshold = (scores > threshold) | (
                (scores == threshold) & (vec_ids[shortlist] < threshold_ids[i])
            )
            top_k = np.lexsort((vec_ids[shortlist], -scores))[
                : min(k, passes_threshold.sum())
            ]
            results.append(
                (
                    np.full(len(top_k), query_ids[i]),
                    vec_ids[shortlist[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_rerank_candidates(
    upper_bounds: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    query: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a boolean mask of the candidates to rerank by exact score.

    Selects the top ``k`` by upper bound, plus any whose bound reaches the lowest exact score among
    those ``k``.
    """
    if len(upper_bounds) <= k:
        return np.ones(len(upper_bounds), bool)
    top_k = np.argpartition(upper_bounds, -k)[-k:]
    min_score = _inner_products(vectors[rows[top_k]], query).min()
    return ~(upper_bounds < min(min_score, upper_bounds[top_k].min()))


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products, summing left to right so equal vectors score equally in every task."""
    return np.cumsum(vectors * query, axis=1)[:, -1]
