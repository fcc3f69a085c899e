"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Two documents match if their 64-bit fingerprints are within a small Hamming distance. A covering
family of bit masks (Pagh, SODA 2016) guarantees that every such pair collides under at least one
mask, so there are no false negatives. Fingerprints are deduplicated before the search, and
oversized buckets are split recursively on their remaining bits, so no pairwise comparison runs
over more than ``max_bucket`` fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgersieve.functions.rows import union_all
from ledgersieve.llm.documents import document_key, map_texts, shingles
from ledgersieve.scaling.graphs import connected_components
from ledgersieve.scaling.skew import join_lookup, with_group_aggregates
from ledgersieve.session import checkpoint, checkpoint_to_parquet

MAX_BUCKET_SIZE = 512

_BITS = 64
_HASH_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash: a bit is set if over half of the XXH64 shingle hashes have it set.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than
    ``shingle_words`` is treated as a single shingle. Null text or text with no words returns 0.
    """
    return map_texts(
        text,
        lambda: partial(_compute_fingerprint, shingle_words=shingle_words),
        "bigint",
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Label each document with its connected component of near-duplicates.

    Returns only ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id), with
    one row per input row, including duplicates. Texts with no words share fingerprint 0 and are
    matched as usual. Null ids fall back to ``document_key``. Empty input gives an empty result.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    labels = clusters.select("fingerprint", F.col("keeper.key").alias("component_id"))
    labelled = join_lookup(fingerprints, labels, ["fingerprint"], ["identity"], "inner")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each of the ``simhash_components``.

    Ties are broken by the text hash, then by the remaining columns cast to a string.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = clusters.filter("identity = keeper").select("identity.*")
    tie_break = F.struct("*").dropFields("text").cast("string")
    return (
        docs.select(
            *_row_key_columns(),
            F.struct("*").alias("row"),
            tie_break.alias("tie_break")
        )
        .groupBy(*canonical_keys.columns)
        .agg(F.min_by("row", "tie_break").alias("row"))
        .join(canonical_keys, canonical_keys.columns, "left_semi")
        .select("row.*")
    )


def covering_masks(max_distance: int, fixed: int = 0) -> list[int]:
    """Build a covering family of signed masks that all include the ``fixed`` bits.

    For any ``max_distance`` free bits, at least one mask excludes them all. Each free bit is
    assigned a non-zero binary vector of length ``max_distance + 1``, and each such vector defines a
    mask of the bits not orthogonal to it. The vectors of ``max_distance`` bits cannot span the
    whole space, so some vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-1 << (_BITS - 1)]
    free_bits = [value for value in bit_values if not value & fixed]
    assignments = [
        (value, vectors[index % len(vectors)]) for index, value in enumerate(free_bits)
    ]
    return [
        fixed
        + sum(
            value
            for value, assigned in assignments
            if (assigned & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build ``src``/``dst`` edges between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of matching pairs.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of max_bucket"
        )
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks, buckets = [0], []
    while masks:
        refined_masks = F.array(
            *(_bigint_array_lit(covering_masks(max_distance, mask)) for mask in masks)
        )
        row_masks = F.element_at(
            F.map_from_arrays(_bigint_array_lit(masks), refined_masks), F.col("mask")
        )
        entries = pending.select("fingerprint", F.explode(row_masks).alias("mask"))
        if buckets:
            # Different parent masks can produce the same refined mask.
            entries = entries.distinct()
        entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
        with_sizes = with_group_aggregates(
            entries, ["mask", "bits"], F.count("*").alias("size")
        )
        candidates = checkpoint(with_sizes.filter("size > 1"))
        pending = candidates.filter(F.col("size") > max_bucket)
        buckets.append(candidates.filter(F.col("size") <= max_bucket))
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    members = F.collect_list("fingerprint").alias("members")
    return (
        union_all(level.groupBy("mask", "bits").agg(members) for level in buckets)
        .select("members")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "src bigint, dst bigint",
        )
    )


def _row_key_columns() -> list[Column]:
    return [document_key().alias("key"), F.xxhash64("text").alias("wording")]


def _bigint_array_lit(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and a cluster table with one row per fingerprint.

    The latter holds the minimum row key per fingerprint (``identity``) and component (``keeper``).
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = checkpoint_to_parquet(
        docs.select(
            "doc_id", F.struct(*_row_key_columns()).alias("identity"), fingerprint
        )
    )
    distinct = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    components = connected_components(build_fingerprint_edges(distinct, max_distance))
    matched = checkpoint_to_parquet(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = matched.groupBy("component").agg(F.min("identity").alias("keeper"))
    canonical_keys = join_lookup(
        matched, min_keys, ["component"], ["fingerprint"]
    ).select("fingerprint", "keeper")
    clusters = distinct.join(canonical_keys, "fingerprint", "left")
    return fingerprints, checkpoint_to_parquet(
        clusters.withColumn("keeper", F.coalesce("keeper", "identity"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_bytes = map(b" ".join, shingles(words, min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingle_bytes, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within each bucket and emit a spanning forest instead of every match."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in count(1):
            left = left[left + offset < bucket_end[left]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            _union_sets(roots, node_indices[matches], node_indices[matches + offset])
        is_child = nodes != nodes[roots]
        yield pa.record_batch({"src": nodes[is_child], "dst": nodes[roots[is_child]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so ``roots`` maps every node to its set's minimum member."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
