"""Pack documents into training batches using length buckets that minimize padding.

Each sequence is padded to its bucket's upper bound. The bounds are chosen by dynamic programming
over the length histogram, and each bucket is split into batches that fill the token budget. Texts
are tokenized once, and the tokens are shuffled once.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.llm.tokens import Vocabulary, tokenize
from ledgersieve.session import get_shuffle_partitions, checkpoint_to_parquet

_BUCKET_SCHEMA = (
    "struct<padded_length: int, capacity: int, first_shard: bigint, shards: bigint>"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 16_384,
    shard_batches: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Assign each sequence from ``tokenize`` a ``batch_id``, ``slot`` and ``padded_length``.

    Sequences in a batch have the same padded length and total at most ``batch_tokens``, including
    padding. Regardless of its size, each bucket is hash-partitioned into shards of about
    ``shard_batches`` batches. Only the last batch of a shard may be partial.

    No tokens are dropped: long texts span several sequences, a null or empty text yields one token,
    and duplicate rows are packed once per occurrence. Other columns are dropped. Empty input
    returns an empty DataFrame.
    """
    if not (1 <= max_length <= batch_tokens and buckets >= 1 and shard_batches >= 1):
        raise ValueError(
            "all sizes must be positive, and a batch must hold the longest sequence"
        )
    sequences = checkpoint_to_parquet(tokenize(docs, vocabulary, max_length))
    histogram = dict(sequences.groupBy("length").count().collect())
    bucket = _assign_bucket(
        histogram,
        optimal_bucket_bounds(histogram, buckets),
        batch_tokens,
        shard_batches,
    )
    key_cols = ["doc_id", "copy", "start", "token_ids"]
    rng = KeyedRandom(F.struct(*key_cols), seed)
    shard = (F.col("first_shard") + F.pmod(rng.bits("shard"), "shards")).cast("int")
    row_index = (
        F.row_number().over(Window.partitionBy("shard").orderBy("draw", *key_cols)) - 1
    )
    return (
        sequences.select("*", F.inline(F.array(bucket)))
        .withColumns({"shard": shard, "draw": rng.bits("turn")})
        # Shards are similar in size, so round-robin assignment balances better than hashing.
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "shard")
        .withColumn("turn", row_index)
        .select(
            F.expr("shiftleft(bigint(shard), 32) + turn div capacity").alias(
                "batch_id"
            ),
            (F.col("turn") % F.col("capacity")).alias("slot"),
            "padded_length",
            *sequences.columns,
        )
    )


def build_padded_batches(packed_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per batch, with ``doc_ids``, ``lengths`` and padded ``token_ids`` by slot.

    ``np.frombuffer(token_ids, vocabulary.dtype).reshape(-1, padded_length)`` is the model's input.
    """
    pad_token = np.array(vocabulary.end_of_text, vocabulary.dtype).tobytes()
    padded = F.rpad(
        "token_ids", F.col("padded_length") * len(pad_token), F.lit(pad_token)
    )
    slots = F.sort_array(F.collect_list(F.struct("slot", "doc_id", "length")))
    batches = packed_df.withColumn("token_ids", padded).groupBy(
        "batch_id", "padded_length"
    )
    return batches.agg(
        slots["doc_id"].alias("doc_ids"),
        slots["length"].alias("lengths"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY slot)").alias("token_ids"),
    )


def optimal_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending upper bounds that minimize padding for ``histogram``.

    An optimal bound is always an observed length. Ties are broken in favor of the lower bound.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[n] is the minimum padded size of the n shortest lengths for the current bucket count.
    cost = cum_counts * [0, *lengths]
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        splits = np.zeros_like(cost)
        next_cost = cost.copy()
        for end, bound in enumerate(lengths, start=1):
            totals = cost[:end] + (cum_counts[end] - cum_counts[:end]) * bound
            splits[end], next_cost[end] = totals.argmin(), totals.min()
        cost = next_cost
        backpointers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _assign_bucket(
    histogram: Mapping[int, int],
    bounds: list[int],
    batch_tokens: int,
    shard_batches: int,
) -> Column:
    """Map ``length`` to its bucket: the upper bound, sequences per batch and shard range."""
    cases, first_shard = [], 0
    for lower, upper in pairwise([0, *bounds]):
        n_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        capacity = batch_tokens // upper
        n_shards = math.ceil(n_sequences / (capacity * shard_batches))
        bucket = F.struct(*map(F.lit, (upper, capacity, first_shard, n_shards))).cast(
            _BUCKET_SCHEMA
        )
        cases.append(F.when(F.col("length") <= upper, bucket))
        first_shard += n_shards
    return F.coalesce(*cases, F.lit(None).cast(_BUCKET_SCHEMA))
