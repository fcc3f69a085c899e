"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source, and each source gets a sampling rate: its target divided by its size.
Each document is emitted ``floor(rate)`` times, plus once more with probability equal to the
fractional part. Texts are shuffled only if there are too many sources to broadcast their rates.

Sampling a few long documents can push a small source far from its target. To limit this, several
seeds are evaluated per source using only document sizes, and the one closest to the target is kept.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.llm.documents import document_key, word_count
from ledgersieve.scaling.ordering import with_row_number
from ledgersieve.scaling.skew import join_stored_lookup
from ledgersieve.session import checkpoint, checkpoint_to_parquet

# A transform that adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def explicit_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to ``others``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), weights[name]) for name in weights
        )
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(others)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin.

    Sources are ordered by code point, with nulls last.
    """

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_row_number(
            sources_df, [F.asc_nulls_last("source")], "position"
        )
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", F.get(F.lit(list(weights)), index)
        ).drop("position")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_rate: float = 3.0,
    size: Column | None = None,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` per ``source``.

    A budget of ``share`` times the corpus size is allocated to sources by weight. Each target is
    capped at ``max_rate`` times the source size, and the excess is redistributed to the other
    sources in the same way. ``size`` is the document size expression and defaults to word count.

    Each source uses the seed in ``seeds`` whose sampled size is closest to its target, with ties
    going to the smallest seed. This biases the sampling probability of documents that make up a
    large part of their source; pass a single seed to avoid the bias.

    Null is treated as a separate source, and null texts have size 0. Sources with zero size or no
    positive weight get rate 0. Empty input returns an empty plan.
    """
    if share < 0 or max_rate <= 0 or not seeds:
        raise ValueError(
            "a mix needs a share of at least 0, a positive max_rate and a seed"
        )
    doc_size = F.coalesce(word_count() if size is None else size, F.lit(0))
    sizes_df = checkpoint_to_parquet(
        docs.select("source", document_key().alias("key"), doc_size.alias("size"))
    )
    sources_df = weighting(
        checkpoint(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    sources_df = sources_df.withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "ceiling": F.col("source_size") * float(max_rate),
        }
    )
    uncapped_target = F.col("weight") * _solve_size_per_weight(sources_df, share)
    rate = F.least(
        F.coalesce(F.try_divide(uncapped_target, "source_size"), F.lit(0.0)),
        F.lit(max_rate),
    )
    target = F.least(uncapped_target, "ceiling")
    rates_df = checkpoint(
        sources_df.withColumns({"target": target, "rate": rate}).drop("ceiling")
    )
    return checkpoint(_with_best_seed(rates_df, sizes_df, seeds))


def count_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's ``source_size`` and ``target``, and the number of ``copies``, to each row.

    Sampling hashes the source's seed with the document id, or with the text if the id is null, so
    results are identical across reruns and duplicate rows. Sources missing from the plan get zero
    copies. Existing columns with the same names are overwritten.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"), "source", document_key().alias("key")
    )
    added_cols = ("source_size", "target", "copies")
    return _with_plan(keyed_df, plan).select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_cols
        ),
        "source_size",
        "target",
        F.coalesce(_sample_copy_count(F.col("seed")), F.lit(0)).alias("copies"),
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times given by ``count_copies``."""
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("whole"))
    return count_copies(packed_df, plan).select(
        F.inline(F.array_repeat("whole", "copies"))
    )


def _sample_copy_count(seed: Column) -> Column:
    rate = F.col("rate")
    rng = KeyedRandom(F.struct(seed.cast("bigint"), "key"), seed=0)
    return (F.floor(rate) + (rng.unit("mix") < rate - F.floor(rate)).cast("int")).cast(
        "int"
    )


def _with_plan(keyed_df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan. Wrapping the join key in a struct makes it null-safe."""
    docs_df, sources_df = (
        df.withColumn("group", F.struct("source")) for df in (keyed_df, plan)
    )
    return join_stored_lookup(docs_df, sources_df.drop("source"), ["group"], ["key"])


def _with_best_seed(
    rates_df: DataFrame, sizes_df: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add the ``seed`` whose sampled size is closest to each source's target.

    All seeds are evaluated in a single aggregation, so each task emits only one row per source.
    """

    def evaluate_seed(seed: Column) -> Column:
        abs_error = F.abs(
            F.sum(F.col("size") * _sample_copy_count(seed)) - F.col("target")
        )
        return F.struct(abs_error.alias("miss"), seed.cast("bigint").alias("seed"))

    best_trial = F.array_min(F.array(*(evaluate_seed(F.lit(seed)) for seed in seeds)))
    return (
        _with_plan(sizes_df, rates_df)
        .groupBy(*rates_df.columns)
        .agg(best_trial["seed"].alias("seed"))
    )


def _solve_size_per_weight(sources_df: DataFrame, share: float) -> float:
    """Solve for the size per unit of weight after allocating capped sources their maximum.

    Each iteration runs one aggregation. The estimate can only increase, so the set of capped
    sources only grows.
    """
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight > F.col("ceiling")
        total_size, capped_size, uncapped_weight = sources_df.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        estimate = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = estimate
