"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008): outliers take fewer random splits to isolate.

Each tree is fitted in its own task on a small sample. The forest, whose size depends only on the
hyperparameters, is then serialized with the tasks that score all rows in Arrow batches.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.functions.flags import holds, is_self_approved
from ledgersieve.session import checkpoint
from ledgersieve.thresholds import DEFAULT_SEED

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Oversample by this many standard deviations so that every tree gets a full sample.
_OVERSAMPLING_STDDEVS = 8
_TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, depth array<double>"
)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. Node i has children 2i and 2i + 1.

    ``depth`` holds each leaf's path length, normalized by the average for the tree's sample size.
    """

    feature: np.ndarray
    threshold: np.ndarray
    depth: np.ndarray

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score in (0, 1] for each row of ``points``."""
        n_leaves = self.depth.shape[1]
        values = points.ravel()
        row_starts = np.arange(len(points)) * points.shape[1]
        total_depth = np.zeros(len(points))
        for feature, threshold, depth in zip(self.feature, self.threshold, self.depth):
            node = np.ones(len(points), dtype=np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (values[row_starts + feature[node]] > threshold[node])
            total_depth += depth[node - n_leaves]
        return np.exp2(-total_depth / len(self.depth))


def journal_outlier_scores(entries: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute ``outlier_score`` per entry from amount, hour, weekday, source and self-approval."""
    amount = F.col("amount").cast("double")
    features = {
        "size": F.signum(amount) * F.log1p(F.abs(amount)),
        "hour": F.hour("je_datetime"),
        "weekday": F.weekday("je_datetime"),
        "is_manual": holds(F.col("source") == "Manual"),
        "is_self_approved": is_self_approved(),
    }
    return outlier_scores(
        entries.withColumns(features), "je_id", list(features), seed=seed
    )


def outlier_scores(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``key`` and ``outlier_score``, which is null if any feature is null.

    Rows that share a key must be exact duplicates.
    """
    feature_columns = (F.col(name).cast("double") for name in features)
    df = checkpoint(df.select(key, *feature_columns).distinct())
    forest = fit_forest(
        df.dropna(subset=features), key, features, n_trees, sample_size, seed
    )
    if forest is None:
        return df.select(key, F.lit(None).cast("double").alias("outlier_score"))

    @F.pandas_udf("double")
    def score(batch: pd.DataFrame) -> pd.Series:
        points = batch.to_numpy(dtype=float)
        return pd.Series(forest.score(points)).mask(np.isnan(points).any(axis=1))

    return df.select(key, score(F.struct(*features)).alias("outlier_score"))


def fit_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    n_trees: int,
    sample_size: int,
    seed: int,
) -> Forest | None:
    """Fit a forest on hash-based samples of a deduplicated ``df``. Return None if it is empty.

    Rows are placed on a hash ring, and each tree samples from its own arc. On a large table the
    arcs are short and nearly all rows are filtered out at the scan; on a small one they overlap.
    """
    row_count = df.count()
    if row_count == 0:
        return None
    rows_per_arc = (math.sqrt(sample_size) + _OVERSAMPLING_STDDEVS / 2) ** 2
    arc_length = n_trees * min(1.0, rows_per_arc / row_count)
    ring_position = KeyedRandom(key, seed).unit("place") * n_trees
    first_tree = F.floor(ring_position - arc_length) + 1
    last_tree = F.floor(ring_position)
    candidates = (
        df.where(first_tree <= last_tree)
        .withColumn("_tree", F.explode(F.sequence(first_tree, last_tree)))
        .withColumn("_tree", F.pmod("_tree", n_trees).cast("int"))
        .withColumn("_ticket", KeyedRandom(F.struct(key, "_tree"), seed).bits("ticket"))
        .repartition(
            min(n_trees, df.sparkSession.sparkContext.defaultParallelism), "_tree"
        )
    )

    def fit_tree(group: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(group["_tree"].iloc[0])
        sample = group.sort_values("_ticket")[list(features)].head(sample_size)
        rng = np.random.default_rng([seed % 2**64, tree_id])
        return pd.DataFrame([(tree_id, *_grow_tree(sample.to_numpy(dtype=float), rng))])

    trees = sorted(
        candidates.groupBy("_tree").applyInPandas(fit_tree, _TREE_SCHEMA).collect()
    )
    _, *tree_fields = zip(*trees)
    return Forest(*map(np.array, tree_fields))


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    if size <= 2:
        return max(size - 1.0, 0.0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def _grow_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    height = math.ceil(math.log2(len(sample)))
    n_leaves = 2**height
    # Unsplit nodes keep an infinite threshold, which routes every point to the left child.
    feature = np.zeros(n_leaves, dtype=np.int32)
    threshold = np.full(n_leaves, np.inf)
    depth = np.ones(n_leaves)
    stack = [(1, 0, sample)] if height else []
    while stack:
        node, level, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if level == height or len(splittable) == 0:
            path_length = level + average_path_length(len(points))
            depth[(node << (height - level)) - n_leaves] = (
                path_length / average_path_length(len(sample))
            )
            continue
        column = feature[node] = splittable[rng.integers(len(splittable))]
        split_value = rng.uniform(low[column], high[column])
        threshold[node] = min(split_value, np.nextafter(high[column], -np.inf))
        goes_right = points[:, column] > threshold[node]
        stack.append((2 * node, level + 1, points[~goes_right]))
        stack.append((2 * node + 1, level + 1, points[goes_right]))
    return feature, threshold, depth
