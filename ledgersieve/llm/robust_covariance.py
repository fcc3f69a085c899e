"""Fit minimum covariance determinant (MCD) estimates for many cohorts at once, without sampling.

A concentration step (Rousseeuw and Van Driessen, Technometrics 1999) selects the vectors nearest to
the current estimate and uses their mean and covariance as the next one. This implementation avoids
a global sort: each block sums its moments into narrow distance bins (shells), Spark aggregates the
partial sums, and each cohort selects shells in order of increasing distance. Duplicate vectors are
collapsed into one weighted vector, no task has to hold all of a cohort's vectors, and the estimates
remain in a DataFrame.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.scaling.skew import join_stored_lookup
from ledgersieve.session import checkpoint

_VECTORS_PER_BLOCK = 2048
_SHELLS_PER_DOUBLING = 8
# The fit has converged once no cohort's log-determinant changes by more than this.
_TOLERANCE = 0.05
_ESTIMATE_SCHEMA = (
    "struct<log_determinant: double, center: array<double>, axes: array<double>, "
    "variances: array<double>>"
)


def fit_mcd(
    vectors: DataFrame,
    dimensions: int,
    support: float = 0.6,
    min_rows: int = 100,
    ridge: float = 1e-6,
    max_iterations: int = 20,
) -> DataFrame:
    """Fit an ``estimate`` for each ``cohort`` with at least ``min_rows`` ``vector`` rows.

    An estimate holds the ``center``, principal ``axes`` and ``variances`` of the ``support``
    fraction of the cohort with the smallest determinant found, with a consistency correction for
    normally distributed data. ``ridge`` is added to every variance because a feature may be
    constant across most of a cohort. The fit is initialized from both the empirical covariance and
    a spherical covariance, and the better result is returned.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    blocks = checkpoint(build_weighted_blocks(vectors, min_rows))
    run_step = partial(_run_concentration_step, dimensions=dimensions, ridge=ridge)
    unfitted_df = blocks.withColumn(
        "estimates", F.array(F.lit(None).cast(_ESTIMATE_SCHEMA))
    )
    empirical = F.col("estimates")[0]
    spherical = empirical.withField("variances", F.array_repeat(F.lit(1.0), dimensions))
    fits = run_step(unfitted_df, share=1.0).withColumn(
        "estimates", F.array(empirical, spherical)
    )
    for _ in range(max_iterations):
        fits = run_step(
            join_stored_lookup(blocks, fits, ["cohort"], ["block"]), share=support
        )
        if fits.filter(F.col("change") > _TOLERANCE).isEmpty():
            break
    correction = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    best = F.array_min("estimates")
    variances = F.transform(
        best["variances"], lambda var: (var - ridge) * correction + ridge
    )
    return fits.select(
        "cohort", best.withField("variances", variances).alias("estimate")
    )


def build_weighted_blocks(vectors: DataFrame, min_rows: int) -> DataFrame:
    """Hash distinct vectors into small blocks, for each cohort with at least ``min_rows`` rows.

    Each ``block`` has a flat ``values`` array in which every vector is prefixed by its row count.
    """
    cohort_sizes = checkpoint(
        vectors.groupBy("cohort").count().filter(F.col("count") >= min_rows)
    )
    weighted_df = vectors.groupBy("cohort", "vector").agg(
        F.count("*").cast("double").alias("weight")
    )
    block_id = F.pmod(F.xxhash64("vector"), F.ceil(F.col("count") / _VECTORS_PER_BLOCK))
    block_vectors = F.sort_array(
        F.collect_list(F.array_prepend("vector", F.col("weight")))
    )
    return (
        join_stored_lookup(weighted_df, cohort_sizes, ["cohort"], ["vector"], "inner")
        .groupBy("cohort", block_id.alias("block"))
        .agg(F.flatten(block_vectors).alias("values"))
    )


def squared_distance(
    vector: Column, estimate: Column, dimensions: int, noise_variance: Column
) -> Column:
    """Return the squared Mahalanobis distance of a vector with per-element ``noise_variance``."""
    centered = [
        vector[index] - estimate["center"][index] for index in range(dimensions)
    ]

    def compute_axis_term(axis: int) -> Column:
        weights = (
            estimate["axes"][axis * dimensions + index] for index in range(dimensions)
        )
        projection = reduce(
            add, (weight * value for weight, value in zip(weights, centered))
        )
        return F.pow(projection, 2) / (estimate["variances"][axis] + noise_variance)

    return reduce(add, map(compute_axis_term, range(dimensions)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at a positive ``value``."""
    half = value / 2
    shapes = (degrees / 2 for degrees in range(2 - dof % 2, dof, 2))
    terms = (
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )
    return (math.erf(math.sqrt(half)) if dof % 2 else -math.expm1(-half)) - sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _run_concentration_step(
    blocks: DataFrame, share: float, dimensions: int, ridge: float
) -> DataFrame:
    """Update each cohort's ``estimates`` once and report its largest log-determinant ``change``."""
    moment_indices = range((dimensions + 1) * (dimensions + 2) // 2)
    moment_sums = F.array(*(F.sum(F.col("moments")[index]) for index in moment_indices))
    return checkpoint(
        blocks.select("cohort", "values", "estimates")
        .mapInArrow(
            partial(_compute_shell_moments, dimensions=dimensions),
            "cohort bigint, start bigint, before double, shell bigint, moments array<double>",
        )
        .groupBy("cohort", "start", "before", "shell")
        .agg(moment_sums.alias("moments"))
        .groupBy("cohort")
        .applyInArrow(
            lambda shells: _update_estimates(shells, share, dimensions, ridge),
            f"cohort bigint, estimates array<{_ESTIMATE_SCHEMA}>, change double",
        )
    )


def _compute_shell_moments(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted count, sums and cross products per block, estimate and shell."""
    rows, columns = np.triu_indices(dimensions + 1)
    for batch in batches:
        for cohort, values, estimates in zip(*batch.columns):
            weights, vectors = np.hsplit(
                values.values.to_numpy().reshape(-1, 1 + dimensions), [1]
            )
            augmented = np.column_stack([np.ones(len(vectors)), vectors])
            products = weights * augmented[:, rows] * augmented[:, columns]
            for init_id, estimate in enumerate(estimates.as_py()):
                shell_ids = _assign_shells(vectors, estimate)
                order = np.argsort(shell_ids, kind="stable")
                shells, offsets = np.unique(shell_ids[order], return_index=True)
                prev_log_det = estimate["log_determinant"] if estimate else math.inf
                yield pa.record_batch(
                    {
                        "cohort": pa.repeat(cohort, len(shells)),
                        "start": pa.repeat(init_id, len(shells)),
                        "before": pa.repeat(prev_log_det, len(shells)),
                        "shell": shells,
                        "moments": list(np.add.reduceat(products[order], offsets)),
                    }
                )


def _assign_shells(vectors: np.ndarray, estimate: dict | None) -> np.ndarray:
    if estimate is None:
        return np.zeros(len(vectors), np.int64)
    axes = np.reshape(estimate["axes"], (-1, vectors.shape[1]))
    distance_sq = (
        ((vectors - estimate["center"]) @ axes.T) ** 2 / estimate["variances"]
    ).sum(axis=1)
    return np.floor(_SHELLS_PER_DOUBLING * np.log2(distance_sq + 1e-12)).astype(
        np.int64
    )


def _update_estimates(
    shells: pa.Table, share: float, dimensions: int, ridge: float
) -> pa.Table:
    """Compute the mean and covariance of the ``share`` fraction of a cohort nearest each estimate.

    The boundary shell gets a fractional weight.
    """
    shells = shells.sort_by("shell")
    init_ids = shells["start"].to_numpy()
    prev_log_dets = shells["before"].to_numpy()
    moments = np.stack(shells["moments"].to_numpy())
    estimates, max_change = [], 0.0
    for mask in (init_ids == init_id for init_id in np.unique(init_ids)):
        counts = moments[mask, 0]
        weights = np.clip(
            (share * counts.sum() - np.cumsum(counts) + counts) / counts, 0, 1
        )
        means = np.zeros((dimensions + 1, dimensions + 1))
        means[np.triu_indices(dimensions + 1)] = (
            weights @ moments[mask] / (weights @ counts)
        )
        center = means[0, 1:]
        variances, axes = np.linalg.eigh(
            means[1:, 1:] - np.outer(center, center), UPLO="U"
        )
        variances = np.maximum(variances, 0) + ridge
        log_determinant = float(np.log(variances).sum())
        max_change = max(max_change, abs(prev_log_dets[mask][0] - log_determinant))
        estimates.append(
            {
                "log_determinant": log_determinant,
                "center": center,
                "axes": axes.T.ravel(),
                "variances": variances,
            }
        )
    array_fields = dict.fromkeys(
        ("center", "axes", "variances"), pa.list_(pa.float64())
    )
    estimate_type = pa.struct({"log_determinant": pa.float64(), **array_fields})
    estimates_array = pa.array([estimates], pa.list_(estimate_type))
    return pa.table(
        {
            "cohort": shells["cohort"][:1],
            "estimates": estimates_array,
            "change": [max_change],
        }
    )
