"""Cluster vendors by purchase order patterns to find outliers within each peer group."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.flags import is_just_under_limit
from ledgersieve.session import checkpoint, run_concurrently
from ledgersieve.thresholds import DEFAULT_SEED, DEFAULTS, Thresholds

FEATURES = ("log_orders", "log_mean_amount", "under_limit_share", "unreceived_share")

# A single k-means run can converge to a poor local optimum; the best of several rarely does.
_RESTARTS = 3
# A run converges when no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.02


def vendor_peer_groups(
    orders: DataFrame,
    receipts: DataFrame,
    thresholds: Thresholds = DEFAULTS,
    n_clusters: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each vendor's ``peer_group`` (the group's minimum id) and distance to its mean."""
    features = checkpoint(build_vendor_features(orders, receipts, thresholds))
    points = _standardize_features(features)
    centroids = (
        [[0.0] * len(FEATURES)]
        if features.isEmpty()
        else _fit_centroids(points, n_clusters, seed)
    )
    while True:
        assignments, centroids = _assign_clusters(points, centroids)
        if len(centroids) >= n_clusters:
            break
        # k-means may leave a cluster empty. Reseed it with the vendor furthest from any centroid.
        furthest = assignments.orderBy(
            F.desc("nearest.squared_distance"), "vendor_id"
        ).first()
        if furthest is None or furthest.nearest.squared_distance == 0:
            break
        centroids.append([furthest[name] for name in FEATURES])
    return assignments.select("vendor_id", "order_count", "peer_group", "distance")


def build_vendor_features(
    orders: DataFrame, receipts: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute ``order_count`` and ``FEATURES`` per vendor from orders with a positive amount."""
    received = receipts.select("po_id", F.lit(True).alias("received")).distinct()
    order_count = F.count("*")
    expressions = (
        F.ln(order_count),
        F.ln((F.sum("po_amount") / order_count).cast("double")),
        F.count_if(is_just_under_limit("po_amount", thresholds)) / order_count,
        F.count_if(F.isnull("received")) / order_count,
    )
    features = (
        expression.alias(name) for name, expression in zip(FEATURES, expressions)
    )
    return (
        orders.filter("vendor_id IS NOT NULL AND po_amount > 0")
        .join(received, "po_id", "left")
        .groupBy("vendor_id")
        .agg(order_count.alias("order_count"), *features)
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Convert each feature to a z-score, or 0 if the feature is constant."""
    stats = features.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()
    return features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
        }
    )


def _fit_centroids(points: DataFrame, n_clusters: int, seed: int) -> list[list[float]]:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        points
    )
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = partial(KMeans, k=n_clusters, tol=_TOLERANCE, solver="row")
    runs = {
        f"run {run}": partial(kmeans(seed=seed + run).fit, vectors)
        for run in range(_RESTARTS)
    }
    models = run_concurrently(points.sparkSession, runs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _assign_clusters(
    points: DataFrame, centroids: list[list[float]]
) -> tuple[DataFrame, list[list[float]]]:
    """Assign vendors to their nearest centroid. Also return the centroids of non-empty clusters."""
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("squared_distance"),
            F.lit(index).alias("centre"),
        )
        for index, centroid in enumerate(centroids)
    )
    assignments = points.withColumn("nearest", F.array_min(F.array(*candidates)))
    cluster_stats = sorted(
        assignments.groupBy("nearest.centre")
        .agg(F.min("vendor_id"), *map(F.avg, FEATURES))
        .collect()
    )
    peer_group = F.lit(None).cast("bigint")
    distance = F.lit(None).cast("double")
    for index, min_vendor_id, *mean in cluster_stats:
        in_cluster = F.col("nearest.centre") == index
        peer_group = F.when(in_cluster, min_vendor_id).otherwise(peer_group)
        distance = F.when(in_cluster, F.sqrt(_squared_distance(mean))).otherwise(
            distance
        )
    labelled = assignments.withColumns({"peer_group": peer_group, "distance": distance})
    return labelled, [centroids[index] for index, *_ in cluster_stats]


def _squared_distance(centroid: list[float]) -> Column:
    deltas = (f"({name} - ({value!r}D))" for name, value in zip(FEATURES, centroid))
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
