"""Connected and strongly connected components of a graph with bigint ``src`` and ``dst`` columns.

Both algorithms shrink the graph with joins and aggregations until no edges remain, and truncate
lineage after each iteration. Small and large graphs use the same code path.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.scaling.sizing import estimate_size_bytes
from ledgersieve.scaling.skew import semi_join_keys
from ledgersieve.session import checkpoint, checkpoint_to_parquet

_MAX_SIZE_ESTIMATE = 2**512


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge other than a self-loop.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours.
    This removes a constant fraction of the nodes, even on a path graph (Bögeholz et al., ICDE 2020).
    Each hash seed is used for two iterations, which is enough to contract a star of any size.
    """
    edges = _save(edges.filter("src != dst"))
    label_history = []
    for iteration in count():
        endpoints = F.array("src", "dst")
        neighbours = edges.withColumn("node", F.explode(endpoints)).withColumn(
            "other", F.explode(endpoints)
        )
        labels = _save(
            neighbours.groupBy("node").agg(
                _min_by_priority("other", iteration // 2).alias("label")
            )
        )
        label_history.append(labels)
        edges = _save(
            _label_endpoints(edges, labels)
            .filter("src_label != dst_label")
            .select(
                F.least("src_label", "dst_label").alias("src"),
                F.greatest("src_label", "dst_label").alias("dst"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break
    return reduce(_compose_labels, reversed(label_history)).withColumnRenamed(
        "label", "component"
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node on a directed cycle.

    Other nodes are either singleton components or omitted. Each iteration labels a node with its
    lowest-hash upstream and downstream nodes. If the two are equal they identify its component,
    and an edge between different labels cannot be part of a cycle (based on Slota, Rajamanickam
    and Madduri, IPDPS 2014).
    """
    edges = edges.filter("src != dst").select("src", "dst")
    components = [edges.limit(0).toDF("node", "component")]
    for iteration in count():
        edges = _save(_trim_dangling_edges(edges))
        if edges.isEmpty():
            break
        labels = _propagate_min_labels(edges, iteration)
        resolved = labels.filter("label.upstream = label.downstream")
        components.append(
            resolved.select("node", F.col("label.upstream").alias("component"))
        )
        edges = _save(
            _label_endpoints(edges, labels.filter("label.upstream != label.downstream"))
            .filter("src_label = dst_label")
            .select("src", "dst")
        )
    return reduce(DataFrame.unionByName, components)


def _save(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage after an iteration.

    A checkpoint inherits its plan's size estimate, and each join multiplies two estimates. In a
    loop the value soon has millions of digits and stalls the planner. Writing to Parquet resets it.
    """
    return (
        checkpoint(df)
        if estimate_size_bytes(df) < _MAX_SIZE_ESTIMATE
        else checkpoint_to_parquet(df)
    )


def _priority(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def _min_by_priority(node_col: str, seed: int) -> Column:
    return F.min_by(node_col, _priority(node_col, seed))


def _label_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return edges


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the labels of an earlier iteration to the final labels from later iterations."""
    return earlier.join(later.toDF("label", "final"), "label", "left").select(
        "node", F.coalesce("final", "label").alias("label")
    )


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    has_incoming = edges.select("dst").toDF("src")
    has_outgoing = edges.select("src").toDF("dst")
    return semi_join_keys(semi_join_keys(edges, has_incoming), has_outgoing)


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with a struct of its lowest-hash upstream and downstream nodes.

    Both directions propagate in the same jobs. Each node also receives the label of the node its
    own label points to (pointer jumping), which doubles the distance covered per iteration on a
    long cycle.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )
    labels = _save(
        bidirectional_edges.select(
            "forward", F.explode(F.array("src", "dst")).alias("node")
        )
        .distinct()
        .withColumn("label", F.col("node"))
    )
    # Priorities never increase, so their sum is unchanged exactly when all labels have converged.
    priority_sum = F.sum(_priority("label", seed).cast("decimal(38,0)"))
    previous_sum = None
    current_sum = labels.agg(priority_sum).first()[0]
    while current_sum != previous_sum:
        labels = _save(
            bidirectional_edges.union(labels.select("forward", "label", "node"))
            .join(labels.toDF("forward", "src", "label"), ["forward", "src"])
            .groupBy("forward", F.col("dst").alias("node"))
            .agg(_min_by_priority("label", seed).alias("label"))
        )
        previous_sum = current_sum
        current_sum = labels.agg(priority_sum).first()[0]
    upstream = F.max_by("label", "forward").alias("upstream")
    downstream = F.min_by("label", "forward").alias("downstream")
    return _save(
        labels.groupBy("node").agg(F.struct(upstream, downstream).alias("label"))
    )
