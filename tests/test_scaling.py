"""Tests that the skew helpers match plain Spark results and balance work across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgersieve.scaling import graphs, ordering, sizing, skew
from tests.support import find_connected_components, get_executed_plan, settings, values

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame.

    A third of the rows have key 0 and about a tenth have a null key. All other keys have only a
    few rows each.
    """
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id div 6 END AS key",
        "id % 2 AS day",
    )


def largest_task_share(df, among="true"):
    with_task_id = df.withColumn("task", F.spark_partition_id()).filter(among)
    sizes = values(with_task_id.groupBy("task").count(), "count")
    return sizes[-1] / sum(sizes)


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert values(skew.find_hot_keys(skewed, ["key"], ["id"]).pieces, "key") == [
        None,
        0,
    ]
    assert skew.find_hot_keys(skewed.filter("key > 0"), ["key"], ["id"]) is None
    with settings(skewed.sparkSession, {skew.MAX_GROUP_ROWS_SETTING: 600}):
        assert values(skew.find_hot_keys(skewed, ["key"], ["id"]).pieces, "key") == [0]


def test_hot_key_list_is_uncapped_and_not_broadcast_when_large(spark, monkeypatch):
    df = spark.range(100_000).selectExpr("id", "id % 5000 AS key")
    assert skew.find_hot_keys(df, ["key"], ["id"]).pieces.count() == 5000
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1000)
    joined = skew.join_lookup(
        df, spark.range(4000).toDF("key"), ["key"], ["id"], "inner"
    )
    assert joined.count() == 80_000
    assert "Broadcast" not in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "salted", [["left_hot"], ["right_hot"], ["left_hot", "right_hot"]]
)
def test_salted_join_matches_plain_join(skewed, how, salted):
    left = skewed.filter("id < 300").select("key", "id")
    right = skewed.filter("id BETWEEN 200 AND 330").selectExpr("key", "id AS other")
    hot = {"left_hot": skew.find_hot_keys(left, ["key"], ["id"])}
    with settings(skewed.sparkSession, {skew.MAX_GROUP_ROWS_SETTING: 1}):
        hot["right_hot"] = skew.find_hot_keys(right, ["key"], ["other"])
    joined = skew.salted_join(
        left, right, ["key"], how, **{side: hot[side] for side in salted}
    )
    assert values(joined) == values(left.join(right, "key", how))


def test_salted_left_join_balances_skewed_right_side(spark, skewed):
    dim_df = spark.range(500).toDF("key")
    hot = skew.find_hot_keys(skewed, ["key"], ["id"])
    assert largest_task_share(dim_df.join(skewed, "key", "left")) > 1 / 3
    salted = skew.salted_join(dim_df, skewed, ["key"], "left", right_hot=hot)
    assert largest_task_share(salted) < 0.2


def test_repartition_colocates_non_hot_keys_and_keeps_hot_key_distributed(skewed):
    with settings(skewed.sparkSession, {skew.MAX_GROUP_ROWS_SETTING: 600}):
        non_hot_df, hot_df = skew.repartition_non_hot_keys(
            skewed.distinct(), "key", "id", tasks=4
        )
    assert values(non_hot_df.union(hot_df)) == values(skewed)
    assert set(values(hot_df, "key")) == {0}
    assert largest_task_share(hot_df) < 0.2
    key_partitions = set(
        values(non_hot_df.select("key", F.spark_partition_id().alias("task")))
    )
    assert len(key_partitions) == len(dict(key_partitions))


def test_aqe_skew_join_applies_to_group_joins(skewed, eager_to_split):
    with_counts = skew.with_group_aggregates(
        skewed, ["key"], F.count("*").alias("size")
    )
    assert "skew=true" in get_executed_plan(with_counts)
    assert "skew=true" in get_executed_plan(
        skew.semi_join_keys(skewed, skewed.select("key"))
    )
    expected = skewed.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    assert values(with_counts) == values(expected)


def test_small_batch_prefilters_large_table_without_shuffle(skewed, monkeypatch):
    batch = skewed.sparkSession.range(3).selectExpr("nullif(id, 0) AS key")
    filtered = sizing.prefilter_by_batch_keys(skewed, batch, ["key"])
    assert values(filtered) == values(skewed.filter("key IS NULL OR key IN (1, 2)"))
    assert "hashpartitioning" not in get_executed_plan(filtered)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 2)
    assert sizing.prefilter_by_batch_keys(skewed, batch, ["key"]) is skewed


def test_rows_are_numbered_in_parallel(skewed):
    order = [F.desc_nulls_last("key"), F.asc("id")]
    numbered = ordering.with_row_number(skewed, order, "n")
    expected = skewed.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert values(numbered) == values(expected)
    assert largest_task_share(numbered) < 0.2


def test_lag_crosses_partition_boundaries_for_hot_key(skewed):
    result = ordering.with_lag(skewed, ["key"], ["day", "id"], {"before": "id"})
    window = Window.partitionBy("key").orderBy("day", "id")
    assert values(result) == values(
        skewed.withColumn("before", F.lag("id").over(window))
    )
    assert largest_task_share(result) < 0.15
    with settings(
        skewed.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": True}
    ):
        assert largest_task_share(result, among="key = 0") < 1 / 3


def test_running_total_crosses_partition_boundaries_for_hot_key(skewed):
    result = ordering.with_running_total(
        skewed, ["key"], ["day", "id"], F.col("id"), "total"
    )
    window = Window.partitionBy("key").orderBy("day", "id")
    assert values(result) == values(
        skewed.withColumn("total", F.sum("id").over(window))
    )
    assert largest_task_share(result, among="key = 0 AND total >= 0") < 0.5


def test_running_total_partitions_are_not_coalesced_into_one_task(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        result = ordering.with_running_total(
            skewed, ["key"], ["day", "id"], F.col("id"), "total"
        )
        assert largest_task_share(result, among="key = 0 AND total >= 0") < 1 / 3


def test_running_total_without_hot_keys_uses_one_shuffle(spark, skewed):
    with settings(spark, {skew.MAX_GROUP_ROWS_SETTING: ROWS}):
        result = ordering.with_running_total(
            skewed, ["key"], ["day", "id"], F.col("id"), "total"
        )
    window = Window.partitionBy("key").orderBy("day", "id")
    assert values(result) == values(
        skewed.withColumn("total", F.sum("id").over(window))
    )
    assert get_executed_plan(result).count("Exchange ") == 1


def make_shuffled_graph(shape):
    """Return directed edges for the given graph shape, with randomly assigned node IDs."""
    rng = random.Random(shape)
    edges = {
        "long cycle": [(n, (n + 1) % 120) for n in range(120)],
        "hub": [(0, n) for n in range(1, 80)] + [(n, 0) for n in range(1, 80, 3)],
        "chained circles": [(n, n + 1) for n in range(60)]
        + [(n + 2, n) for n in range(0, 58, 3)],
        "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(160)],
        "loops only": [(1, 1)],
    }[shape]
    node_ids = rng.sample(range(-500, 500), 121)
    return [(node_ids[src], node_ids[dst]) for src, dst in edges]


def collect_component_sets(components):
    members = defaultdict(set)
    for node, component in components.collect():
        members[component].add(node)
    return {frozenset(nodes) for nodes in members.values() if len(nodes) > 1}


EDGE_SCHEMA = "src long, dst long"
GRAPH_SHAPES = ["long cycle", "hub", "chained circles", "random", "loops only"]


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_connected_components(spark, shape):
    edges = make_shuffled_graph(shape)
    result = graphs.connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert collect_component_sets(result) == find_connected_components(edges)


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_strongly_connected_components(spark, shape):
    edges = make_shuffled_graph(shape)
    reachable = defaultdict(set)
    for _ in edges:
        for src, dst in edges:
            reachable[src] |= {dst} | reachable[dst]
    mutual_pairs = [
        (u, v) for u in list(reachable) for v in reachable[u] if u in reachable[v]
    ]
    result = graphs.strongly_connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert collect_component_sets(result) == find_connected_components(mutual_pairs)
