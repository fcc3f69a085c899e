"""Tests for warehouse overwrites, appends, upserts and catalog registration."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgersieve import Extract, Warehouse
from ledgersieve.sources.warehouse import Partitioning, get_unchanged_rows
from tests.support import get_executed_plan, raw, settings, values


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key string, value int")


def list_data_files(warehouse):
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_replace_overwrites_table_for_external_readers(spark, warehouse, rows):
    warehouse.replace("findings", rows(("a", 1)).coalesce(1))
    warehouse.replace(
        "findings", warehouse.read("findings").withColumn("value", F.lit(2))
    )
    assert values(spark.read.parquet(f"{warehouse.root}/findings")) == [("a", 2)]
    assert len(list_data_files(warehouse)) == 1


def test_replace_rejects_directory_with_unrelated_files(warehouse, rows):
    unrelated_file = Path(warehouse.root, "findings", "memo.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(ValueError, match="left alone"):
        warehouse.replace("findings", rows())
    assert unrelated_file.read_text() == "keep"


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("findings", spark.range(3))
    bad_df = spark.range(0, 80, 1, 8).selectExpr(
        "if(id = 79, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("findings", bad_df)
    assert values(warehouse.read("findings"), "id") == [0, 1, 2]
    assert values(warehouse.replace("findings", spark.range(1)), "id") == [0]


def test_empty_write_preserves_schema(warehouse, rows):
    warehouse.replace("findings", rows())
    assert Warehouse(warehouse.spark, warehouse.root).read("findings").columns == [
        "key",
        "value",
    ]


def test_append_is_idempotent_for_replayed_batch(spark, warehouse, rows):
    for batch_id, row in ((0, ("a", 1)), (1, ("b", 2)), (1, ("b", 2))):
        warehouse.append("log", rows(row), batch_id)
    assert values(spark.read.parquet(f"{warehouse.root}/log")) == [
        ("a", 1, 0),
        ("b", 2, 1),
    ]


def test_append_new_skips_existing_keys(warehouse, rows):
    for batch_df in (rows(), rows(("a", 1)), rows(("a", 5), ("b", 2)), rows(("b", 7))):
        warehouse.append_new("log", batch_df, "key")
    assert values(warehouse.read("log"), "key", "value") == [("a", 1), ("b", 2)]
    assert warehouse.last_batch("log") == 2


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, rows):
    state = {None: 0, **{f"k{i}": i for i in range(50)}}
    warehouse.upsert("state", rows(*state.items()), ["key"])
    files_before = list_data_files(warehouse)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        warehouse.upsert("state", rows((None, 8), ("k1", None)), ["key"])
    df = spark.read.parquet(f"{warehouse.root}/state")
    assert values(df, "key", "value") == values(
        rows(*{**state, None: 8, "k1": None}.items())
    )
    assert (
        len(files_before) == 8 and len(files_before - list_data_files(warehouse)) <= 2
    )


def test_revise_can_delete_all_rows_in_partition(warehouse, rows):
    by_value = Partitioning("digit", F.col("value"))
    warehouse.revise(
        "state", rows(("a", 1), ("b", 2)), by_value, lambda df, updates: updates
    )
    for row, expected in ((("a", 1), [("b", 2, 2)]), (("b", 2), [])):
        warehouse.revise(
            "state", rows(row), by_value, lambda df, deletes: df.subtract(deletes)
        )
        assert values(warehouse.read("state")) == expected


def test_upsert_recovers_from_interrupted_partition_swap(warehouse, rows, monkeypatch):
    def fail_mid_swap(self, revised_df, path, partition_col):
        shutil.rmtree(
            Path(path, f"{partition_col}={revised_df.first()[partition_col]}")
        )
        raise OSError("power cut")

    warehouse.upsert("state", rows(*((f"k{i}", 1) for i in range(50))), ["key"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Warehouse, "_swap_partitions", fail_mid_swap)
        warehouse.upsert("state", rows(("k1", 2)), ["key"])
    warehouse.upsert("state", rows(("k1", 2)), ["key"])
    assert values(warehouse.read("state"), "value") == [1] * 49 + [2]


@pytest.mark.parametrize("hot_key", ["'0001'", "NULL"])
def test_get_unchanged_rows_avoids_skew_on_hot_key(
    spark, warehouse, as_if_large, hot_key
):
    df = spark.range(6000).selectExpr(f"if(id % 3 = 0, {hot_key}, string(id)) AS key")
    result_df = get_unchanged_rows(
        warehouse.replace("state", df), df.filter("key = '1'"), ["key"]
    )
    partition_sizes = values(result_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 5999 and max(partition_sizes) <= 2 * 5999 / 8


def test_partitioned_tables_are_pruned(warehouse, rows):
    written_df = warehouse.replace(
        "findings", rows(("a", 1), ("b", 2)), partition_by=["key"]
    )
    assert "PartitionFilters: [isnotnull(key" in get_executed_plan(
        written_df.filter("key = 'b'")
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_published_tables_are_readable_via_sql_and_extract(
    spark, tmp_path, file_format
):
    database = f"audit_{file_format}"
    warehouse = Warehouse(spark, tmp_path, database, file_format)
    for role in ("Buyer", "Controller"):
        warehouse.replace("dim_user", raw(spark, "dim_user", [{"role": role}]))
    assert values(spark.sql(f"SELECT role FROM {database}.dim_user LIMIT 10")) == [
        ("Controller",)
    ]
    assert Extract(spark, f"catalog:{database}").read("dim_user").count() == 1


def test_published_views_reflect_appends_and_upserts(spark, tmp_path, rows):
    warehouse = Warehouse(spark, tmp_path, "monitoring")
    for batch_df in (
        rows(("a", 1), ("b", 2)),
        rows(("b", 3)),
        rows(("b", 4), ("c", 5)),
    ):
        warehouse.append("log", batch_df)
        warehouse.upsert("state", batch_df, ["key"])
    assert values(spark.table("monitoring.log"), "value") == [1, 2, 3, 4, 5]
    assert values(spark.table("monitoring.state"), "key", "value") == [
        ("a", 1),
        ("b", 4),
        ("c", 5),
    ]


def test_read_reflects_commits_from_other_writers(spark, warehouse, rows):
    for value in (1, 2):
        Warehouse(spark, warehouse.root).replace("findings", rows(("a", value)))
        assert values(warehouse.read("findings"), "value") == [value]


def test_root_path_can_contain_glob_characters(spark, tmp_path, rows):
    warehouse = Warehouse(spark, tmp_path / "audit [2025] {draft}")
    assert values(warehouse.replace("findings", rows(("a", 1)))) == [("a", 1)]


def test_rejects_unknown_and_unsafe_table_names(warehouse, rows):
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")
    with pytest.raises(ValueError):
        warehouse.replace("../outside", rows())
