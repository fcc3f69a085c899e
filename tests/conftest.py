"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from ledgersieve import Warehouse, build_session
from ledgersieve.plans.layers import Silver
from ledgersieve.scaling import sizing
from ledgersieve.scaling.skew import MAX_GROUP_ROWS_SETTING
from ledgersieve.schemas import RAW_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables

hypothesis_settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The optimizing JIT and per-session class loaders aren't worth the cost on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source():
    """Return the path to realistic sample tables of a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample(spark, sample_source):
    """Return the silver layer for the sample tables."""
    return Silver(spark, sample_source)


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    """Write tables with edge-case values and a hot key that covers a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    """Write an empty table for each raw schema."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(RAW_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def large_scale_settings():
    """Return Spark settings that trigger the large-scale code paths on a few hundred rows."""
    return {
        MAX_GROUP_ROWS_SETTING: 12,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }


@pytest.fixture
def as_if_large(spark, large_scale_settings):
    with settings(spark, large_scale_settings):
        yield


@pytest.fixture
def eager_to_split(spark):
    """Let AQE split tiny skewed partitions where the plan allows it, without forcing the split."""
    overrides = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.3,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        "spark.sql.files.maxPartitionBytes": 2000,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def as_if_history_were_long(monkeypatch):
    """Treat every batch as small relative to its target table."""
    monkeypatch.setattr(sizing, "_WORTHWHILE_RATIO", 0)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that injects a one-time failure before the next write to a given table."""

    def inject_write_failure(table):
        original_save = Warehouse._save
        pending_failures = [table]

        def fail_once(warehouse, df, path, *partition_by):
            if pending_failures and f"/{table}/" in f"{path}/":
                raise OSError(f"power cut while writing {pending_failures.pop()}")
            original_save(warehouse, df, path, *partition_by)

        monkeypatch.setattr(Warehouse, "_save", fail_once)

    return inject_write_failure
