"""Tests for resolving checkpoint and temporary output directories."""

from unittest.mock import Mock

import pytest

from ledgersieve import Warehouse, session


def make_session_without_checkpoint_dir(master, configured_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("yarn", "hdfs:///checkpoints")
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_session_without_checkpoint_dir("yarn", None))


def test_jobs_without_output_path_get_unique_dirs_under_checkpoint_dir(spark):
    root_a, root_b = (Warehouse.at(spark, None).root for _ in range(2))
    assert root_a != root_b and root_a.startswith(spark.sparkContext.getCheckpointDir())
