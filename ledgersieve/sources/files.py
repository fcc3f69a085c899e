"""Hadoop file system helpers for operations that Spark's reader and writer do not provide."""

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of ``path`` in epoch milliseconds, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if exists(spark, path)
        else 0
    )


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """List the file and subdirectory names in ``directory`` that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory that the caller has just written."""
    fs, hadoop_path = _resolve_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
