"""Result tables stored as plain directories of files, using Spark's built-in writers.

``spark.read.parquet("<root>/<table>")`` returns a table's current rows. Append-only tables have one
partition per ``batch``, and updatable tables are partitioned so that a change rewrites only the
affected partitions. Each table supports one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.scaling.skew import join_lookup
from ledgersieve.session import (
    new_scratch_path,
    run_concurrently,
    get_shuffle_partitions,
)
from ledgersieve.sources import files

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch"

_SUCCESS_MARKER = "_SUCCESS"
_BUCKET_PREFIX = "bucket_of_"
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=")


class Partitioning(NamedTuple):
    """An updatable table's partition column: its name and a non-null integer expression."""

    name: str
    value: Column


class Warehouse:
    """Tables under one root directory, also registered in the catalog if ``database`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database and _validate_name(database)
        self.file_format = _validate_name(file_format)

    @classmethod
    def at(cls, spark: SparkSession, output: "Output") -> "Warehouse":
        """Resolve ``output`` to a warehouse, defaulting to a new one in shared scratch storage."""
        if isinstance(output, Warehouse):
            return output
        return cls(spark, output or new_scratch_path(spark))

    def exists(self, table: str) -> bool:
        """Return whether a write to ``table`` has completed."""
        markers = (_SUCCESS_MARKER, f"{BATCH_COLUMN}=*/{_SUCCESS_MARKER}")
        return any(
            files.list_names(self.spark, self._path(table), marker)
            for marker in markers
        )

    def replaced_at(self, table: str) -> int:
        """Return when ``table`` was last fully written, in epoch milliseconds, or 0 if never."""
        return files.get_modification_time(
            self.spark, f"{self._path(table)}/{_SUCCESS_MARKER}"
        )

    def last_batch(self, table: str) -> int:
        """Return the highest batch id of an append-only table, or -1 if it has no batches."""
        batch_dirs = files.list_names(
            self.spark, self._path(table), f"{BATCH_COLUMN}=*"
        )
        return max(
            (int(batch_dir.split("=")[1]) for batch_dir in batch_dirs), default=-1
        )

    def read(self, table: str) -> DataFrame:
        """Read ``table``, including its partition columns."""
        if not self.exists(table):
            raise FileNotFoundError(f"no table {table} in {self.root}")
        return self._load(self._path(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows.

        An existing table is kept until ``df`` is materialized, so ``df`` can safely read from it.
        """
        path = self._path(table)
        if self.exists(table):
            with self._staged(df) as staged:
                self._save(staged, path, partition_by)
        else:
            self._save(df, path, partition_by)
        self._publish(table)
        return self._load(path, like=df)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite several tables concurrently."""

        def build(table: str) -> DataFrame:
            return self.replace(table, builders[table]())

        return run_concurrently(
            self.spark, {table: partial(build, table) for table in builders}
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``df`` as ``batch`` (default: the next id). A replay overwrites that batch."""
        batch_id = self.last_batch(table) + 1 if batch is None else batch
        with self._staged(df) as staged:
            if not (staged.isEmpty() and self.exists(table)):
                self._save(
                    staged,
                    f"{self._path(table)}/{BATCH_COLUMN}={batch_id}",
                    partition_by,
                )
        self._publish(table)

    def append_new(self, table: str, df: DataFrame, key: str) -> None:
        """Append the rows of ``df`` whose ``key`` is not already in the table."""
        if self.exists(table):
            df = df.join(self.read(table).select(key), key, "left_anti").select(
                *df.columns
            )
        self.append(table, df)

    def buckets(self, table: str, *key: Column | str) -> Partitioning:
        """Return a hash partitioning on ``key``.

        Uses the table's existing bucket count, or the shuffle partition count for a new table.
        """
        bucket_dirs = files.list_names(
            self.spark, self._path(table), f"{_BUCKET_PREFIX}*=*"
        )
        name = min(
            bucket_dirs, default=f"{_BUCKET_PREFIX}{get_shuffle_partitions(self.spark)}"
        ).split("=")[0]
        return Partitioning(
            name, F.pmod(F.hash(*key), F.lit(int(name.removeprefix(_BUCKET_PREFIX))))
        )

    def revise(
        self,
        table: str,
        changes: DataFrame,
        partitioning: Partitioning,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> list[int]:
        """Rewrite the partitions affected by ``changes`` and return their partition values.

        ``merge`` computes their new rows from the existing rows (None for a new table) and the
        changes. An interrupted update is retried in full, so ``merge`` must be idempotent.
        """
        path, (name, value) = self._path(table), partitioning
        # Spark overwrites partitions one at a time. This backup restores any lost to an interruption.
        backup_path = f"{path}/_revision/rows"
        with self._staged(changes) as staged:
            affected = [row[0] for row in staged.select(value).distinct().collect()]
            if not self.exists(table):
                self.replace(table, merge(None, staged).withColumn(name, value), [name])
                return affected
            if files.exists(self.spark, f"{backup_path}/{_SUCCESS_MARKER}"):
                self._swap_partitions(self._load(backup_path), path, name)
            if affected:
                existing = (
                    self._load(path).filter(F.col(name).isin(affected)).drop(name)
                )
                merged = merge(existing, staged).withColumn(name, value)
                self._save(merged, backup_path, [name])
                self._swap_partitions(self._load(backup_path, like=merged), path, name)
                non_empty = {
                    row[0]
                    for row in self._load(backup_path).select(name).distinct().collect()
                }
                for partition in set(affected) - non_empty:
                    self._save(
                        self._nothing(merged.drop(name)), f"{path}/{name}={partition}"
                    )
                files.remove_scratch_dir(self.spark, backup_path)
        return affected

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` into ``table``, replacing existing rows with the same ``key``."""

        def merge(existing: DataFrame | None, changes: DataFrame) -> DataFrame:
            if existing is None:
                return changes
            return get_unchanged_rows(existing, changes, key).unionByName(changes)

        self.revise(table, df, self.buckets(table, *key), merge)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` materialized in a staging directory that is removed on exit."""
        staging_dir = new_scratch_path(self.spark)
        try:
            df.write.save(staging_dir, self.file_format)
            yield self._load(staging_dir, like=df)
        finally:
            files.remove_scratch_dir(self.spark, staging_dir)

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        if not all(
            map(_SPARK_OUTPUT_PATTERN.match, files.list_names(self.spark, path))
        ):
            raise ValueError(
                f"{path} holds files that are not a table's, and is left alone"
            )
        rebalanced = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rebalanced.write.option("partitionOverwriteMode", "static")
        writer.save(path, self.file_format, "overwrite", list(partition_by))
        if partition_by and not files.list_names(self.spark, path, "*=*"):
            # Spark writes no partitions for an empty DataFrame, so add one to preserve the schema.
            empty_path = "/".join([path, *(f"{name}=0" for name in partition_by)])
            self._nothing(df.drop(*partition_by)).write.save(
                empty_path, self.file_format
            )

    def _swap_partitions(self, df: DataFrame, path: str, partition_column: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(path, self.file_format, "overwrite", partition_column)

    def _load(self, path: str, like: DataFrame | None = None) -> DataFrame:
        schema = None if like is None else like.schema
        return self.spark.read.load(files.escape_glob(path), self.file_format, schema)

    def _nothing(self, like: DataFrame) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in like.schema
        )
        return self.spark.range(0).select(*null_columns)

    def _path(self, table: str) -> str:
        return f"{self.root}/{_validate_name(table)}"

    def _publish(self, table: str) -> None:
        if self.database:
            location = files.escape_glob(self._path(table)).replace("`", "``")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{self.database}`.`{table}` "
                f"AS SELECT * FROM {self.file_format}.`{location}`"
            )


Output = Warehouse | str | None


def save_and_report(output: Output, table: str, df: DataFrame) -> DataFrame:
    """Overwrite ``table``, log its row count and return the written rows."""
    written = Warehouse.at(df.sparkSession, output).replace(table, df)
    log.info("%s: %d rows written", table, written.count())
    return written


def get_unchanged_rows(
    existing: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``existing`` rows whose ``key`` is not in ``changes`` (a null-safe anti join).

    ``existing`` must be read directly from files, as skewed keys are salted by row position.
    """
    keyed = existing.withColumns(
        {"_key": F.struct(*key), "_place": F.monotonically_increasing_id()}
    )
    changed_keys = changes.select(
        F.struct(*key).alias("_key"), F.lit(True).alias("_is_changed")
    )
    joined = join_lookup(keyed, changed_keys, ["_key"], ["_place"])
    return joined.filter(F.isnull("_is_changed")).select(*existing.columns)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(
            f"{name!r} may hold only letters, digits, hyphens and underscores"
        )
    return name
