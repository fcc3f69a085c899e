"""Batch and streaming readers for audit input tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.schemas import RAW_SCHEMAS, conform_to_schema
from ledgersieve.session import run_concurrently
from ledgersieve.sources import files
from ledgersieve.sources.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"


class Extract:
    """Reader for the input tables at one location.

    The location is a directory with one ``<table>.parquet`` file or directory per table, a
    ``Warehouse`` written by another job (or its root path), or ``catalog:<database>``.
    """

    def __init__(self, spark: SparkSession, location: str | Warehouse):
        self.spark = spark
        self._stored = (
            location if isinstance(location, Warehouse) else Warehouse(spark, location)
        )
        self._root = self._stored.root
        self._is_catalog = self._root.startswith(CATALOG_PREFIX)

    def has(self, table_name: str) -> bool:
        """Return whether the table exists at this location."""
        if self._is_catalog:
            return self.spark.catalog.tableExists(self._catalog_name(table_name))
        return files.exists(
            self.spark, self._parquet_path(table_name)
        ) or self._stored.exists(table_name)

    def open(self, table_name: str) -> DataFrame:
        """Read any table at this location without schema validation."""
        if self._is_catalog:
            return self.spark.table(self._catalog_name(table_name))
        path = self._parquet_path(table_name)
        if files.exists(self.spark, path):
            return self.spark.read.parquet(files.escape_glob(path))
        return self._stored.read(table_name)

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table, raising ``SchemaMismatchError`` if it fails schema validation."""
        return conform_to_schema(self.open(table_name), table_name)

    def read_all(self, table_names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several raw tables, keyed by name, so a job can validate them all before writing."""
        return run_concurrently(
            self.spark, {name: partial(self.read, name) for name in table_names}
        )

    def stream(
        self, table_name: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read ``<table_name>.parquet`` as a file stream with the table's declared schema.

        Existing files are validated with a batch read first, because a missing column would
        otherwise be read as nulls.
        """
        path = self._parquet_path(table_name)
        if self._is_catalog or not files.exists(self.spark, path):
            raise FileNotFoundError(f"nothing to stream at {path}")
        existing_df = self.spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
            files.escape_glob(path)
        )
        if existing_df.inputFiles():
            self.read(table_name)
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table_name])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # Spark accepts a single file as a streaming source only if the path is a glob pattern.
        return reader.parquet(
            f"{files.escape_glob(self._root)}/{{{table_name}.parquet}}"
        )

    def _catalog_name(self, table_name: str) -> str:
        return f"{self._root.removeprefix(CATALOG_PREFIX)}.{table_name}"

    def _parquet_path(self, table_name: str) -> str:
        return f"{self._root}/{table_name}.parquet"
