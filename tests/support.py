"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgersieve.crosscheck import load_crosscheck_sql
from ledgersieve.plans.layers import to_silver
from ledgersieve.schemas import RAW_SCHEMAS, get_id_column


def build_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table. Omitted columns are null, except non-award IDs, numbered from 1."""
    records = rows
    if table != "bronze_awards":
        records = (
            {get_id_column(table): row_id, **row}
            for row_id, row in enumerate(rows, start=1)
        )
    return pa.Table.from_pylist(list(records), to_arrow_schema(RAW_SCHEMAS[table]))


def raw(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a raw DataFrame using ``build_arrow_table``."""
    return spark.createDataFrame(build_arrow_table(table, rows), RAW_SCHEMAS[table])


def silver(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a raw DataFrame and apply silver-layer cleaning."""
    return to_silver(table, raw(spark, table, rows))


def award(
    amount: float | None, day: int | str | None = 0, name: str = "Acme", **fields
) -> dict:
    """Build a raw award starting on ``day``, a date string or an offset in days from 2024-01-01."""
    start_date = str(date(2024, 1, 1) + timedelta(day)) if isinstance(day, int) else day
    return {
        "recipient_name": name,
        "award_amount": amount,
        "start_date": start_date,
        **fields,
    }


def awards(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a silver awards DataFrame, assigning ascending IDs where omitted."""
    records = [{"award_id": f"A{index:04d}", **row} for index, row in enumerate(rows)]
    return silver(spark, "bronze_awards", records)


def write_tables(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each raw table to one Parquet file and return the directory for use as a job source."""
    directory.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            build_arrow_table(table, rows),
            directory / f"{table}.parquet",
            row_group_size=100,
        )
    return str(directory)


def query_tables(source: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in the ``source`` directory."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            path = Path(source, f"{table}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(sql))


def get_crosscheck_rows(source: str, name: str) -> list[dict]:
    """Run the cross-check query ``name`` on the raw tables in ``source`` and return its rows."""
    return query_tables(source, load_crosscheck_sql(name)).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or scalars if one column is specified. Nulls sort first."""
    rows = _sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_crosscheck(result: DataFrame, source: str, name: str) -> None:
    """Assert that ``result`` matches the output of the cross-check query ``name`` on ``source``."""
    assert_tables_equal(
        result.toArrow(), query_tables(source, load_crosscheck_sql(name))
    )


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components that contain at least two nodes."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, {src}):
            merged = frozenset(components.get(src, {src}) | components.get(dst, {dst}))
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that ``count`` is within four standard deviations, plus one, of the binomial mean."""
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= 4 * stddev + 1


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    plans = df._jdf.queryExecution().executedPlan().toString()
    return plans.split("\n+- == Initial Plan ==")[0]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
