"""End-to-end audit jobs: validate the extract, promote it to silver and run all six tests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.rows import union_all
from ledgersieve.operators import profiling
from ledgersieve.plans.layers import (
    CONTROL_COLUMNS,
    SILVER_AWARDS,
    SILVER_NAMES,
    Silver,
    get_gold_builders,
    to_silver,
)
from ledgersieve.schemas import (
    AUDIT_TABLES,
    ERP_TABLES,
    SchemaMismatchError,
    get_answer_key_columns,
)
from ledgersieve.session import run_concurrently
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Output, Warehouse
from ledgersieve.thresholds import DEFAULTS, Thresholds

PREVIEW_TABLES = (*SILVER_NAMES, *SILVER_NAMES.values())


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each raw table as a completeness check on the extract."""
    return profiling.table_row_counts(Extract(spark, source).read_all(AUDIT_TABLES))


def table_previews(
    spark: SparkSession,
    source: str,
    tables: Sequence[str] = PREVIEW_TABLES,
    n: int | None = None,
) -> DataFrame:
    """Return the cell values from the first ``n`` rows of the given raw or silver tables.

    If ``n`` is omitted, preview ten rows of the silver awards and five of every other table.
    """
    extract = Extract(spark, source)
    silver = Silver(spark, source)
    silver_to_raw = {name: raw_name for raw_name, name in SILVER_NAMES.items()}

    def preview_table(name: str) -> DataFrame:
        df = (
            silver.table(silver_to_raw[name])
            if name in silver_to_raw
            else extract.open(name)
        )
        default_limit = 10 if name == SILVER_AWARDS else 5
        cells = profiling.preview_cells(df, default_limit if n is None else n)
        return cells.select(F.lit(name).alias("table_name"), "*")

    previews = run_concurrently(
        spark, {name: partial(preview_table, name) for name in tables}
    )
    return union_all(previews.values())


def erp_integrity_report(
    spark: SparkSession, source: str, year: int = profiling.AUDIT_YEAR
) -> DataFrame:
    """Count nulls, duplicate IDs, orphaned keys and unexpected values per ERP fact column."""
    return profiling.build_integrity_report(
        Extract(spark, source).read_all(ERP_TABLES), year
    )


def silver_erp_build(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Overwrite the six silver ERP tables and profile the output."""
    written_tables = _write_silver(Warehouse.at(spark, output), source, ERP_TABLES)
    return profiling.profile_tables(written_tables, CONTROL_COLUMNS)


def full_audit_run(
    spark: SparkSession,
    source: str,
    output: Output = None,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Overwrite the seven silver and six gold tables and return row counts and control totals.

    The job is idempotent, so an interrupted run can safely be restarted.
    """
    warehouse = Warehouse.at(spark, output)
    silver = _write_silver(warehouse, source, AUDIT_TABLES)
    gold = warehouse.replace_all(
        get_gold_builders(Silver(spark, warehouse, silver), thresholds)
    )
    return profiling.compute_control_totals({**silver, **gold}, CONTROL_COLUMNS)


def _write_silver(
    warehouse: Warehouse, source: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Validate all input schemas, write silver, then check for leaked answer key columns."""
    raw_tables = Extract(warehouse.spark, source).read_all(tables)
    written_tables = warehouse.replace_all(
        {
            SILVER_NAMES[table]: partial(to_silver, table, raw_tables[table])
            for table in tables
        }
    )
    for table, df in written_tables.items():
        if leaked_columns := get_answer_key_columns(df):
            raise SchemaMismatchError(
                f"{table}: answer keys {leaked_columns} reached silver"
            )
    return written_tables
