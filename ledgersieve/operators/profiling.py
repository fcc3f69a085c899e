"""What the tables hold, before any test runs: counts, control totals, spellings and integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from ledgersieve.functions.money import MONEY_TOTAL_TYPE, money_sum
from ledgersieve.functions.names import normalize_entity_name
from ledgersieve.functions.rows import union_all
from ledgersieve.scaling.ordering import get_top_rows
from ledgersieve.scaling.skew import with_group_aggregates
from ledgersieve.schemas import FACT_TABLES, MONEY_COLUMNS, RAW_SCHEMAS, get_id_column

AUDIT_YEAR = 2025

# For each master table, how the names of the columns that point at it end.
_FOREIGN_KEY_SUFFIXES = {
    "dim_vendor": "vendor_id",
    "dim_user": "_by",
    "fact_purchase_order": "po_id",
}


def preview(table: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by a column without nulls.

    That column alone is searched first, so the wide scan can skip nearly every block of the files.
    """
    last = (
        table.select(order_by).orderBy(order_by).limit(n).agg(F.max(order_by)).scalar()
    )
    return table.filter(F.col(order_by) <= last).orderBy(order_by).limit(n)


def preview_cells(table: DataFrame, n: int) -> DataFrame:
    """The cells of the first ``n`` rows by all columns, one per row, so any tables can be stacked.

    A cell is a ``number_value`` if it is a double or decimal, a ``time_value`` if it is a date
    or time, and otherwise a ``text_value``.
    """
    slots = {
        "text_value": "string",
        "number_value": "double",
        "time_value": "timestamp_ntz",
    }

    def cell(field: StructField) -> Column:
        is_time = isinstance(
            field.dataType, (DateType, TimestampNTZType, TimestampType)
        )
        is_number = isinstance(field.dataType, FractionalType)
        own = "time_value" if is_time else "number_value" if is_number else "text_value"
        value = F.col("row")[field.name]
        filled = (
            (value if slot == own else F.lit(None)).cast(slots[slot]) for slot in slots
        )
        return F.struct(F.lit(field.name), *filled)

    first = get_top_rows(table.select(F.struct("*").alias("row")), n, ["row"])
    cells = first.select("position", F.inline(F.array(*map(cell, table.schema))))
    return cells.toDF("position", "column_name", *slots)


def get_distinct_values(table: DataFrame, column: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct values of a column by code point, null first, numbered."""
    return get_top_rows(table.select(column).distinct(), n, [column])


def get_name_variants(bronze: DataFrame) -> DataFrame:
    """Each raw spelling with its cleaned name, its rows and the spellings that share that name."""
    spellings = (
        bronze.filter(F.isnotnull("recipient_name"))
        .groupBy("recipient_name")
        .agg(
            normalize_entity_name("recipient_name").alias("recipient_name_clean"),
            F.count("*").alias("row_count"),
        )
    )
    variant_count = F.count("*").alias("variant_count")
    return with_group_aggregates(spellings, ["recipient_name_clean"], variant_count)


def build_cleaning_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row: rows and distinct names before and after cleaning. A null raw name is one name."""

    def size(awards: DataFrame, name: str) -> Column:
        per_name = awards.groupBy(name).count()
        rows = F.coalesce(F.sum("count"), F.lit(0)).alias("rows")
        return per_name.agg(F.struct(rows, F.count("*").alias("names"))).scalar()

    sizes = bronze.sparkSession.range(1).select(
        size(bronze, "recipient_name").alias("bronze"),
        size(silver, "recipient_name_clean").alias("silver"),
    )
    return sizes.selectExpr(
        "bronze.rows AS bronze_rows",
        "silver.rows AS silver_rows",
        "bronze.names AS raw_names",
        "silver.names AS clean_names",
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``row_count`` of each table."""
    return union_all(
        _aggregate_table_metrics(name, table) for name, table in tables.items()
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], money: Mapping[str, str]
) -> DataFrame:
    """Each table's rows and the sum of its ``money`` column, to reconcile the layers."""
    return union_all(
        _aggregate_table_metrics(name, table, _control_total(money.get(name)))
        for name, table in tables.items()
    )


def profile_tables(
    tables: Mapping[str, DataFrame], money: Mapping[str, str]
) -> DataFrame:
    """``control_totals`` with the distinct values of the first column and the number of columns."""
    return union_all(
        _aggregate_table_metrics(
            name,
            table,
            F.count_distinct(table.columns[0]).alias("key_count"),
            F.lit(len(table.columns)).alias("column_count"),
            _control_total(money.get(name)),
        )
        for name, table in tables.items()
    )


def build_integrity_report(
    raw: Mapping[str, DataFrame], year: int = AUDIT_YEAR
) -> DataFrame:
    """Rows, nulls and invalid values for every column of the four raw fact tables.

    Invalid are repeated ids, keys that their master table lacks, amounts that are not positive
    numbers, times outside ``year`` and blank texts.
    """
    findings = [_check_column_values(table, raw[table], year) for table in FACT_TABLES]
    findings += [_count_duplicate_ids(table, raw[table]) for table in FACT_TABLES]
    findings += [_count_orphan_keys(raw, master) for master in _FOREIGN_KEY_SUFFIXES]
    counts = ("row_count", "null_count", "invalid_count")
    return (
        union_all(findings)
        .groupBy("table_name", "column_name")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def _aggregate_table_metrics(
    name: str, table: DataFrame, *measures: Column
) -> DataFrame:
    return table.agg(
        F.lit(name).alias("table_name"), F.count("*").alias("row_count"), *measures
    )


def _control_total(column: str | None) -> Column:
    return (money_sum(column) if column else F.lit(None).cast(MONEY_TOTAL_TYPE)).alias(
        "control_total"
    )


def _check_column_values(table: str, rows: DataFrame, year: int) -> DataFrame:
    """The checks that need only the value itself, all in one scan."""

    def is_invalid(field: StructField) -> str:
        if field.name == MONEY_COLUMNS[table]:
            return f"{field.name} <= 0 OR {field.name} >= double('inf')"  # NaN is above infinity.
        if field.dataType == TimestampNTZType():
            return f"year({field.name}) != {year:d}"
        if field.dataType == StringType():
            return f"trim({field.name}) = ''"
        return "false"

    checks = [
        F.expr(
            f"struct('{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({field.name}) AS null_count, "
            f"count_if({is_invalid(field)}) AS invalid_count)"
        )
        for field in RAW_SCHEMAS[table]
    ]
    return rows.agg(F.array(*checks).alias("checks")).select(
        F.lit(table).alias("table_name"), F.inline("checks")
    )


def _count_duplicate_ids(table: str, rows: DataFrame) -> DataFrame:
    key = get_id_column(table)
    return rows.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        (F.count(key) - F.count_distinct(key)).alias("invalid_count"),
    )


def _count_orphan_keys(raw: Mapping[str, DataFrame], master: str) -> DataFrame:
    """For each column that points at ``master``, the rows whose key the master lacks.

    Keys and their uses meet in one pre-aggregated shuffle, so a hot key costs no more than another.
    """
    uses = [
        (table, column)
        for table in FACT_TABLES
        for column in RAW_SCHEMAS[table].names[1:]
        if column.endswith(_FOREIGN_KEY_SUFFIXES[master])
    ]
    sightings = union_all(
        raw[table].selectExpr(f"{column} AS key", f"{use} AS use")
        for use, (table, column) in enumerate(
            [(master, get_id_column(master)), *uses], start=-1
        )
    )
    counts = ", ".join(f"count_if(use = {use})" for use in range(len(uses)))
    findings = ", ".join(
        f"'{table}', '{column}', counts[{use}]"
        for use, (table, column) in enumerate(uses)
    )
    return (
        sightings.filter(F.isnotnull("key"))
        .groupBy("key")
        .agg(
            F.expr("min(use) >= 0 AS is_dangling"), F.expr(f"array({counts}) AS counts")
        )
        .filter("is_dangling")
        .selectExpr(
            f"stack({len(uses)}, {findings}) AS (table_name, column_name, invalid_count)"
        )
    )
