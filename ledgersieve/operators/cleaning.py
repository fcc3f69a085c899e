"""From raw tables to silver: standard names, parsed dates, exact money and no answer keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.dates import parse_strict_date
from ledgersieve.functions.money import to_money
from ledgersieve.functions.names import (
    is_valid_entity_name,
    normalize_entity_name,
    normalize_vendor_name,
)
from ledgersieve.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from ledgersieve.scaling.sizing import prefilter_by_batch_keys
from ledgersieve.schemas import AWARD_COLUMNS, MONEY_COLUMNS, get_answer_key_columns


def parse_dates(
    frame: DataFrame, columns: Sequence[str] = ("start_date", "end_date")
) -> DataFrame:
    """Add ``<column>_parsed`` beside each text date; null unless it is a real yyyy-MM-dd day."""
    return frame.withColumns(
        {f"{column}_parsed": parse_strict_date(column) for column in columns}
    )


def round_money_column(frame: DataFrame, column: str) -> DataFrame:
    """Round one column to cents, in place."""
    return frame.withColumn(column, to_money(column))


def is_valid_award() -> Column:
    """Whether an award, with its amount in cents, has a positive amount and a real name."""
    return (F.col("award_amount") > 0) & is_valid_entity_name("recipient_name")


def filter_valid_awards(bronze: DataFrame) -> DataFrame:
    """The ten award columns of the valid rows, with the amount in cents."""
    return round_money_column(bronze.select(*AWARD_COLUMNS), "award_amount").filter(
        is_valid_award()
    )


def with_clean_columns(valid: DataFrame) -> DataFrame:
    """Add the cleaned name and the two parsed dates that complete a silver award."""
    named = valid.withColumn(
        "recipient_name_clean", normalize_entity_name("recipient_name")
    )
    return parse_dates(named)


def build_silver_awards(bronze: DataFrame) -> DataFrame:
    """The distinct valid awards, which every award test reads.

    The three added columns follow from the other ten, so they are computed after repeats are
    dropped: they stay out of the shuffle, and a query pays only for those that it uses.
    """
    return with_clean_columns(filter_valid_awards(bronze).distinct())


def select_silver_award_columns(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of ``build_silver_awards``. The others are shuffled only as a fingerprint."""
    cleaned = with_clean_columns(filter_valid_awards(bronze))
    return (
        cleaned.select(*columns, *fingerprint(AWARD_COLUMNS))
        .distinct()
        .select(*columns)
    )


def find_new_silver_awards(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """The silver rows of ``bronze`` that ``silver``, read as fingerprints, does not hold yet."""
    identity = fingerprint(AWARD_COLUMNS)
    loaded = filter_valid_awards(bronze).select("*", *identity).distinct()
    known = prefilter_by_batch_keys(
        silver, bronze, ["award_id", "recipient_name"]
    ).select(*identity)
    new = loaded.join(known, list(FINGERPRINT_COLUMNS), "left_anti")
    return with_clean_columns(new.select(*AWARD_COLUMNS))


def find_rejected_awards(bronze: DataFrame) -> DataFrame:
    """Each distinct raw row that cleaning removes or thins out, with why and how many times."""
    copies = round_money_column(bronze, "award_amount").groupBy(*AWARD_COLUMNS).count()
    kept = (F.col("reason") == "repeated").cast("int")
    return (
        copies.withColumn("reason", _rejection_reason())
        .filter(F.isnotnull("reason"))
        .select(
            *AWARD_COLUMNS, "reason", (F.col("count") - kept).alias("removed_count")
        )
    )


def drop_anomaly_labels(frame: DataFrame) -> DataFrame:
    """Remove the labels of planted anomalies, so that a test has to find them by itself."""
    return frame.drop(*get_answer_key_columns(frame))


def build_silver_erp(table: str, raw: DataFrame) -> DataFrame:
    """The silver form of one ERP table. Every row stays: judging them is the tests' work."""
    silver = drop_anomaly_labels(raw)
    if table == "dim_vendor":
        return silver.withColumn(
            "vendor_name_clean", normalize_vendor_name("vendor_name")
        )
    if table in MONEY_COLUMNS:
        return round_money_column(silver, MONEY_COLUMNS[table])
    return silver


def _rejection_reason() -> Column:
    amount = F.col("award_amount")
    return (
        F.when(amount.isNull(), "missing_amount")
        .when(amount <= 0, "non_positive_amount")
        .when(~is_valid_entity_name("recipient_name"), "empty_name")
        .when(F.col("count") > 1, "repeated")
    )
