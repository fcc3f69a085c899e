"""Tests for schema enforcement and raw-to-silver cleaning."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgersieve.operators import cleaning, profiling
from ledgersieve.schemas import (
    RAW_SCHEMAS,
    SILVER_AWARD_COLUMNS,
    SchemaMismatchError,
    conform_to_schema,
)
from tests.support import award, raw, values

DIRTY_AWARDS = [
    *(award(amount) for amount in (None, math.nan, -5.0, 0.0, 0.004, 0.01)),
    award(7.0, name=None),
    award(7.0, name="Inc."),
    award(8.0, day="n/a"),
    award(9.0),
    award(9.001),
    award(9.0, name="ACME, Inc."),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return raw(spark, "bronze_awards", DIRTY_AWARDS)


def test_silver_keeps_undated_awards_and_name_variants(bronze):
    silver = cleaning.build_silver_awards(bronze)
    assert tuple(silver.columns) == SILVER_AWARD_COLUMNS
    assert values(silver, "award_amount") == [Decimal("0.01"), 8, 9, 9]
    assert set(values(silver, "recipient_name_clean")) == {"ACME"}


def test_column_projection_matches_full_silver_table(bronze):
    columns = ["recipient_name_clean", "award_amount"]
    silver = cleaning.build_silver_awards(bronze)
    assert values(cleaning.select_silver_award_columns(bronze, columns)) == values(
        silver, *columns
    )


def test_every_rejected_row_has_a_reason(bronze):
    rejection_counts = (
        cleaning.find_rejected_awards(bronze).groupBy("reason").sum("removed_count")
    )
    assert dict(rejection_counts.collect()) == {
        "missing_amount": 2,
        "non_positive_amount": 3,
        "empty_name": 2,
        "repeated": 1,
    }


def test_cleaning_report_counts_null_as_distinct_raw_name(bronze):
    report = profiling.build_cleaning_report(
        bronze, cleaning.build_silver_awards(bronze)
    )
    assert values(report) == [(12, 4, 4, 1)]


def test_silver_drops_ground_truth_label_columns(spark):
    invoices = raw(spark, "fact_invoice", [{"invoice_amount": 1.005}])
    labelled = invoices.withColumn("_is_planted_mismatch", F.lit(True))
    silver = cleaning.build_silver_erp(
        "fact_invoice", conform_to_schema(labelled, "fact_invoice")
    )
    assert silver.columns == invoices.columns
    assert values(silver, "invoice_amount") == [Decimal("1.01")]


def test_int_ids_and_timezone_aware_timestamps_are_cast_to_schema(spark):
    source_schema = (
        "gr_id int, po_id int, gr_date timestamp, gr_amount double, received_by int"
    )
    conformed = conform_to_schema(
        spark.createDataFrame([], source_schema), "fact_goods_receipt"
    )
    assert conformed.schema == RAW_SCHEMAS["fact_goods_receipt"]


def test_schema_error_lists_all_mismatches(spark):
    users = spark.createDataFrame([], "user_id string, user_name string, role string")
    with pytest.raises(
        SchemaMismatchError, match="user_id is string.*department is missing"
    ):
        conform_to_schema(users, "dim_user")
