"""Schema definitions and input validation for the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ANSWER_KEY_PREFIX = "_is_planted_"

_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_NUMBER_TYPE = DoubleType()
_TIMESTAMP_NTZ_TYPE = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_AWARD_FIELDS = {
    "award_id": _TEXT_TYPE,
    "recipient_name": _TEXT_TYPE,
    "start_date": _TEXT_TYPE,
    "end_date": _TEXT_TYPE,
    "award_amount": _NUMBER_TYPE,
    "awarding_agency": _TEXT_TYPE,
    "awarding_sub_agency": _TEXT_TYPE,
    "award_type": _TEXT_TYPE,
    "funding_agency": _TEXT_TYPE,
    "funding_sub_agency": _TEXT_TYPE,
}

RAW_SCHEMAS = {
    "bronze_awards": _build_schema(**_AWARD_FIELDS),
    "award_pages": _build_schema(
        response_id=_ID_TYPE,
        pull_id=_ID_TYPE,
        page_number=IntegerType(),
        fetched_at=_TIMESTAMP_NTZ_TYPE,
        status_code=IntegerType(),
        body=_TEXT_TYPE,
    ),
    "award_actions": _build_schema(
        action_id=_ID_TYPE,
        received_at=_TIMESTAMP_NTZ_TYPE,
        action_date=DateType(),
        is_subaward=BooleanType(),
        **_AWARD_FIELDS,
    ),
    "dim_vendor": _build_schema(
        vendor_id=_ID_TYPE,
        vendor_name=_TEXT_TYPE,
        country=_TEXT_TYPE,
        category=_TEXT_TYPE,
        is_high_risk_flag=BooleanType(),
        baseline_risk_score=_NUMBER_TYPE,
    ),
    "dim_user": _build_schema(
        user_id=_ID_TYPE, user_name=_TEXT_TYPE, role=_TEXT_TYPE, department=_TEXT_TYPE
    ),
    "fact_purchase_order": _build_schema(
        po_id=_ID_TYPE,
        vendor_id=_ID_TYPE,
        po_date=_TIMESTAMP_NTZ_TYPE,
        po_amount=_NUMBER_TYPE,
        requested_by=_ID_TYPE,
        approved_by=_ID_TYPE,
    ),
    "fact_goods_receipt": _build_schema(
        gr_id=_ID_TYPE,
        po_id=_ID_TYPE,
        gr_date=_TIMESTAMP_NTZ_TYPE,
        gr_amount=_NUMBER_TYPE,
        received_by=_ID_TYPE,
    ),
    "fact_invoice": _build_schema(
        invoice_id=_ID_TYPE,
        po_id=_ID_TYPE,
        vendor_id=_ID_TYPE,
        invoice_date=_TIMESTAMP_NTZ_TYPE,
        invoice_amount=_NUMBER_TYPE,
        entered_by=_ID_TYPE,
    ),
    "fact_journal_entry": _build_schema(
        je_id=_ID_TYPE,
        je_datetime=_TIMESTAMP_NTZ_TYPE,
        account=_TEXT_TYPE,
        amount=_NUMBER_TYPE,
        created_by=_ID_TYPE,
        approved_by=_ID_TYPE,
        source=_TEXT_TYPE,
        description=_TEXT_TYPE,
    ),
    "fact_journal_line": _build_schema(
        line_id=_ID_TYPE,
        document_id=_ID_TYPE,
        posted_at=_TIMESTAMP_NTZ_TYPE,
        created_by=_ID_TYPE,
        account=_TEXT_TYPE,
        side=_TEXT_TYPE,
        amount=_NUMBER_TYPE,
    ),
}

AWARD_COLUMNS = tuple(_AWARD_FIELDS)
SILVER_AWARD_COLUMNS = (
    *AWARD_COLUMNS,
    "recipient_name_clean",
    "start_date_parsed",
    "end_date_parsed",
)

MONEY_COLUMNS = {
    "fact_purchase_order": "po_amount",
    "fact_goods_receipt": "gr_amount",
    "fact_invoice": "invoice_amount",
    "fact_journal_entry": "amount",
}
FACT_TABLES = tuple(MONEY_COLUMNS)
ERP_TABLES = ("dim_vendor", "dim_user", *FACT_TABLES)
AUDIT_TABLES = ("bronze_awards", *ERP_TABLES)

# Source types that can be cast losslessly to each declared type.
_NARROWER_TYPES = {
    LongType(): (IntegerType(), ShortType(), ByteType()),
    IntegerType(): (ShortType(), ByteType()),
    TimestampNTZType(): (TimestampType(), DateType()),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def get_id_column(table_name: str) -> str:
    """Return the name of an ERP table's ID column."""
    return RAW_SCHEMAS[table_name].names[0]


def get_answer_key_columns(df: DataFrame) -> list[str]:
    """Return the label columns for injected anomalies, which must be hidden from audit tests."""
    return [name for name in df.columns if name.startswith(ANSWER_KEY_PREFIX)]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the schema declared for ``table_name`` and widen narrower types.

    Extra columns pass through unchanged, as do decimal columns where a double is declared.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in RAW_SCHEMAS[table_name]:
        expected = field.dataType
        actual = actual_types.get(field.name)
        if actual == expected or (
            expected == _NUMBER_TYPE and isinstance(actual, DecimalType)
        ):
            continue
        if actual in _NARROWER_TYPES.get(expected, ()):
            casts[field.name] = F.col(field.name).cast(expected)
        elif actual is None:
            errors.append(f"{field.name} is missing")
        else:
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
