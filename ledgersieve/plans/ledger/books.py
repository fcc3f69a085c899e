"""Double-entry ledger audit tests: balance checks, reversals and unusual account pairs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.rows import union_all
from ledgersieve.operators import double_entry
from ledgersieve.session import checkpoint_to_parquet
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Output, Warehouse, save_and_report
from ledgersieve.thresholds import DEFAULTS, Thresholds

log = logging.getLogger(__name__)

SILVER_LINES = "silver_fact_journal_line"
QUARANTINED_LINES = "quarantine_journal_lines"
GOLD_BALANCE_EXCEPTIONS = "gold_ledger_balance_exceptions"
GOLD_TRIAL_BALANCE = "gold_trial_balance"


def ledger_balance_audit(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Load valid ledger lines to silver, quarantine invalid ones and find unbalanced documents."""
    validated_lines = checkpoint_to_parquet(_read_validated_lines(spark, source))
    warehouse = Warehouse.at(spark, output)
    written_tables = warehouse.replace_all(
        {
            SILVER_LINES: lambda: double_entry.filter_valid_lines(validated_lines),
            QUARANTINED_LINES: lambda: validated_lines.dropna(subset="reason"),
        }
    )
    exceptions = double_entry.balance_exceptions(union_all(written_tables.values()))
    return save_and_report(warehouse, GOLD_BALANCE_EXCEPTIONS, exceptions)


def trial_balance_build(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Rebuild the monthly trial balance, used to reconcile the audited lines with the ledger."""
    validated_lines = checkpoint_to_parquet(
        _read_validated_lines(spark, source).drop(
            "line_id", "document_id", "created_by"
        )
    )
    log.info(
        "%d invalid lines left out", validated_lines.dropna(subset="reason").count()
    )
    balances = double_entry.trial_balance(
        double_entry.filter_valid_lines(validated_lines)
    )
    return save_and_report(output, GOLD_TRIAL_BALANCE, balances)


def journal_reversals(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Match entries posted just before month-end with their reversals just after it."""
    lines = double_entry.filter_valid_lines(_read_validated_lines(spark, source))
    return double_entry.journal_reversals(lines, thresholds)


def unusual_account_pairs(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find documents that post to rare debit/credit account pairs."""
    lines = double_entry.filter_valid_lines(_read_validated_lines(spark, source))
    return double_entry.unusual_account_pairs(lines, thresholds)


def _read_validated_lines(spark: SparkSession, source: str) -> DataFrame:
    return double_entry.validate_ledger_lines(
        Extract(spark, source).read("fact_journal_line")
    )
