"""Silver input tables for the audit tests, and the six gold findings tables built from them."""

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.operators import (
    benford,
    cleaning,
    concentration,
    duplicates,
    duties,
    matching,
    timing,
)
from ledgersieve.schemas import ERP_TABLES, MONEY_COLUMNS, SILVER_AWARD_COLUMNS
from ledgersieve.session import run_concurrently, checkpoint_to_parquet
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Output, Warehouse, save_and_report
from ledgersieve.thresholds import Thresholds

BRONZE_AWARDS = "bronze_awards"
SILVER_AWARDS = "silver_awards"
SILVER_NAMES = {
    BRONZE_AWARDS: SILVER_AWARDS,
    **{table: f"silver_{table}" for table in ERP_TABLES},
}

GOLD_CONCENTRATION = "gold_vendor_concentration"
GOLD_DUPLICATES = "gold_duplicate_awards"
GOLD_TIMING = "gold_timing_risk"
GOLD_BENFORD = "gold_benford_analysis"
GOLD_SOD = "gold_sod_conflicts"
GOLD_MATCH = "gold_3way_match_exceptions"

# The amount column summed as a control total to reconcile each table with its source.
CONTROL_COLUMNS = {
    SILVER_AWARDS: "award_amount",
    **{SILVER_NAMES[table]: column for table, column in MONEY_COLUMNS.items()},
    GOLD_CONCENTRATION: "total_spend",
    GOLD_DUPLICATES: "award_amount",
    GOLD_TIMING: "award_amount",
    GOLD_SOD: "amount",
    GOLD_MATCH: "variance_amount",
}


def to_silver(table: str, raw: DataFrame) -> DataFrame:
    """Transform the raw table named ``table`` to silver."""
    if table == BRONZE_AWARDS:
        return cleaning.build_silver_awards(raw)
    return cleaning.build_silver_erp(table, raw)


class Silver:
    """Read access to the silver versions of the tables at a location.

    Raw tables are cleaned on read. A persisted silver table is used only if the caller passes it
    in ``written``, or if the location has no corresponding raw table, which could be newer.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Warehouse,
        written: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._extract = Extract(spark, location)
        self._written = written or {}

    @cached_property
    def awards(self) -> DataFrame:
        """The valid, deduplicated awards."""
        return self.table(BRONZE_AWARDS).select(*SILVER_AWARD_COLUMNS)

    @cached_property
    def reusable_awards(self) -> DataFrame:
        """``awards`` materialised in columnar files, so cleaning is not rerun for each action."""
        return (
            self.awards
            if self._is_stored(BRONZE_AWARDS)
            else checkpoint_to_parquet(self.awards)
        )

    def award_amounts(self, *columns: str) -> DataFrame:
        """Select only ``award_amount`` and ``columns`` from the awards, to reduce cleaning cost."""
        if self._is_stored(BRONZE_AWARDS):
            return self.awards.select("award_amount", *columns)
        bronze = self._extract.read(BRONZE_AWARDS)
        return cleaning.select_silver_award_columns(bronze, ["award_amount", *columns])

    @cached_property
    def vendors(self) -> DataFrame:
        """The vendor master."""
        return self.table("dim_vendor")

    @cached_property
    def users(self) -> DataFrame:
        """The ERP users."""
        return self.table("dim_user")

    @cached_property
    def orders(self) -> DataFrame:
        """The purchase orders."""
        return self.table("fact_purchase_order")

    @cached_property
    def receipts(self) -> DataFrame:
        """The goods receipts."""
        return self.table("fact_goods_receipt")

    @cached_property
    def invoices(self) -> DataFrame:
        """The vendor invoices."""
        return self.table("fact_invoice")

    @cached_property
    def entries(self) -> DataFrame:
        """The journal entries."""
        return self.table("fact_journal_entry")

    @property
    def documents(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The three-way match inputs: orders, receipts and invoices."""
        loaders = {
            name: partial(getattr, self, name)
            for name in ("orders", "receipts", "invoices")
        }
        return tuple(run_concurrently(self.spark, loaders).values())

    def table(self, raw_name: str) -> DataFrame:
        """Return the silver version of the given raw table."""
        silver_name = SILVER_NAMES[raw_name]
        if not self._is_stored(raw_name):
            return to_silver(raw_name, self._extract.read(raw_name))
        return (
            self._written[silver_name]
            if silver_name in self._written
            else self._extract.open(silver_name)
        )

    def priced_near(
        self, raw_name: str, min_amount: float, max_amount: float
    ) -> DataFrame:
        """Return a superset of the fact table's rows with amounts in the given range.

        The filter uses unrounded amounts to allow predicate pushdown.
        """
        in_range = F.col(MONEY_COLUMNS[raw_name]).between(
            min_amount - 1, max_amount + 1
        )
        if self._is_stored(raw_name):
            return self.table(raw_name)
        return to_silver(raw_name, self._extract.read(raw_name).filter(in_range))

    def _is_stored(self, raw_name: str) -> bool:
        silver_name = SILVER_NAMES[raw_name]
        has_table = self._extract.has
        return silver_name in self._written or (
            not has_table(raw_name) and has_table(silver_name)
        )


def get_gold_builders(
    silver: Silver, thresholds: Thresholds
) -> dict[str, Callable[[], DataFrame]]:
    """Map each gold table name to a callable that runs its audit test."""
    return {
        GOLD_CONCENTRATION: lambda: concentration.vendor_concentration(
            silver.award_amounts("recipient_name_clean"), thresholds
        ),
        GOLD_DUPLICATES: lambda: duplicates.find_near_duplicate_awards(
            silver.reusable_awards, thresholds
        ),
        GOLD_TIMING: lambda: timing.filter_year_end_awards(silver.awards, thresholds),
        GOLD_BENFORD: lambda: benford.benford_distribution(silver.entries),
        GOLD_SOD: lambda: duties.sod_conflicts(silver.entries),
        GOLD_MATCH: lambda: matching.amount_mismatches(*silver.documents, thresholds),
    }


def write_gold(
    table: str, spark: SparkSession, source: str, output: Output, thresholds: Thresholds
) -> DataFrame:
    """Run one audit test, overwrite its gold table and log the number of findings."""
    return save_and_report(
        output, table, get_gold_builders(Silver(spark, source), thresholds)[table]()
    )
