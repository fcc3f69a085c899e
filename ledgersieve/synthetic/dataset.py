"""Generate a synthetic ERP dataset: six raw tables of given sizes, with injected anomalies."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.scaling.ordering import with_row_number
from ledgersieve.schemas import MONEY_COLUMNS
from ledgersieve.synthetic import anomalies, tables
from ledgersieve.thresholds import DEFAULT_SEED


def generate_erp(
    spark: SparkSession, sizes: Mapping[str, int], seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Generate the six raw ERP tables with ``sizes[table]`` rows each, including anomaly labels.

    Receipt and invoice sizes are optional: if omitted, they are derived from the orders at the
    default rates.
    """
    vendor_count = sizes["dim_vendor"]
    user_count = sizes["dim_user"]
    order_count = sizes["fact_purchase_order"]
    # Inject first so that receipts and invoices inherit the below-threshold amounts.
    orders = anomalies.inject_below_threshold(
        tables.generate_purchase_orders(
            spark, order_count, vendor_count, user_count, seed
        ),
        seed=seed,
    )

    def generate_documents(table: str, derive: Callable[..., DataFrame]) -> DataFrame:
        """Derive documents from orders, then downsample or pad with orphans to the target size."""
        derived = derive(orders, user_count, seed=seed).withColumn(
            anomalies.NO_ORDER_KEY, F.lit(False)
        )
        shortfall = sizes[table] - derived.count() if table in sizes else 0
        if shortfall < 0:
            return _sample(derived, sizes[table], KeyedRandom("po_id", seed), table)
        placeholder_orders = tables.generate_purchase_orders(
            spark, shortfall, vendor_count, user_count, seed, first_id=order_count + 1
        )
        orphans = derive(placeholder_orders, user_count, rate=1.0, seed=seed)
        return derived.union(orphans.withColumn(anomalies.NO_ORDER_KEY, F.lit(True)))

    entries = tables.generate_journal_entries(
        spark, sizes["fact_journal_entry"], user_count, seed=seed
    )
    fact_tables = {
        "fact_purchase_order": orders,
        "fact_goods_receipt": generate_documents(
            "fact_goods_receipt", tables.derive_goods_receipts
        ),
        "fact_invoice": anomalies.inject_overbilling(
            generate_documents("fact_invoice", tables.derive_invoices), seed=seed
        ),
        "fact_journal_entry": anomalies.inject_journal_anomalies(entries, seed),
    }
    return {
        "dim_vendor": tables.generate_vendors(spark, vendor_count, seed=seed),
        "dim_user": tables.generate_users(spark, user_count, seed),
        **{
            table: fact_tables[table].withColumn(
                money_column, F.col(money_column).cast("double")
            )
            for table, money_column in MONEY_COLUMNS.items()
        },
    }


def _sample(df: DataFrame, n: int, rng: KeyedRandom, salt: str) -> DataFrame:
    ranked = with_row_number(df, [rng.bits(salt)], "_draw")
    return ranked.filter(F.col("_draw") <= n).drop("_draw")
