"""Generate clean ERP tables of any size. Every value is determined by the seed and the row id.

Generation needs no shuffle, and a retried task produces the same rows. Ids start at 1.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.functions.money import MONEY_TYPE
from ledgersieve.scaling.ordering import with_row_number
from ledgersieve.synthetic import vocabulary as words
from ledgersieve.thresholds import DEFAULT_SEED

# Date range and office hours for document timestamps.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 12, 31)
OFFICE_HOURS = (8, 18)

# In dollars: order amounts are uniformly distributed, and entry amounts exponentially distributed.
ORDER_AMOUNT_RANGE = (200, 60_000)
MEAN_ENTRY_AMOUNT = 4000

# Fraction of orders that get each document, and its delay range in days from the order date.
RECEIPT_RATE, RECEIPT_DELAY_DAYS = 0.97, (1, 20)
INVOICE_RATE, INVOICE_DELAY_DAYS = 0.985, (2, 25)

HIGH_RISK_RATE = 0.05
SYSTEM_ENTRY_RATE = 0.7

_ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 50_000


def business_timestamp(
    rng: KeyedRandom, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> Column:
    """Return a random whole-minute timestamp within office hours.

    It can fall on any day from ``start_date`` to ``end_date``, including weekends.
    """
    return F.lit(start_date).cast("timestamp_ntz") + F.make_dt_interval(
        rng.integer("day", 0, (end_date - start_date).days),
        rng.integer("hour", *OFFICE_HOURS),
        rng.integer("minute", 0, 59),
    )


def generate_vendors(
    spark: SparkSession,
    n: int = 150,
    high_risk_rate: float = HIGH_RISK_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a vendor master table. The risk flag and risk score are sampled independently."""
    rng = KeyedRandom("vendor_id", seed)
    is_high_risk = rng.chance("high risk", high_risk_rate)
    suffix = F.when(is_high_risk, words.SHELL_SUFFIX).otherwise(
        rng.choice("legal form", words.LEGAL_FORMS)
    )
    name = F.concat_ws(
        " ", _random_word(rng, "firm", 3), rng.choice("trade", words.INDUSTRIES), suffix
    )
    country = F.concat(
        _random_word(rng, "country", 1), rng.choice("region", words.COUNTRY_ENDINGS)
    )
    return _generate_ids(spark, n, "vendor_id").withColumns(
        {
            "vendor_name": name,
            "country": country,
            "category": rng.choice("category", words.VENDOR_CATEGORIES),
            "is_high_risk_flag": is_high_risk,
            "baseline_risk_score": F.round(rng.unit("risk score"), 2),
        }
    )


def generate_users(
    spark: SparkSession, n: int = 60, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ERP users. Role and department are sampled independently."""
    rng = KeyedRandom("user_id", seed)
    return _generate_ids(spark, n, "user_id").withColumns(
        {
            "user_name": F.concat_ws(
                " ", _random_word(rng, "given", 2), _random_word(rng, "family", 3)
            ),
            "role": rng.choice("role", words.ROLES),
            "department": rng.choice("department", words.DEPARTMENTS),
        }
    )


def generate_purchase_orders(
    spark: SparkSession,
    n: int = 20_000,
    vendors: int = 150,
    users: int = 60,
    seed: int = DEFAULT_SEED,
    first_id: int = 1,
) -> DataFrame:
    """Generate orders with vendor and user ids uniform over 1..``vendors`` and 1..``users``."""
    rng = KeyedRandom("po_id", seed)
    return _generate_ids(spark, n, "po_id", first_id).withColumns(
        {
            "vendor_id": rng.integer("vendor", 1, vendors),
            "po_date": business_timestamp(rng),
            "po_amount": rng.money("order amount", *ORDER_AMOUNT_RANGE),
            "requested_by": rng.integer("buyer", 1, users),
            "approved_by": rng.integer("order approver", 1, users),
        }
    )


def generate_journal_entries(
    spark: SparkSession,
    n: int = 40_000,
    users: int = 60,
    mean_amount: float = MEAN_ENTRY_AMOUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate journal entries. Creator and approver are independent, so some match by chance."""
    # Namespace the random key, or an entry and an order with the same id would share a timestamp.
    rng = KeyedRandom(F.struct(F.lit("entry"), "je_id"), seed)
    description = F.format_string(
        "%s %s for the %s",
        rng.choice("verb", words.POSTING_VERBS),
        rng.choice("subject", words.POSTING_SUBJECTS),
        rng.choice("cost centre", words.COST_CENTRES),
    )
    is_system = rng.chance("source", SYSTEM_ENTRY_RATE)
    return _generate_ids(spark, n, "je_id").withColumns(
        {
            "je_datetime": business_timestamp(rng),
            "account": rng.choice("account", words.ACCOUNTS),
            "amount": (F.log1p(-rng.unit("amount")) * -mean_amount).cast(MONEY_TYPE),
            "created_by": rng.integer("creator", 1, users),
            "approved_by": rng.integer("approver", 1, users),
            "source": F.when(is_system, "System").otherwise("Manual"),
            "description": description,
        }
    )


def derive_goods_receipts(
    orders: DataFrame,
    users: int = 60,
    rate: float = RECEIPT_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Derive one receipt per order with probability ``rate``, reusing the order's id and amount."""
    rng = KeyedRandom("po_id", seed)
    return orders.filter(rng.chance("has receipt", rate)).select(
        F.col("po_id").alias("gr_id"),
        "po_id",
        _offset_order_date(rng.integer("receipt delay", *RECEIPT_DELAY_DAYS)).alias(
            "gr_date"
        ),
        F.col("po_amount").alias("gr_amount"),
        rng.integer("receiver", 1, users).alias("received_by"),
    )


def derive_invoices(
    orders: DataFrame,
    users: int = 60,
    rate: float = INVOICE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Derive one invoice per order with probability ``rate``, reusing the order's id and amount.

    Orders are sampled whether or not they have a goods receipt.
    """
    rng = KeyedRandom("po_id", seed)
    delay_days = rng.integer("invoice delay", *INVOICE_DELAY_DAYS)
    return orders.filter(rng.chance("has invoice", rate)).select(
        F.col("po_id").alias("invoice_id"),
        "po_id",
        "vendor_id",
        _offset_order_date(delay_days).alias("invoice_date"),
        F.col("po_amount").alias("invoice_amount"),
        rng.integer("clerk", 1, users).alias("entered_by"),
    )


def index_users(users: DataFrame) -> DataFrame:
    """Assign each real user id a 1-based index, ``seat``, for mapping random integers to users."""
    return with_row_number(users.select("user_id"), ["user_id"], "seat")


def seat_users(documents: DataFrame, column: str, roster: DataFrame) -> DataFrame:
    """Map the indexes in ``column`` to user ids, using a ``roster`` lookup from ``index_users``."""
    joined = documents.join(roster, F.col(column) == F.col("seat"), "left")
    return joined.withColumn(column, F.col("user_id")).select(*documents.columns)


def _generate_ids(
    spark: SparkSession, n: int, id_column: str, first_id: int = 1
) -> DataFrame:
    parallelism = min(spark.sparkContext.defaultParallelism, n // _MIN_ROWS_PER_TASK)
    num_partitions = max(1, parallelism, n // _ROWS_PER_TASK)
    return spark.range(first_id, first_id + n, numPartitions=num_partitions).toDF(
        id_column
    )


def _random_word(rng: KeyedRandom, salt: str, syllable_count: int) -> Column:
    syllables = (
        rng.choice(f"{salt} {i}", words.SYLLABLES) for i in range(syllable_count)
    )
    return F.initcap(F.concat(*syllables))


def _offset_order_date(days: Column) -> Column:
    return F.col("po_date") + F.make_dt_interval(days)
