"""Inject anomalies into a synthetic or real silver table.

Each function adds an ``_is_planted_*`` ground-truth label column, which is dropped during cleaning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.dates import SATURDAY
from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.functions.flags import holds
from ledgersieve.functions.money import decimal_lit
from ledgersieve.schemas import ANSWER_KEY_PREFIX
from ledgersieve.thresholds import DEFAULT_SEED

BELOW_THRESHOLD_KEY = f"{ANSWER_KEY_PREFIX}below_threshold"
MISMATCH_KEY = f"{ANSWER_KEY_PREFIX}mismatch"
NO_ORDER_KEY = f"{ANSWER_KEY_PREFIX}no_order"
GHOST_VENDOR_KEY = f"{ANSWER_KEY_PREFIX}ghost_vendor"
SELF_APPROVAL_KEY = f"{ANSWER_KEY_PREFIX}self_approval"
OFF_HOURS_KEY = f"{ANSWER_KEY_PREFIX}off_hours"
ROUND_KEY = f"{ANSWER_KEY_PREFIX}round"

# Values injected into anomalous journal entries.
NIGHT_HOURS = (23, 0, 1, 2)
ROUND_AMOUNTS = (5000, 10000, 15000, 20000, 25000, 50000)

_FACTOR_STEPS = 10**6


def inject_below_threshold(
    orders: DataFrame,
    rate: float = 0.04,
    low: float = 9500,
    high: float = 9999,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reprice a sample of orders to just under the approval limit."""
    rng = KeyedRandom("po_id", seed)
    amount = rng.money("amount under the limit", low, high)
    return _inject_anomaly(
        orders, BELOW_THRESHOLD_KEY, rng.chance("reprice", rate), "po_amount", amount
    )


def inject_overbilling(
    invoices: DataFrame,
    rate: float = 0.02,
    low: float = 1.05,
    high: float = 1.4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark up a sample of positive invoices by a uniformly distributed factor.

    The amount's decimal precision is widened by one digit to avoid overflow.
    """
    rng = KeyedRandom("invoice_id", seed)
    amount = F.col("invoice_amount")
    steps = rng.integer(
        "markup", round(low * _FACTOR_STEPS), round(high * _FACTOR_STEPS)
    )
    factor = (steps * decimal_lit(1 / _FACTOR_STEPS)).cast("decimal(9,6)")
    is_sampled = holds(amount > 0) & rng.chance("overbill", rate)
    marked_up = (amount * factor).cast("decimal(19,2)")
    return _inject_anomaly(
        invoices, MISMATCH_KEY, is_sampled, "invoice_amount", marked_up
    )


def inject_ghost_vendors(
    vendors: DataFrame, rate: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag a sample of vendors as high risk."""
    is_sampled = KeyedRandom("vendor_id", seed).chance("ghost vendor", rate)
    return _inject_anomaly(
        vendors, GHOST_VENDOR_KEY, is_sampled, "is_high_risk_flag", F.lit(True)
    )


def inject_missing_orders(
    invoices: DataFrame, rate: float = 0.005, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set ``po_id`` to null on a sample of invoices."""
    is_sampled = KeyedRandom("invoice_id", seed).chance("no order", rate)
    return _inject_anomaly(invoices, NO_ORDER_KEY, is_sampled, "po_id", F.lit(None))


def inject_self_approval(
    entries: DataFrame, rate: float = 0.015, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set the approver to the creator on a sample of entries."""
    is_sampled = F.isnotnull("created_by") & KeyedRandom("je_id", seed).chance(
        "self-approve", rate
    )
    return _inject_anomaly(
        entries, SELF_APPROVAL_KEY, is_sampled, "approved_by", F.col("created_by")
    )


def inject_off_hours(
    entries: DataFrame, rate: float = 0.03, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shift a sample of entries to a night hour of the Saturday on or after their posting date."""
    rng = KeyedRandom("je_id", seed)
    posted_at = F.col("je_datetime")
    day_offset = F.pmod(SATURDAY - F.weekday(posted_at), 7)
    hour_offset = rng.choice("night hour", NIGHT_HOURS) - F.hour(posted_at)
    is_sampled = posted_at.isNotNull() & rng.chance("post at night", rate)
    shifted = posted_at + F.make_dt_interval(day_offset, hour_offset)
    return _inject_anomaly(entries, OFF_HOURS_KEY, is_sampled, "je_datetime", shifted)


def inject_round_amounts(
    entries: DataFrame, rate: float = 0.04, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace the amount with a round number on a sample of entries."""
    rng = KeyedRandom("je_id", seed)
    amount = rng.choice("round amount", ROUND_AMOUNTS)
    return _inject_anomaly(
        entries, ROUND_KEY, rng.chance("make round", rate), "amount", amount
    )


def inject_journal_anomalies(entries: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Inject all three journal anomalies, sampling each independently."""
    for inject in (inject_self_approval, inject_off_hours, inject_round_amounts):
        entries = inject(entries, seed=seed)
    return entries


def _inject_anomaly(
    df: DataFrame, label_column: str, is_sampled: Column, column: str, value: Column
) -> DataFrame:
    return df.withColumns(
        {
            column: F.when(is_sampled, value).otherwise(F.col(column)),
            label_column: is_sampled,
        }
    )
