"""Double-entry ledger checks: balances, month-end reversals and unusual account pairs.

Map-side aggregation keeps large documents cheap, even interface batches with millions of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.dates import to_calendar_date, month_start
from ledgersieve.functions.flags import holds
from ledgersieve.functions.money import MONEY_TOTAL_TYPE, decimal_lit, money_sum
from ledgersieve.functions.rows import union_all
from ledgersieve.operators.cleaning import drop_anomaly_labels, round_money_column
from ledgersieve.scaling.ordering import with_running_total
from ledgersieve.scaling.skew import (
    find_high_fanout_keys,
    repartition_non_hot_keys,
    join_stored_lookup,
    salted_join,
)
from ledgersieve.session import (
    checkpoint,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)
from ledgersieve.thresholds import DEFAULTS, Thresholds

DEBIT, CREDIT = "D", "C"

_ACCOUNT_PAIR_COLUMNS = ["debit_account", "credit_account"]


def validate_ledger_lines(raw_lines: DataFrame) -> DataFrame:
    """Round amounts to cents, deduplicate ledger lines and set a ``reason`` on invalid ones."""
    required_columns = ("document_id", "posted_at", "account", "amount")
    reason = F.coalesce(
        *(F.when(F.isnull(column), f"missing_{column}") for column in required_columns),
        F.when(~holds(F.col("side").isin(DEBIT, CREDIT)), "unknown_side"),
    )
    return (
        round_money_column(drop_anomaly_labels(raw_lines), "amount")
        .distinct()
        .withColumn("reason", reason)
    )


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the silver ledger: the lines that passed ``validate_ledger_lines``."""
    return validated_lines.filter(F.isnull("reason")).drop("reason")


def balance_exceptions(validated_lines: DataFrame) -> DataFrame:
    """Return documents that have invalid lines or are unbalanced overall or in a calendar month."""
    valid_amount = F.when(F.isnull("reason"), F.col("amount"))
    monthly_totals = (
        validated_lines.filter(F.isnotnull("document_id"))
        .groupBy("document_id", month_start("posted_at"))
        .agg(
            *_debit_credit_aggregates(valid_amount),
            F.count("reason").alias("invalid_count"),
        )
    )
    document_totals = monthly_totals.groupBy("document_id").agg(
        *(F.sum(column).alias(column) for column in ("line_count", "invalid_count")),
        *(
            money_sum(column).alias(column)
            for column in ("debit_total", "credit_total")
        ),
        money_sum(_net_movement()).alias("difference"),
        F.bool_or(_net_movement() != 0).alias("has_open_month"),
    )
    status = (
        F.when(F.col("invalid_count") > 0, "invalid_lines")
        .when(F.col("difference") != 0, "unbalanced")
        .when(F.col("has_open_month"), "split_period")
    )
    return (
        document_totals.withColumn("status", status)
        .dropna(subset="status")
        .drop("has_open_month")
    )


def trial_balance(lines: DataFrame) -> DataFrame:
    """Return each account's movements and balances for every month with postings in the ledger.

    An account's inactive months are filled from a collected set of months. Both that set and each
    window partition are bounded by the number of calendar months.
    """
    monthly_totals = checkpoint(
        lines.groupBy("account", month_start("posted_at").alias("month_start")).agg(
            *_debit_credit_aggregates(F.col("amount"))
        )
    )
    account_window = Window.partitionBy("account").orderBy("month_start")
    closing_balance = F.sum(_net_movement()).over(account_window).cast(MONEY_TOTAL_TYPE)
    return (
        monthly_totals.select("account")
        .distinct()
        .withColumn("months", monthly_totals.agg(F.collect_set("month_start")).scalar())
        .select("account", F.explode("months").alias("month_start"))
        .join(monthly_totals, ["account", "month_start"], "left")
        .fillna(0)
        .select(
            "account",
            "month_start",
            "line_count",
            (closing_balance - _net_movement())
            .cast(MONEY_TOTAL_TYPE)
            .alias("opening_balance"),
            "debit_total",
            "credit_total",
            closing_balance.alias("closing_balance"),
        )
    )


def journal_reversals(lines: DataFrame, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """Match documents posted in a month's last days to their reversals early in the next month.

    Documents are compared by a 128-bit hash of their net amount per account. Those with the same
    hash, such as recurring accruals, are matched to reversals one-to-one in FIFO order.
    """
    posting_date = to_calendar_date("posted_at")
    reversal_days = thresholds.reversal_days
    is_reversal = F.dayofmonth(posting_date) <= reversal_days
    month_end = F.last_day(
        F.when(is_reversal, F.add_months(posting_date, -1)).otherwise(posting_date)
    )
    # Each task aggregates by both account and document; double the partitions to offset the memory.
    num_partitions = 2 * get_shuffle_partitions(lines.sparkSession)
    line_splits = repartition_non_hot_keys(
        lines, "document_id", "line_id", num_partitions
    )
    entries = (
        union_all(map(_summarize_documents, line_splits))
        .filter(
            F.col("has_effect") & (F.datediff(month_end, posting_date) < reversal_days)
        )
        .select(
            month_end.alias("month_end"),
            F.when(is_reversal, F.col("opposite"))
            .otherwise(F.col("own"))
            .alias("effect"),
            is_reversal.alias("is_reversal"),
            F.struct("posted_at", "document_id", "amount").alias("entry"),
        )
    )
    match_keys = ["month_end", "effect"]
    partition_keys = [*match_keys, "is_reversal"]
    return (
        with_running_total(
            checkpoint(entries),
            partition_keys,
            ["entry"],
            F.lit(1),
            "turn",
            shuffle_by=match_keys,
        )
        .groupBy(*match_keys, "turn")
        .agg(F.min("entry").alias("first"), F.max("entry").alias("second"))
        .filter("first != second")
        .selectExpr(
            "first.document_id",
            "first.posted_at",
            "second.document_id AS reversal_document_id",
            "second.posted_at AS reversal_posted_at",
            "month_end",
            "first.amount",
        )
    )


def unusual_account_pairs(
    lines: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return each document's debit/credit account pairs that are rare for both accounts."""
    net_amounts = checkpoint_to_parquet(_nets(lines).filter("net != 0"))
    debits, credits = (
        net_amounts.filter(condition).selectExpr(
            "document_id", f"account AS {side}_account", f"abs(net) AS {side}_amount"
        )
        for side, condition in (("debit", "net > 0"), ("credit", "net < 0"))
    )
    debit_hot_keys, credit_hot_keys = find_high_fanout_keys(
        debits, credits, ["document_id"], *_ACCOUNT_PAIR_COLUMNS
    )
    pairs = salted_join(
        debits,
        credits,
        ["document_id"],
        left_hot=debit_hot_keys,
        right_hot=credit_hot_keys,
    )
    pair_counts = pairs.groupBy(*_ACCOUNT_PAIR_COLUMNS).agg(
        F.count("*").alias("pair_count")
    )
    for side, side_df in (("debit", debits), ("credit", credits)):
        account_counts = side_df.groupBy(f"{side}_account").agg(
            F.count("*").alias(f"{side}_count")
        )
        pair_counts = pair_counts.join(account_counts, f"{side}_account")
    scaled_threshold = F.least("debit_count", "credit_count") * decimal_lit(
        thresholds.unusual_pair_pct
    )
    unusual_pairs = checkpoint(
        pair_counts.filter(F.col("pair_count") * 100 < scaled_threshold)
    )
    return join_stored_lookup(
        pairs, unusual_pairs, _ACCOUNT_PAIR_COLUMNS, ["document_id"], "inner"
    ).select(
        *("document_id", *_ACCOUNT_PAIR_COLUMNS, "debit_amount", "credit_amount"),
        *("pair_count", "debit_count", "credit_count"),
    )


def _debit_credit_aggregates(amount: Column) -> list[Column]:
    totals = (
        F.coalesce(money_sum(F.when(F.col("side") == side, amount)), F.lit(0)).alias(
            name
        )
        for side, name in ((DEBIT, "debit_total"), (CREDIT, "credit_total"))
    )
    return [F.count("*").alias("line_count"), *totals]


def _net_movement() -> Column:
    return F.col("debit_total") - F.col("credit_total")


def _nets(lines: DataFrame, *aggregates: Column) -> DataFrame:
    signed_amount = F.when(F.col("side") == DEBIT, F.col("amount")).otherwise(
        -F.col("amount")
    )
    return lines.groupBy("document_id", "account").agg(
        money_sum(signed_amount).alias("net"), *aggregates
    )


def _summarize_documents(lines: DataFrame) -> DataFrame:
    """Return each document's posting time, amount, and hashes of its net and negated net amounts."""
    net = F.col("net")
    return (
        _nets(lines, F.min("posted_at").alias("posted_at"))
        .groupBy("document_id")
        .agg(
            F.min("posted_at").alias("posted_at"),
            money_sum(F.greatest(net, F.lit(0))).alias("amount"),
            _hash_net_amounts(net).alias("own"),
            _hash_net_amounts(-net).alias("opposite"),
            F.bool_or(net != 0).alias("has_effect"),
        )
    )


def _hash_net_amounts(net: Column) -> Column:
    """Return an order-independent hash of a document's non-zero net amounts per account."""
    hashes = (
        F.when(net != 0, F.xxhash64(F.lit(seed), "account", net)) for seed in (0, 1)
    )
    return F.array(*map(F.bit_xor, hashes))
