"""Derive the current state of awards from a change feed with late-arriving and duplicate actions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.flags import holds
from ledgersieve.functions.money import decimal_lit, rounded_percent_as_double
from ledgersieve.operators.cleaning import round_money_column
from ledgersieve.scaling.sizing import prefilter_by_batch_keys
from ledgersieve.schemas import AWARD_COLUMNS
from ledgersieve.thresholds import DEFAULT_SCOPE, DEFAULTS, AwardScope, Thresholds

# Sort key that orders actions from oldest to latest; a null date sorts first.
RECENCY_COLUMNS = ("action_date", "received_at", "action_id")

_STATE_COLUMNS = ("is_subaward", *AWARD_COLUMNS[1:])
_VERSIONED_COLUMNS = (
    "action_id",
    "recipient_name",
    "end_date",
    "award_amount",
    "received_at",
)


def find_actions_missing_award_id(actions: DataFrame) -> DataFrame:
    """Return actions that cannot be applied because ``award_id`` is null, with a ``reason``."""
    return actions.filter(F.isnull("award_id")).withColumn(
        "reason", F.lit("missing_award_id")
    )


def find_actions_missing_history_keys(actions: DataFrame) -> DataFrame:
    """Return actions excluded from the history by a null award ID or date, with a ``reason``."""
    reason = F.when(F.isnull("award_id"), "missing_award_id").otherwise(
        "missing_action_date"
    )
    return actions.filter("award_id IS NULL OR action_date IS NULL").withColumn(
        "reason", reason
    )


def get_latest_actions(
    actions: DataFrame, *aggregates: Column, columns: Sequence[str] = _STATE_COLUMNS
) -> DataFrame:
    """Return ``columns`` from the latest action per award, plus any ``aggregates``.

    The amount is rounded to cents. Using an aggregation instead of a window means each task
    shuffles one row per award, regardless of the number of modifications. Also supports streaming.
    """
    latest = F.max_by(
        F.struct(*columns, *RECENCY_COLUMNS), F.struct(*RECENCY_COLUMNS)
    ).alias("_newest")
    awards = (
        actions.filter(F.isnotnull("award_id"))
        .groupBy("award_id")
        .agg(latest, *aggregates)
    )
    return round_money_column(
        awards.select("award_id", "_newest.*", *awards.columns[2:]), "award_amount"
    )


def is_in_scope(
    scope: AwardScope = DEFAULT_SCOPE,
    date_column: str = "action_date",
    subaward_flag: str | None = "is_subaward",
) -> Column:
    """Check whether an award is in the audit population.

    If ``subaward_flag`` is None, all awards are treated as prime awards.
    """
    is_subaward = holds(F.col(subaward_flag)) if subaward_flag else F.lit(False)
    return (
        ~is_subaward
        & F.col("award_type").isin(*scope.type_codes)
        & (F.col("awarding_agency") == scope.agency)
        & F.col(date_column).between(scope.first_day, scope.last_day)
    )


def select_in_scope_awards(
    actions: DataFrame, scope: AwardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return awards whose latest action is in ``scope``.

    The filter must run after deduplication: an award modified after the period is out of scope,
    even if one of its earlier actions would pass.
    """
    return (
        get_latest_actions(actions)
        .filter(is_in_scope(scope))
        .select(*AWARD_COLUMNS, "action_date")
    )


def award_cost_growth(
    actions: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Return awards whose cost growth reaches the threshold, an indicator of underbidding.

    The first amount is the earliest positive one. The current amount comes from the latest action
    even if it is not positive, so cancelled awards are not reported.
    """
    recency = F.struct(*RECENCY_COLUMNS)
    first_amount = F.col("first_amount")
    current_amount = F.col("current_amount")
    funded_recency = F.when(F.col("award_amount") > 0, recency)
    return (
        round_money_column(actions, "award_amount")
        .filter(F.isnotnull("award_id"))
        .groupBy("award_id")
        .agg(
            F.max_by("recipient_name", recency).alias("recipient_name"),
            F.min_by("award_amount", funded_recency).alias("first_amount"),
            F.max_by("award_amount", recency).alias("current_amount"),
        )
        .filter(
            (current_amount - first_amount) * 100
            >= first_amount * decimal_lit(thresholds.award_growth_pct)
        )
        .withColumn(
            "growth_pct",
            rounded_percent_as_double(current_amount - first_amount, first_amount),
        )
    )


def build_initial_awards(bronze: DataFrame) -> DataFrame:
    """Build the initial load of the current-state table from raw awards."""
    return round_money_column(bronze, "award_amount").select(
        *AWARD_COLUMNS,
        F.lit(None).cast("date").alias("action_date"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("action_id"),
        F.lit("kept").alias("change_type"),
    )


def build_award_upserts(target: DataFrame, latest_actions: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``target``: new awards and actions newer than the stored row.

    ``target`` is initialized by ``build_initial_awards``, and ``latest_actions`` comes from
    ``get_latest_actions``. Awards from the initial load are marked 'updated' and all others
    'inserted', regardless of which batch contains their actions.
    """
    # Each award has either one upserted row, or initial rows that are identical in these columns.
    existing = (
        prefilter_by_batch_keys(target, latest_actions, ["award_id"])
        .select("award_id", F.struct(*RECENCY_COLUMNS).alias("applied"), "change_type")
        .distinct()
    )
    change_type = F.when(F.col("change_type") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        latest_actions.join(existing, "award_id", "left")
        .filter(F.isnull("applied") | (F.struct(*RECENCY_COLUMNS) > F.col("applied")))
        .select(*AWARD_COLUMNS, *RECENCY_COLUMNS, change_type.alias("change_type"))
    )


def build_daily_states(actions: DataFrame) -> DataFrame:
    """Return the latest action per award and day, with the action date as ``valid_from``."""
    valid_actions = round_money_column(
        actions.dropna(subset=["award_id", "action_date"]), "award_amount"
    )
    return _get_latest_per_day(
        valid_actions.withColumnRenamed("action_date", "valid_from")
    )


def award_versions(history: DataFrame | None, states: DataFrame) -> DataFrame:
    """Build SCD Type 2 award versions from ``build_daily_states`` output and any prior ``history``.

    ``amount_change`` is relative to the previous non-null amount, so an award's changes sum to its
    last known amount.
    """
    if history is not None:
        states = _get_latest_per_day(history.select(*states.columns).union(states))
    # Each window partition has at most one row per day, regardless of the number of modifications.
    award_window = Window.partitionBy("award_id").orderBy("valid_from")
    preceding_window = award_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_amount = F.coalesce(
        F.last("award_amount", ignorenulls=True).over(preceding_window), F.lit(0)
    )
    return states.select(
        "award_id",
        "valid_from",
        F.lead("valid_from").over(award_window).alias("valid_to"),
        F.row_number().over(award_window).alias("version"),
        *_VERSIONED_COLUMNS,
        (F.col("award_amount") - previous_amount).alias("amount_change"),
    )


def _get_latest_per_day(states: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct(*_VERSIONED_COLUMNS), F.struct("received_at", "action_id")
    ).alias("newest")
    daily_states = states.groupBy("award_id", "valid_from").agg(latest)
    return daily_states.select("award_id", "valid_from", "newest.*")
