"""Segregation of duties (SoD) checks for transactions that lack an independent review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.flags import count_true, holds, is_self_approved
from ledgersieve.functions.money import money_sum, rounded_percent_as_double
from ledgersieve.functions.rows import union_all
from ledgersieve.scaling.graphs import strongly_connected_components
from ledgersieve.scaling.ordering import get_top_rows
from ledgersieve.scaling.skew import join_lookup, with_group_aggregates
from ledgersieve.session import checkpoint

# Roles whose entries get the least scrutiny from others.
SENIOR_ROLES = ("Controller", "Approver")
# Creator-approver pairs with fewer approvals than this are treated as coincidental.
MIN_RING_ENTRIES = 3

_PERSON_COLUMNS = ("user_name", "role", "department")


def sod_conflicts(
    documents: DataFrame, maker: str = "created_by", approver: str = "approved_by"
) -> DataFrame:
    """Return self-approved documents. Null users do not count as a conflict."""
    return documents.filter(F.col(maker) == F.col(approver))


def sod_conflict_rate(entries: DataFrame) -> DataFrame:
    """Return one row with the total entry count and the self-approved count and percentage."""
    counts = entries.agg(
        F.count("*").alias("total_count"),
        F.count_if(is_self_approved()).alias("conflict_count"),
    )
    conflict_pct = rounded_percent_as_double(
        F.col("conflict_count"), F.col("total_count")
    )
    return counts.withColumn("conflict_pct", conflict_pct)


def count_sod_conflicts_by_user(
    conflicts: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` people with the most conflicts.

    User IDs with the same name, role and department are aggregated as one person.
    """
    totals_by_user_id = conflicts.groupBy(F.col("created_by").alias("user_id")).agg(
        F.count("*").alias("conflicts"), money_sum("amount").alias("amount")
    )
    totals_by_person = (
        totals_by_user_id.join(users, "user_id")
        .groupBy(*_PERSON_COLUMNS)
        .agg(
            F.sum("conflicts").alias("conflict_count"),
            money_sum("amount").alias("total_amount_at_risk"),
        )
    )
    return get_top_rows(
        totals_by_person, n, [F.desc("conflict_count"), *_PERSON_COLUMNS]
    )


def sod_priority(
    conflicts: DataFrame, users: DataFrame, senior_roles: Sequence[str] = SENIOR_ROLES
) -> DataFrame:
    """Enrich each conflict with its creator, if known, and flag senior roles as ``is_priority``."""
    is_priority = holds(F.col("role").isin(*senior_roles)).alias("is_priority")
    conflict_entries = conflicts.select("je_id", "created_by", "amount")
    creators = users.select(F.col("user_id").alias("created_by"), *_PERSON_COLUMNS)
    enriched = join_lookup(conflict_entries, creators, ["created_by"], ["je_id"])
    return enriched.select(*conflict_entries.columns, *_PERSON_COLUMNS, is_priority)


def procurement_sod_conflicts(
    orders: DataFrame, receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per order and user who performed two or more of the order's four duties."""
    duties = {
        "requested": (orders, "requested_by"),
        "approved": (orders, "approved_by"),
        "received": (receipts, "received_by"),
        "invoiced": (invoices, "entered_by"),
    }
    user_duties = union_all(
        documents.select(
            "po_id", F.col(user_column).alias("user_id"), F.lit(duty).alias("duty")
        )
        for duty, (documents, user_column) in duties.items()
    )
    return (
        user_duties.filter("po_id IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("po_id", "user_id")
        .agg(*(F.bool_or(F.col("duty") == duty).alias(duty) for duty in duties))
        .withColumn("duty_count", count_true(*duties))
        .filter(F.col("duty_count") > 1)
        .join(orders.select("po_id", "po_amount"), "po_id")
    )


def find_approval_rings(
    entries: DataFrame, min_entries: int = MIN_RING_ENTRIES
) -> DataFrame:
    """Return one row per member of a ring of users who repeatedly approve each other's entries.

    A directed edge links a creator to each approver of at least ``min_entries`` of their entries.
    A ring is a strongly connected component, identified by its lowest user ID.
    """
    edges = checkpoint(
        entries.filter("created_by != approved_by")
        .groupBy(F.col("created_by").alias("src"), F.col("approved_by").alias("dst"))
        .agg(F.count_distinct("je_id").alias("entries"))
        .filter(F.col("entries") >= min_entries)
    )
    components = checkpoint(strongly_connected_components(edges))
    ring_members = checkpoint(
        edges.join(components.toDF("src", "ring"), "src")
        .join(components.toDF("dst", "ring"), ["dst", "ring"])
        .groupBy("ring", F.col("src").alias("user_id"))
        .agg(F.sum("entries").alias("entries"))
    )
    return with_group_aggregates(
        ring_members,
        ["ring"],
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("entries").alias("ring_entry_count"),
    ).drop("ring", "entries")
