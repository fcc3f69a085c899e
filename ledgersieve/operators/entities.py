"""Entity resolution: group a recipient's name variants so its spend is not split across them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.money import money_sum
from ledgersieve.functions.names import normalize_entity_name
from ledgersieve.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from ledgersieve.scaling.graphs import connected_components
from ledgersieve.scaling.skew import with_group_aggregates
from ledgersieve.session import checkpoint

# Shorter names produce too many false matches at edit distance 1.
MIN_TYPO_LENGTH = 10

_NAME_COLUMN = "recipient_name_clean"


def resolve_recipient_entities(
    awards: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each cleaned name to its entity, with the entity's name count and total spend.

    Names match if they differ by a second legal suffix or a single-character typo, and matches
    are transitive. The name with the highest spend is the entity's canonical name.
    """
    names = checkpoint(
        awards.groupBy(_NAME_COLUMN)
        .agg(money_sum("award_amount").alias("name_spend"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(
        _build_suffix_edges(names).union(_build_typo_edges(names, min_length))
    )
    resolved_names = with_group_aggregates(
        checkpoint(names.join(components, "node")),
        ["component"],
        F.min_by(_NAME_COLUMN, F.struct(-F.col("name_spend"), _NAME_COLUMN)).alias(
            "entity_name"
        ),
        F.count("*").alias("name_count"),
        money_sum("name_spend").alias("entity_spend"),
    )
    return names.join(
        resolved_names.drop(_NAME_COLUMN, "name_spend"), "node", "left"
    ).select(
        _NAME_COLUMN,
        "name_spend",
        F.coalesce("entity_name", _NAME_COLUMN).alias("entity_name"),
        F.coalesce("name_count", F.lit(1)).alias("name_count"),
        F.coalesce("entity_spend", "name_spend").alias("entity_spend"),
    )


def _build_suffix_edges(names: DataFrame) -> DataFrame:
    """Build an edge wherever normalizing a name a second time yields another existing name."""
    renormalized_name = normalize_entity_name(_NAME_COLUMN)
    return (
        names.filter(renormalized_name != F.col(_NAME_COLUMN))
        .select(F.col("node").alias("src"), renormalized_name.alias(_NAME_COLUMN))
        .join(names.select(F.col("node").alias("dst"), _NAME_COLUMN), _NAME_COLUMN)
        .select("src", "dst")
    )


def _build_typo_edges(names: DataFrame, min_length: int) -> DataFrame:
    """Build edges between names at edit distance 1 (one insertion, deletion or substitution).

    Each name is exploded into stems: the full name (``gap`` 0) and each single-character deletion
    (``gap`` is its position). Equal stems with the same gap indicate a substitution, and a stem
    equal to a full name indicates an insertion. Each row links to at most one row in its stem
    group, so the edge count is linear rather than quadratic. Group size is bounded by the alphabet
    size and name length, regardless of the number of names.
    """
    stem = F.expr(
        f"concat(left({_NAME_COLUMN}, gap - 1), substring({_NAME_COLUMN}, gap + 1))"
    )
    stems = (
        names.filter(F.length(_NAME_COLUMN) >= min_length)
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(_NAME_COLUMN))))
        .select("node", "gap", stem.alias("stem"))
        .select("node", "gap", *fingerprint(["stem"]))
    )
    stem_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("gap")
    full_name_node = F.when(
        F.first("gap").over(stem_window) == 0, F.first("node").over(stem_window)
    )
    substitution_node = F.when(
        F.lag("gap").over(stem_window) == F.col("gap"), F.lag("node").over(stem_window)
    )
    return stems.select(
        F.col("node").alias("src"),
        F.coalesce(full_name_node, substitution_node).alias("dst"),
    )
