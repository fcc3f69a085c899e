"""Tests for vendor concentration and recipient entity resolution."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgersieve import Thresholds
from ledgersieve.crosscheck import load_crosscheck_sql
from ledgersieve.operators import concentration, entities
from ledgersieve.plans.awards import screening
from tests.support import (
    award,
    awards,
    find_connected_components,
    query_tables,
    values,
    write_tables,
)


def spend(spark, **totals):
    rows = (award(amount, name=name) for name, amount in totals.items())
    return concentration.aggregate_vendor_spend(awards(spark, *rows))


def test_spend_ties_are_broken_by_name(spark):
    ranked = concentration.vendor_share_rank(spend(spark, B=10, A=10, C=20))
    assert values(ranked, "rank", "recipient_name_clean", "pct_of_total_spend") == [
        (1, "C", 50.0),
        (2, "A", 25.0),
        (3, "B", 25.0),
    ]


def test_risk_tiers_apply_inclusive_thresholds_to_rounded_share(spark):
    ranked = concentration.vendor_share_rank(
        spend(spark, A=4996, B=4994, C=1996, D=1994, E=86020)
    )
    tiers = values(
        concentration.vendor_risk_tiers(ranked), "recipient_name_clean", "risk_flag"
    )
    assert [flag.split()[0] for _, flag in tiers] == [
        "HIGH",
        "MEDIUM",
        "MEDIUM",
        "LOW",
        "HIGH",
    ]
    relaxed_tiers = concentration.vendor_risk_tiers(
        ranked, Thresholds(high_share_pct=12.5)
    )
    assert (
        values(relaxed_tiers, "risk_flag").count(
            "HIGH — single vendor >12.5% of total spend"
        )
        == 1
    )


def test_top_count_rounds_down_with_minimum_of_one(spark):
    expected = {0: 0, 1: 1, 39: 1, 40: 2, 60: 3, 2341: 117}
    counts = spark.createDataFrame([(count,) for count in expected], "vendors long")
    assert (
        dict(counts.select("*", concentration.top_count(F.col("vendors"))).collect())
        == expected
    )


def test_top_vendor_share_is_relative_to_total_spend(spark):
    top = concentration.top_vendors(spend(spark, A=50, B=30, C=20), n=1)
    assert values(top, "recipient_name_clean", "pct_of_total_spend") == [("A", 50.0)]


def test_typos_and_extra_legal_suffixes_resolve_to_same_entity(spark):
    totals = {
        "Northwind Ltd": 1,
        "Northwind Co Ltd": 2,
        "Northwinds": 4,
        "Harbor Works": 8,
        "Harbour Works": 8,
        "Harbour Worms": 1,
    }
    resolved = entities.resolve_recipient_entities(
        awards(spark, *(award(amount, name=name) for name, amount in totals.items()))
    )
    assert set(values(resolved, "entity_name", "name_count", "entity_spend")) == {
        ("HARBOR WORKS", 3, 17),
        ("NORTHWIND CO", 2, 3),
        ("NORTHWINDS", 1, 4),
    }


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def resolve_firms_brute_force(source):
    names = query_tables(
        source,
        f"""SELECT recipient_name, {load_crosscheck_sql("cleaned_recipient_name")} AS again, spend
        FROM (SELECT recipient_name_clean AS recipient_name, sum(award_amount) AS spend
            FROM ({load_crosscheck_sql("silver_awards_build")}) GROUP BY recipient_name_clean)""",
    ).to_pydict()
    totals = dict(zip(names["recipient_name"], names["spend"]))
    edges = [
        pair
        for pair in zip(names["recipient_name"], names["again"])
        if pair[1] in totals
    ]
    long_names = [name for name in totals if len(name) >= 10]
    edges += [pair for pair in combinations(long_names, 2) if is_one_edit_apart(*pair)]
    entity_by_name = {
        name: entity for entity in find_connected_components(edges) for name in entity
    }
    rows = []
    for name, amount in sorted(totals.items()):
        entity = entity_by_name.get(name, {name})
        canonical_name = min(entity, key=lambda member: (-totals[member], member))
        rows.append(
            (
                name,
                amount,
                canonical_name,
                len(entity),
                sum(totals[member] for member in entity),
            )
        )
    return rows


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source", "empty_source"])
def test_entity_resolution_matches_brute_force(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert values(
        screening.recipient_entity_groups(spark, source)
    ) == resolve_firms_brute_force(source)


def test_entity_resolution_finds_all_matches_among_many_similar_names(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    # Use a small alphabet so that many synthetic names are at edit distance 1.
    names = [
        "".join(rng.choices("A𝔸É", [6, 3, 1], k=rng.randint(9, 12))) for _ in range(400)
    ]
    rows = [
        award(rng.randint(1, 3), name=name + rng.choice(["", " Co Co"]))
        for name in names
    ]
    source = write_tables(tmp_path, {"bronze_awards": rows})
    expected = resolve_firms_brute_force(source)
    assert (
        max(Counter(canonical_name for _, _, canonical_name, _, _ in expected).values())
        > 12
    )
    assert values(screening.recipient_entity_groups(spark, source)) == expected
