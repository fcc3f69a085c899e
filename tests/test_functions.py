"""Tests for column expressions: money, names, dates, flags and keyed random values."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersieve import Thresholds
from ledgersieve.functions import dates, flags, money, names
from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.functions.rows import fingerprint


def evaluate_expressions(spark, schema, inputs, *expressions):
    """Return one result per input, in order: a scalar for one expression, otherwise a tuple."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in results]


def assert_expression_results(spark, data_type, expression, cases):
    assert (
        dict(
            zip(cases, evaluate_expressions(spark, f"x {data_type}", cases, expression))
        )
        == cases
    )


def test_to_money_rounds_the_decimal_representation(spark):
    cases = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        0.004: Decimal("0.00"),
        9999.995: Decimal("10000.00"),
        12345678.9: Decimal("12345678.90"),
        9e15: Decimal("9000000000000000.00"),
        1e16: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert_expression_results(spark, "double", money.to_money("x"), cases)


@given(
    st.lists(st.tuples(st.integers(-(10**15), 10**15), st.integers(0, 4)), min_size=200)
)
def test_to_money_matches_decimal_half_up_rounding(spark, numbers):
    amounts = [Decimal(unscaled).scaleb(-scale) for unscaled, scale in numbers]
    expected = [amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts]
    assert (
        evaluate_expressions(
            spark, "x double", map(float, amounts), money.to_money("x")
        )
        == expected
    )


@given(st.lists(st.tuples(*[st.integers(-(10**18) + 1, 10**18 - 1)] * 2), min_size=200))
def test_percentages_round_once_with_ties_away_from_zero(spark, cents):
    # Add exact ties, plus a value just below a tie that double rounding would round up.
    cents = [*cents, (1, 800), (-1, 800), (1, -800), (5 * 10**12 - 1, 10**17)]

    def expected_percent(part, whole):
        percent = Fraction(100 * part, whole)
        hundredths = math.floor(abs(percent) * 100 + Fraction(1, 2))
        return Decimal(-hundredths if percent < 0 else hundredths) / 100

    amounts = [(Decimal(part) / 100, Decimal(whole) / 100) for part, whole in cents]
    percent_col = money.rounded_percent(F.col("part"), F.col("whole"))
    assert evaluate_expressions(
        spark, "part decimal(28,2), whole decimal(28,2)", amounts, percent_col
    ) == [expected_percent(part, whole) if whole else None for part, whole in cents]


def test_normalize_entity_name(spark):
    cases = {
        " Acme,  Inc. ": "ACME",
        "Acme L.L.C.": "ACME",
        "acme\tcorporation\n": "ACME",
        "Acme Co Ltd": "ACME CO",
        "Acme,Inc.": "ACMEINC",
        "Acme-Co": "ACME-",
        "Acme Company": "ACME COMPANY",
        "Zinc": "ZINC",
        "Éco": "ÉCO",
        "Straße Corp": "STRASSE",
        "Acme Inc\u00a0": "ACME INC\u00a0",
        "Acme Inc\u2028": "ACME INC\u2028",
        "Inc.": "",
        None: None,
    }
    assert_expression_results(spark, "string", names.normalize_entity_name("x"), cases)


def test_normalize_entity_name_accepts_custom_legal_suffixes(spark):
    cases = {"Werk GmbH": "WERK", "Werk A/S": "WERK", "Werk Inc": "WERK INC"}
    assert_expression_results(
        spark, "string", names.normalize_entity_name("x", ["GMBH", "A/S"]), cases
    )


def test_normalize_vendor_name_keeps_suffixes_and_inner_spaces(spark):
    cases = {
        " Acme,  Inc. ": "ACME  INC",
        "Xo ,": "XO ",
        "\tXo": "\tXO",
        "": "",
        None: None,
    }
    assert_expression_results(spark, "string", names.normalize_vendor_name("x"), cases)


NAME_FRAGMENTS = st.sampled_from([*" \t\n.,-_é7", "co", "l", "p"])


@given(st.lists(st.lists(NAME_FRAGMENTS, max_size=5).map("".join), min_size=300))
def test_is_valid_entity_name_agrees_with_normalization(spark, raw_names):
    predicates = names.is_valid_entity_name("x"), names.normalize_entity_name("x") != ""
    assert all(
        actual == expected
        for actual, expected in evaluate_expressions(
            spark, "x string", raw_names, *predicates
        )
    )


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-30",
        "2023-9-1",
        "",
        " 2023-09-01",
        "2023-09-01\n",
        "0000-01-01",
        "2023",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert_expression_results(spark, "string", dates.parse_strict_date("x"), cases)


def test_fiscal_year_is_labelled_by_its_end_year(spark):
    assert_expression_results(
        spark,
        "date",
        dates.fiscal_year("x", 9),
        {date(2023, 9, 30): 2023, date(2023, 10, 1): 2024},
    )
    assert_expression_results(
        spark, "date", dates.fiscal_year("x", 12), {date(2023, 12, 31): 2023}
    )


def test_after_hours_includes_start_and_excludes_end(spark):
    times = {(5, 59): True, (6, 0): False, (21, 59): False, (22, 0): True}
    cases = {datetime(2025, 1, 1, *time): expected for time, expected in times.items()}
    assert_expression_results(
        spark, "timestamp_ntz", flags.is_after_hours("x"), {**cases, None: False}
    )


@pytest.mark.parametrize(
    "flag, raised, quiet",
    [
        (flags.is_round_amount, ["1000", "5000"], ["0", "-1000", "5000.01", "1500"]),
        (flags.is_just_under_limit, ["9500", "9999.99"], ["9499.99", "10000"]),
    ],
)
def test_amount_flags(spark, flag, raised, quiet):
    cases = {Decimal(amount): amount in raised for amount in raised + quiet}
    assert_expression_results(
        spark, money.MONEY_TYPE, flag("x"), {**cases, None: False}
    )


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("a", None)]
    assert (
        len(
            set(
                evaluate_expressions(
                    spark, "x string, y string", rows, *fingerprint(["x", "y"])
                )
            )
        )
        == 5
    )


def test_keyed_random_values_are_uniform_and_independent(spark):
    rng = KeyedRandom("id", seed=1)
    uniform_a = rng.unit("a")
    uniform_b = rng.unit("b")
    reseeded_a = KeyedRandom("id", seed=2).unit("a")
    random_int = rng.integer("die", 1, 6)
    mean, stream_corr, seed_corr, distinct_ints = (
        spark.range(100_000)
        .agg(
            F.avg(uniform_a),
            F.corr(uniform_a, uniform_b),
            F.corr(uniform_a, reseeded_a),
            F.collect_set(random_int),
        )
        .first()
    )
    assert mean == pytest.approx(0.5, abs=0.005)
    assert abs(stream_corr) < 0.015 and abs(seed_corr) < 0.015
    assert sorted(distinct_ints) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "limits",
    [
        {"duplicate_days": -1},
        {"duplicate_pct": 100},
        {"year_end_month": 13},
        {"medium_share_pct": 6},
        {"round_unit": 0},
        {"match_tolerance": math.nan},
    ],
)
def test_invalid_thresholds_are_rejected(limits):
    with pytest.raises(ValueError):
        Thresholds(**limits)
