"""Tests for PII handling. All addresses and numbers are synthetic or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import pii, queries
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import values

CARD_NUMBER = "4111 1111 1111 1111"

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def found(text):
    return [(span.kind, text[span.start : span.end]) for span in pii.scan(text)]


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-_+ (1é𝔸", "a@b.c", "1.2", ".0255", "256", "+1555", CARD_NUMBER]
        )
    )
)
def test_base_kinds_match_reference_patterns(fragments):
    text = "".join(fragments)
    base_spans = [
        span[:3] for span in pii.scan(text) if span.kind in REFERENCE_PATTERNS
    ]
    assert base_spans == list(find_reference_spans(text))


@pytest.mark.parametrize(
    "kind, valid, invalid",
    [
        ("card", CARD_NUMBER, "4111 1111 1111 1112"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000", "DE89370400440532013001"),
        ("iban", "NO93 8601 1117 947", "NO93 8601 1117 948"),
        ("iban", "SC18SSCB11010000000000001497USD", "SC18SSCB11010000000000001497EUR"),
        ("ip", "192.0.2.255", "192.0.2.256"),
        ("ipv6", "2001:db8::7", "12:30:45"),
        ("phone", "+1 (202) 555-0143", "+1 555"),
    ],
)
def test_validators_accept_only_valid_matches(kind, valid, invalid):
    assert found(f"see {valid}, thanks") == [(kind, valid)]
    assert found(f"see {invalid}, thanks") == []


@pytest.mark.parametrize(
    "kind, cue, number",
    [
        ("short_card", "Amex", "3782 822463 10005"),
        ("local_phone", "call", "(202) 555-0143"),
        ("ssn", "SSN:", "219-09-9999"),
    ],
)
def test_low_confidence_kinds_require_nearby_context_keyword(kind, cue, number):
    assert found(f"{cue} {number}") == [(kind, number)]
    assert found(number) == found(f"{cue}{' and' * 20} {number}") == []
    assert found(f"{cue} order {number}") == []


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"{CARD_NUMBER} 12/29", [("embedded_card", CARD_NUMBER)]),
        (f"4000 {CARD_NUMBER}", [("embedded_card", CARD_NUMBER)]),
        (f"{CARD_NUMBER} {CARD_NUMBER}", [("embedded_card", CARD_NUMBER)] * 2),
        (
            "4111111111111111 27.0.2.1",
            [("ip", "27.0.2.1"), ("embedded_card", "4111111111111111")],
        ),
        (
            f"+1 (202) 555-0143 {CARD_NUMBER}",
            [("embedded_card", CARD_NUMBER), ("embedded_phone", "+1 (202) 555-0143")],
        ),
        ("+44 20 7946 0958 20240101", [("embedded_phone", "+44 20 7946 0958")]),
        ("BE68 5390 0754 7034 BANK", [("iban", "BE68 5390 0754 7034")]),
        ("4111 1111 1111 1112 12/29", []),
        ("94111111111111111000", []),
        (f"tracking {CARD_NUMBER} 0000", []),
        pytest.param(" ".join(map(str, range(1900, 2100))), [], id="years"),
    ],
)
def test_separates_pii_from_adjacent_numbers(text, expected):
    assert found(text) == expected


def test_context_adjusts_base_score_without_dropping_below_threshold():
    scores = [
        next(pii.scan(f"{word} 10.0.0.1")).score for word in ("version", "at", "server")
    ]
    assert pii.MIN_SCORE <= scores[0] < scores[1] < scores[2] <= 1


@pytest.mark.parametrize(
    "run", ["a", "7", "7.", "7 ", "a@", "+1(", "a:", "AB12", "4000 "]
)
def test_repetitive_input_does_not_cause_excessive_backtracking(run):
    start_time = time.process_time()
    assert ("email", "kim@example.org") in found(
        f"{run * 100_000}; -+: 1 kim@example.org"
    )
    assert time.process_time() - start_time < 5


def test_overlapping_spans_merge_into_one_placeholder(spark):
    docs = documents(
        spark, [f"𝔸 root@192.0.2.1 paid by {CARD_NUMBER}.", "nothing here"]
    )
    redacted = "𝔸 [EMAIL] paid by [CARD]."
    assert values(pii.redact_pii(docs), "doc_id", "text", "n_chars") == [
        (0, redacted, len(redacted)),
        (1, "nothing here", 12),
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert values(pii.find_pii(docs), "pii") == [[]] * len(make_edge_case_rows())
    assert pii.redact_pii(docs).collect() == docs.collect()
    assert (
        pii.find_pii(docs.limit(0)).isEmpty()
        and pii.redact_pii(docs.limit(0)).isEmpty()
    )


def test_report_matches_reference_patterns(spark, sample_source):
    docs = queries.read_table(spark, sample_source, "documents")
    report = queries.personal_data(spark, sample_source).join(docs, "doc_id").collect()
    assert any(row.spans for row in report)
    for row in report:
        expected = ",".join(
            "{}:{}:{}".format(*span) for span in find_reference_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row.spans.startswith(expected)
        assert all(
            row[f"n_{kind}"] == expected.count(kind) for kind in REFERENCE_PATTERNS
        )
