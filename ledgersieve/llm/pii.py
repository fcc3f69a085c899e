"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words adjust their scores. PII types prone to false positives start below the threshold and
are reported only near one of their cue words. No shuffle is required.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.documents import decode_utf8, map_texts, with_struct_fields

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CUE_BONUS, _DOUBT_PENALTY = 0.3, 0.2
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)
_LETTERS = re.compile(r"[^\W\d_]+")
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERNS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_GENERIC_IBAN_PATTERN = (
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?"
)


class Recognizer(NamedTuple):
    """Detection rule for one PII type. Texts with none of the ``signs`` characters are skipped.

    Adjacent numbers merge into a single match that fails validation. A recognizer with ``within``
    set searches only that parent recognizer's invalid matches for a substring in a common format.
    """

    kind: str
    signs: str
    pattern: re.Pattern
    confirm: Callable[[str], bool]
    score: float
    cues: str
    within: "Recognizer | None" = None


class Span(NamedTuple):
    """A detected PII span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_card(match: str, lengths: range) -> bool:
    digits = _extract_digits(match)
    return len(digits) in lengths and passes_luhn(digits)


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return not ipaddress.IPv6Address(match).is_reserved
    except ValueError:
        return False


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_CARD_RECOGNIZER = Recognizer(
    "card",
    string.digits,
    re.compile(r"[0-9](?:[ -]?[0-9])+"),
    partial(_is_card, lengths=range(16, 20)),
    0.8,
    "card carte credit debit karte mastercard payment tarjeta visa",
)
_PHONE_RECOGNIZER = Recognizer(
    "phone",
    "+",
    re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    lambda match: 8 <= len(_extract_digits(match)) <= 15,
    0.75,
    "call cell fax mobile phone tel telefon teléfono téléphone telephone",
)
# No pattern rescans a long run of characters, so matching is linear in the text length.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
        0.8,
        "contact correo courriel email mail mailto write",
    ),
    Recognizer(
        "ip",
        string.digits,
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.75,
        "address client host ip login server",
    ),
    _CARD_RECOGNIZER,
    _PHONE_RECOGNIZER,
    Recognizer(
        "iban",
        string.digits,
        re.compile(
            rf"\b(?=[A-Z][A-Z][0-9])(?:{_IBAN_PATTERNS}|{_GENERIC_IBAN_PATTERN})\b"
        ),
        lambda match: len(match.replace(" ", "")) >= 15 and passes_mod_97(match),
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        ":",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        _is_ipv6,
        0.6,
        "address client host ip ipv login server",
    ),
    Recognizer(
        "short_card",
        string.digits,
        _CARD_RECOGNIZER.pattern,
        partial(_is_card, lengths=range(13, 16)),
        0.35,
        "amex card carte credit debit diners karte tarjeta visa",
    ),
    Recognizer(
        "local_phone",
        string.digits,
        re.compile(
            r"(?a)(?<![\w+(-])(?<!\d )(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b"
        ),
        lambda match: len(set(_extract_digits(match))) > 1,
        0.35,
        _PHONE_RECOGNIZER.cues,
    ),
    Recognizer(
        "ssn",
        "-",
        re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.35,
        "security social ssn taxpayer",
    ),
    _CARD_RECOGNIZER._replace(
        kind="embedded_card",
        # Four groups of four digits, starting with a major card network prefix.
        pattern=re.compile(
            r"(?<!\d)(?:2[2-7]|35|[46]\d|5[1-5])\d\d([ -]?)(?:\d{4}\1){2}\d{4}\b"
        ),
        score=0.55,
        within=_CARD_RECOGNIZER,
    ),
    _PHONE_RECOGNIZER._replace(
        kind="embedded_phone",
        # Match ten digits after country code 1; otherwise, as many whole digit groups as fit.
        pattern=re.compile(
            r"\+(?:1(?:[ ().-]{0,2}\d){10}|[2-9](?:[ ().-]{0,2}\d){7,14})(?!\d)"
        ),
        score=0.55,
        within=_PHONE_RECOGNIZER,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii`` column of the spans in each full text, ordered by recognizer, then by start.

    Each type yields its leftmost non-overlapping matches. Matches that fail validation are dropped,
    but a card or phone number inside one is reported as an ``embedded_`` type. Spans of different
    types may overlap. At the default ``min_score``, context never suppresses a validated email, ip,
    card or phone. Null or empty texts have no spans, and each row is scanned independently,
    including duplicates. An existing ``pii`` column is replaced. Empty input returns an empty
    DataFrame.
    """

    def find_spans(text: bytes) -> tuple[list[Span]]:
        return (list(scan(decode_utf8(text), recognizers, min_score)),)

    schema = "pii array<struct<kind: string, start: int, end: int, score: double>>"
    return with_struct_fields(
        docs, map_texts(F.col("text"), lambda: find_spans, schema)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a type placeholder, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the earliest span (the longest on
    ties). ``n_chars`` is updated if present. No rows are dropped, and rows without PII, including
    null texts, are unchanged.
    """

    def redact(raw: bytes) -> str | None:
        text = decode_utf8(raw)
        spans = sorted(
            scan(text, recognizers, min_score), key=lambda span: (span.start, -span.end)
        )
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if spans else None

    redacted = map_texts(F.col("text"), lambda: redact, "string")
    updates = {"text": F.coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(updates)


def scan(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Iterator[Span]:
    """Yield the validated spans in ``text`` that score at least ``min_score``."""
    for recognizer in recognizers:
        if not any(map(text.__contains__, recognizer.signs)):
            continue
        for match in _find_valid_matches(recognizer, text):
            score = _score_match(recognizer, text, *match.span())
            if score >= min_score:
                yield Span(recognizer.kind, *match.span(), score)


def _find_valid_matches(recognizer: Recognizer, text: str) -> Iterator[re.Match]:
    pattern = recognizer.pattern
    is_valid = recognizer.confirm
    parent = recognizer.within
    if parent is None:
        yield from (match for match in pattern.finditer(text) if is_valid(match[0]))
        return
    for invalid in (
        match for match in parent.pattern.finditer(text) if not parent.confirm(match[0])
    ):
        position = invalid.start()
        while match := pattern.search(text, position, invalid.end()):
            position = match.start() + 1
            if is_valid(match[0]):
                position = match.end()
                yield match


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    context_words = set(_LETTERS.findall(f"{before} {after}".lower()))
    bonus = 0.0 if context_words.isdisjoint(recognizer.cues.split()) else _CUE_BONUS
    penalty = (
        0.0 if context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _DOUBT_PENALTY
    )
    return round(min(1.0, recognizer.score + bonus - penalty), 2)
