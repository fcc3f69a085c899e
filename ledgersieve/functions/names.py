"""Company name normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal entity suffixes, which do not distinguish one company from another.
LEGAL_SUFFIXES = (
    "INC",
    "LLC",
    "CORP",
    "CORPORATION",
    "CO",
    "LTD",
    "LP",
    "LLP",
    "PC",
    "PA",
)
# Punctuation characters removed during normalization.
PUNCTUATION = ".,"


def normalize_vendor_name(name: Column | str) -> Column:
    """Uppercase, trim and remove punctuation, preserving legal suffixes and internal whitespace."""
    normalized = F.trim(F.upper(name))
    for char in PUNCTUATION:
        normalized = F.replace(normalized, F.lit(char))
    return normalized


def normalize_entity_name(
    name: Column | str, suffixes: Sequence[str] = LEGAL_SUFFIXES
) -> Column:
    """Normalize a recipient name into the grouping key used to aggregate its awards.

    Applies ``normalize_vendor_name``, strips one trailing legal suffix and collapses ASCII
    whitespace: "x co. ltd" becomes "X CO". Suffixes match whole words only, so "Zinc" gives "ZINC".
    """
    suffix_pattern = rf"(?<![\p{{L}}\p{{Nd}}_]){_regex_alternation(suffixes)}\s*\z"
    without_suffix = F.regexp_replace(normalize_vendor_name(name), suffix_pattern, "")
    return F.trim(F.regexp_replace(without_suffix, r"\s+", " "))


def is_valid_entity_name(
    name: Column | str, suffixes: Sequence[str] = LEGAL_SUFFIXES
) -> Column:
    """Check whether ``normalize_entity_name`` would return a non-empty string; false for null.

    The anchored pattern fails on the first characters of a typical name, which makes it a much
    cheaper filter than fully normalizing the name and comparing it with the empty string.
    """
    normalizes_to_empty = normalize_vendor_name(name).rlike(
        rf"\A\s*+{_regex_alternation(suffixes)}?\s*\z"
    )
    return F.isnotnull(name) & ~normalizes_to_empty


def _regex_alternation(words: Sequence[str]) -> str:
    return "(?:" + "|".join(rf"\Q{word}\E" for word in words) + ")"
