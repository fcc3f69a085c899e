"""Score document quality using two fixed thresholds and robust per-cohort outlier detection.

Each text is reduced to a feature vector of transformed statistics. A minimum covariance determinant
(MCD) estimate models each language and source, even when the data is heavily contaminated. A
document is rejected if its Mahalanobis distance from that estimate is too large.
"""

import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.documents import decode_utf8, map_texts, shingles
from ledgersieve.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from ledgersieve.scaling.skew import join_stored_lookup
from ledgersieve.session import checkpoint, checkpoint_to_parquet

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
# Standard deviation floor for each feature; smaller differences are treated as negligible.
_MIN_STDDEV = 0.02
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_WHITESPACE = string.whitespace.encode()


class TextStatistics(NamedTuple):
    """Counts for a single text. Capital and non-letter counts cover ASCII only."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_non_letters: int
    n_letterless_words: int


def text_statistics(text: bytes) -> TextStatistics:
    """Compute statistics over the full text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. Repeated words
    are those covered by a word 5-gram that occurs more than once, including its first occurrence.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_chars(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(decode_utf8(text)) - count_chars(_WHITESPACE),
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_capitals=count_chars(_CAPITALS),
        n_non_letters=count_chars(_NON_LETTERS),
        n_letterless_words=len(words) - len(text.translate(None, _NON_LETTERS).split()),
    )


def score_quality(
    docs: DataFrame,
    cohort_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 10,
    max_repeated_percent: int = 20,
    false_positive_rate: float = 1e-4,
    min_cohort_size: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``TextStatistics``, ``base_failed``, ``distance`` and ``kept`` per row.

    Texts that are too short or too repetitive fail the base rules, as do null and empty texts. The
    rest are compared with all passing texts that match on ``cohort_cols`` (null-safe). If a cohort
    is smaller than ``min_cohort_size``, trailing columns are dropped one at a time, ultimately
    falling back to the whole corpus. Duplicate texts and rows count once and get the same result.

    A document is kept unless the tail probability of its distance, assuming normally distributed
    data, is below ``false_positive_rate``. If there are too few documents to fit any estimate, the
    distance is null and only the base rules apply. Other columns are dropped. Empty input returns
    an empty DataFrame.
    """
    key_parts = [part for name in cohort_cols for part in (F.col(name), F.isnull(name))]
    prefix_lengths = range(len(cohort_cols), -1, -1)
    cohorts = F.array(
        *(F.xxhash64(F.lit(n), *key_parts[: 2 * n]) for n in prefix_lengths)
    )
    schema = ", ".join(f"{name} bigint" for name in TextStatistics._fields)
    statistics = F.inline(
        F.array(map_texts(F.col("text"), lambda: text_statistics, schema))
    )
    text_hash = F.xxhash64("text").alias("wording")
    stats_df = checkpoint_to_parquet(
        docs.select("doc_id", text_hash, cohorts.alias("cohorts"), statistics)
    )

    features = _build_features()
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    stats_df = stats_df.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
            "vector": F.array(features),
        }
    )
    deduped_df = (
        stats_df.filter("NOT base_failed")
        .select("wording", "cohorts", "vector")
        .distinct()
    )
    valid_df = checkpoint(deduped_df.drop("wording"))
    estimates = fit_mcd(
        valid_df.select(F.explode("cohorts").alias("cohort"), "vector"),
        len(features),
        min_rows=min_cohort_size,
        ridge=_MIN_STDDEV**2,
    )
    # An arcsine-transformed proportion of n words has variance 1/(4n), so short texts are allowed
    # larger deviations.
    noise_variance = F.try_divide(F.lit(0.25), "n_words")
    distance_sq = squared_distance(
        F.col("vector"), F.col("estimate"), len(features), noise_variance
    )
    threshold = chi_square_quantile(1 - false_positive_rate, len(features)) ** 0.5
    is_inlier = F.coalesce(F.col("distance") <= threshold, F.lit(True))
    return (
        join_stored_lookup(
            stats_df,
            _select_most_specific_estimates(valid_df, estimates),
            ["cohorts"],
            ["doc_id"],
        )
        .select(
            "doc_id",
            *TextStatistics._fields,
            "base_failed",
            F.sqrt(distance_sq).alias("distance"),
        )
        .withColumn("kept", ~F.col("base_failed") & is_inlier)
    )


def _select_most_specific_estimates(
    valid_df: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Return the first available estimate for each ``cohorts`` array."""
    exploded_cohorts = F.posexplode("cohorts").alias("width", "cohort")
    candidates = valid_df.select("cohorts").distinct().select("*", exploded_cohorts)
    return checkpoint(
        join_stored_lookup(candidates, estimates, ["cohort"], ["cohorts"], "inner")
        .groupBy("cohorts")
        .agg(F.min_by("estimate", "width").alias("estimate"))
    )


def _build_features() -> list[Column]:
    """Build length-normalized features with variance-stabilizing transforms."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    return [
        F.log(F.try_divide("word_chars", "n_words")),
        arcsine_ratio("n_symbols", "word_chars"),
        arcsine_ratio("n_capitals", "word_chars"),
        arcsine_ratio("n_non_letters", "word_chars"),
        arcsine_ratio("n_letterless_words", "n_words"),
        arcsine_ratio("n_lines", "n_words"),
        arcsine_ratio("n_dup_lines", "n_words"),
    ]


def _count_repeated_words(words: list[bytes]) -> int:
    shingle_counts = Counter(shingles(words, _REPEAT_WINDOW))
    if len(shingle_counts) > len(words) - _REPEAT_WINDOW:
        return 0
    n_repeated = covered_end = 0
    for start, shingle in enumerate(shingles(words, _REPEAT_WINDOW)):
        if shingle_counts[shingle] > 1:
            n_repeated += start + _REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + _REPEAT_WINDOW
    return n_repeated
