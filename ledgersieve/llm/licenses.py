"""Detect license notices anywhere in a text, even if they are reflowed or slightly reworded.

Texts are split into overlapping windows, with one window size per template size bucket. MinHash LSH
retrieves candidate templates for each window, and each candidate is verified by counting exactly
how many of its shingles the window contains. Every task holds the index, so there is no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgersieve.llm.documents import (
    decode_utf8,
    map_texts,
    shingles,
    with_struct_fields,
)
from ledgersieve.llm.license_notices import TEMPLATES, Template

# Limits the size of the index, which every task holds in memory.
MAX_TEMPLATE_BYTES = 8 * 2**20

_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2
# A passage can be longer than its template by this factor and still fit in a single window.
_LENGTH_SLACK_FACTOR = 1.25
_TOKEN = re.compile(r"[^\W_]+")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Scan each full text and add its sorted ``licenses`` and its ``license_matches``.

    Each match has a ``license``, ``start`` and ``end`` offsets in code points, and ``containment``:
    the fraction of the template's three-word shingles it contains, ignoring case and punctuation.
    For matches of at least ``min_containment``, the false negative rate is below ``miss_rate``.
    Overlapping matches are resolved by most shared shingles, then highest containment, then
    shortest span, then license name.

    Null or empty texts have no matches. Rows are scanned independently, including duplicates.
    Existing columns with the same names are overwritten; empty input returns an empty DataFrame.
    """
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_containment and miss_rate must lie between 0 and 1")
    _validate_template_size(sum(len(template.text.encode()) for template in templates))
    if not all(_shingle_text(template.text) for template in templates):
        raise ValueError(f"a template needs at least {_SHINGLE_WORDS} words")
    scan_result = map_texts(
        F.col("text"),
        lambda: _LicenseScanner(templates, min_containment, miss_rate).scan,
        "licenses array<string>, "
        "license_matches array<struct<license: string, start: int, end: int, containment: double>>",
    )
    return with_struct_fields(docs, scan_result)


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Load a template from each ``<license>.txt`` in ``folder``, such as the SPDX license list.

    Raises ``ValueError`` before reading any file if the total size exceeds ``MAX_TEMPLATE_BYTES``.
    """
    files_df = spark.read.load(folder, format="binaryFile", pathGlobFilter="*.txt")
    _validate_template_size(files_df.select(F.sum("length")).first()[0] or 0)
    contents = files_df.select("path", "content").collect()
    return sorted(
        Template(PurePosixPath(path).stem, decode_utf8(text)) for path, text in contents
    )


def min_lsh_bands(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands that meet ``miss_rate`` at the given Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_ROWS_PER_BAND)))


def _validate_template_size(size: int) -> None:
    if size > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates take {size} bytes, more than {MAX_TEMPLATE_BYTES}"
        )


class _CompiledTemplate(NamedTuple):
    license: str
    shingles: frozenset[str]
    needed: int


class _Match(NamedTuple):
    license: str
    shared: int
    containment: float
    places: list[int]


class _BandIndex:
    """LSH index for one template size bucket. Any ``max_span``-shingle passage fits in a window."""

    def __init__(
        self, templates: Sequence[_CompiledTemplate], max_span: int, miss_rate: float
    ):
        self.stride = max_span // 2
        self.window = max_span + self.stride
        self.known = frozenset().union(*(template.shingles for template in templates))
        self.fewest_needed = min(template.needed for template in templates)
        min_similarity = min(
            template.needed / (self.window + len(template.shingles) - template.needed)
            for template in templates
        )
        shape = (2, min_lsh_bands(min_similarity, miss_rate), _ROWS_PER_BAND, 1)
        hash_params = np.random.default_rng(max_span).integers(
            0, 2**64, shape, np.uint64
        )
        self.factors = hash_params[0] | 1
        self.shifts = hash_params[1]
        self.patterns = defaultdict(list)
        for template in templates:
            for key in self._band_keys(template.shingles):
                self.patterns[key].append(template)

    def matches(
        self, text_shingles: list[str], known_positions: list[int]
    ) -> Iterator[_Match]:
        """Yield verified matches. Windows with too few indexed shingles are not hashed."""
        hit_positions = [
            pos for pos in known_positions if text_shingles[pos] in self.known
        ]
        starts = np.arange(0, len(text_shingles), self.stride)
        hit_starts, hit_ends = np.searchsorted(
            hit_positions, [starts, starts + self.window]
        )
        for start in starts[hit_ends - hit_starts >= self.fewest_needed].tolist():
            window = text_shingles[start : start + self.window]
            window_shingles = frozenset(window)
            keys = self.patterns.keys() & self._band_keys(window_shingles)
            for template in {
                template for key in keys for template in self.patterns[key]
            }:
                shared = template.shingles & window_shingles
                if len(shared) >= template.needed:
                    positions = [
                        pos
                        for pos, shingle in enumerate(window, start)
                        if shingle in shared
                    ]
                    containment = len(shared) / len(template.shingles)
                    yield _Match(template.license, len(shared), containment, positions)

    def _band_keys(self, shingle_set: frozenset[str]) -> list[int]:
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, shingle_set)), np.uint64
        )
        return (hashes * self.factors + self.shifts).min(axis=2).sum(axis=1).tolist()


class _LicenseScanner:
    """Scans texts for licenses, using one LSH index per template size bucket."""

    def __init__(
        self, templates: Sequence[Template], min_containment: float, miss_rate: float
    ):
        buckets, self.known = defaultdict(list), set()
        for template in templates:
            shingle_list = _shingle_text(template.text)
            min_shared = math.ceil(round(min_containment * len(set(shingle_list)), 9))
            max_span = 2 ** math.ceil(
                math.log2(_LENGTH_SLACK_FACTOR * len(shingle_list))
            )
            buckets[max_span].append(
                _CompiledTemplate(template.license, frozenset(shingle_list), min_shared)
            )
            self.known.update(shingle_list)
        self.indexes = [
            _BandIndex(bucket, max_span, miss_rate)
            for max_span, bucket in buckets.items()
        ]

    def scan(self, raw_text: bytes) -> tuple[list[str], list[tuple]]:
        text = decode_utf8(raw_text)
        text_shingles = _shingle_text(text)
        if self.known.isdisjoint(text_shingles):
            return [], []
        known_positions = [
            pos for pos, shingle in enumerate(text_shingles) if shingle in self.known
        ]
        matches = [
            match
            for index in self.indexes
            for match in index.matches(text_shingles, known_positions)
        ]
        token_spans = (
            [token.span() for token in _TOKEN.finditer(text)] if matches else []
        )
        results, covered_positions = [], set()
        for match in sorted(matches, key=_match_sort_key):
            if 2 * len(covered_positions.intersection(match.places)) < len(
                match.places
            ):
                covered_positions.update(match.places)
                first = match.places[0]
                last = match.places[-1] + _SHINGLE_WORDS - 1
                results.append(
                    (
                        match.license,
                        token_spans[first][0],
                        token_spans[last][1],
                        match.containment,
                    )
                )
        return sorted({result[0] for result in results}), sorted(
            results, key=lambda result: result[1:]
        )


def _match_sort_key(match: _Match) -> tuple:
    span_length = match.places[-1] - match.places[0]
    return -match.shared, -match.containment, span_length, match.license, match.places


def _shingle_text(text: str) -> list[str]:
    words = " ".join(_TOKEN.findall(text)).lower().replace("licence", "license").split()
    return list(map(" ".join, shingles(words, _SHINGLE_WORDS)))
