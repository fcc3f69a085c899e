"""Compression-based language identification.

Sample text from each language serves as a raw-content Zstandard dictionary. A text is assigned the
language whose dictionary compresses it best, and is rejected if the margin over the runner-up is
too small.
"""

from collections.abc import Callable, Mapping
from functools import partial

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.draws import KeyedRandom
from ledgersieve.llm.documents import (
    decode_utf8,
    document_key,
    map_texts,
    with_struct_fields,
)

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Compress in chunks; otherwise a long text would match against itself instead of the dictionary.
_CHUNK_BYTES = 1024
# The fastest compression level that searches the dictionary thoroughly, and its minimum match size.
_LEVEL, _SHORTEST_MATCH = 5, 4
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def fit_dictionaries(
    docs: DataFrame,
    sample_docs: int = 500,
    excerpt_chars: int = 1000,
    dictionary_chars: int = 131_072,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary per ``lang``, ordered by descending document count.

    Each dictionary uses one excerpt from each of up to ``sample_docs`` hash-sampled documents and
    holds at most ``dictionary_chars`` characters. Lines are deduplicated, and those sampled under
    multiple languages are dropped. Rows with a null language or no letters are ignored.

    Raises ``ValueError`` if there are more than ``max_languages`` languages, since every task holds
    all dictionaries in memory.
    """
    labelled_df = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    counts_df = labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(counts_df.take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not doc_counts:
        return {}
    lines_df = (
        _sample_excerpts(labelled_df, doc_counts, sample_docs, excerpt_chars)
        .select("lang", F.explode(F.split("excerpt", "\n")).alias("line"))
        .groupBy("line")
        .agg(F.min("lang").alias("lang"), F.max("lang").alias("last_lang"))
        .filter("lang = last_lang")
    )
    shuffled_lines = F.sort_array(F.collect_list(F.struct(F.xxhash64("line"), "line")))[
        "line"
    ]
    content = F.substring(F.array_join(shuffled_lines, " "), 1, dictionary_chars).cast(
        "binary"
    )
    contents = dict(lines_df.groupBy("lang").agg(content).collect())
    return {
        lang: _normalize_text(decode_utf8(contents[lang]))
        for lang in doc_counts
        if lang in contents
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` columns, based only on each row's full text.

    The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the runner-up,
    or over using no dictionary if there is only one. A text is accepted if its score is at least
    ``min_margin``. Ties go to the earlier dictionary and score 0.

    If the text is null or has no letters, or ``dictionaries`` is empty, the row is labelled ``und``
    with score 0 and rejected. Duplicate rows get identical results, existing columns with the same
    names are overwritten, and empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _predict_language(dictionaries, min_margin))


def filter_identified_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows accepted by ``identify_language``, unchanged."""
    return docs.filter(_predict_language(dictionaries, min_margin)["accepted"])


def _sample_excerpts(
    docs: DataFrame, doc_counts: Mapping[str, int], sample_docs: int, length: int
) -> DataFrame:
    """Take an ``excerpt`` from each of up to ``sample_docs`` documents per language.

    The documents with the lowest random draws are selected. The cutoff is estimated from each
    language's document count and applied first, so little more than the sample is shuffled.
    """
    rng = KeyedRandom(document_key(), seed=0)
    rates = F.lit(
        [(1.5 * sample_docs + 50) / doc_count for doc_count in doc_counts.values()]
    )
    sample_rate = F.element_at(
        F.map_from_arrays(F.lit(list(doc_counts)), rates), F.col("lang")
    )
    start = (
        F.pmod(rng.bits("excerpt"), F.greatest(F.length("text") - length + 1, F.lit(1)))
        + 1
    )
    excerpt = F.substr("text", start.cast("int"), F.lit(length))
    lang_window = Window.partitionBy("lang").orderBy("draw", "excerpt")
    return (
        docs.select(
            "lang", rng.unit("language sample").alias("draw"), excerpt.alias("excerpt")
        )
        .filter(F.col("draw") < sample_rate)
        .withColumn("turn", F.row_number().over(lang_window))
        .filter(F.col("turn") <= sample_docs)
    )


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    classifier_factory = partial(_build_classifier, dict(dictionaries), min_margin)
    return map_texts(
        F.col("text"),
        classifier_factory,
        "lang_pred string, score double, accepted boolean",
    )


def _build_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[bytes], tuple]:
    compressors = {
        lang: _build_compressor(content) for lang, content in dictionaries.items()
    }
    baseline_compressor = _build_compressor(b"")

    def classify(raw_text: bytes) -> tuple[str, float, bool]:
        text = decode_utf8(raw_text)
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        normalized = _normalize_text(text)
        chunks = [
            normalized[i : i + _CHUNK_BYTES]
            for i in range(0, len(normalized), _CHUNK_BYTES)
        ]
        sizes = {
            lang: _compressed_size(compressor, chunks)
            for lang, compressor in compressors.items()
        }
        best_lang = min(sizes, key=sizes.get)
        best_size = sizes.pop(best_lang)
        runner_up_size = (
            min(sizes.values())
            if sizes
            else _compressed_size(baseline_compressor, chunks)
        )
        margin = max(0.0, 1 - best_size / runner_up_size)
        return best_lang, margin, margin >= min_margin

    return classify


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=_SHORTEST_MATCH,
        strategy=zstandard.STRATEGY_GREEDY,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, chunks: list[bytes]) -> int:
    return sum(map(len, map(compressor.compress, chunks)))


def _normalize_text(text: str) -> bytes:
    """Normalize text to lowercase words separated by single spaces.

    ASCII digits and punctuation are removed because they carry little language signal.
    """
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
