"""Exact substring deduplication without shuffling one row per word.

Recompression assigns each word window an anchor symbol that depends only on its words. Adjacent
windows with the same anchor form a span, and all spans are classified in two shuffles:

1. Spans are grouped by anchor. A span equal to an earlier one is a full duplicate, which covers the
   interior of every long repeat. Otherwise it is unique if its anchor has no other content.
2. The remaining ambiguous spans, mostly at the ends of repeats, are compared window by window.

Content is compared using 128 bits of hash. Each batch classifies what it can locally and emits at
most two rows per anchor, so even a passage shared by a third of the corpus does not cause skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgersieve.llm.documents import document_key
from ledgersieve.llm.recompression import MAX_WINDOW, window_anchors

_UNDECIDED, _REPEATED, _CONTESTED = range(3)

# ``variant`` distinguishes texts that share an id. ``windows`` is the window count from ``start``.
_SPANS_SCHEMA = "anchor bigint, wording bigint, key bigint, variant int, start int, windows int, verdict int"
_RESULT_SCHEMA = (
    "doc_id bigint, text binary, n_words bigint, n_removed bigint, "
    "removed array<struct<start: int, end: int>>"
)
_BATCH_BYTES = 4 * 2**20
_PARSE_CHUNK_WORDS = 2**15


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a ``window``-word sequence that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position, and are matched against the original
    input. Returns ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``,
    ``n_removed`` and the ``removed`` word index ranges (zero-based, end-exclusive).

    Null, empty and short texts are returned unchanged. Duplicate rows count as one document and get
    the same result. Different texts sharing an id are ordered by code point, and null ids sort
    last, by ``document_key``. Other columns are dropped. Empty input gives an empty result.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must lie between 1 and {MAX_WINDOW}")
    # The texts are shuffled only here. Spark reuses the exchange for all three passes.
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        document_key().alias("key"),
        F.col("text").cast("binary"),
    ).withColumn(
        "variant", F.dense_rank().over(Window.partitionBy("key").orderBy("text")) - 1
    )
    spans = texts.mapInArrow(
        partial(_extract_anchored_spans, window=window), _SPANS_SCHEMA
    )
    windows = _with_duplicate_marks(texts, spans).mapInArrow(
        partial(_expand_ambiguous_spans, window=window), _SPANS_SCHEMA
    )
    deduplicated = _with_duplicate_marks(texts, windows).mapInArrow(
        partial(_deduplicate_text_batches, window=window), _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _with_duplicate_marks(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Compare spans by anchor and attach each text's duplicate and ambiguous spans as ``marks``."""
    by_anchor = Window.partitionBy("anchor").orderBy(
        "wording", "key", "variant", "start"
    )
    full_frame = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        F.when(F.col("verdict") != _UNDECIDED, F.col("verdict"))
        .when(F.lag("wording").over(by_anchor) == F.col("wording"), _REPEATED)
        .when(
            F.min("wording").over(full_frame) != F.max("wording").over(full_frame),
            _CONTESTED,
        )
    )
    marks = (
        spans.withColumn("verdict", status)
        .filter(F.isnotnull("verdict"))
        .repartition("key")
        .groupBy("key", "variant")
        .agg(F.collect_list(F.struct("start", "windows", "verdict")))
        .toDF("marked_key", "marked_variant", "marks")
    )
    # Compare variants by subtraction: a second equi-join key would reshuffle the texts.
    join_condition = F.expr("key = marked_key AND variant - marked_variant = 0")
    return texts.join(marks, join_condition, "left").select(*texts.columns, "marks")


def _extract_anchored_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches_by_size(_drop_adjacent_duplicates(batches)):
        words, offsets = _hash_words(batch)
        if len(words) < window:
            continue
        # Anchors depend only on their window, so text and chunk boundaries do not affect them.
        chunk_size = _PARSE_CHUNK_WORDS
        chunk_anchors = [
            window_anchors(words[start : start + chunk_size + window - 1], window)
            + start
            for start in range(0, len(words) - window + 1, chunk_size)
        ]
        window_starts = _expand_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
        )
        low, high = np.hstack(chunk_anchors)[:, window_starts]
        boundaries = np.flatnonzero(
            np.diff(low, prepend=-1) | np.diff(high, prepend=-1)
        )
        starts = window_starts[boundaries]
        n_windows = np.diff(boundaries, append=len(window_starts))
        anchor = _hash_word_ranges(words, low[boundaries], high[boundaries], seed=0)
        content_hash = _hash_word_ranges(
            words, starts, starts + n_windows + window - 1, seed=1
        )
        status = _classify_spans_locally(anchor, content_hash)
        yield _build_span_batch(
            batch, offsets, starts, n_windows, status, anchor, content_hash
        )


def _expand_ambiguous_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split ambiguous spans into single-window spans and pass known duplicates through."""
    marked = (
        batch.filter(batch["marks"].is_valid())
        for batch in _drop_adjacent_duplicates(batches)
    )
    for batch in _split_batches_by_size(marked):
        words, offsets = _hash_words(batch)
        positions, n_windows, status = (
            field.to_numpy() for field in batch["marks"].flatten().flatten()
        )
        starts = positions + np.repeat(
            offsets[:-1], batch["marks"].value_lengths().to_numpy()
        )
        is_duplicate = status == _REPEATED
        low, high = _merge_overlapping_ranges(
            starts[is_duplicate], (starts + n_windows)[is_duplicate] + window - 1
        )
        duplicate_status = np.full(len(low), _REPEATED)
        yield _build_span_batch(
            batch, offsets, low, high - low - window + 1, duplicate_status
        )
        starts = np.sort(
            _expand_ranges(starts[~is_duplicate], n_windows[~is_duplicate])
        )
        anchor, content_hash = (
            _hash_word_ranges(words, starts, starts + window, seed) for seed in (0, 1)
        )
        status = _classify_spans_locally(anchor, content_hash)
        yield _build_span_batch(
            batch, offsets, starts, np.ones_like(starts), status, anchor, content_hash
        )


def _deduplicate_text_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    range_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    fields = {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    result_type = pa.struct({**fields, "removed": pa.list_(range_type)})
    for batch in _split_batches_by_size(batches):
        rows = map(
            partial(_remove_duplicate_windows, window=window),
            batch["text"].to_pylist(),
            batch["marks"],
        )
        columns = pa.array(list(rows), result_type).flatten()
        yield pa.record_batch(
            [batch["doc_id"], *columns], ["doc_id", *result_type.names]
        )


def _remove_duplicate_windows(
    text: bytes | None, marks: pa.ListScalar, window: int
) -> tuple:
    """Remove the words covered by duplicate windows, along with their trailing whitespace."""
    if not marks.is_valid:
        return text, len((text or b"").split()), 0, []
    starts, n_windows, status = (field.to_numpy() for field in marks.values.flatten())
    is_duplicate = status == _REPEATED
    low, high = _merge_overlapping_ranges(
        starts[is_duplicate], (starts + n_windows)[is_duplicate] + window - 1
    )
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    byte_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_slices = map(
        slice,
        [0, *byte_offsets[high].tolist()],
        [*byte_offsets[low].tolist(), len(text)],
    )
    removed = list(zip(low.tolist(), high.tolist()))
    return (
        b"".join(text[part] for part in retained_slices),
        len(byte_offsets) - 1,
        int((high - low).sum()),
        removed,
    )


def _classify_spans_locally(anchor: np.ndarray, content_hash: np.ndarray) -> np.ndarray:
    """Classify spans within a single batch. The spans must be in corpus order.

    Up to two distinct content hashes per anchor stay undecided, which is enough to flag the anchor
    as ambiguous for all other batches.
    """
    order = np.lexsort((content_hash, anchor))
    is_new_anchor, is_new = np.ones((2, len(order)), bool)
    is_new_anchor[1:] = np.diff(anchor[order]) != 0
    is_new[1:] = is_new_anchor[1:] | (np.diff(content_hash[order]) != 0)
    dense_rank = np.cumsum(is_new)
    is_ambiguous = dense_rank - np.maximum.accumulate(dense_rank * is_new_anchor) >= 2
    status = np.empty(len(order), np.int32)
    status[order] = np.select(
        [~is_new, is_ambiguous], [_REPEATED, _CONTESTED], _UNDECIDED
    )
    return status


def _build_span_batch(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    status: np.ndarray,
    anchor: np.ndarray | int = 0,
    content_hash: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Build a batch of span rows. Classified spans need no comparison, so they shuffle by key."""
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    key = batch["key"].to_numpy()[row_indices]
    is_undecided = status == _UNDECIDED
    return pa.record_batch(
        {
            "anchor": np.where(is_undecided, anchor, key),
            "wording": np.where(is_undecided, content_hash, 0),
            "key": key,
            "variant": batch["variant"].to_numpy()[row_indices],
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "verdict": status.astype(np.int32),
        }
    )


def _drop_adjacent_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicate rows, which are adjacent because ranking the variants already sorted them."""
    previous = np.array([[0], [-1]])
    for batch in batches:
        row_keys = np.hstack(
            [previous, [batch["key"].to_numpy(), batch["variant"].to_numpy()]]
        )
        previous = row_keys[:, -1:]
        is_new = np.diff(row_keys).any(axis=0)
        yield batch if is_new.all() else batch.filter(is_new)


def _split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds up to ``_BATCH_BYTES`` of text, plus at most one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the batch's word hashes and each text's offset into it."""
    texts = (text or b"" for text in batch["text"].to_pylist())
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return np.concatenate(hashes), np.cumsum([0, *map(len, hashes)])


def _hash_word_ranges(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    data = words.tobytes()
    byte_ranges = zip(
        (starts * words.itemsize).tolist(), (ends * words.itemsize).tolist()
    )
    hashes = [xxh3_64_intdigest(data[start:end], seed) for start, end in byte_ranges]
    return np.array(hashes, np.uint64).view(np.int64)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges and return their starts and ends in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
