"""Recompression (Jeż, JACM 2016): parse identical passages into the same interior symbols.

Each level replaces every run of one symbol, or every left-right symbol pair, with a new symbol. A
symbol's ID (``name``) is a hash of its children, and its side (left or right) is a hash of its ID
and the level. IDs and sides are therefore consistent across tasks without a shared dictionary.

Each symbol also has a context: the range of words it depends on. The same context always produces
the same symbol, regardless of the surrounding text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_WINDOW = 255

# Runs are rare in prose and detecting them widens every context, so most levels compress pairs.
_LEVELS_PER_RUN_LEVEL = 6
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Level(NamedTuple):
    """The symbols at one parse level: their IDs, lengths in words, and context word ranges."""

    name: np.ndarray
    length: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray


def build_levels(word_ids: np.ndarray, n_levels: int) -> Iterator[Level]:
    """Yield the first ``n_levels`` parse levels above a non-empty sequence of 64-bit word IDs."""
    positions = np.arange(len(word_ids), dtype=np.int32)
    symbols = Level(
        word_ids, np.ones(len(word_ids), np.int32), positions, positions + 1
    )
    for level in range(n_levels):
        ids = symbols.name
        if level % _LEVELS_PER_RUN_LEVEL == 0:
            can_merge_prev = can_merge_next = np.ones(len(ids), bool)
            merge_with_prev = ids[1:] == ids[:-1]
        else:
            can_merge_prev = (
                ids * np.uint64((2 * level + 1) * _GOLDEN_RATIO % 2**64)
            ) >= 2**63
            can_merge_next = ~can_merge_prev
            merge_with_prev = can_merge_next[:-1] & can_merge_prev[1:]
        symbols = _merge_symbols(
            symbols, merge_with_prev, can_merge_prev, can_merge_next
        )
        yield symbols


def window_anchors(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Return anchor context starts and ends, as two rows, for each span of ``window`` words.

    The anchor is the longest symbol whose context lies inside the window and covers a third to a
    half of it. This is selective enough to distinguish passages, yet shared by many adjacent
    windows. If there is none, fall back to a wider context and finally to the full window. The
    choice depends only on the window's words, so identical windows have the same anchor and offset.
    """
    min_width = -(-window // 3)
    max_preferred_width = -(-window // 2)
    # Sort key layout, from high to low bits: rank (8), ID (40), context width (8), offset (8).
    fallback_key = np.uint64((2**48 - 1) << 16 | window << 8)
    sort_keys = np.full((window - min_width + 1, len(word_ids)), fallback_key)
    for symbols in build_levels(word_ids, window.bit_length()):
        width = symbols.context_end - symbols.context_start
        candidates = np.flatnonzero((width >= min_width) & (width <= window))
        width = width[candidates]
        start = symbols.context_start[candidates]
        rank = np.where(
            width <= max_preferred_width,
            max_preferred_width - symbols.length[candidates],
            width,
        )
        sort_key = rank.astype(np.uint64) << 56 | symbols.name[candidates] >> 24 << 16
        sort_key |= width.astype(np.uint64) << 8
        in_bounds = (start >= 0) & (start + width <= len(word_ids))
        flat_index = (width - min_width).astype(np.int64) * len(word_ids) + start
        np.minimum.at(sort_keys.reshape(-1), flat_index[in_bounds], sort_key[in_bounds])
    best = sort_keys[0, : len(word_ids) - min_width + 1]
    for wider_keys in sort_keys[1:]:
        best = np.minimum(
            np.minimum(best[:-1], best[1:] + 1), wider_keys[: len(best) - 1]
        )
    start = np.arange(len(best)) + (best & 255).astype(np.int64)
    return np.stack([start, start + (best >> 8 & 255).astype(np.int64)])


def _merge_symbols(
    symbols: Level,
    merge_with_prev: np.ndarray,
    can_merge_prev: np.ndarray,
    can_merge_next: np.ndarray,
) -> Level:
    """Build the next level, extending each context over any neighbour that could have merged."""
    first = np.flatnonzero(np.concatenate([[True], ~merge_with_prev]))
    last = np.append(first[1:], len(symbols.name)) - 1
    ids = symbols.name[first]
    length = symbols.length[first]
    merged = np.flatnonzero(last > first)
    tail_count = (last - first)[merged].astype(np.int32)
    head_hash = _mix_hash(ids[merged] + tail_count.astype(np.uint64))
    ids[merged] = _mix_hash(head_hash + symbols.name[last[merged]])
    length[merged] += tail_count * symbols.length[last[merged]]
    # Missing neighbours get out-of-bounds positions, so they fall outside every window.
    starts = np.insert(symbols.context_start, 0, -1)
    ends = np.append(symbols.context_end, symbols.context_end[-1] + 1)
    return Level(
        ids,
        length,
        starts[first + ~can_merge_prev[first]],
        ends[last + can_merge_next[last]],
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * np.uint64(_GOLDEN_RATIO)
    return values ^ values >> 29
