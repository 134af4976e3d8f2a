"""Split texts into excerpts so that identical byte windows share the same anchor.

A window's anchor is the minimum hash over its half-length substrings (a minimiser, as in
Schleimer et al., "Winnowing", 2003). It depends only on the window's bytes, and adjacent windows
usually share it. An excerpt is the byte span covered by a run of windows with the same anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stallbook.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)

MIN_WINDOW = 16

# An excerpt's windows are reported as a bitmask in a 32-bit integer.
MAX_WINDOWS = 31

# Hashing in chunks of this many bytes keeps the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class Excerpts:
    """Runs of ``counts`` sliding windows of ``window`` bytes, at offsets ``starts`` in ``data``."""

    data: np.ndarray
    window: int
    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, window: int) -> "Excerpts":
        """Build excerpts that cover every window exactly once, without crossing text boundaries."""
        changes, anchors = _find_anchor_changes(data, window)
        first, last = offsets[:-1], offsets[1:] - window
        text_idx = np.flatnonzero(first <= last)
        lo, hi = (
            np.searchsorted(changes, x[text_idx], "right") - 1 for x in (first, last)
        )
        run_idx = concat_ranges(lo, hi - lo + 1)
        text_idx = text_idx.repeat(hi - lo + 1)
        starts = np.maximum(changes[run_idx], first[text_idx])
        ends = np.minimum(
            np.append(changes, len(data))[run_idx + 1], last[text_idx] + 1
        )
        excerpts = cls(
            data, window, text_idx, starts, ends - starts, mix64(anchors[run_idx])
        )
        return excerpts.split(np.full(len(run_idx), min(window, MAX_WINDOWS)))

    def take(self, indexer: np.ndarray) -> "Excerpts":
        """Select excerpts by boolean mask or index array."""
        columns = (self.texts, self.starts, self.counts, self.anchors)
        return Excerpts(
            self.data, self.window, *(column[indexer] for column in columns)
        )

    def split(self, limits: np.ndarray) -> "Excerpts":
        """Split each excerpt ``i`` into parts of at most ``limits[i]`` windows."""
        n_parts = -(-self.counts // limits)
        parent_idx = np.arange(len(n_parts)).repeat(n_parts)
        parts = self.take(parent_idx)
        limits = limits[parent_idx]
        offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * limits
        counts = np.minimum(parts.counts - offsets, limits)
        return Excerpts(
            parts.data,
            parts.window,
            parts.texts,
            parts.starts + offsets,
            counts,
            parts.anchors,
        )

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hash the full window at each offset in ``starts``."""
        words = _uint64_view(self.data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in _word_offsets(self.window):
            hashes = mix64(hashes + words[offset:][starts])
        return hashes

    def contents(self) -> pa.Array:
        """Return the bytes of each excerpt as an Arrow binary array."""
        lengths = self.counts + self.window - 1
        width = int(lengths.max(initial=1))
        rows = sliding_window_view(np.pad(self.data, (0, width)), width)[self.starts]
        masks = np.arange(width) < np.arange(width + 1)[:, None]
        return to_binary_array(rows[masks[lengths]], lengths_to_offsets(lengths))


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the uint64 starting at each byte offset."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte reads needed to cover ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def equal_windows(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, window: int
) -> np.ndarray:
    """Return whether the ``window`` bytes match for each pair of offsets in ``a`` and ``b``."""
    words = _uint64_view(data)
    match_idx = np.arange(len(a))
    for offset in _word_offsets(window):
        match_idx = match_idx[
            words[offset:][a[match_idx]] == words[offset:][b[match_idx]]
        ]
    is_equal = np.zeros(len(a), bool)
    is_equal[match_idx] = True
    return is_equal


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor."""
    words, gram_size = _uint64_view(data), window // 2
    grams_per_window = window - gram_size + 1
    n_windows = len(data) - window + 1
    changes = [np.empty(0, np.intp)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_windows, _CHUNK_SIZE):
        n_grams = min(_CHUNK_SIZE, n_windows - start) + grams_per_window - 1
        mixed = mix64(words[start : start + n_grams + gram_size - 8])
        hashes = np.zeros(n_grams, np.uint64)
        for offset in _word_offsets(gram_size):
            hashes += mixed[offset : offset + n_grams]
            hashes *= HASH_MULTIPLIER
        span = 1
        while step := min(span, grams_per_window - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        run_starts, _ = find_runs(hashes)
        changes.append(run_starts + start)
        anchors.append(hashes[run_starts])
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    run_starts, _ = find_runs(anchors)
    return changes[run_starts], anchors[run_starts]
