"""Deduplicate exact substrings across documents using suffix arrays.

A corpus-wide suffix array would not fit in one task. Identical byte windows have the same anchor,
so the corpus is instead partitioned by anchor into small, independent groups:

1. Each block of documents determines which of its anchors occur in more than one document.
2. Excerpts with those anchors are shuffled by anchor. Each anchor's distinct excerpts are
   concatenated and indexed with a suffix array. Identical windows are then adjacent, which
   identifies the earliest document containing each one.
3. Each block removes the windows that first occur in an earlier document.

Hashes are only used to partition windows. Equality is checked on the actual bytes.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.anchors import MIN_WINDOW, Excerpts, equal_windows
from stallbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    find_runs,
    mix64,
    chunk_by_size,
)
from stallbook.llm.blocks import BLOCK_BYTES, Blocks, BlockState
from stallbook.llm.suffix_array import suffix_arrays
from stallbook.llm.tables import row_key, workspace
from stallbook.operators.keyed import join_aggregated
from stallbook.sources.scratch import materialize

_UNIQUE, _SHARED, _CROWDED = range(3)

# An anchor with more distinct excerpts than this is a hot key (_CROWDED). Its windows are shuffled
# individually by a hash of all their bytes, so a common phrase can't create an unbounded group.
_MAX_VARIANTS = 16

# The low bits of each emitted anchor are replaced with a hash of its excerpt.
_VARIANT_BITS = np.uint64(6)
_VARIANT_MASK = np.uint64((1 << 6) - 1)

# Approximate batch size, in bytes, for suffix array construction.
_BATCH_BYTES = 1 << 17

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` UTF-8 bytes that occur in an earlier document.

    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the
    remaining bytes in ``kept``. Matches are checked against the original text of documents with a
    smaller id. Spans are maximal and end-exclusive. A removal may split a multi-byte character, so
    ``kept`` is binary; use ``make_valid_utf8`` to convert it to text.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full. Rows with the same id are not deduplicated against each other. Rows with
    a null id are unchanged and don't affect other rows. Extra columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}")
    search = _SubstringSearch(min_bytes)
    blocks = Blocks.of(docs, block_bytes)
    with workspace(docs.sparkSession):
        duplicates = materialize(blocks.note("copies", _find_exact_duplicates(docs)))
        anchor_classes = materialize(
            blocks.consult(
                search.report_anchors,
                "anchors array<int>, variants array<byte>",
                _classify_anchors,
                "sharing array<byte>",
                duplicates,
            )
        )
    duplicate_masks = blocks.consult(
        search.send_excerpts,
        "anchors array<int>, holders array<long>, contents array<binary>",
        search.find_earlier_windows,
        "earlier array<int>",
        duplicates,
        anchor_classes,
    )
    return blocks.apply(
        search.cut, _RESULT_SCHEMA, duplicates, anchor_classes, duplicate_masks
    )


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return rows whose full text matches an earlier document, so the search can skip them."""
    digests = docs.select(
        "doc_id", row_key(), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    min_doc_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return join_aggregated(digests, min_doc_ids, ["digest"]).filter(
        F.col("doc_id") > F.col("first")
    )


def _classify_anchors(bucket: Mapping[str, pa.Array]) -> np.ndarray:
    """Classify anchors as unique, shared by documents within or across blocks, or hot keys."""
    anchor_idx = bucket["anchors"].dictionary_encode().indices.to_numpy()
    packed = bucket["variants"].to_numpy().view(np.uint8)
    doc_counts = np.bincount(anchor_idx, packed >> _VARIANT_BITS)
    variant_bitsets = np.zeros(len(doc_counts), np.uint64)
    np.bitwise_or.at(
        variant_bitsets, anchor_idx, np.uint64(1) << (packed & _VARIANT_MASK)
    )
    shared_classes = np.where(
        np.bitwise_count(variant_bitsets) > _MAX_VARIANTS, _CROWDED, _SHARED
    )
    return np.where(doc_counts > 1, shared_classes, _UNIQUE).astype(np.int8)[anchor_idx]


@dataclass(frozen=True)
class _SubstringSearch:
    """Per-block and per-bucket steps for deduplicating windows of ``window`` bytes."""

    window: int

    def _excerpts(
        self, block: pa.Table, state: BlockState
    ) -> tuple[Excerpts, np.ndarray]:
        """Return the excerpts of eligible rows and their (anchor, variant) keys, sorted by key."""
        excerpts = Excerpts.of(*flatten_bytes(block["text"]), self.window)
        is_eligible = block["doc_id"].is_valid().to_numpy() & ~_is_duplicate(
            block, state
        )
        excerpts = excerpts.take(is_eligible[excerpts.texts])
        first_hashes = excerpts.window_hashes(excerpts.starts)
        last_hashes = excerpts.window_hashes(excerpts.starts + excerpts.counts - 1)
        keys = (
            excerpts.anchors & ~_VARIANT_MASK
            | mix64(first_hashes) + last_hashes & _VARIANT_MASK
        )
        order = keys.argsort()
        return excerpts.take(order), keys[order]

    def report_anchors(
        self, block: pa.Table, state: BlockState
    ) -> tuple[np.ndarray, dict]:
        """Emit each anchor once per variant, with its document count (capped at 2) on the first."""
        excerpts, keys = self._excerpts(block, state)
        anchor_starts, _ = find_runs(keys >> _VARIANT_BITS)
        min_text_idx, max_text_idx = (
            f.reduceat(excerpts.texts, anchor_starts) for f in (np.minimum, np.maximum)
        )
        doc_counts = np.zeros(len(keys), np.uint64)
        doc_counts[anchor_starts] = 1 + (min_text_idx != max_text_idx)
        distinct_idx, _ = find_runs(keys)
        keys = keys[distinct_idx]
        doc_counts = doc_counts[distinct_idx]
        variants = doc_counts << _VARIANT_BITS | keys & _VARIANT_MASK
        anchors = keys >> _VARIANT_BITS
        return keys, {
            "anchors": anchors.astype(np.int32),
            "variants": variants.astype(np.int8),
        }

    def _shared(
        self, block: pa.Table, state: BlockState
    ) -> tuple[Excerpts, pa.Array, np.ndarray]:
        """Return excerpts with shared anchors, their contents, and each content's first index."""
        excerpts, keys = self._excerpts(block, state)
        anchor_classes = state["sharing"].repeat(find_runs(keys)[1])
        is_shared = anchor_classes != _UNIQUE
        excerpts = excerpts.take(is_shared)
        is_hot_key = anchor_classes[is_shared] == _CROWDED
        is_split = is_hot_key.repeat(np.where(is_hot_key, excerpts.counts, 1))
        excerpts = excerpts.split(np.where(is_hot_key, 1, excerpts.counts))
        anchors = excerpts.anchors.copy()
        anchors[is_split] = excerpts.window_hashes(excerpts.starts[is_split])
        excerpts = replace(excerpts, anchors=anchors).take(
            np.lexsort((excerpts.starts, anchors))
        )
        contents = excerpts.contents().dictionary_encode()
        first_idx, _ = find_runs(np.maximum.accumulate(contents.indices.to_numpy()))
        return excerpts, contents, first_idx

    def send_excerpts(
        self, block: pa.Table, state: BlockState
    ) -> tuple[np.ndarray, dict]:
        """Emit each distinct shared excerpt with the id of its first document in the block."""
        excerpts, contents, first_idx = self._shared(block, state)
        distinct = excerpts.take(first_idx)
        return distinct.anchors, {
            "anchors": distinct.anchors.astype(np.int32),
            "holders": _ids(block)[distinct.texts],
            "contents": contents.dictionary.cast(pa.binary()),
        }

    def find_earlier_windows(self, bucket: Mapping[str, pa.Array]) -> np.ndarray:
        """Return a bitmask per excerpt marking the windows that occur in an earlier document."""
        encoded = bucket["contents"].dictionary_encode()
        doc_ids = bucket["holders"].to_numpy()
        content_idx = encoded.indices.to_numpy()
        anchors = np.empty(len(encoded.dictionary), np.int32)
        anchors[content_idx] = bucket["anchors"].to_numpy()
        min_doc_ids = np.full(len(anchors), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, content_idx, doc_ids)

        counts = np.diff(flatten_bytes(encoded.dictionary)[1]) - self.window + 1
        earliest_ids = self._earliest_holders(
            encoded.dictionary, anchors, min_doc_ids, counts
        )
        n_windows = counts[content_idx]
        is_repeated = earliest_ids[
            concat_ranges(lengths_to_offsets(counts)[content_idx], n_windows)
        ] < doc_ids.repeat(n_windows)
        bits = is_repeated << concat_ranges(np.zeros_like(n_windows), n_windows)
        return np.add.reduceat(bits, lengths_to_offsets(n_windows)[:-1]).astype(
            np.int32
        )

    def _earliest_holders(
        self,
        contents: pa.Array,
        anchors: np.ndarray,
        doc_ids: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the smallest document id for each window, across all excerpts containing it."""
        lengths = counts + self.window - 1
        window_offsets = lengths_to_offsets(counts)
        _, text_idx = np.unique(anchors, return_inverse=True)
        text_lengths = np.bincount(text_idx, lengths).astype(np.int64)
        # Batch texts of similar length, since the longest one determines the iteration count.
        order = np.lexsort((text_idx, text_lengths[text_idx]))
        # Skip single-window texts, which need no sorting.
        order = order[text_lengths[text_idx[order]] > self.window]
        first_idx, n_excerpts = find_runs(text_idx[order])
        text_lengths = text_lengths[text_idx[order[first_idx]]]
        text_offsets = lengths_to_offsets(n_excerpts)

        earliest_ids = doc_ids.repeat(counts)
        for start, end in chunk_by_size(text_lengths, _BATCH_BYTES):
            batch = order[text_offsets[start] : text_offsets[end]]
            data, offsets = flatten_bytes(contents.take(batch))
            window_idx = np.full(len(data), -1)
            window_idx[concat_ranges(offsets[:-1], counts[batch])] = concat_ranges(
                window_offsets[batch], counts[batch]
            )
            suffixes = suffix_arrays(data, text_lengths[start:end])
            suffixes = suffixes[window_idx[suffixes] >= 0]
            equals_next = equal_windows(data, suffixes[:-1], suffixes[1:], self.window)
            starts, sizes = find_runs(lengths_to_offsets(~equals_next))
            min_doc_ids = np.minimum.reduceat(
                doc_ids[batch].repeat(lengths[batch])[suffixes], starts
            )
            earliest_ids[window_idx[suffixes]] = min_doc_ids.repeat(sizes)
        return earliest_ids

    def cut(self, block: pa.Table, state: BlockState) -> pa.Table:
        """Remove windows that occur in an earlier document, in this block or any other."""
        excerpts, contents, first_idx = self._shared(block, state)
        content_idx = contents.indices.to_numpy()
        doc_ids = _ids(block)[excerpts.texts]
        masks = np.where(
            doc_ids > doc_ids[first_idx][content_idx], -1, state["earlier"][content_idx]
        )
        full_masks = (1 << excerpts.counts) - 1
        is_full_match = masks & full_masks == full_masks
        is_partial_match = (masks != 0) & ~is_full_match
        full_matches = excerpts.take(is_full_match)
        partial_matches = excerpts.take(is_partial_match)
        bit_positions = concat_ranges(
            np.zeros_like(partial_matches.counts), partial_matches.counts
        )
        is_repeated = (
            masks[is_partial_match].repeat(partial_matches.counts) >> bit_positions & 1
            == 1
        )
        window_starts = concat_ranges(partial_matches.starts, partial_matches.counts)[
            is_repeated
        ]

        data, offsets = flatten_bytes(block["text"])
        duplicate_idx = np.flatnonzero(
            _is_duplicate(block, state) & (np.diff(offsets) >= self.window)
        )
        starts = np.concatenate(
            (full_matches.starts, window_starts, offsets[duplicate_idx])
        )
        last_windows = np.concatenate(
            (full_matches.starts + full_matches.counts - 1, window_starts)
        )
        ends = np.concatenate((last_windows + self.window, offsets[duplicate_idx + 1]))
        return _remove_ranges(
            block["doc_id"], data, offsets, np.sort(starts), np.sort(ends)
        )


def _ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(0).to_numpy()


def _is_duplicate(block: pa.Table, state: BlockState) -> np.ndarray:
    return np.isin([_ids(block), block["row_key"].to_numpy()], state["copies"]).all(
        axis=0
    )


def _remove_ranges(
    doc_ids: pa.ChunkedArray,
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Merge byte ranges into spans and remove them. ``starts`` and ``ends`` must each be sorted."""
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_idx = text_idx[is_boundary[:-1]]

    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)]))
    keep_mask = (np.arange(len(edges) - 1) % 2 == 0).repeat(np.diff(edges))
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(text_idx, ends - starts, len(n_bytes)).astype(np.int64)
    text_starts = offsets[text_idx]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": to_list_array(
                spans, lengths_to_offsets(np.bincount(text_idx, minlength=len(n_bytes)))
            ),
            "kept": to_binary_array(
                data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
            ).cast(pa.binary()),
        }
    )
