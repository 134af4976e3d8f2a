"""Ragged array and hashing utilities for executor-side code."""

from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The odd integer nearest to 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 8 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges whose total size, excluding each one's last item, is below ``limit``."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``text`` each, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_by_size(sizes, _SLICE_BYTES):
            yield batch.slice(start, end - start)


def split_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the vocabulary, each word's index in it, and per-text offsets.

    Texts are split on ASCII whitespace, which may leave an empty word at either end of a text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()


def hash_strings(strings: Collection[str]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, normalize: Callable[[str], str] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets, skipping words empty after normalisation."""
    vocab, word_ids, offsets = split_words(texts)
    vocab = vocab.to_numpy(zero_copy_only=False).tolist()
    if normalize:
        vocab = list(map(normalize, vocab))
    hashes = hash_strings(vocab)[word_ids]
    is_word = hashes != xxh3_64_intdigest("")
    return hashes[is_word], lengths_to_offsets(is_word)[offsets]
