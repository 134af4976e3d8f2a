"""Encode texts as packed token ids using the Hugging Face tokenizers library."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stallbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_strings,
    split_words,
)

_MAX_CACHED_WORDS = 4_000_000

# Uncached words are encoded in batches, with a marker after each word to delimit its ids.
_WORDS_PER_CALL = 64
_MARKER = "~"

# A sample text and its pieces, used to check that a tokenizer supports ``by_word`` encoding.
_PROBE_TEXT = "It's 3.14,\tsaid  Zoë, \n\n (twice) — 東京, once. And so, on!"
_PROBE_PIECES = "It's 3.14, said Zoë, (twice) — 東京, once . And so , on!".split()


@dataclass(frozen=True)
class Encoding:
    """A tokenizer serialized as tokenizers JSON, and its end-of-document token id.

    ``by_word`` is for tokenizers that drop whitespace and split letters from punctuation. They
    encode a text as the concatenation of its words' ids, so each distinct word is encoded once.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, *, by_word: bool = False, folder: str | None = None
    ) -> "Encoding":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to $TOKENIZER_DIR."""
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_ids, *piece_ids = (
            _ids(tokenizer, text) for text in (_PROBE_TEXT, *_PROBE_PIECES)
        )
        if by_word and not np.array_equal(text_ids, np.concatenate(piece_ids)):
            raise ValueError(
                f"{name} encodes white space or joins words, so by_word can't be used"
            )
        return cls(tokenizer.to_str(), end_id, by_word)


class Encoder:
    """Per-task tokenizer. Packs ids as uint16 if the vocabulary fits, otherwise as uint32."""

    def __init__(self, encoding: Encoding):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        max_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array([encoding.end_id], self.id_type).tobytes()
        self._cache = (
            _WordCache(self._tokenizer, self.id_type) if encoding.by_word else None
        )

    def payloads(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by the end id, as little-endian integers."""
        if self._cache is None:
            ids_per_text = (_ids(self._tokenizer, text.as_py() or "") for text in texts)
            return [
                ids.astype(self.id_type).tobytes() + self._end for ids in ids_per_text
            ]
        unique_words, word_indices, text_offsets = split_words(texts)
        pieces, piece_offsets = _split_trailing_punctuation(unique_words)
        data, offsets = flatten_bytes(self._cache.ids_of(pieces))
        data, offsets = flatten_bytes(
            to_binary_array(data, offsets[piece_offsets]).take(word_indices)
        )
        return [
            data[a:b].tobytes() + self._end
            for a, b in pairwise(offsets[text_offsets].tolist())
        ]


class _WordCache:
    """Cache of token ids per word, indexed by sorted 64-bit hashes and cleared when full."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._marker = _ids(tokenizer, _MARKER)
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids = pa.array([], pa.large_binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding and caching any misses."""
        if len(self._ids) > _MAX_CACHED_WORDS:
            self._clear()
        words = words.to_numpy(zero_copy_only=False)
        hashes, inverse = np.unique(hash_strings(words), return_inverse=True)
        unique_indices = np.empty(len(hashes), np.intp)
        unique_indices[inverse] = np.arange(len(words))
        positions = self._hashes.searchsorted(hashes)
        is_new = positions == self._hashes.searchsorted(hashes, "right")
        new_ids = self._encode(words[unique_indices[is_new]].tolist())
        new_rows = len(self._ids) + np.arange(len(new_ids))
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._rows = np.insert(self._rows, positions[is_new], new_rows)
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(
            self._rows[positions + lengths_to_offsets(is_new)[:-1]][inverse]
        )

    def _encode(self, words: list[str]) -> pa.Array:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate([np.array([-1], np.int32), *map(self._marked, batches)])
        marker_indices = np.flatnonzero(ids < 0)
        offsets = (
            marker_indices - np.arange(len(marker_indices))
        ) * self._id_type.itemsize
        return to_binary_array(
            ids[ids >= 0].astype(self._id_type).view(np.uint8), offsets
        )

    def _marked(self, words: list[str]) -> np.ndarray:
        """Return each word's ids followed by -1, using one call unless the marker is ambiguous."""
        ids = _ids(self._tokenizer, f" {_MARKER} ".join([*words, ""]))
        if len(self._marker) == 1 and np.count_nonzero(ids == self._marker) == len(
            words
        ):
            return np.where(ids == self._marker, -1, ids)
        return np.concatenate(
            [np.append(_ids(self._tokenizer, word), -1) for word in words]
        )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split off a trailing period or comma after a-z; return the pieces and per-word offsets."""
    data, offsets = flatten_bytes(words)
    padded = np.pad(data, (2, 0))
    prev_byte = padded[offsets[1:]]
    last_byte = padded[offsets[1:] + 1]
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    should_split = (
        (np.diff(offsets) > 1) & follows_letter & np.isin(last_byte, list(b".,"))
    )
    split_offsets = np.insert(
        offsets, np.flatnonzero(should_split) + 1, offsets[1:][should_split] - 1
    )
    return to_binary_array(data, split_offsets).view(
        pa.large_string()
    ), lengths_to_offsets(1 + should_split)
