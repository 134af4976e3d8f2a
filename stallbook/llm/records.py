"""Encode and decode length-delimited binary records with TFRecord framing.

Each record consists of an 8-byte payload length, a checksum of that length, the payload, and a
checksum of the payload. Checksums are 4-byte masked CRC-32C values. All integers are little-endian.
"""

import struct
from collections.abc import Sequence

import numpy as np

from stallbook.llm.arrays import lengths_to_offsets, concat_ranges

_HEADER_BYTES, _FOOTER_BYTES = 12, 4
FRAME_BYTES = _HEADER_BYTES + _FOOTER_BYTES

# The bit-reversed Castagnoli polynomial and the TFRecord CRC masking constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_ALL_BITS = 0xFFFFFFFF
_CHUNK_BYTES = 64


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a framed record."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    checksums = _mask_crc(crc32c([*lengths, *payloads])).tolist()
    return [
        struct.pack("<QI", len(payload), length_crc)
        + payload
        + struct.pack("<I", payload_crc)
        for payload, length_crc, payload_crc in zip(
            payloads, checksums, checksums[len(payloads) :]
        )
    ]


def decode_records(records: Sequence[bytes]) -> list[bytes]:
    """Return each record's payload after validating its length and both checksums."""
    payloads = [record[_HEADER_BYTES:-_FOOTER_BYTES] for record in records]
    if encode_records(payloads) != list(records):
        raise CorruptRecordError("a record's length or checksum is wrong")
    return payloads


def _mask_crc(checksums: np.ndarray) -> np.ndarray:
    return (checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    CRCs are linear, so messages can be split into chunks whose remainders are computed in one
    vectorized pass. Each remainder is then advanced past the later chunks of its message, and the
    results are combined with XOR.
    """
    if not messages:
        return np.empty(0, np.uint32)
    prefix = _crc_init_prefix()
    padding = [-(len(prefix) + len(message)) % _CHUNK_BYTES for message in messages]
    padded = [
        bytes(n_zeros) + prefix + message for n_zeros, message in zip(padding, messages)
    ]
    n_chunks = np.fromiter(map(len, padded), np.int64) // _CHUNK_BYTES
    words = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _CHUNK_BYTES // 4)

    remainders = np.zeros(len(words), np.uint32)
    skip = _Skip.over_word()
    for column in words.T:
        remainders = skip(remainders ^ column)
    for _ in range((_CHUNK_BYTES // 4).bit_length() - 1):
        skip = skip.twice()
    chunks_to_skip = -concat_ranges(1 - n_chunks, n_chunks)
    while chunks_to_skip.any():
        odd = (chunks_to_skip & 1).nonzero()
        remainders[odd] = skip(remainders[odd])
        chunks_to_skip = chunks_to_skip >> 1
        skip = skip.twice()
    return np.bitwise_xor.reduceat(
        remainders, lengths_to_offsets(n_chunks)[:-1]
    ) ^ np.uint32(_ALL_BITS)


def _crc_init_prefix() -> bytes:
    """Return the prefix that turns a zero remainder into the standard all-ones initial value."""
    state = _ALL_BITS
    for _ in range(32):
        state = (state ^ _POLYNOMIAL) << 1 | 1 if state >> 31 else state << 1
    return state.to_bytes(4, "little")


class _Skip:
    """Advances a CRC remainder over a run of zero bytes, with a lookup table per remainder byte."""

    def __init__(self, tables: np.ndarray):
        self._tables = tables

    @classmethod
    def over_word(cls) -> "_Skip":
        states = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        for _ in range(32):
            states = states >> 1 ^ (states & 1) * np.uint32(_POLYNOMIAL)
        return cls(states)

    def twice(self) -> "_Skip":
        return _Skip(self(self._tables.ravel()).reshape(4, 256))

    def __call__(self, remainders: np.ndarray) -> np.ndarray:
        state_bytes = remainders.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
        a, b, c, d = (
            table.take(indices) for table, indices in zip(self._tables, state_bytes.T)
        )
        return a ^ b ^ c ^ d
