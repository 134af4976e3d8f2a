"""Tests for token record round trips (ordered and shuffled) and corruption detection."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stallbook.llm import encoding as encoding_module
from stallbook.llm.encoding import Encoder, Encoding
from stallbook.llm.records import (
    CorruptRecordError,
    crc32c,
    encode_records,
    decode_records,
)
from stallbook.llm.tokens import read_token_records, write_token_records
from tests.llm.corpora import make_documents, make_edge_case_rows, prose

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def get_reference_token_ids(name: str, texts, end_id: int = 2) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=100).flatmap(lambda b: st.sampled_from([b, b * 9])),
        max_size=5,
    )
)
def test_checksums_match_reference_and_records_round_trip(messages):
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
    assert decode_records(encode_records(messages)) == messages


def test_record_layout_and_corruption_detection():
    (record,) = encode_records([b"123456789"])
    length, _, payload, checksum = struct.unpack("<QI9sI", record)
    rotated = (0xE3069283 >> 15 | 0xE3069283 << 17) & 0xFFFFFFFF
    assert (length, payload, checksum) == (
        9,
        b"123456789",
        (rotated + 0xA282EAD8) & 0xFFFFFFFF,
    )
    for offset in range(len(record)):
        corrupted = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        with pytest.raises(CorruptRecordError):
            decode_records([corrupted])


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"), [(WORD_BPE, True, 2), (BYTE_BPE, False, 70_000)]
)
def test_round_trip_across_multiple_files(spark, output_dir, name, by_word, end_id):
    edge_case_text = "It's ΟΔΟΣ İ e\u0301 \u0301x<|endoftext|> a\xa0b\u2003c\x1cd\x85e 1,5%. ~ 's\x00"
    texts = [edge_case_text, *(prose(seed) for seed in range(40))]
    docs = make_documents(spark, reversed(list(enumerate(texts))))
    encoding = Encoding.load(name, end_id, by_word=by_word)
    write_token_records(docs, output_dir, encoding, text_bytes_per_file=10_000)

    rows = read_token_records(spark, output_dir).orderBy("doc_id").collect()
    expected = get_reference_token_ids(name, texts, end_id)
    assert [row.ids for row in rows] == expected
    assert [row.start for row in rows] == [
        sum(map(len, expected[:i])) for i in range(len(texts))
    ]

    paths = sorted(Path(output_dir, "records").iterdir())
    format_char = "H" if end_id < 1 << 16 else "I"
    payloads = [struct.pack(f"<{len(ids)}{format_char}", *ids) for ids in expected]
    assert len(paths) > 1
    assert b"".join(path.read_bytes() for path in paths) == b"".join(
        encode_records(payloads)
    )

    shuffled = read_token_records(spark, output_dir, shuffle_seed=1).collect()
    assert shuffled != rows
    assert sorted(shuffled) == rows


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(encoding_module, "_MAX_CACHED_WORDS", 3000)
    rng = random.Random(1)
    encoder = Encoder(Encoding.load(WORD_BPE, 2, by_word=True))
    parts = [*"asT.,'1Σ  \n\xa0\u0301😀", "'ll", "<|endoftext|>"]
    for batch_size in (0, 1, 400, 400, 400):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(batch_size)
        ]
        payloads = encoder.payloads(pa.array(texts, pa.string()))
        assert [
            list(memoryview(data).cast("H")) for data in payloads
        ] == get_reference_token_ids(WORD_BPE, texts)


def test_rejects_overwrite_and_corrupt_file(spark, output_dir):
    docs = make_documents(spark, [prose(1)])
    encoding = Encoding.load(WORD_BPE, 2)
    write_token_records(docs, output_dir, encoding)
    with pytest.raises(FileExistsError):
        write_token_records(docs, output_dir, encoding)
    (path,) = Path(output_dir, "records").iterdir()
    path.write_bytes(path.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="checksum is wrong"):
        read_token_records(spark, output_dir).collect()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoding.load(BYTE_BPE, 2, by_word=True)


def test_edge_case_rows(spark, odd_docs, output_dir):
    write_token_records(odd_docs, output_dir, Encoding.load(WORD_BPE, 2, by_word=True))
    rows = read_token_records(spark, output_dir).orderBy("start").collect()
    doc_ids = [row[0] for row in make_edge_case_rows()]
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(filter(None, doc_ids))
    expected = get_reference_token_ids(
        WORD_BPE, [row[1] for row in make_edge_case_rows()]
    )
    assert sorted(row.ids for row in rows) == sorted(expected)


def test_empty_input(spark, no_docs, output_dir):
    write_token_records(no_docs, output_dir, Encoding.load(WORD_BPE, 2))
    assert read_token_records(spark, output_dir).collect() == []
