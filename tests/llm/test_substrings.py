"""Tests for suffix arrays and removal of substrings that occur in earlier documents."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.substrings import remove_repeated_substrings
from stallbook.llm.suffix_array import suffix_arrays
from tests.llm.brute_force import remove_duplicate_windows
from tests.llm.corpora import make_documents, make_edge_case_rows, prose

TEXT_STRATEGY = st.one_of(
    st.binary(max_size=40), st.text("ab", max_size=80).map(str.encode)
)


def collect_removal_results(docs, **options) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in remove_repeated_substrings(docs, **options).collect()
    )


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_suffix_arrays_match_naive_sort(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + i for i in sorted(range(len(text)), key=lambda i: text[i:])
        ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)), int)
    assert suffix_arrays(data, lengths).tolist() == expected


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = prose(1)[:50]
    rows = [
        (5, f"<{passage}>"),
        (6, f"[{passage}]"),
        (7, f"({passage[:49]})"),
        (8, passage * 2),
    ]
    results = {
        doc_id: (spans, data)
        for doc_id, _, _, spans, data in collect_removal_results(
            make_documents(spark, rows)
        )
    }
    assert results[5][0] == results[7][0] == ()
    assert results[6] == (((1, 51),), b"[]")
    assert results[8] == (((0, 100),), b"")


@pytest.mark.parametrize("window", [16, 50, 101])
def test_spliced_and_periodic_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    source = prose(2, 600) + "é😀" * 40 + "ab" * 200 + "c" * 300
    starts = ([rng.randrange(len(source)) for _ in range(4)] for _ in range(120))
    texts = [
        "".join(source[s : s + rng.randint(0, 3 * window)] for s in row)
        for row in starts
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    actual = collect_removal_results(
        make_documents(spark, rows), min_bytes=window, block_bytes=2000
    )
    assert actual == remove_duplicate_windows(rows, window)


def test_high_frequency_phrases_match_brute_force(spark):
    short, long = prose(3)[:44], prose(4)[:90]
    rows = [
        (i, prose(i + 10, 9) + short + prose(i + 999, 9) + long + str(i))
        for i in range(500)
    ]
    assert collect_removal_results(
        make_documents(spark, rows)
    ) == remove_duplicate_windows(rows, 50)


def test_edge_case_rows(odd_docs):
    assert collect_removal_results(odd_docs) == remove_duplicate_windows(
        make_edge_case_rows(), 50
    )


def test_empty_input(no_docs):
    assert not collect_removal_results(no_docs)
