"""Tests for pattern- and randomness-based secret detection. All credentials are synthetic."""

import random
import string

import pytest

from stallbook.llm.markov import RandomnessModel, generate_training_samples
from stallbook.llm.secret_scan import find_secrets
from tests.llm.brute_force import SECRET_PATTERNS, find_pattern_spans
from tests.llm.corpora import make_documents, prose, words

NON_SECRET_TEXT = """
    internationalization AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS
    com/acme/billing/InvoiceRenderer getElementsByTagName x86_64-unknown-linux-gnu
    Donaudampfschifffahrtsgesellschaft state-of-the-art-results 4111111111111111 convertUtf8ToBase64
    quarterly_report_2021_final ------------------------
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        generate_training_samples(make_documents(spark, map(prose, range(50))), 15_000)
    )


def spans(spark, texts, model) -> list[list[tuple]]:
    result_df = find_secrets(make_documents(spark, texts), model).orderBy("doc_id")
    return [list(map(tuple, row.spans)) for row in result_df.collect()]


def test_pattern_spans_match_brute_force(spark, model):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd'",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "abc",
        "AKIA",
    ]
    parts += ["0123456789ab", "ABCDEFGH", "token=", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(300)]
    texts.append("😀 token=abcdef " * 5000)
    actual = [
        [s for s in row if s[0] != "random"] for row in spans(spark, texts, model)
    ]
    assert actual == [find_pattern_spans(text, SECRET_PATTERNS) for text in texts]


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphanumerics = string.ascii_letters + string.digits
    alphabets = [
        alphanumerics,
        alphanumerics + "+/",
        alphanumerics[26:],
        alphanumerics[:26] + string.digits,
    ]
    keys = [
        "".join(rng.choices(a, k=rng.randint(24, 48)))
        for a in alphabets
        for _ in range(50)
    ]
    identifiers = NON_SECRET_TEXT + [
        "_".join(words(seed, 3)) for seed in range(1000, 1200)
    ]
    actual = spans(spark, [f"é {value} x" for value in keys + identifiers], model)
    hits = [row == [("random", 2, 2 + len(key))] for row, key in zip(actual, keys)]
    assert sum(hits) >= 0.98 * len(keys)
    assert [
        name for name, row in zip(identifiers, actual[len(keys) :], strict=True) if row
    ] == []


def test_reports_pattern_matched_key_only_once(spark, model):
    assert spans(spark, ['token = "q8Zr2LxV0bN7tYw4Kj9HsD1f"'], model) == [
        [("assign", 0, 33)]
    ]


def test_model_learns_from_training_labels(spark):
    samples = [
        ("abab" * 9, True),
        ("aabb" * 9, False),
        (None, True),
        ("abc", None),
    ] * 20
    fitted_model = RandomnessModel.fit(
        spark.createDataFrame(samples, "value string, is_random boolean")
    )
    actual = spans(spark, ["x" + "ab" * 11, "x" + "aabb" * 5], fitted_model)
    assert actual == [[("random", 0, 23)], []]


def test_handles_edge_case_rows(odd_docs):
    result_df = find_secrets(odd_docs.withColumnRenamed("host", "spans"))
    assert [row.spans for row in result_df.collect()] == [[]] * odd_docs.count()


def test_handles_empty_input(no_docs):
    assert find_secrets(no_docs).collect() == []
