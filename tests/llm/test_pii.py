"""Tests for PII detection without manual labels. All names and numbers are synthetic."""

import random

import pytest

from stallbook.llm.pii import find_pii, fit_classifier
from stallbook.llm.pii_labelers import GIVEN_NAMES, PATTERN_KINDS, SURNAMES
from tests.llm.brute_force import PII_PATTERNS, find_pattern_spans
from tests.llm.corpora import make_documents, make_edge_case_rows, prose, words


def make_unknown_name(seed: int) -> str:
    return " ".join(words(seed, 2)).title()


@pytest.fixture(scope="module")
def classifier(spark):
    rng, texts = random.Random(1), []
    for seed in range(150):
        name = (
            f"{rng.choice(sorted(GIVEN_NAMES))} {rng.choice(sorted(SURNAMES))}".title()
        )
        phone = f"{rng.randint(200, 999)}-555-{rng.randint(1000, 9999)}"
        texts += [
            f"{prose(seed, 20)} It was witnessed by {name} yesterday, so call {phone} soon.",
            f"{prose(seed, 20)} It is held at {make_unknown_name(seed)} Museum under serial {seed:09d}.",
            f"She was born 19{seed % 90 + 10}-04-07 and lives at {seed + 1} Elm Street today.",
            f"Write to {words(seed, 1)[0]} [at] example [dot] org, or ask Dr. Okafor about it.",
        ]
    return fit_classifier(make_documents(spark, texts))


def redact_texts(spark, texts, classifier) -> list[str]:
    redacted_df = find_pii(make_documents(spark, texts), classifier, redact=True)
    return [row.text for row in redacted_df.orderBy("doc_id").collect()]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(2)
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1",
        "255",
        "256",
        "0007",
        "1.2.",
        "+",
        "-",
        " ",
        "(",
        ")",
    ]
    parts += ["4111 1111 1111 1111", "5550100123", "😀", "٣"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2000)]
    rows = find_pii(make_documents(spark, texts)).orderBy("doc_id").collect()
    actual = [
        [tuple(span) for span in row.spans if span.kind in PATTERN_KINDS]
        for row in rows
    ]
    assert actual == [find_pattern_spans(text, PII_PATTERNS) for text in texts]
    assert {span[0] for row in actual for span in row} == set(PATTERN_KINDS)


def test_redacts_pii_and_preserves_similar_non_pii(spark, classifier):
    cases = {
        "Ask Mary Smith or Mr. Zhivago.": "Ask [person] or Mr. [person].",
        "My ssn is 078-05-1120, phone (212) 555-0100.": "My ssn is [number], phone [number].",
        "He was born 1980-02-03.": "He was born [birth_date].",
        "I live at 12 Mill Road now.": "I live at [address] now.",
        "IBAN DE89 3704 0044 0532 0130 00.": "IBAN [account].",
        "Mail jo(at)example.org or jo@example.org.": "Mail [masked_email] or [email].",
    }
    clean_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "It was released 2021-02-03 with serial 123456789.",
        "Pi is 3.14159265 in New York.",
        prose(500),
    ]
    assert redact_texts(spark, [*cases, *clean_texts], classifier) == [
        *cases.values(),
        *clean_texts,
    ]


def test_classifier_detects_held_out_names_unknown_to_labelers(spark, classifier):
    people = [
        f"it was witnessed by {make_unknown_name(seed)} yesterday"
        for seed in range(900, 950)
    ]
    places = [
        f"it is held at {make_unknown_name(seed)} under guard"
        for seed in range(900, 950)
    ]
    actual = redact_texts(spark, people + places, classifier)
    assert actual == ["it was witnessed by [person] yesterday"] * len(people) + places


def test_scans_long_repetitive_text_in_linear_time(spark, classifier):
    texts = [fragment * 200_000 + "1x @ (at)" for fragment in ("a", "1", "1 ", "Ab")]
    assert redact_texts(spark, texts, classifier) == texts


def test_handles_edge_case_rows(odd_docs):
    rows = find_pii(odd_docs, redact=True).collect()
    assert list(map(tuple, rows)) == [
        (doc_id, [], text) for doc_id, text, _ in make_edge_case_rows()
    ]


def test_handles_empty_input(no_docs):
    assert find_pii(no_docs).collect() == []
