"""Tests for quality signals, rule accuracy estimation and quality filtering."""

import random
from collections import Counter

import pytest

from stallbook.llm.label_model import LabelModel
from stallbook.llm.quality import RULES, assess_quality, drop_low_quality
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import make_documents, make_edge_case_rows, prose, words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def collect_quality_results(spark, texts):
    return assess_quality(make_documents(spark, texts)).orderBy("doc_id").collect()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.75, 0.65, 0.55)
    true_labels = rng.choices((1, -1), (3, 1), k=40_000)
    vote_patterns = Counter(
        tuple(
            (rng.random() < 0.7) * (label if rng.random() < a else -label)
            for a in accuracies
        )
        for label in true_labels
    )
    assert LabelModel.fit(vote_patterns, 5).accuracies == pytest.approx(
        accuracies, abs=0.02
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    parts = ["a", "b", "é😀", "#|", "a a a a", "\n", "\n", "\r\n", "\t", "\xa0"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)]
    actual = [
        tuple(row[name] for name in COUNT_COLUMNS)
        for row in collect_quality_results(spark, texts)
    ]
    assert actual == list(map(quality_counts, texts))


def test_drops_low_quality_text_and_keeps_prose_despite_negative_vote(spark):
    # Synthetic low-quality documents.
    low_quality_texts = [
        " | ".join(words(1, 80)),
        "!! ".join(prose(2).upper().split()),
        "### ".join(prose(3).split()),
        " ".join(word for word in words(4, 9) for _ in range(7)),
    ]
    bulleted_text = prose(5, 300) + "\n".join(["", *["*"] * 5])
    rows = collect_quality_results(
        spark, [*low_quality_texts, bulleted_text, *(prose(seed) for seed in range(30))]
    )
    assert [row.kept for row in rows] == [False] * 4 + [True] * 31
    assert not any(row.base_failed for row in rows)
    assert rows[4].votes[[rule.name for rule in RULES].index("repeated_lines")] == -1


def test_base_rule_boundary_values(spark):
    def make_repetitive_text(n_filler_words: int) -> str:
        return " ".join([*words(1, 15), *words(2, n_filler_words), *words(1, 15)])

    rows = collect_quality_results(
        spark,
        [
            prose(1, 19),
            prose(1, 20),
            make_repetitive_text(69),
            make_repetitive_text(70),
        ],
    )
    assert [row.base_failed for row in rows] == [True, False, True, False]


def test_handles_edge_case_rows(odd_docs):
    actual = Counter(
        map(tuple, assess_quality(odd_docs).select("doc_id", *COUNT_COLUMNS).collect())
    )
    assert actual == Counter(
        (doc_id, *quality_counts(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        0,
        1,
        1,
        2,
        6,
        7,
        8,
        8,
        9,
    ]


def test_handles_empty_input(no_docs):
    assert drop_low_quality(no_docs).isEmpty()
