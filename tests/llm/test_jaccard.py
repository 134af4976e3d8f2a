"""Tests that near-duplicate clusters exactly match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from stallbook.llm import jaccard
from stallbook.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.llm.brute_force import near_duplicate_components, shingles
from tests.llm.corpora import (
    replace_words,
    make_documents,
    make_edge_case_rows,
    prose,
    words,
)


def collect_components(docs, **options) -> Counter:
    return Counter(map(tuple, jaccard_components(docs, **options).collect()))


@pytest.mark.parametrize(
    ("width", "threshold", "orders"), [(3, 0.9, 3), (5, 0.8, 1), (1, 0.5, 4)]
)
def test_components_match_brute_force_for_chained_edits(
    spark, width, threshold, orders
):
    rng = random.Random(width)
    texts = [prose(seed, rng.randint(20, 150)) for seed in range(6)]
    for i in range(150):
        parent = rng.choice(texts)
        edits = rng.sample(range(parent.count(" ") + 1), rng.randint(0, 3))
        texts.append(replace_words(parent, *edits, mark=f"e{i % 40}_"))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    actual = collect_components(
        make_documents(spark, rows), width=width, threshold=threshold, orders=orders
    )
    assert actual == near_duplicate_components(rows, width, threshold)


def test_pairs_include_every_edge_between_distinct_shingle_sets(spark):
    rng, original = random.Random(9), prose(9, 150)
    edits = [rng.sample(range(150), i % 4 + 1) for i in range(60)]
    texts = [
        replace_words(original, *positions, mark=f"v{n}_")
        for n, positions in enumerate(edits)
    ]
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = {
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    actual = jaccard_pairs(
        make_documents(spark, [*texts, texts[0], texts[0], None])
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected | {(0, 60, 1.0), (0, 61, 1.0)})


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words_a, words_b = words(1, 12), words(2, 11)
    texts = [
        words_a,
        words_a[:11],
        words_b,
        words_b[:10],
        ["Hi", "YOU"],
        ["hi\tyou"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    actual = collect_components(
        make_documents(spark, map(" ".join, texts)), width=3, threshold=0.9
    )
    assert [component for _, _, component in sorted(actual)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard._links

    def links_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_links(candidates, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    original = prose(1, 400)
    texts = [replace_words(original, i % 400, mark=f"v{i}_") for i in range(600)]
    assert {
        component
        for _, _, component in collect_components(make_documents(spark, texts))
    } == {0}
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_edge_case_rows(odd_docs):
    assert collect_components(
        odd_docs, block_bytes=20_000
    ) == near_duplicate_components(make_edge_case_rows(), 5, 0.8)


def test_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([1, 3, 4, 5, 6, 8, 10, 11, -12, None, None, None])


def test_handles_empty_input(no_docs):
    assert not collect_components(no_docs)


def test_rejects_zero_threshold(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(no_docs, threshold=0)
