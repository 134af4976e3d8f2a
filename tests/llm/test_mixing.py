"""Tests for source mixing: per-source targets, block apportionment and sampled word counts."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.apportionment import allocate_capped_shares, sainte_lague
from stallbook.llm.mixing import mix_documents, plan_mix, repeating_weights
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.corpora import make_documents, make_edge_case_rows

OPTIONS = {"budget_share": 1.5, "max_passes": 2, "shards": 6}
WEIGHTS = repeating_weights(5, 2, 1)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["B"] * 100 + ["a"] * 600 + ["é"] * 200 + [None] * 100
    return make_documents(
        spark, [(i, "w " * (i % 100), source) for i, source in enumerate(sources)]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(parties, seats):
    votes = [party[0] for party in parties]
    caps = [party[1] for party in parties]
    quotients = sorted(
        (-Fraction(v, 2 * allocated + 1), party)
        for party, (v, cap) in enumerate(parties)
        for allocated in range(cap if v else 0)
    )
    expected = Counter(party for _, party in quotients[:seats])
    assert sainte_lague(votes, seats, caps) == [
        expected[party] for party in range(len(parties))
    ]


def test_redistributes_excess_over_cap():
    weights = list(map(Fraction, (5, 2, 1, 0)))
    assert allocate_capped_shares(Fraction(100), weights, [10, 50, 99, 99]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), weights, [1, 2, 3, 4]) == [1, 2, 3, 0]


def test_meets_source_targets_with_equal_blocks_balanced_across_shards(docs):
    rows = plan_mix(docs, WEIGHTS, block_words=16, **OPTIONS).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == {"B": 9900, "a": 36300, "é": 18150, None: 9900}
    assert all(0 <= row.taken <= 2 * row.size for row in rows)

    block_sizes = Counter()
    for row in rows:
        assert row.taken == sum(segment.end - segment.start for segment in row.pieces)
        for segment in row.pieces:
            block_sizes[row.source, segment.shard, segment.block] += (
                segment.end - segment.start
            )
    assert set(block_sizes.values()) == {16}
    block_counts = Counter((source, shard) for source, shard, _ in block_sizes)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 24
        )
        assert all(
            abs(block_counts[source, shard] - target / 16 / 6) < 2 for shard in range(6)
        )
        copied_words = sum(
            row.copies * row.size for row in rows if row.source == source
        )
        assert copied_words == pytest.approx(target, rel=0.05)


def test_small_source_meets_target_alongside_large_sources(spark, docs):
    small_source_df = make_documents(spark, [(5000, "just three words", "A")])
    (row,) = (
        plan_mix(docs.union(small_source_df), WEIGHTS, **OPTIONS)
        .filter("source = 'A'")
        .collect()
    )
    assert (row.target, row.taken, row.copies) == (6, 6, 2)


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def get_sampled_word_counts(df, seed):
        plan_df = plan_mix(df, {"a": 1, None: 1}, budget_share=0.1, seed=seed)
        return {row.doc_id: row.taken for row in plan_df.collect() if row.taken}

    baseline = get_sampled_word_counts(docs, 1)
    assert (
        baseline
        == get_sampled_word_counts(docs.repartition(3), 1)
        != get_sampled_word_counts(docs, 2)
    )
    assert all(100 <= doc_id < 700 or doc_id >= 900 for doc_id in baseline)


def test_handles_edge_case_rows(odd_docs):
    rows = plan_mix(odd_docs, WEIGHTS, **OPTIONS).collect()
    sizes = Counter(
        (i, source, len(WORD_PATTERN.findall(text or "")))
        for i, text, source in make_edge_case_rows()
    )
    assert Counter(row[:3] for row in rows) == sizes
    assert all(row.taken <= 2 * row.size for row in rows)
    mixed_df = mix_documents(odd_docs, WEIGHTS, **OPTIONS)
    assert mixed_df.columns == odd_docs.columns
    mixed_rows = mixed_df.collect()
    assert {row[:3] for row in mixed_rows} <= set(make_edge_case_rows())
    expected = Counter(
        (row.doc_id, row.source, "mine") for row in rows for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source, row.size) for row in mixed_rows) == expected


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert mix_documents(no_docs, WEIGHTS, **OPTIONS).collect() == []
    (row,) = plan_mix(make_documents(spark, [None]), WEIGHTS, **OPTIONS).collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0, 0)
