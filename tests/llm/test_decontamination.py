"""Tests that decontamination detects edited benchmark passages without flagging clean documents."""

from itertools import combinations

import pytest

from stallbook.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    replace_words,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = words(50, 40)


def make_benchmark_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def embedded(passage: str) -> str:
    return f"{prose(60, 30)} {passage} {prose(61, 30)}"


def get_contamination_flags(spark, texts, *items) -> list[bool]:
    flagged_df = flag_contaminated(
        make_documents(spark, texts), make_benchmark_df(spark, *items)
    )
    return [row.contaminated for row in flagged_df.orderBy("doc_id").collect()]


def test_thirteen_word_overlap_tolerates_any_two_interior_substitutions(spark):
    passage = " ".join(BENCHMARK_ITEM[10:23])
    two_edits, three_edits = (
        [
            replace_words(passage, *positions)
            for positions in combinations(range(1, 12), n)
        ]
        for n in (2, 3)
    )
    flags = get_contamination_flags(
        spark, map(embedded, two_edits + three_edits), " ".join(BENCHMARK_ITEM)
    )
    assert flags == [True] * len(two_edits) + [False] * len(three_edits)


def test_contamination_criteria(spark):
    short_item = " ".join(words(51, 8))
    too_short_item = " ".join(words(52, 4))
    cases = {
        " | ".join(BENCHMARK_ITEM).upper(): True,
        "!!\n".join(BENCHMARK_ITEM[:13]): True,
        " ".join(BENCHMARK_ITEM[:12]): False,
        " ".join(reversed(BENCHMARK_ITEM)): False,
        short_item: True,
        replace_words(short_item, 7): False,
        too_short_item: False,
    }
    assert get_contamination_flags(
        spark,
        map(embedded, cases),
        " ".join(BENCHMARK_ITEM),
        short_item,
        too_short_item,
    ) == list(cases.values())


def test_reports_overlap_word_offsets(spark):
    docs = make_documents(
        spark, [embedded(replace_words(" ".join(BENCHMARK_ITEM), *range(4, 39, 5)))]
    )
    (overlap,) = find_overlaps(
        docs, make_benchmark_df(spark, prose(70), " ".join(BENCHMARK_ITEM))
    ).collect()
    assert (
        overlap.item_id,
        overlap.start_word,
        overlap.end_word,
        overlap.n_equal_words,
    ) == (1, 30, 70, 33)


def test_finds_items_truncated_at_document_boundaries(spark):
    docs = make_documents(
        spark,
        [
            " ".join(part)
            for part in (
                BENCHMARK_ITEM[20:],
                BENCHMARK_ITEM[:15],
                BENCHMARK_ITEM[10:24],
            )
        ],
    )
    overlaps = (
        find_overlaps(docs, make_benchmark_df(spark, " ".join(BENCHMARK_ITEM)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.start_word, row.end_word) for row in overlaps] == [
        (0, 20),
        (0, 15),
        (0, 14),
    ]


def test_reports_each_item_once_when_document_repeats_entire_benchmark(spark):
    items = [" ".join(words(seed, 25)) for seed in range(4000)]
    overlaps_df = find_overlaps(
        make_documents(spark, [" ".join(items * 2)]), make_benchmark_df(spark, *items)
    )
    rows = overlaps_df.select("item_id", "start_word", "n_equal_words").collect()
    assert sorted(map(tuple, rows)) == [(n, 25 * n, 25) for n in range(len(items))]


def test_seeds_do_not_span_documents(spark):
    fragments = [" ".join(BENCHMARK_ITEM[i : i + 6]) for i in range(0, 36, 6)]
    docs = make_documents(spark, fragments).coalesce(1)
    assert find_overlaps(
        docs, make_benchmark_df(spark, " ".join(BENCHMARK_ITEM))
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(prose(90, 30_000).split()[-20:])
    benchmark_df = make_benchmark_df(spark, prose(1, 120)[:200], None, "", suffix)
    benchmark_df = with_conflicting_columns(benchmark_df.union(benchmark_df))
    rows = flag_contaminated(odd_docs, benchmark_df).collect()
    assert len(rows) == odd_docs.count()
    contaminated = sorted(
        (row.doc_id or 0, row.n_items) for row in rows if row.contaminated
    )
    assert contaminated == [(0, 1), (1, 1), (1, 1), (2, 1), (6, 1), (7, 1)]
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd_docs.columns,
        len(rows) - len(contaminated),
    )


def test_handles_empty_input(spark, no_docs):
    assert flag_contaminated(
        no_docs, make_benchmark_df(spark, " ".join(BENCHMARK_ITEM))
    ).isEmpty()
    assert get_contamination_flags(spark, [prose(1)]) == [False]
