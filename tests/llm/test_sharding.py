"""Tests that shards have balanced row counts and preserve the overall source distribution."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents, make_edge_case_rows

SOURCE_SIZES = {"web": 701, "books": 233, "code": 59, None: 17, "rare": 1}


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(
        spark,
        [(i, "", name) for i, name in enumerate(Counter(SOURCE_SIZES).elements())],
    )


def assert_shards_contiguous_and_balanced(rows, num_shards):
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_sources_interleave_by_fractional_rank(docs):
    rows = assign_shards(docs, 24).orderBy("shard", "slot").collect()
    assert_shards_contiguous_and_balanced(rows, 24)
    ranks = [
        ((r + 0.5) / n, source or "")
        for source, n in SOURCE_SIZES.items()
        for r in range(n)
    ]
    assert [row.source or "" for row in rows] == [source for _, source in sorted(ranks)]
    counts = Counter((row.shard, row.source) for row in rows)
    for source, n in SOURCE_SIZES.items():
        assert all(abs(counts[shard, source] - n / 24) < 2 for shard in range(24))


def test_assignment_depends_on_seed_not_partitioning(docs, configure):
    baseline = sorted(assign_shards(docs, 7).collect())
    assert baseline != sorted(assign_shards(docs, 7, seed=1).collect())
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert baseline == sorted(assign_shards(docs.repartition(5), 7).collect())


def test_duplicate_documents_are_spread_across_shards(docs):
    web_df = docs.filter("source = 'web'")
    assert (
        assign_shards(web_df.union(web_df), 8)
        .select("doc_id", "shard")
        .distinct()
        .count()
        > 1390
    )


def test_shard_files_are_sorted_by_slot(docs, output_dir):
    write_shards(assign_shards(docs, 3), output_dir)
    for shard in range(3):
        paths = sorted(Path(output_dir, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in paths
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots == list(range(337))


def test_edge_case_rows_with_more_shards_than_rows(odd_docs):
    sharded_df = assign_shards(odd_docs.withColumnRenamed("host", "Shard"), 24)
    assert sharded_df.columns == [
        *(c for c in odd_docs.columns if c != "host"),
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    assert Counter(tuple(row[:3]) for row in rows) == Counter(make_edge_case_rows())
    assert_shards_contiguous_and_balanced(rows, 24)


def test_empty_input(no_docs):
    assert assign_shards(no_docs, 24).collect() == []
