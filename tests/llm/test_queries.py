"""Integration tests for the report queries and the pipeline on sample corpora."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallbook.llm import queries
from stallbook.llm.__main__ import main
from tests.llm.brute_force import (
    PII_PATTERNS,
    SECRET_PATTERNS,
    WORD_PATTERN,
    find_pattern_spans,
    quality_counts,
)
from tests.llm.corpora import (
    replace_words,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.llm.test_tokens import WORD_BPE, get_reference_token_ids


def table(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def collect_native_rows(df) -> list:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
    )
    return df.collect()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.substring_dedup]
)
def test_deduplication_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.get_reference_sql(query.__name__))
        result_df = query(spark, small_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_main_text_matches_article_content(spark, sample_dir):
    expected = {}
    for page in table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    rows = queries.main_text(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_quality_predictions_match_held_out_labels(spark, sample_dir, sample_texts):
    rows = {
        row.doc_id: row
        for row in collect_native_rows(queries.quality_verdicts(spark, sample_dir))
    }
    assert all(rows[i][1:6] == quality_counts(text) for i, text in sample_texts.items())
    labels = table(sample_dir, "labels")
    eval_labels = [label for label in labels if not rows[label["doc_id"]].base_failed]
    n_correct = sum(
        rows[label["doc_id"]].kept == label["quality"] for label in eval_labels
    )
    assert n_correct >= 0.99 * len(eval_labels)


def test_source_mix_meets_targets(spark, sample_dir, sample_texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {i: len(WORD_PATTERN.findall(text)) for i, text in sample_texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = {row.source: row.target for row in rows}
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sampled_words == pytest.approx(targets, rel=0.005)


def test_token_records_match_reference_tokenization(spark, sample_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    encoded = get_reference_token_ids(WORD_BPE, map(sample_texts.get, doc_ids))
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids, start in zip(
            doc_ids, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert (
        sorted(map(tuple, queries.token_records(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.secret_spans, SECRET_PATTERNS),
        (queries.personal_data_spans, PII_PATTERNS),
    ],
)
def test_span_reports_match_brute_force(spark, sample_dir, sample_texts, query, kinds):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = find_pattern_spans(text, kinds)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    report_df = query(spark, sample_dir)
    rows = (
        collect_native_rows(report_df)
        if kinds is SECRET_PATTERNS
        else report_df.collect()
    )
    assert sorted(row[:-1] for row in rows) == sorted(row[:-1] for row in expected)
    assert len(set(map(tuple, rows)) - set(expected)) <= 0.002 * len(rows)


def test_stratified_shards(spark, sample_dir, sample_texts):
    rows = collect_native_rows(queries.stratified_shards(spark, sample_dir))
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (i, len(data) + 8, zlib.crc32(data), "rows") for i, data in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(24))


def test_flags_only_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(item["text"]) for item in table(sample_dir, "benchmark")]
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    rows = queries.benchmark_contamination(spark, sample_dir).collect()
    assert {row.doc_id: row.contaminated for row in rows} == expected
    assert any(expected.values())


def test_cli_writes_report_and_token_files(spark, small_dir, output_dir):
    main(["token_records", "--source", small_dir, "--output", output_dir])
    outputs = (
        pq.read_table(f"{output_dir}/{name}")
        for name in ("token_records", "tokens/index")
    )
    assert {output.num_rows for output in outputs} == {
        len(table(small_dir, "documents"))
    }


def run_pipeline(spark, source_dir, docs, benchmark_item: str):
    docs.write.parquet(f"{source_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{source_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(source_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = " ".join(words(77, 30))
    clean_rows = [
        (i, prose(i, 200), ("web", "books", None)[i % 3]) for i in range(100, 160)
    ]
    rows_to_drop = [
        (200, " | ".join(words(200, 90)), "web"),
        (201, replace_words(prose(100, 200), 50), "web"),
        (202, f"{prose(202)} {replace_words(benchmark_item, 9, 19)}", "web"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, clean_rows + rows_to_drop + make_edge_case_rows())
    )
    sharded_df = run_pipeline(spark, tmp_path, docs, benchmark_item)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = sharded_df.collect()
    copy_counts = Counter(row.doc_id for row in rows if row.doc_id)
    assert copy_counts.keys() == {1, 6, 8, *range(100, 160)}
    assert set(copy_counts.values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_pipeline_handles_empty_input(spark, tmp_path, no_docs):
    assert run_pipeline(spark, tmp_path, no_docs, prose(1)).collect() == []
