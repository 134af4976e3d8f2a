"""Report queries that run each operator on a folder of corpus tables with production settings.

Reports have one row per document or page. Texts and spans are reduced to counts and digests so
that runs can be compared and audited without copying the corpus.
"""

from collections.abc import Collection
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.decontamination import flag_contaminated
from stallbook.llm.encoding import Encoding
from stallbook.llm.expressions import text_or_empty
from stallbook.llm.extraction import extract_main_text
from stallbook.llm.jaccard import jaccard_components
from stallbook.llm.mixing import plan_mix, repeating_weights
from stallbook.llm.pii import find_pii
from stallbook.llm.pii_labelers import PATTERN_KINDS
from stallbook.llm.quality import assess_quality
from stallbook.llm.secret_scan import PATTERNS, find_secrets
from stallbook.llm.sharding import assign_shards
from stallbook.llm.substrings import remove_repeated_substrings
from stallbook.llm.tables import read_table
from stallbook.llm.tokens import read_token_records, write_token_records
from stallbook.sources.scratch import scratch_folder

N_SHARDS = 24
MIX_OPTIONS = {
    "weights": repeating_weights(5, 2, 1),
    "budget_share": 1.5,
    "max_passes": 2,
    "shards": N_SHARDS,
}


def get_reference_sql(name: str) -> str:
    """Load the DuckDB reference query ``name``, which defines a report's expected output."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text from the container chosen by per-host consensus."""
    texts_df = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality signals, quality probability and filter decision."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = assess_quality(read_table(spark, folder, "documents"))
    return quality_df.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's target."""
    docs = read_table(spark, folder, "documents")
    plan_df = plan_mix(docs, **MIX_OPTIONS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_records(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to record files, then read them back and report counts and checksums."""
    output_dir = output_dir or scratch_folder(spark).path
    encoding = Encoding.load("word_bpe_49k.json", end_id=2, by_word=True)
    write_token_records(read_table(spark, folder, "documents"), output_dir, encoding)
    return read_token_records(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the credentials in each document."""
    return _span_report(find_secrets(read_table(spark, folder, "documents")), PATTERNS)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings seen in earlier documents; report sizes and a hash of the remainder."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards, balanced by row count and stratified by source."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(docs, N_SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an exact or slightly reworded passage from a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the PII in each document."""
    return _span_report(find_pii(read_table(spark, folder, "documents")), PATTERN_KINDS)


def _span_report(spans_df: DataFrame, base_kinds: Collection[str]) -> DataFrame:
    """Report a count for each of ``base_kinds``, a hash of those spans and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


REPORTS = (
    main_text,
    near_duplicate_classes,
    quality_verdicts,
    source_mix,
    token_records,
    secret_spans,
    substring_dedup,
    stratified_shards,
    benchmark_contamination,
    personal_data_spans,
)
