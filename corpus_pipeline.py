"""Build a sharded training data mix from raw documents.

    spark-submit corpus_pipeline.py SOURCE OUTPUT

SOURCE contains the Parquet tables ``documents`` and ``benchmark``. One directory per shard is
written to OUTPUT. Each stage processes the full output of the previous stage. See each operator
for its handling of nulls, empty and long texts, ties and duplicate rows. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.jaccard import drop_near_duplicates
from stallbook.llm.mixing import mix_documents
from stallbook.llm.quality import drop_low_quality
from stallbook.llm.queries import MIX_OPTIONS, N_SHARDS
from stallbook.llm.sharding import assign_shards, write_shards
from stallbook.llm.tables import read_table
from stallbook.session import build_session
from stallbook.sources.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the accuracy-weighted quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to approximate each source's target."""
    return mix_documents(docs, **MIX_OPTIONS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, preserving the overall source mix in every shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark)
        stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/{name}")
        docs = spark.read.parquet(f"{stage_dir.path}/{name}")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline with the source and output paths from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of the documents and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.source), args.output)


if __name__ == "__main__":
    main()
