"""Streaming ingestion of raw lines from CSV landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.ingest import ORIGIN, csv_lines, is_record
from stallbook.sources.batches import append_batch, is_replayed_batch
from stallbook.sources.catalog import Sources
from stallbook.sources.landing import number_lines, with_position
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged
from stallbook.streaming.running import run_stream

_FILE_KEYS = ("file_path", "view_name")
_FILE_STATS_SCHEMA = (
    "file_path string, view_name string, n_records bigint, last_line_no bigint"
)


class LandedRecords:
    """Stores ingested records and cumulative statistics per file.

    Each view's records form a standalone Parquet table at landed_records/view_name=<view>.
    """

    def __init__(self, outputs: Outputs):
        self.records = outputs.table("landed_records", partition_by="view_name")
        self.accounts = outputs.keyed_table(
            "landed_file_accounts", ["file_path"], _FILE_STATS_SCHEMA
        )
        self._spark = outputs.spark

    def add_files(self, batch_df: DataFrame, batch_id: int) -> None:
        """Assign line numbers to a batch of whole files and ingest it."""
        with staged(self._spark, with_position(batch_df)) as lines:
            self.add_lines(number_lines(lines), batch_id)

    def add_lines(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch of lines. Records are written first so file statistics never overcount."""
        if is_replayed_batch(self.accounts, batch_id):
            return
        lines = csv_lines(batch_df)
        records = lines.filter(is_record()).withColumnRenamed("text", "record")
        append_batch(
            self.records, records.select(*ORIGIN, "record", "view_name"), batch_id
        )
        batch_stats = lines.groupBy(*_FILE_KEYS).agg(
            F.count_if(is_record()).alias("n_records"),
            F.max(F.when(is_record(), F.col("line_no"))).alias("last_line_no"),
        )
        with staged(self._spark, batch_stats) as deltas:
            combined = self.accounts.read(
                matching=deltas.select("file_path")
            ).unionByName(deltas)
            totals = combined.groupBy(*_FILE_KEYS).agg(
                F.sum("n_records").alias("n_records"),
                F.max("last_line_no").alias("last_line_no"),
            )
            self.accounts.upsert(totals, batch_id)


def stream_landing_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each record exactly once, partitioned by view name, and maintain per-file statistics.

    The stream reads the source_lines table if it exists, and the raw CSV files otherwise.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    sink = LandedRecords(outputs)
    if sources.has("source_lines"):
        stream = sources.stream("source_lines", files_per_batch)
        write_batch = sink.add_lines
    else:
        stream = sources.stream_files(files_per_batch)
        write_batch = sink.add_files
    run_stream(
        stream.writeStream.foreachBatch(write_batch),
        outputs,
        "landed_records",
        interval,
    )
    return sink.accounts.read()
