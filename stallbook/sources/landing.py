"""Read raw files from a landing folder as numbered lines."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stallbook.sources.scratch import materialize

CSV_FILES_AT_ANY_DEPTH = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files under ``folder`` as rows of file_path, line_no and line_text."""
    return number_lines(materialize(with_position(scan_lines(spark.read, folder))))


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the raw CSV lines under ``folder``, each with its file URI and block start offset."""
    return reader.load(folder, "text", lineSep="\n", **CSV_FILES_AT_ANY_DEPTH).select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Add a position column to ``scan_lines`` output that is consecutive within each block."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert the positions from ``with_position`` to per-file line numbers.

    Large files are read in parallel blocks. Cumulative line counts give each block's starting line
    number, so no file has to go through a single task. ``lines`` must be materialized: a second
    scan could split the files differently if executors were added or removed in between.
    """
    cumulative_window = Window.partitionBy("file_uri").orderBy("block")
    line_offset = F.sum("n_lines").over(cumulative_window) - F.col("n_lines")
    block_offsets = (
        lines.groupBy("file_uri", "block")
        .agg(F.count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select(
            "file_uri",
            "block",
            F.url_decode(F.replace("file_uri", F.lit("+"), F.lit("%2B"))).alias(
                "file_path"
            ),
            (line_offset + 1 - F.col("first_position")).alias("shift"),
        )
    )
    return lines.join(block_offsets, ["file_uri", "block"]).select(
        "file_path", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )
