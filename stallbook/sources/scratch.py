"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import is_local
from stallbook.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder in shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, f"{shared_folder(spark)}/stallbook-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner the actual size of the result. A small result
    is then broadcast without first shuffling the other side of the join; a large one is not.
    """
    return _write(rows.sparkSession, rows, scratch_folder(rows.sparkSession))


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but bind the table to ``spark`` and delete it when the context exits.

    Intended for large intermediate tables, so it also uses stronger (zstd) compression.
    """
    folder = scratch_folder(spark)
    try:
        yield _write(spark, rows, folder, partitionBy=partition_by, compression="zstd")
    finally:
        folder.remove()


class Checkpoints:
    """Checkpoints for an iterative computation. Only the latest one is retained."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but delete the previous checkpoint after writing ``rows``."""
        previous_folder, self._folder = self._folder, scratch_folder(rows.sparkSession)
        checkpoint_df = _write(rows.sparkSession, rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df


def _write(
    spark: SparkSession, rows: DataFrame, folder: TemporaryFolder, **options
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, **options)
    return spark.read.schema(rows.schema).parquet(path)
