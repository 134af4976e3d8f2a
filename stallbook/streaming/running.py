"""Helpers for running checkpointed streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stallbook.session import SHUFFLE_PARTITIONS, is_local
from stallbook.sources.outputs import Outputs


def run_stream(
    writer: DataStreamWriter, outputs: Outputs, name: str, interval: str | None
) -> None:
    """Run a stream until all available data is processed or, given an ``interval``, until stopped.

    The checkpoint is stored next to the output tables, since they are only valid together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = outputs.path(f"checkpoints/{name}")
    with _state_partitions(outputs.spark):
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
    query.awaitTermination()


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, use one state store partition per core instead of 200, unless configured."""
    should_override = (
        is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    )
    if should_override:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(SHUFFLE_PARTITIONS)
