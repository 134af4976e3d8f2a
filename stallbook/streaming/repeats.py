"""Stream deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.session import HEAVY_DUPLICATES, is_enabled


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first occurrence of each row. If ``keys`` are given, only they are held in state.

    Streaming deduplication shuffles all duplicates of a row to one task, with no partial
    aggregation. With ``HEAVY_DUPLICATES`` enabled, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    if is_enabled(stream.sparkSession, HEAVY_DUPLICATES):
        stream = stream.mapInArrow(deduplicate_batches, stream.schema)
    return stream.dropDuplicates(list(keys) or None)
