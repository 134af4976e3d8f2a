"""Hash-partitioned document blocks with batched, corpus-wide lookups.

Deduplication needs a lookup for every shingle or every few bytes of each text. One Spark row per
request would shuffle many times the corpus size. Instead, each block batches its requests into
arrays, one row per hash bucket. Each bucket handles the requests from all blocks at once, and
responses are returned in request order, so they need no ids or positions.

Requests are deduplicated within each block. As with partial aggregation, even the most frequent
value in the corpus therefore reaches its bucket only once per block.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import lengths_to_offsets, to_list_array, find_runs
from stallbook.llm.tables import row_key, shuffle_partitions, text_bytes

BlockState = Mapping[str, np.ndarray]
RequestFn = Callable[
    [pa.Table, BlockState], tuple[np.ndarray, Mapping[str, np.ndarray | pa.Array]]
]
ResponseFn = Callable[[Mapping[str, pa.Array]], np.ndarray]

BLOCK_BYTES = 4 << 20

_BLOCKS_PER_BUCKET = 4
_ROW_BYTES = 64
_ROUTING_COLUMNS = ("block", "bucket")
_ROUTING_SCHEMA = "block int, bucket int"


@dataclass(frozen=True)
class Blocks:
    """Documents (``doc_id``, ``row_key``, ``text``) hash-partitioned into blocks.

    Per-block functions receive rows sorted by ``doc_id``, nulls last, so they can recompute their
    earlier requests. They also receive the block's state, built from DataFrames with ``block``,
    ``bucket`` and one array column. The arrays are concatenated and keyed by that column's name.
    """

    rows: DataFrame
    n_blocks: int
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Partition into blocks of about ``block_bytes`` of text, without splitting documents."""
        n_partitions = shuffle_partitions(docs)
        n_blocks = max(n_partitions, -(-text_bytes(docs, _ROW_BYTES) // block_bytes))
        keyed_df = docs.select(F.col("doc_id").cast("long"), row_key(), "text")
        partitioned_df = keyed_df.withColumn("block", _block_id(n_blocks)).repartition(
            "block"
        )
        return cls(
            partitioned_df, n_blocks, max(n_partitions, n_blocks // _BLOCKS_PER_BUCKET)
        )

    def note(self, name: str, flagged_df: DataFrame) -> DataFrame:
        """Build a state DataFrame with each block's doc ids and row keys from ``flagged_df``."""
        block = _block_id(self.n_blocks).alias("block")
        bucket = F.lit(0).alias("bucket")
        return flagged_df.select(
            block, bucket, F.array("doc_id", "row_key").alias(name)
        )

    def apply(
        self,
        func: Callable[[pa.Table, BlockState], pa.Table],
        schema: str,
        *state_dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each block and its state, and return the resulting rows."""

        def apply_with_state(block: pa.Table, messages: pa.Table) -> pa.Table:
            arrays = _concat_messages(messages.sort_by("bucket"))
            state = {
                name: arrays[name].to_numpy(zero_copy_only=False) for name in arrays
            }
            return func(_sort_block(block), state)

        # State may share lineage with these rows; re-alias to avoid ambiguous column references.
        blocks = self.rows.select(
            *(F.col(c).alias(c) for c in self.rows.columns)
        ).groupBy("block")
        if not state_dfs:
            return blocks.applyInArrow(
                lambda block: func(_sort_block(block), {}), schema
            )
        messages = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), state_dfs
        )
        return blocks.cogroup(messages.groupBy("block")).applyInArrow(
            apply_with_state, schema
        )

    def consult(
        self,
        request_fn: RequestFn,
        request_schema: str,
        response_fn: ResponseFn,
        response_schema: str,
        *state_dfs: DataFrame,
    ) -> DataFrame:
        """Return a state DataFrame with the responses to each block's requests, in request order.

        ``request_fn`` returns one 64-bit hash per request, sorted ascending, and the request
        columns. ``response_fn`` receives those columns for one bucket and returns one value per
        request. Requests with equal hashes share a bucket. Both schemas define array columns.
        """
        n_buckets = np.uint64(self.n_buckets)
        response_col = response_schema.split()[0]

        def route_requests(block: pa.Table, state: BlockState) -> pa.Table:
            hashes, requests = request_fn(block, state)
            buckets = (hashes >> np.uint64(32)) * n_buckets >> np.uint64(32)
            starts, lengths = find_runs(buckets)
            routing = {
                "block": np.repeat(block["block"][:1].to_numpy(), len(starts)),
                "bucket": buckets[starts].astype(np.int32),
            }
            offsets = lengths_to_offsets(lengths)
            return pa.table(
                routing
                | {c: to_list_array(values, offsets) for c, values in requests.items()}
            )

        def handle_requests(bucket: pa.Table) -> pa.Table:
            lengths = bucket.columns[-1].combine_chunks().value_lengths().to_numpy()
            responses = to_list_array(
                response_fn(_concat_messages(bucket)), lengths_to_offsets(lengths)
            )
            return bucket.select(_ROUTING_COLUMNS).append_column(
                response_col, responses
            )

        requests = self.apply(
            route_requests, f"{_ROUTING_SCHEMA}, {request_schema}", *state_dfs
        )
        return requests.groupBy("bucket").applyInArrow(
            handle_requests, f"{_ROUTING_SCHEMA}, {response_schema}"
        )


def _block_id(n_blocks: int) -> Column:
    return F.pmod("row_key", F.lit(n_blocks)).cast("int")


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


def _concat_messages(messages: pa.Table) -> dict[str, pa.Array]:
    payload_cols = (
        name for name in messages.column_names if name not in _ROUTING_COLUMNS
    )
    return {name: messages[name].combine_chunks().flatten() for name in payload_cols}
