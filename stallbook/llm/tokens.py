"""Read and write token ids as binary record files, with an offset index for random access.

    <folder>/records/part-0000000.tfrecord  one record of little-endian ids per document
    <folder>/index/                         Parquet; the location of each document's record

The index is written last and references every file in use, so output without one is incomplete.
Tasks access the folder through Arrow file systems: local or mounted paths, HDFS, S3, GCS, Azure.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    find_runs,
    split_batches,
    chunk_by_size,
)
from stallbook.llm.encoding import Encoder, Encoding
from stallbook.llm.records import (
    FRAME_BYTES,
    CorruptRecordError,
    encode_records,
    decode_records,
)
from stallbook.llm.tables import row_key, text_bytes, workspace
from stallbook.sources import files

_READ_BYTES = 8 << 20


def write_token_records(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    *,
    text_bytes_per_file: int = 128 << 20,
) -> None:
    """Tokenize each text and write the token ids to a new ``folder``, sorted by ``doc_id``.

    Each task writes to a unique temporary file and renames it on completion. Retries produce the
    same bytes, so writes are idempotent: the first committed file is kept, and losing an executor
    only costs a retry.

    Null and empty texts are encoded as just the end token, and long texts are not split across
    records. Null ids sort first, ties on id are broken by text hash, and duplicate rows are all
    written. Extra columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if any(
        files.exists(spark, f"{folder}/{subdir}") for subdir in ("records", "index")
    ):
        raise FileExistsError(f"{folder} already holds token records")
    records_uri = _records_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(records_uri)
        encoder = Encoder(encoding)
        partition_id = TaskContext.get().partitionId()
        temp_path = f"{root}/_draft-{uuid4().hex}"
        n_tokens = 0
        fs.create_dir(root)
        with fs.open_output_stream(temp_path) as output:
            for batch in split_batches(batches):
                records = encode_records(encoder.payloads(batch["text"]))
                sizes = np.fromiter(map(len, records), np.int64)
                token_offsets = n_tokens + lengths_to_offsets(
                    (sizes - FRAME_BYTES) // encoder.id_type.itemsize
                )
                byte_offsets, n_tokens = (
                    output.tell() + lengths_to_offsets(sizes),
                    token_offsets[-1],
                )
                output.write(b"".join(records))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": np.full(len(batch), partition_id, np.int32),
                        "offset": byte_offsets[:-1],
                        "n_bytes": sizes,
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )
        path = f"{root}/{_file_name(partition_id)}"
        if fs.get_file_info(path).is_file:
            fs.delete_file(temp_path)
        else:
            fs.move(temp_path, path)

    n_full_files = text_bytes(docs, FRAME_BYTES) / text_bytes_per_file
    # Allow files down to an eighth of the target size to make use of otherwise idle cores.
    parallelism = spark.sparkContext.defaultParallelism
    n_files = math.ceil(max(1, n_full_files, min(8 * n_full_files, parallelism)))
    keyed = docs.select(F.col("doc_id").cast("long"), row_key(), "text")
    partitioned = keyed.repartitionByRange(n_files, "doc_id", "row_key")
    record_metadata = partitioned.sortWithinPartitions("doc_id", "row_key").mapInArrow(
        write_partition,
        "doc_id long, part int, offset long, n_bytes long, start long, n_tokens long",
    )
    with workspace(spark) as stage:
        entries = stage(record_metadata)
        partition_totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("n_ids"))
        partition_offset = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
        index = entries.join(
            stage(partition_totals.select("part", partition_offset.alias("before"))),
            "part",
        )
        index = index.withColumn("start", F.col("start") + F.col("before"))
        index.select(*entries.columns).write.parquet(f"{folder}/index")


def read_token_records(
    spark: SparkSession,
    folder: str,
    *,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset ``start``.

    If ``shuffle_seed`` is set, rows are returned in a seeded random order. Only the index is
    shuffled; records are fetched by offset. If ``packed`` is true, ``ids`` is a binary value of
    little-endian 32-bit integers instead of an array. Corrupt records raise ``CorruptRecordError``.
    """
    index = spark.read.parquet(f"{folder}/index")
    records_uri = _records_uri(spark, folder)
    if shuffle_seed is not None:
        index = index.orderBy(F.xxhash64(F.lit(shuffle_seed), "start"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(records_uri)
        for batch in batches:
            for start, end in chunk_by_size(batch["n_bytes"].to_numpy(), _READ_BYTES):
                entries = batch.slice(start, end - start)
                payloads = _fetch_payloads(fs, root, entries)
                bytes_per_token = len(payloads[0]) // entries["n_tokens"][0].as_py()
                offsets = lengths_to_offsets(
                    np.fromiter(map(len, payloads), np.int64) // bytes_per_token
                )
                ids = np.frombuffer(b"".join(payloads), f"<u{bytes_per_token}").astype(
                    "<i4"
                )
                column = (
                    _pack_token_ids(ids, offsets)
                    if packed
                    else to_list_array(ids, offsets)
                )
                yield entries.select(["doc_id", "start"]).append_column("ids", column)

    ids_type = "binary" if packed else "array<int>"
    return index.mapInArrow(read_partition, f"doc_id long, start long, ids {ids_type}")


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids.view(np.uint8), offsets * ids.itemsize).cast(pa.binary())


def _fetch_payloads(fs: FileSystem, root: str, entries: pa.RecordBatch) -> list[bytes]:
    """Fetch the payloads for the given index entries, coalescing reads of adjacent records."""
    partition_ids, offsets, sizes = (
        entries[name].to_numpy() for name in ("part", "offset", "n_bytes")
    )
    payloads = np.empty(len(entries), object)
    order = np.lexsort((offsets, partition_ids))
    for row_idx in np.split(order, find_runs(partition_ids[order])[0][1:]):
        path = f"{root}/{_file_name(partition_ids[row_idx[0]])}"
        records = []
        gaps = (
            np.flatnonzero(offsets[row_idx[1:]] != (offsets + sizes)[row_idx[:-1]]) + 1
        )
        with fs.open_input_file(path) as file:
            for adjacent_idx in np.split(row_idx, gaps):
                record_offsets = lengths_to_offsets(sizes[adjacent_idx]).tolist()
                data = file.read_at(record_offsets[-1], offsets[adjacent_idx[0]])
                records += [data[start:end] for start, end in pairwise(record_offsets)]
        try:
            payloads[row_idx] = np.array(decode_records(records), object)
        except CorruptRecordError as error:
            raise CorruptRecordError(f"{path}: {error}") from None
    return payloads.tolist()


def _file_name(partition_id: int) -> str:
    return f"part-{partition_id:07d}.tfrecord"


def _records_uri(spark: SparkSession, folder: str) -> str:
    return files.qualify_path(spark, f"{folder}/records")
