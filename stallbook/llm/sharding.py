"""Shard documents by proportional stratified interleaving, using only Spark SQL functions.

Rows are shuffled and ranked within each source, and row r of n gets the sort key (r + 1/2) / n.
Sorting by this fractional rank interleaves the sources evenly, so every contiguous range has the
same source distribution as the corpus. Shards are equal-sized ranges of that order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.offsets import Offsets, seeded_uniform
from stallbook.llm.tables import unpack_row, pack_row


def assign_shards(
    docs: DataFrame, n_shards: int, *, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row, and each stratum's count per shard is within about two
    rows of its proportional share. The result depends on the data and seed, not on partitioning.

    Null is treated as a separate stratum. Rows with null or equal ids are ordered by content hash.
    Duplicate rows each get a slot, usually in different shards. Text is passed through unparsed.
    Existing ``shard`` and ``slot`` columns are overwritten. If there are fewer rows than shards,
    some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    unit_weight = F.lit(1).cast("long")
    shuffled = docs.select(
        pack_row(),
        F.col(stratum).alias("stratum"),
        seeded_uniform(seed, "doc_id").alias("place"),
        _content_hash(docs).alias("content"),
    )
    ranked = Offsets.of(shuffled, ["stratum"], ["content"], unit_weight).rows
    fractional_rank = (_round_robin_rank(n_shards) + 0.5) / F.col("total")
    interleaved = ranked.select("row", "stratum", fractional_rank.alias("place"))
    ordered = Offsets.of(interleaved, [], ["stratum"], unit_weight).rows
    sharded = ordered.withColumn("shard", F.expr(f"offset * {n_shards} DIV total"))
    shard_start = F.expr(f"(shard * total + {n_shards - 1}) DIV {n_shards}")
    return unpack_row(
        sharded, shard=F.col("shard").cast("int"), slot=F.col("offset") - shard_start
    )


def _round_robin_rank(n_buckets: int) -> Column:
    """Return the rank after bucketing a stratum round-robin, which spreads out duplicates."""
    bucket = f"(offset % {n_buckets})"
    bucket_start = (
        f"{bucket} * (total DIV {n_buckets}) + least({bucket}, total % {n_buckets})"
    )
    return F.expr(f"{bucket_start} + offset DIV {n_buckets}")


def _content_hash(docs: DataFrame) -> Column:
    """Hash all columns, via JSON if the schema has maps or variants, which Spark can't hash."""
    types = " ".join(data_type for _, data_type in docs.dtypes)
    row = F.struct("*")
    return F.xxhash64(F.to_json(row) if "map<" in types or "variant" in types else row)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names and rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
