"""Skew-tolerant joins, deduplication and aggregation by key."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of rows that one task can comfortably aggregate in memory.
ROWS_PER_TASK = 250_000

# Rows are counted per hash bucket, so the result stays small regardless of key cardinality.
_N_HASH_BUCKETS = 4096

# Row count per ``hash_bucket`` of a table's grouping keys.
BucketSizes = Mapping[int, int]

_KEY = "_key"


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table aggregated by ``keys``, using null-safe equality as groupBy does.

    Adaptive execution splits a hot key only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its keys, so a plain join would leave the hot key in one
    task. Joining on a struct of the keys forces the required shuffle. Spark still broadcasts
    ``aggregated`` when it is small enough.
    """
    value_cols = [column for column in aggregated.columns if column not in keys]
    keyed = aggregated.select(F.struct(*keys).alias(_KEY), *value_cols)
    return df.join(keyed, F.struct(*keys) == F.col(_KEY), how).drop(_KEY)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key, using map-side partial aggregation."""
    value_cols = [column for column in df.columns if column not in keys]
    deduped = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    )
    return deduped.select(*keys, "_last.*").select(*df.columns)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to aggregate ``n_rows`` rows in memory.

    Adaptive execution would size partitions by compressed bytes, ignoring their in-memory size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def hash_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket for a row's grouping keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(_N_HASH_BUCKETS))


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    sizes: BucketSizes | None = None,
) -> DataFrame:
    """Apply a multi-step ``aggregate`` whose steps all group by ``keys`` or a finer grain.

    Non-skewed groups are shuffled once and run through all steps in one task. Skewed groups are
    shuffled at each step to spread them across tasks. Separating the two scans ``df`` more than
    once, so pass a materialized table rather than an expensive query. Passing precomputed bucket
    ``sizes`` saves one scan.
    """
    bucket = hash_bucket(keys)
    if sizes is None:
        sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(sizes.values())
    skew_threshold = max(ROWS_PER_TASK, 4 * n_rows / _N_HASH_BUCKETS)
    skewed_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return aggregate(repartition_by_keys(df, keys, n_rows))
    non_skewed = aggregate(
        repartition_by_keys(df.filter(~bucket.isin(skewed_buckets)), keys, n_rows)
    )
    return non_skewed.union(aggregate(df.filter(bucket.isin(skewed_buckets))))
