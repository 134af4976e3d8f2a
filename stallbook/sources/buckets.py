"""Hash bucketing by key, so that selective key lookups can skip most of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "key_bucket"

_N_BUCKETS = 4096


def with_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add a hash bucket column derived from ``key_col``."""
    return df.withColumn(
        BUCKET, F.pmod(F.xxhash64(key_col), F.lit(_N_BUCKETS)).cast("int")
    )


def sort_by_bucket(df: DataFrame) -> DataFrame:
    """Sort by bucket so that each Parquet row group spans few buckets when written."""
    return df.orderBy(BUCKET)


def bucket_filter(lookup_keys: DataFrame, key_col: str) -> Column:
    """Build a predicate on the buckets of ``lookup_keys`` that lets a scan skip row groups."""
    buckets = with_bucket(lookup_keys, key_col).select(BUCKET).distinct().collect()
    if len(buckets) in (0, _N_BUCKETS):
        return F.lit(bool(buckets))
    return F.expr(f"{BUCKET} IN ({', '.join(str(bucket) for (bucket,) in buckets)})")
