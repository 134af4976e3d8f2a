"""One-time bucketing of the source tables to reduce shuffles in downstream jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.catalog import Sources
from stallbook.sources.schemas import SCHEMAS

# Join key for each table that grows with order volume.
BUCKET_KEYS = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "shop_customers": "customer_id",
}


def bucket_sources(
    spark: SparkSession, source_dir: str, *, database: str, n_buckets: int
) -> DataFrame:
    """Copy the sources into a database, bucketed by their join keys, and return the row counts.

    Nearly every job joins orders to items, and using ``database:<name>`` as the source avoids
    shuffling the items for that join. A bucket is read by one task and can't be split like a
    shuffle partition, so this suits sources without skewed order keys. No table is overwritten.
    """
    sources = Sources(spark, source_dir)
    table_names = [name for name in SCHEMAS if name in BUCKET_KEYS or sources.has(name)]
    sources.verify(*table_names)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )
    row_counts = []
    for name in table_names:
        df = sources.table(name)
        target_table = f"{database}.{name}"
        writer = df.write
        if key := BUCKET_KEYS.get(name):
            writer = (
                df.repartition(n_buckets, key)
                .write.bucketBy(n_buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(target_table, "parquet")
        row_counts.append(
            spark.table(target_table).agg(F.lit(target_table), F.count("*"))
        )
    return reduce(DataFrame.union, row_counts).toDF("table_name", "n_rows")
