"""Order item aggregates, precomputed once and reused across micro-batches."""

from pyspark.sql import DataFrame

from stallbook.functions.money import total
from stallbook.sources.buckets import BUCKET, sort_by_bucket, bucket_filter, with_bucket
from stallbook.sources.catalog import Sources
from stallbook.sources.stored import StoredTable


def lookup_seller_totals(
    orders: DataFrame, sources: Sources, lookup: StoredTable
) -> DataFrame:
    """Return each seller's ``amount`` and ``freight`` for each of the given orders.

    Items are aggregated into ``lookup`` on first use and whenever their source files change.
    After that, a batch reads only the buckets that contain its orders.
    """
    metadata = {"items": sources.fingerprint("order_items")}
    if lookup.note() != metadata:
        seller_totals = (
            sources.table("order_items")
            .groupBy("order_id", "seller_id")
            .agg(
                total("price").alias("amount"), total("freight_value").alias("freight")
            )
        )
        lookup.write(sort_by_bucket(with_bucket(seller_totals, "order_id")), metadata)
    pruned_totals = lookup.read().filter(bucket_filter(orders, "order_id")).drop(BUCKET)
    return pruned_totals.join(orders.select("order_id"), "order_id", "left_semi")
