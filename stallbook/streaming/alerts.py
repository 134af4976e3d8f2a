"""Streaming alerts, each emitted once as soon as a missed deadline is detected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.columns import (
    DELIVERED_AT,
    SHIPPED_AT,
    SHIPPING_LIMIT_DATE,
    ESTIMATED_DELIVERY_DATE,
)
from stallbook.functions.calendar import days_between
from stallbook.functions.status import is_late_delivery, is_delivered
from stallbook.sources.batches import append_batch
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged
from stallbook.streaming.items import lookup_seller_totals
from stallbook.streaming.repeats import deduplicate_stream
from stallbook.streaming.running import run_stream

_ALERT_SCHEMA = "order_id string, seller_id string, delivered_date date, estimated_date date, days_late int"

ITEMS_PER_BLOCK = 1000


def late_deliveries(updates: DataFrame) -> DataFrame:
    """Return late deliveries, deduplicated by order, delivery date and estimated date."""
    late_orders = updates.filter(is_delivered() & is_late_delivery()).select(
        "order_id",
        F.to_date(DELIVERED_AT).alias("delivered_date"),
        F.to_date(ESTIMATED_DELIVERY_DATE).alias("estimated_date"),
    )
    return deduplicate_stream(late_orders)


def build_seller_alerts(late_orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Build one alert per late delivery and seller. Orders without items get a null seller."""
    days_late = days_between("estimated_date", "delivered_date").alias("days_late")
    alerts = late_orders.join(sellers, "order_id", "left")
    return alerts.select(
        "order_id", "seller_id", "delivered_date", "estimated_date", days_late
    )


def late_handovers(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each item's carrier handovers after its shipping limit, regardless of arrival order.

    Each item is held in state once, by the join; only the few late ones are deduplicated.
    Spark can't split a skewed key in a streaming join, so the join key is salted with a block
    derived from the item number, which spreads a large order across tasks. Every handover is
    assigned to block 0, which covers a typical order; only overflow blocks need a lookup.
    """
    shipping_limits = items.filter(F.col(SHIPPING_LIMIT_DATE).isNotNull()).select(
        "order_id",
        F.floor(F.col("order_item_id") / ITEMS_PER_BLOCK).alias("block"),
        "order_item_id",
        "seller_id",
        F.to_date(SHIPPING_LIMIT_DATE).alias("limit_date"),
    )
    # Filter on the item number rather than the block so predicate pushdown can skip row groups.
    overflow_items = shipping_limits.filter(
        ~F.col("order_item_id").between(0, ITEMS_PER_BLOCK - 1)
    )
    overflow_blocks = deduplicate_stream(overflow_items.select("order_id", "block"))
    carrier_dates = updates.select(
        "order_id", F.to_date(SHIPPED_AT).alias("carrier_date")
    )
    handovers = deduplicate_stream(
        carrier_dates.filter(F.col("carrier_date").isNotNull())
    )
    late_items = (
        handovers.withColumn("block", F.lit(0))
        .unionByName(handovers.join(overflow_blocks, "order_id"))
        .join(shipping_limits, ["order_id", "block"])
        .filter(F.col("carrier_date") > F.col("limit_date"))
        .select(
            "order_id",
            "order_item_id",
            "carrier_date",
            "seller_id",
            "limit_date",
            days_between("limit_date", "carrier_date").alias("days_late"),
        )
    )
    return deduplicate_stream(late_items, "order_id", "order_item_id", "carrier_date")


def stream_late_delivery_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append an alert to the outbox table for each seller of an order delivered late."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    outbox = outputs.table("late_delivery_outbox")
    lookup = outputs.table("late_delivery_sellers")

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # An outer join within the stream would shuffle all items for every batch.
        with staged(spark, batch_df) as staged_df:
            alerts = build_seller_alerts(
                staged_df, lookup_seller_totals(staged_df, sources, lookup)
            )
            append_batch(outbox, alerts, batch_id)

    late_orders = late_deliveries(sources.stream("order_updates", files_per_batch))
    run_stream(
        late_orders.writeStream.foreachBatch(write_alerts),
        outputs,
        "late_delivery_outbox",
        interval,
    )
    return outbox.read_or_empty(_ALERT_SCHEMA)


def stream_late_handovers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the order item stream with the change feed and store each missed shipping limit."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    late_items = late_handovers(
        sources.stream("order_items", files_per_batch),
        sources.stream("order_updates", files_per_batch),
    )
    path = outputs.path("late_handovers")
    writer = late_items.writeStream.format("parquet").option("path", path)
    run_stream(writer, outputs, "late_handovers", interval)
    return spark.read.schema(late_items.schema).parquet(path)
