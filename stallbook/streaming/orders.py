"""Tables maintained incrementally from the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.columns import ESTIMATED_DELIVERY_DATE
from stallbook.functions.calendar import (
    SECONDS_PER_HOUR,
    days_between,
    hour_start,
    seconds_between,
)
from stallbook.operators.changes import SEQUENCE_COLUMNS
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.streaming.repeats import deduplicate_stream
from stallbook.streaming.running import run_stream


def order_tracking(updates: DataFrame) -> DataFrame:
    """Return each order's latest status and estimated delivery date, and how far it has slipped."""
    state = F.struct(
        *SEQUENCE_COLUMNS,
        "order_status",
        F.to_date(ESTIMATED_DELIVERY_DATE).alias("estimated_date"),
    )
    changes = updates.select(
        "order_id", *SEQUENCE_COLUMNS, "order_status", ESTIMATED_DELIVERY_DATE
    )
    return (
        deduplicate_stream(changes, "update_id")
        .groupBy("order_id")
        .agg(
            F.min(state).alias("first"),
            F.max(state).alias("last"),
            F.count("*").alias("n_updates"),
        )
        .select(
            "order_id",
            "last.order_status",
            "last.estimated_date",
            F.col("first.changed_at").alias("first_changed_at"),
            F.col("last.changed_at").alias("last_changed_at"),
            "n_updates",
            days_between("first.estimated_date", "last.estimated_date").alias(
                "promise_slip_days"
            ),
        )
    )


def hourly_status_counts(updates: DataFrame) -> DataFrame:
    """Count updates per hour and status, and how many took more than an hour to arrive."""
    lag = F.floor(seconds_between("changed_at", "received_at")).cast("long")
    return (
        deduplicate_stream(
            updates.select(*SEQUENCE_COLUMNS, "order_status", lag.alias("lag")),
            "update_id",
        )
        .groupBy(hour_start("changed_at").alias("hour_start"), "order_status")
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if(F.col("lag") > SECONDS_PER_HOUR).alias("n_delayed"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def stream_order_tracking(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a tracking table with each order's latest status and estimated delivery date."""
    updates = Sources(spark, source_dir).stream("order_updates", files_per_batch)
    outputs = Outputs(spark, output_dir)
    tracking = order_tracking(updates)
    table = outputs.keyed_table("order_tracking", ["order_id"], tracking.schema)
    writer = tracking.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_stream(writer, outputs, "order_tracking", interval)
    return table.read()


def stream_hourly_status_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain order update counts and feed lag metrics per hour and status."""
    updates = Sources(spark, source_dir).stream("order_updates", files_per_batch)
    outputs = Outputs(spark, output_dir)
    counts = hourly_status_counts(updates)
    keys = ["hour_start", "order_status"]
    table = outputs.keyed_table("hourly_status_counts", keys, counts.schema)
    writer = counts.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_stream(writer, outputs, "hourly_status_counts", interval)
    return table.read()
