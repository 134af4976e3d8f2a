"""Warnings for open orders that have been idle for more than a week.

A late update can fall within any earlier idle period, but an order's full history isn't needed.
Updates are bucketed by week. A gap longer than a week must run from the last update of one week to
the first of a later one, so only those two are kept per order and week. As min and max aggregates,
they are also unaffected by duplicate updates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.functions.calendar import SECONDS_PER_HOUR, seconds_between
from stallbook.functions.status import is_delivered, is_unfulfillable
from stallbook.operators.changes import SEQUENCE_COLUMNS
from stallbook.sources.batches import is_replayed_batch
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged
from stallbook.streaming.running import run_stream

INACTIVITY_DAYS = 7

_IDLE_PERIOD_SCHEMA = (
    "update_id bigint, order_id string, order_status string, "
    "stalled_since timestamp_ntz, resumed_at timestamp_ntz"
)
_WARNING_SCHEMA = f"{_IDLE_PERIOD_SCHEMA}, silent_hours bigint"


def weekly_activity(updates: DataFrame) -> DataFrame:
    """Return the first update time and the last update for each order and week."""
    week = F.floor(F.unix_date(F.to_date("changed_at")) / INACTIVITY_DAYS)
    return updates.groupBy("order_id", week.alias("week")).agg(
        F.min("changed_at").alias("first_changed_at"),
        F.max(F.struct(*SEQUENCE_COLUMNS, "order_status")).alias("last"),
    )


def open_order_idle_periods(activity: DataFrame) -> DataFrame:
    """Return each week's last update, if it left the order open, with the next update's time."""
    next_change = F.lead("first_changed_at").over(
        Window.partitionBy("order_id").orderBy("week")
    )
    return activity.select(
        "last.update_id",
        "order_id",
        "last.order_status",
        F.col("last.changed_at").alias("stalled_since"),
        next_change.alias("resumed_at"),
    ).filter(~is_delivered() & ~is_unfulfillable())


def filter_long_idle_periods(idle_periods: DataFrame, as_of: Column) -> DataFrame:
    """Return idle periods longer than ``INACTIVITY_DAYS`` at ``as_of``, with their duration."""
    idle_seconds = seconds_between("stalled_since", "until")
    return (
        idle_periods.withColumn("until", F.coalesce("resumed_at", as_of))
        .filter(idle_seconds > INACTIVITY_DAYS * 24 * SECONDS_PER_HOUR)
        .withColumn(
            "silent_hours", F.floor(idle_seconds / SECONDS_PER_HOUR).cast("long")
        )
        .drop("until")
    )


class StalledOrderMonitor:
    """Maintains stalled order warnings as of the latest event time seen in the feed.

    Each batch recomputes the warnings for its orders and updates the duration of open warnings.
    A closed warning is rewritten only if another update arrives for its order.
    """

    def __init__(self, outputs: Outputs, activity_schema: StructType):
        table = outputs.keyed_table
        self.activity = table(
            "stalled_orders_activity", ["order_id", "week"], activity_schema
        )
        self.ongoing = table(
            "stalled_orders_ongoing", ["order_id"], _IDLE_PERIOD_SCHEMA
        )
        self.warnings = table(
            "stalled_orders", ["order_id", "update_id"], _WARNING_SCHEMA
        )
        self._spark = outputs.spark

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of ``weekly_activity``. Warnings commit last, so a failure loses none."""
        with staged(self._spark, batch_df) as updates:
            if is_replayed_batch(self.warnings, batch_id):
                return
            self.activity.upsert(updates, batch_id)
            previous_as_of = F.lit(self.warnings.note().get("clock")).cast(
                "timestamp_ntz"
            )
            (as_of,) = updates.agg(
                F.greatest(F.max("last.changed_at"), previous_as_of).cast("string")
            ).first()
            orders = updates.select("order_id").distinct()
            with staged(
                self._spark, open_order_idle_periods(self.activity.read(orders))
            ) as recomputed:
                is_ongoing = F.col("resumed_at").isNull()
                ongoing_updates = orders.join(
                    recomputed.filter(is_ongoing), "order_id", "left"
                )
                self.ongoing.upsert(
                    ongoing_updates, batch_id, remove_if=F.col("update_id").isNull()
                )
                idle_periods = recomputed.filter(~is_ongoing).unionByName(
                    self.ongoing.read()
                )
                self._warn(idle_periods, orders, as_of, batch_id)

    def _warn(
        self,
        idle_periods: DataFrame,
        orders: DataFrame,
        as_of: str | None,
        batch_id: int,
    ) -> None:
        stalled = filter_long_idle_periods(
            idle_periods, F.lit(as_of).cast("timestamp_ntz")
        )
        existing_keys = self.warnings.read(orders).select("order_id", "update_id")
        stale_keys = existing_keys.join(stalled, existing_keys.columns, "left_anti")
        changes = stalled.unionByName(stale_keys, allowMissingColumns=True)
        self.warnings.upsert(
            changes, batch_id, F.col("silent_hours").isNull(), {"clock": as_of}
        )


def stream_stalled_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain warnings for open orders idle for over a week, closing them when activity resumes."""
    outputs = Outputs(spark, output_dir)
    activity = weekly_activity(
        Sources(spark, source_dir).stream("order_updates", files_per_batch)
    )
    monitor = StalledOrderMonitor(outputs, activity.schema)
    writer = activity.writeStream.outputMode("update").foreachBatch(monitor.apply)
    run_stream(writer, outputs, "stalled_orders", interval)
    return monitor.warnings.read()
