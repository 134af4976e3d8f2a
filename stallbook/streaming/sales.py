"""Monthly sales per seller and status, updated incrementally as orders change status.

Streaming aggregations don't support retractions, so each order's current group is stored, and
every batch subtracts the changed orders from their old groups and adds them to their new ones.
Amounts are decimals, so repeated adjustments accumulate no rounding error.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.columns import PURCHASED_AT
from stallbook.functions.calendar import month_key
from stallbook.functions.money import cast_decimals_to_double
from stallbook.operators.changes import SEQUENCE_COLUMNS
from stallbook.operators.keyed import deduplicate_by_key
from stallbook.sources.batches import is_replayed_batch
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged
from stallbook.streaming.items import lookup_seller_totals
from stallbook.streaming.running import run_stream

_GROUP_KEYS = ["refym", "seller_id", "order_status"]
_MEASURE_TYPES = {
    "n_orders": "bigint",
    "amount": "decimal(38,2)",
    "freight": "decimal(38,2)",
}
_SUMMARY_SCHEMA = ", ".join(
    f"{name} {_MEASURE_TYPES.get(name, 'string')}"
    for name in (*_GROUP_KEYS, *_MEASURE_TYPES)
)
_STATE_SCHEMA = "order_id string, changed_at timestamp_ntz, update_id bigint, refym string, order_status string"


def order_state_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or newer order states with sign 1, and the stored states they replace with -1."""
    versions = incoming.withColumn("sign", F.lit(1)).unionByName(
        stored.withColumn("sign", F.lit(-1))
    )
    max_sequence = {
        sign: F.max(F.when(F.col("sign") == sign, F.struct(*SEQUENCE_COLUMNS))).over(
            Window.partitionBy("order_id")
        )
        for sign in (1, -1)
    }
    is_newer = max_sequence[-1].isNull() | (max_sequence[1] > max_sequence[-1])
    return versions.withColumn("advances", is_newer).filter("advances").drop("advances")


def summary_deltas(state_deltas: DataFrame, seller_totals: DataFrame) -> DataFrame:
    """Aggregate the output of ``order_state_deltas`` into net changes per month, seller and status."""
    sign = F.col("sign")
    return (
        state_deltas.filter(F.col("refym").isNotNull())
        .join(seller_totals, "order_id")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(sign).alias("n_orders"),
            F.sum(sign * F.col("amount")).alias("amount"),
            F.sum(sign * F.col("freight")).alias("freight"),
        )
    )


class LiveSales:
    """Maintains the sales summary table and the order states it reflects."""

    def __init__(self, outputs: Outputs, sources: Sources):
        self.summary = outputs.keyed_table(
            "live_seller_sales", _GROUP_KEYS, _SUMMARY_SCHEMA
        )
        self.orders = outputs.keyed_table(
            "live_seller_sales_orders", ["order_id"], _STATE_SCHEMA
        )
        self._sellers = outputs.table("live_seller_sales_sellers")
        self._sources = sources

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of order updates.

        The summary is committed before the order states. After a failure between the two, the
        replayed batch computes the same deltas, skips the summary, and writes only the states.
        """
        if is_replayed_batch(self.orders, batch_id):
            return
        spark = self._sources.spark
        states = updates.select(
            "order_id",
            *SEQUENCE_COLUMNS,
            month_key(PURCHASED_AT).alias("refym"),
            "order_status",
        )
        with staged(
            spark, deduplicate_by_key(states, ["order_id"], SEQUENCE_COLUMNS)
        ) as latest:
            stored = self.orders.read(matching=latest.select("order_id"))
            with staged(spark, order_state_deltas(latest, stored)) as state_deltas:
                if not is_replayed_batch(self.summary, batch_id):
                    self._adjust_summary(state_deltas, batch_id)
                self.orders.upsert(
                    state_deltas.filter(F.col("sign") > 0).drop("sign"), batch_id
                )

    def _adjust_summary(self, state_deltas: DataFrame, batch_id: int) -> None:
        seller_totals = lookup_seller_totals(state_deltas, self._sources, self._sellers)
        sums = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in _MEASURE_TYPES.items()
        ]
        with staged(
            self._sources.spark, summary_deltas(state_deltas, seller_totals)
        ) as deltas:
            current = self.summary.read(matching=deltas.select(*_GROUP_KEYS))
            updated = current.unionByName(deltas).groupBy(*_GROUP_KEYS).agg(*sums)
            self.summary.upsert(updated, batch_id, remove_if=F.col("n_orders") == 0)


def stream_seller_monthly_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each seller's monthly order count, revenue and freight by latest order status."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    sales = LiveSales(outputs, sources)
    writer = sources.stream("order_updates", files_per_batch).writeStream.foreachBatch(
        sales.apply
    )
    run_stream(writer, outputs, "live_seller_sales", interval)
    return cast_decimals_to_double(sales.summary.read())
