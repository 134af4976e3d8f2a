"""Apply the order change data capture (CDC) feed, where each update is a full order snapshot.

Updates may be late, duplicated or out of order. Results are unaffected because versions are
ordered only by ``changed_at`` and ``update_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.keyed import deduplicate_by_key
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.schemas import ORDER_COLUMNS

SEQUENCE_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order, with the order columns, update_id and changed_at."""
    versions = updates.select(*ORDER_COLUMNS, "update_id", "changed_at")
    return deduplicate_by_key(versions, ["order_id"], SEQUENCE_COLUMNS)


def upsert_orders(orders: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_updates`` into ``orders`` by order_id."""
    unchanged_orders = orders.join(latest_updates, "order_id", "left_anti")
    return unchanged_orders.unionByName(latest_updates.select(*orders.columns))


def as_baseline_updates(orders: DataFrame) -> DataFrame:
    """Convert exported orders to the ``get_latest_updates`` schema, sequenced before any update."""
    return orders.withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per order and status period, valid until the next."""
    status_updates = updates.select(
        "order_id", *SEQUENCE_COLUMNS, "order_status"
    ).distinct()
    next_status_differs = F.col("next").isNotNull() & ~F.col(
        "next.order_status"
    ).eqNullSafe(F.col("order_status"))
    period_no = (F.col("n_moves") - next_status_differs.cast("int") + 1).cast("int")
    return (
        OrderedGroups.of(status_updates, ["order_id"], SEQUENCE_COLUMNS)
        .with_next("next", "order_status", "changed_at")
        .with_running_sums(n_moves=next_status_differs.cast("int"))
        .rows()
        .groupBy("order_id", period_no.alias("period_no"), "order_status")
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.max(F.when(next_status_differs, F.col("next.changed_at"))).alias(
                "valid_to"
            ),
            F.bool_or(F.col("next").isNull()).alias("is_current"),
            F.count("*").alias("n_updates"),
        )
    )
