"""Incremental updates of stored tables from the order change feed.

The tables are partitioned by purchase month, and changes cluster in recent months, so a merge
rewrites only a few partitions. It commits at the very end: until then readers see the previous
version of the table, and an interrupted merge can safely be rerun.

The orders table can consume the feed in batches. The ledger and the delivery summary rebuild
rows from the export, so they need all the changes since that export. They keep a log of the
updates already applied, and process only the pending ones.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.columns import PURCHASED_AT
from stallbook.functions.calendar import month_key, is_in_date_range
from stallbook.functions.money import cast_decimals_to_double
from stallbook.operators import changes
from stallbook.operators.delivery import seller_monthly_delivery
from stallbook.operators.geolocation import CityRule, zip_centroids
from stallbook.operators.keyed import join_aggregated
from stallbook.operators.orders import filter_delivered, with_items
from stallbook.period import (
    DEFAULT_CUTOFF_DAY,
    DEFAULT_START_MONTH,
    ReportingPeriod,
    month_end,
    parse_month,
)
from stallbook.plans.delivery import (
    centroids_table,
    build_deliveries,
    city_rule_metadata,
    summary_table,
)
from stallbook.plans.sales import LEDGER_SOURCES, build_ledger, ledger_table
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged
from stallbook.sources.stored import StoredTable


class ChangeFeed(NamedTuple):
    """Each order's latest update with an ``is_pending`` flag, and metadata a merge must write."""

    latest: DataFrame
    note: dict

    @property
    def pending(self) -> DataFrame:
        """The latest updates that have not yet been applied to the table."""
        return self.latest.filter("is_pending")


@contextmanager
def _open_change_feed(
    table: StoredTable, merged: StoredTable, sources: Sources
) -> Iterator[ChangeFeed]:
    """Yield the feed for one merge into ``table``, then log the applied update IDs in ``merged``.

    The log is valid only while both tables' metadata has the same series ID; a full rebuild
    invalidates it. If the job stops between the two writes, the same updates are simply reapplied.
    """
    metadata = {"series": table.note().get("series") or uuid4().hex}
    is_same_series = merged.note() == metadata
    applied_ids = (
        merged.read()
        if is_same_series
        else sources.updates.select("update_id").limit(0)
    )
    latest = changes.get_latest_updates(sources.updates)
    flagged = latest.join(
        applied_ids.withColumn("is_pending", F.lit(False)), "update_id", "left"
    )
    with staged(table.spark, flagged.fillna(True, ["is_pending"])) as updates:
        feed = ChangeFeed(updates, metadata)
        yield feed
        write_log = merged.append if is_same_series else merged.write
        write_log(feed.pending.select("update_id"), metadata)


def purchased_in(months: Collection[str | None]) -> Column:
    """Return a predicate for orders purchased in ``months``, using ranges for data skipping."""
    month_starts = map(parse_month, sorted(filter(None, months)))
    null_filter = F.col(PURCHASED_AT).isNull() if None in months else F.lit(False)
    return reduce(
        or_,
        (
            is_in_date_range(PURCHASED_AT, start, month_end(start))
            for start in month_starts
        ),
        null_filter,
    )


def orders_table(outputs: Outputs) -> StoredTable:
    """Return the table of orders in their latest state, partitioned by month."""
    return outputs.table("orders", partition_by="refym")


def orders_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the orders table, initialising it from the export if missing."""
    sources = Sources(spark, source_dir)
    table = orders_table(Outputs(spark, output_dir))
    sources.verify("order_updates")
    if not table.exists():
        sources.verify("shop_orders")
        table.write(_with_month(changes.as_baseline_updates(sources.orders)))
    merge_orders(table, sources.updates)
    return table.read().drop("refym")


def merge_orders(table: StoredTable, updates: DataFrame) -> None:
    """Upsert a batch of updates, keeping the latest version of each order.

    Batches may repeat or arrive out of order. Updates that are no newer than the stored row are
    ignored, so a replay rewrites no partitions.
    """
    stored = table.read()
    with staged(
        table.spark, _with_month(changes.get_latest_updates(updates))
    ) as latest:
        existing = stored.join(latest, "order_id", "left_semi").select(
            "order_id",
            F.struct(*changes.SEQUENCE_COLUMNS).alias("held"),
            F.col("refym").alias("old_month"),
        )
        is_newer = F.col("held").isNull() | (
            F.struct(*changes.SEQUENCE_COLUMNS) > F.col("held")
        )
        with staged(
            table.spark, latest.join(existing, "order_id", "left").filter(is_newer)
        ) as upserts:
            old_months = upserts.filter(F.col("held").isNotNull()).select("old_month")
            affected_months = _collect_months(upserts.select("refym").union(old_months))
            unchanged = stored.filter(_in_months(affected_months)).join(
                upserts, "order_id", "left_anti"
            )
            table.replace_partitions(
                unchanged.unionByName(upserts.select(*stored.columns)), affected_months
            )


def ledger_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = "20181003",
    start_month: str = "201809",
    first_cutoff_day: str = DEFAULT_CUTOFF_DAY,
    first_start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Incrementally refresh the stored ledger for a new period and the latest order states.

    If the ledger doesn't exist yet, it is first built from the export for the initial period.
    """
    period = ReportingPeriod.parse(cutoff_day, start_month)
    initial_period = ReportingPeriod.parse(first_cutoff_day, first_start_month)
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    sources.verify(*LEDGER_SOURCES, "order_updates")
    table = ledger_table(outputs)
    if not table.exists():
        table.write(
            build_ledger(sources, sources.orders, initial_period),
            initial_period.as_note(),
        )
    with _open_change_feed(
        table, outputs.table("merged_updates/purchase_ledger"), sources
    ) as feed:
        roll_ledger_forward(table, sources, feed, period)
    return cast_decimals_to_double(table.read())


def roll_ledger_forward(
    table: StoredTable, sources: Sources, feed: ChangeFeed, period: ReportingPeriod
) -> None:
    """Rewrite the month partitions affected by the change to ``period`` or by pending updates.

    Months affected by the period change are fully rebuilt. In the other affected months, only the
    updated orders are recomputed.
    """
    stored = table.read()
    rebuild_months = period.months_changed_from(ReportingPeriod.from_note(table.note()))
    old_months = stored.join(feed.pending, "order_id", "left_semi").select("refym")
    new_months = feed.pending.filter(period.is_reported()).select(
        month_key(PURCHASED_AT)
    )
    updated_months = _collect_months(old_months.union(new_months))
    in_rebuild_months = purchased_in(rebuild_months)
    exported = sources.orders.filter(in_rebuild_months).join(
        feed.latest, "order_id", "left_anti"
    )
    changed = feed.latest.filter(F.col("is_pending") | in_rebuild_months).select(
        *exported.columns
    )
    affected_months = updated_months | rebuild_months
    rebuilt = (
        build_ledger(sources, exported.union(changed), period)
        if affected_months
        else stored.limit(0)
    )
    unchanged = stored.filter(_in_months(updated_months - rebuild_months)).join(
        feed.pending, "order_id", "left_anti"
    )
    table.replace_partitions(
        unchanged.unionByName(rebuilt), affected_months, period.as_note() | feed.note
    )


def delivery_summary_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the delivery summary, initialising it from the export if missing.

    The merge uses the city rule and the centroids that the stored summary was built with.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    sources.verify(
        "shop_orders", "order_updates", "order_items", "sellers", "shop_customers"
    )
    table = summary_table(outputs)
    if not table.exists():
        sources.verify("geolocation")
        centroids = centroids_table(outputs, CityRule.FIRST).write(
            zip_centroids(sources.points)
        )
        deliveries = build_deliveries(sources, sources.orders, sources.items, centroids)
        with staged(spark, deliveries) as staged_deliveries:
            table.write(
                seller_monthly_delivery(staged_deliveries),
                city_rule_metadata(CityRule.FIRST),
            )
    with _open_change_feed(
        table, outputs.table("merged_updates/seller_monthly_delivery"), sources
    ) as feed:
        merge_delivery_summary(outputs, sources, feed)
    return cast_decimals_to_double(table.read())


def merge_delivery_summary(
    outputs: Outputs, sources: Sources, feed: ChangeFeed
) -> None:
    """Recompute the seller-month groups that an order with a pending update enters or leaves.

    Distinct counts can't be updated incrementally, so those groups are re-aggregated from all their
    orders. Every delivered version of such an order marks its groups as affected, since an earlier
    merge may have stored that version.
    """
    table = summary_table(outputs)
    rule = CityRule(table.note()["city_rule"])
    centroids = centroids_table(outputs, rule).read()
    group_keys = ["refym", "seller_id"]
    state_columns = ["order_id", "order_status", PURCHASED_AT]
    delivered_versions = filter_delivered(
        sources.orders.select(*state_columns).union(
            sources.updates.select(*state_columns)
        )
    )
    affected_versions = _with_month(
        delivered_versions.join(feed.pending, "order_id", "left_semi")
    )
    with staged(
        table.spark, affected_versions.select("order_id", "refym").distinct()
    ) as order_months:
        affected_months = _collect_months(order_months.select("refym"))
        orders = filter_delivered(changes.upsert_orders(sources.orders, feed.latest))
        orders = orders.filter(purchased_in(affected_months))
        order_ids = orders.select("order_id").union(order_months.select("order_id"))
        required_items = sources.items.join(order_ids, "order_id", "left_semi").filter(
            F.lit(bool(affected_months))
        )
        with staged(table.spark, required_items) as items:
            affected_groups = (
                with_items(order_months, items).select(*group_keys).distinct()
            )
            deliveries = build_deliveries(sources, orders, items, centroids)
            unchanged = join_aggregated(
                table.read().filter(_in_months(affected_months)),
                affected_groups,
                group_keys,
                "left_anti",
            )
            with staged(
                table.spark,
                join_aggregated(deliveries, affected_groups, group_keys, "left_semi"),
            ) as staged_deliveries:
                merged = unchanged.unionByName(
                    seller_monthly_delivery(staged_deliveries)
                )
                table.replace_partitions(
                    merged, affected_months, city_rule_metadata(rule) | feed.note
                )


def order_status_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validity interval of each order status in the change feed (SCD Type 2)."""
    history = changes.order_status_history(Sources(spark, source_dir).updates)
    return Outputs(spark, output_dir).table("order_status_history").write(history)


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("refym", month_key(PURCHASED_AT))


def _collect_months(months_df: DataFrame) -> set[str | None]:
    """Collect the distinct months of a single-column DataFrame (at most twelve values per year)."""
    return {month for (month,) in months_df.distinct().collect()}


def _in_months(months: Collection[str | None]) -> Column:
    matches_month = F.col("refym").isin(sorted(filter(None, months)))
    return matches_month | F.col("refym").isNull() if None in months else matches_month
