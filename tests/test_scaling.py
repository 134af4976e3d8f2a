"""Tests that query plans handle large tables, data skew and executor loss."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from stallbook.jobs import JOBS
from stallbook.operators import keyed
from stallbook.operators.keyed import join_aggregated
from stallbook.operators.ordered import OrderedGroups
from stallbook.operators.orders import shipments, summarise_items
from stallbook.period import ReportingPeriod
from stallbook.plans import delivery, refresh, sales
from stallbook.session import SKEWED_ORDERS
from stallbook.sources.catalog import Sources
from tests.builders import item, order, make_point
from tests.comparison import assert_matches_specification, assert_same_rows


@pytest.fixture
def skewed(spark, configure, as_if_large) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key; lower skew thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 500)
    df = spark.range(30_000, numPartitions=8)
    return df.select(key.alias("key"), F.xxhash64("id").alias("n"))


def test_join_aggregated_uses_skew_join_for_hot_key(skewed, plan_of):
    joined_df = join_aggregated(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("keep_itemless", [False, True])
def test_shipments_uses_skew_join_for_hot_order_id(
    spark, skewed, plan_of, configure, keep_itemless
):
    configure({SKEWED_ORDERS: "true"})
    items_df = skewed.select(
        F.coalesce("key", F.lit(-1)).alias("order_id"),
        (F.col("n") % 3).alias("seller_id"),
        (F.col("n") % 100).alias("price"),
        (F.col("n") % 10).alias("freight_value"),
        F.col("n").alias("shipping_limit_date"),
    )
    shipments_df = shipments(
        spark.range(-1, 500).toDF("order_id").repartition(3), items_df, keep_itemless
    )
    shipments_df.collect()
    assert "skew=true" in plan_of(shipments_df)


def test_ordered_groups_splits_skewed_group_and_matches_window_functions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], [F.desc("n")])
    max_slice_rows = (
        groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 30_000 / 10

    value = F.col("n") % 1000
    ordered_window = Window.partitionBy("key").orderBy(F.desc("n"))
    expected_df = skewed.select(
        "*",
        F.lead(F.struct("n")).over(ordered_window),
        F.sum(value).over(ordered_window),
        F.sum(value).over(Window.partitionBy("key")),
    )
    actual_df = groups.with_next("next", "n").with_running_sums(so_far=value).rows()
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_ledger_pushes_down_filters_and_prunes_columns(
    spark, small_dir, as_if_large, plan_of
):
    sources = Sources(spark, small_dir)
    plan = plan_of(sales.build_ledger(sources, sources.orders, ReportingPeriod.parse()))
    assert plan.count("FileScan") == 6
    assert re.search(
        r"shop_orders\.parquet.*GreaterThanOrEqual\(order_purchase_t", plan
    )
    assert "order_approved_at" not in plan and "shipping_limit_date" not in plan
    assert "Broadcast" not in plan


def test_refresh_counts_ledger_and_delivery_rows_once_each(
    spark, market, output_dir, written_plans, collected_plans
):
    source_dir = market(shop_orders=[order("o")], order_items=[item("o")])
    refresh.full_refresh(spark, source_dir, output_dir).collect()
    plans = "".join(written_plans + collected_plans)
    # The ledger is scanned a second time to build its summary.
    assert plans.count("/purchase_ledger]") == 2
    assert plans.count("/delivery_distance_export]") == 1
    # Category translations are joined to the staged order lines once each for the ledger,
    # the export and the delivery summary.
    assert len(re.findall(r"FileScan parquet.*category_translation", plans)) == 3


def test_second_publication_scans_only_months_that_differ_between_periods(
    spark, market, written_plans, collected_plans
):
    days = ["2018-01-15", "2018-07-15", "2018-09-01"]
    source_dir = market(
        shop_orders=[order(d, d) for d in days], order_items=map(item, days)
    )
    sales.sales_publication_changes(spark, source_dir)
    month_filter = r"refym#\d+ IN \(201807,201808,201809\)"
    for column in ("pur_time", "AS unit_amt"):
        plans = [plan for plan in written_plans if column in plan]
        pruned = [
            bool(re.search(rf"PartitionFilters: \[{month_filter}", plan))
            for plan in plans
        ]
        assert pruned == [False, True]
    assert len(re.findall(rf"DataFilters: \[{month_filter}", written_plans[-1])) == 2
    # Each summary counts its groups up front; no table is scanned to compare it with staged output.
    assert len(collected_plans) == 2


def test_summary_repartitions_skewed_group_and_keeps_counts_exact(
    skewed, plan_of, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 5000)
    order_id = F.pmod("n", F.lit(3000))
    items_df = skewed.select(
        "key",
        order_id.alias("order_id"),
        F.nullif(order_id % 700, F.lit(0)).alias("customer_unique_id"),
        (F.col("n") % 100).alias("price"),
    )
    expected_df = items_df.groupBy("key").agg(
        F.count_distinct("order_id"),
        F.count_distinct("customer_unique_id"),
        F.sum("price"),
    )
    summary_df = summarise_items(items_df, ["key"], ["price"])
    assert_same_rows(summary_df.collect(), expected_df.collect())
    assert re.search(
        r"hashpartitioning\(key\S+ customer_unique_id\S+ order_id", plan_of(summary_df)
    )


def test_shipments_shuffles_each_table_once(spark, small_dir, as_if_large, plan_of):
    sources = Sources(spark, small_dir)
    assert plan_of(shipments(sources.orders, sources.items)).count("Exchange") == 2


def test_delivery_plan_has_no_python_udfs_or_forced_broadcasts(
    spark, small_dir, as_if_large, plan_of
):
    plan = plan_of(delivery.delivery_by_distance_band(spark, small_dir))
    assert not re.search("Python|Broadcast|Cartesian", plan)
    assert plan.count("order_items.parquet") == 1


@pytest.mark.parametrize(
    "name", ["purchase_ledger", "delivery_fact", "order_fulfilment_funnel"]
)
def test_skewed_orders_setting_does_not_change_results(spark, odd_dir, configure, name):
    configure({SKEWED_ORDERS: "true"})
    assert_matches_specification(JOBS[name](spark, odd_dir), name, odd_dir)


def test_delivery_job_handles_skewed_seller_and_zip_keys_and_preserves_row_count(
    spark, market, skewed, plan_of
):
    ids = [sha256(bytes(str(n), "ascii")).hexdigest() for n in range(6000)]
    keys = [str(n % 500 * (n % 3 > 0)) for n in range(len(ids))]
    source_dir = market(
        shop_orders=[
            order(order_id, customer=order_id, arrived="2018-07-09") for order_id in ids
        ],
        order_items=[item(order_id, seller=key) for order_id, key in zip(ids, keys)],
        shop_customers=[
            (customer_id, customer_id, key, "SP") for customer_id, key in zip(ids, keys)
        ],
        sellers=[(key, key, "a", "SP") for key in set(keys)],
        geolocation=[
            make_point(key, "ab"[n % 2], -n / 1000) for n, key in enumerate(keys)
        ],
    )
    fact_df = delivery.delivery_fact(spark, source_dir)
    assert assert_matches_specification(fact_df, "delivery_fact", source_dir) == len(
        ids
    )
    skew_join_keys = re.findall(r"skew=true\) \[(\w+)", plan_of(fact_df))
    assert {"seller_id", "customer_zip_code_prefix", "seller_zip_code_prefix"} <= set(
        skew_join_keys
    )
    summary_df = delivery.seller_monthly_delivery(spark, source_dir)
    assert_matches_specification(summary_df, "seller_monthly_delivery", source_dir)


def test_top_sellers_applies_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(sales.top_sellers_by_category(spark, small_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["seller_late_streaks", "zip_city_clusters", "sales_cube"]
)
def test_results_can_be_recomputed_after_executor_loss(
    spark, odd_dir, as_if_large, name
):
    result_df = JOBS[name](spark, odd_dir)
    result_df.collect()
    context = spark.sparkContext._jsc
    context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        context.sc().env().executorId()
    )
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_specification(result_df, name, odd_dir)
