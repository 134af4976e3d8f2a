"""Tests for full and incremental refreshes: partition rewrites, idempotency and failure recovery."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallbook.jobs import JOBS
from stallbook.operators.geolocation import CityRule
from stallbook.period import PeriodError
from stallbook.plans import delivery, incremental
from stallbook.plans.refresh import full_refresh
from stallbook.sources.catalog import SourceError, Sources
from stallbook.sources.outputs import Outputs
from tests.builders import add_file, item, order, read_sources, update
from tests.comparison import (
    assert_matches_specification,
    assert_same_rows,
    list_data_files,
)


def _list_committed_versions(output_dir: str) -> list[str]:
    history = Path(output_dir, "_history")
    return sorted(
        str(path.parent.relative_to(history)) for path in history.glob("*/v*/*.json")
    )


@pytest.mark.parametrize(
    ("prices", "amount"), [([None], None), ([None, "0.1", "0.2", "-0.3"], 0)]
)
def test_report_counts_duplicates_and_distinguishes_null_from_zero(
    spark, market, prices, amount
):
    items = [
        item("o", n, seller=price, price=price) for n, price in enumerate(prices)
    ] * 2
    source_dir = market(
        shop_orders=[order("o"), order("undated", None)], order_items=items
    )
    report = {
        name: metrics for name, *metrics in full_refresh(spark, source_dir).collect()
    }
    assert report["purchase_ledger"] == [len(items), amount]
    assert report["delivery_distance_export"] == [len(items) + 1, amount]


def test_refresh_writes_nothing_if_parameters_or_sources_are_invalid(
    spark, market, output_dir
):
    source_dir = market()
    with pytest.raises(PeriodError):
        full_refresh(spark, source_dir, output_dir, cutoff_day="20180931")
    incomplete_sellers = pa.table({"seller_id": ["s"]})
    pq.write_table(
        incomplete_sellers, f"{source_dir}/sellers.parquet/part-0000.parquet"
    )
    with pytest.raises(SourceError, match="seller_city"):
        full_refresh(spark, source_dir, output_dir)
    assert not Path(output_dir).exists()


def test_merge_orders_handles_out_of_order_and_replayed_batches(
    spark, market, odd_dir, output_dir
):
    tables = read_sources(odd_dir)
    incremental.orders_upsert(
        spark, market(shop_orders=tables["shop_orders"]), output_dir
    )
    table = incremental.orders_table(Outputs(spark, output_dir))
    updates = random.Random(0).sample(
        tables["order_updates"], len(tables["order_updates"])
    )
    for batch in (updates[2::3], updates[0::3], updates[1::3], updates[2::3]):
        incremental.merge_orders(
            table, Sources(spark, market(order_updates=batch)).updates
        )
    assert_matches_specification(table.read().drop("refym"), "orders_upsert", odd_dir)


@pytest.fixture
def changing_market(market) -> str:
    """Create sources whose updates cancel February's only order and move a March order to April.

    January is unaffected.
    """
    months = {"jan": "01", "feb": "02", "mar": "03", "stays": "03"}
    orders = [order(name, f"2018-{month}-15") for name, month in months.items()]
    return market(
        shop_orders=[
            *orders,
            order("open", "2018-08-15", "shipped"),
            order("undated", None),
        ],
        order_items=[item(name) for name in (*months, "open", "new")],
        order_updates=[
            update(1, order("feb", "2018-02-15", "canceled"), "2018-09-20"),
            update(2, order("mar", "2018-04-15"), "2018-09-20"),
            update(3, order("new", "2018-10-01"), "2018-10-02"),
            update(4, order("new undated", None), "2018-10-02"),
        ],
    )


MERGE_JOBS = [
    ("orders_upsert", "orders"),
    ("ledger_incremental_refresh", "purchase_ledger"),
    ("delivery_summary_upsert", "seller_monthly_delivery"),
]


@pytest.mark.parametrize(("name", "output"), MERGE_JOBS)
def test_merge_recovers_from_failure_rewrites_only_affected_partitions_and_is_idempotent(
    spark, changing_market, output_dir, stop_before_publishing, name, output
):
    table = Outputs(spark, output_dir).table(output)
    stop_before_publishing(output, after=1)
    with pytest.raises(InterruptedError):
        JOBS[name](spark, changing_market, output_dir)
    assert table.read().filter("refym IN ('201802', '201804')").select(
        "refym"
    ).collect() == [("201802",)]
    january_files = list_data_files(f"{table.root}/refym=201801")
    assert_matches_specification(
        JOBS[name](spark, changing_market, output_dir), name, changing_market
    )
    assert list_data_files(f"{table.root}/refym=201801") == january_files != set()

    files_before_replay = list_data_files(table.root)
    assert_matches_specification(
        JOBS[name](spark, changing_market, output_dir), name, changing_market
    )
    assert list_data_files(table.root) == files_before_replay


@pytest.mark.parametrize("name", [name for name, _ in MERGE_JOBS])
def test_later_merge_supersedes_earlier_update(
    spark, changing_market, output_dir, name
):
    JOBS[name](spark, changing_market, output_dir)
    later_update = update(5, order("mar", "2018-05-15"), "2018-10-03")
    add_file(changing_market, "order_updates", [later_update])
    assert_matches_specification(
        JOBS[name](spark, changing_market, output_dir), name, changing_market
    )


@pytest.mark.parametrize(("name", "rebuild"), MERGE_JOBS[1:])
def test_merge_reapplies_all_updates_after_rebuild(
    spark, changing_market, output_dir, name, rebuild
):
    JOBS[name](spark, changing_market, output_dir)
    JOBS[rebuild](spark, changing_market, output_dir)
    assert_matches_specification(
        JOBS[name](spark, changing_market, output_dir), name, changing_market
    )


@pytest.mark.parametrize(("name", "build"), MERGE_JOBS[1:])
def test_merge_scans_items_once_skips_geolocation_and_pushes_down_order_time_filter(
    spark, changing_market, output_dir, written_plans, name, build
):
    JOBS[build](spark, changing_market, output_dir)
    written_plans.clear()
    JOBS[name](spark, changing_market, output_dir)
    plans = "".join(written_plans)
    assert plans.count("order_items.parquet") == 1
    assert "geolocation.parquet" not in plans
    assert re.search(
        r"shop_orders.*PushedFilters.*GreaterThanOrEqual\(order_purchase_time", plans
    )


def test_merge_preserves_city_rule_of_stored_summary(
    spark, market, small_dir, output_dir
):
    delivery.seller_monthly_delivery(
        spark, small_dir, output_dir, city_rule=CityRule.MODAL
    )
    merged_df = incremental.delivery_summary_upsert(spark, small_dir, output_dir)
    orders = [row[:8] for row in incremental.orders_upsert(spark, small_dir).collect()]
    updated_dir = market(**read_sources(small_dir) | {"shop_orders": orders})
    rebuilt_df = delivery.seller_monthly_delivery(
        spark, updated_dir, city_rule=CityRule.MODAL
    )
    assert_same_rows(merged_df.collect(), rebuilt_df.collect())


@pytest.mark.parametrize("name", ["seller_monthly_delivery", "full_refresh"])
def test_delivery_summary_does_not_scan_csv_export(
    spark, changing_market, written_plans, name
):
    JOBS[name](spark, changing_market)
    (summary_plan,) = [plan for plan in written_plans if "dlv_time_km" in plan]
    assert "FileScan parquet" in summary_plan and "FileScan csv" not in summary_plan
