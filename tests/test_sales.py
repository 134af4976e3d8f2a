"""Tests for the purchase ledger and sales reports against known expected results."""

import re

import pytest
from pyspark.sql import functions as F
from stallbook.operators import keyed
from stallbook.plans import analyst, sales
from stallbook.sources.outputs import Outputs
from tests.builders import add_file, item, order
from tests.comparison import (
    assert_matches_specification,
    assert_same_rows,
    list_data_files,
)

BOUNDARY_DAYS = ["07-31", "08-01", "08-09", "08-10", "09-03", "09-04"]


@pytest.mark.parametrize(
    ("legacy_boundary", "open_days"),
    [(False, ["08-01", "08-09", "08-10", "09-03"]), (True, ["08-10", "09-03"])],
)
def test_ledger_includes_undelivered_orders_only_in_open_period(
    spark, market, legacy_boundary, open_days
):
    orders = [
        order(f"{status} {day}", f"2018-{day} 23:59:59", status)
        for day in BOUNDARY_DAYS
        for status in ("delivered", "shipped")
    ]
    source_dir = market(shop_orders=[*orders, order("undated", None)])
    ledger_df = sales.purchase_ledger(
        spark, source_dir, legacy_boundary=legacy_boundary
    )
    assert sorted(row.order_id for row in ledger_df.collect()) == [
        *(f"delivered {day}" for day in BOUNDARY_DAYS[:-1]),
        *(f"shipped {day}" for day in open_days),
    ]


def test_null_amounts_default_to_zero_only_in_open_period(spark, market):
    source_dir = market(
        shop_orders=[
            order("old", "2018-01-02 03:04:05.678"),
            order("new", "2018-08-20"),
        ]
    )
    ledger_df = sales.purchase_ledger(spark, source_dir)
    assert_same_rows(
        ledger_df.select(
            "pur_year", "pur_month", "pur_day", "pur_time", "refym", "price2"
        ).collect(),
        [
            ("2018", "01", "02", "03:04:05", "201801", None),
            ("2018", "08", "20", "00:00:00", "201808", 0.0),
        ],
    )


def test_summary_keeps_only_groups_with_revenue(spark, market):
    prices_by_seller = {
        "none": [None],
        "free": ["0"],
        "refunded": ["0.1", "0.2", "-0.3"],
        "paid": ["5"],
    }
    items = [
        item("o", seller=seller, price=p)
        for seller, prices in prices_by_seller.items()
        for p in prices
    ]
    summary_df = sales.seller_monthly_sales(
        spark, market(shop_orders=[order("o")], order_items=items)
    )
    assert_same_rows(
        summary_df.select(
            "seller_id", "id", "cnt_cust", "amt_1", "amt_2", "unit_amt"
        ).collect(),
        [("paid", "CHK", 0, 5.0, 6.0, None)],
    )


def test_summary_counts_unique_customers_and_maps_state_and_category_names(
    spark, market
):
    kitchen_code = "portateis_cozinha_e_preparadores_de_alimentos"
    codes = ["pc_gamer", kitchen_code, "livros", "unlisted"]
    source_dir = market(
        shop_orders=[order("o1", customer="c1"), order("o2", customer="c2")],
        shop_customers=[
            ("c1", "same person", None, None),
            ("c2", "same person", None, None),
        ],
        order_items=[
            item(o, n, code) for o in ("o1", "o2") for n, code in enumerate(codes)
        ],
        products=[(code, code, None) for code in codes],
        category_translation=[("livros", "books")],
        sellers=[("s", None, "santos", "SP")],
    )
    summary_df = sales.seller_monthly_sales(spark, source_dir)
    actual_df = summary_df.select(
        "product_category_name_english", "id", "cnt_order", "unit_amt"
    )
    names = ["pc_gamer", "kitchen portals and food preparators", "books", None]
    assert_same_rows(
        actual_df.collect(), [(name, "Sao Paulo", 2, 20.0) for name in names]
    )


def test_reruns_are_idempotent_and_keep_plain_parquet_at_fixed_paths(
    spark, small_dir, output_dir
):
    first_run_rows = sales.seller_monthly_sales(spark, small_dir, output_dir).collect()
    ledger_count = spark.sql("SELECT * FROM PURCHASE_LEDGER").count()
    initial_files = list_data_files(output_dir)
    for _ in range(2):
        assert_same_rows(
            sales.seller_monthly_sales(spark, small_dir, output_dir).collect(),
            first_run_rows,
        )
    assert spark.read.parquet(f"{output_dir}/purchase_ledger").count() == ledger_count
    assert spark.read.parquet(f"{output_dir}/seller_monthly_sales").count() == len(
        first_run_rows
    )
    assert list_data_files(output_dir) == initial_files


@pytest.mark.parametrize(
    ("start", "cutoff"),
    [("201801", "20180215"), ("201809", "20181020"), ("201808", "20180903")],
)
def test_two_publications_in_one_run_match_two_full_runs(
    spark, market, tmp_path, start, cutoff
):
    days = [
        "2017-12-31",
        "2018-02-15",
        "2018-02-16",
        "2018-08-01",
        "2018-09-04",
        "2018-10-01",
    ]
    statuses = ["delivered", "shipped", None]
    orders = [
        order(f"{day} {status}", day, status)
        for day in (*days, None)
        for status in statuses
    ]
    priced_items = [item(order_id) for order_id, *_ in orders]
    unpriced_items = [
        item(order_id, 2, seller=None, price=None, freight=None)
        for order_id, *_ in orders
    ]
    source_dir = market(
        shop_orders=[*orders, orders[3], order("itemless", "2018-02-01")],
        order_items=[*priced_items, *priced_items, *unpriced_items],
    )

    def publish_and_collect(target_dir: str) -> list[list]:
        changes_df = sales.sales_publication_changes(
            spark,
            source_dir,
            target_dir,
            first_start_month=start,
            first_cutoff_day=cutoff,
        )
        stored_dfs = map(
            Outputs(spark, target_dir).read, ["purchase_ledger", "seller_monthly_sales"]
        )
        return [
            df.collect()
            for df in (changes_df, spark.table("purchase_ledger"), *stored_dfs)
        ]

    single_run_dir = str(tmp_path / "together")
    separate_runs_dir = str(tmp_path / "apart")
    sales.seller_monthly_sales(
        spark, source_dir, separate_runs_dir, start_month=start, cutoff_day=cutoff
    )
    for actual, expected in zip(
        publish_and_collect(single_run_dir), publish_and_collect(separate_runs_dir)
    ):
        assert_same_rows(actual, expected)


def test_later_publication_includes_late_arriving_rows_for_closed_month(
    spark, market, output_dir
):
    source_dir = market(shop_orders=[order("o", "2018-01-15")], order_items=[item("o")])
    assert (
        sales.sales_publication_changes(spark, source_dir, output_dir).collect() == []
    )
    add_file(source_dir, "order_items", [item("o", 2)])
    changes_df = sales.sales_publication_changes(
        spark, source_dir, output_dir, cutoff_day="20180904"
    )
    assert changes_df.select("refym", "old_amt_1", "amt_1").collect() == [
        ("201801", 10.0, 20.0)
    ]


def test_month_to_date_clamps_to_end_of_shorter_prior_month(spark, market):
    days = ["2018-01-31", "2018-02-28", "2018-03-01", "2018-03-31", "2018-04-01"]
    source_dir = market(
        shop_orders=[order(d, d) for d in days], order_items=map(item, days)
    )
    (row,) = sales.seller_month_to_date(
        spark, source_dir, cutoff_day="20180331"
    ).collect()
    assert (row.mtd_orders, row.prior_orders, row.amount_ratio) == (2, 1, 2.0)


def test_every_cube_level_sums_to_ledger_total(spark, small_dir):
    (total,) = sales.purchase_ledger(spark, small_dir).agg(F.sum("price")).first()
    level_totals_df = (
        sales.sales_cube(spark, small_dir).groupBy("rolled_up").sum("amount")
    )
    assert_same_rows(level_totals_df.collect(), [(level, total) for level in range(8)])


@pytest.mark.parametrize(("n_orders", "tasks"), [(125, "10"), (250, "20")])
def test_cube_partition_count_scales_with_row_count(
    spark, market, plan_of, monkeypatch, n_orders, tasks
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    order_ids = [str(n) for n in range(n_orders)]
    source_dir = market(
        shop_orders=[
            order(order_id, f"2018-0{len(order_id)}-15", customer=order_id)
            for order_id in order_ids
        ],
        order_items=[item(order_id, seller=order_id[0]) for order_id in order_ids],
        shop_customers=[(order_id, order_id[-1], None, None) for order_id in order_ids],
    )
    cube_df = sales.sales_cube(spark, source_dir)
    assert_matches_specification(cube_df, "sales_cube", source_dir)
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_of(cube_df)) == [tasks] * 3


def test_price_position_compares_against_other_sellers_only(spark, market):
    prices = [
        ("a", "10"),
        ("a", "20"),
        ("a", None),
        ("b", "30"),
        ("c", "60"),
        ("gift", "0"),
    ]
    items = [
        item("o", n, seller=seller, price=price)
        for n, (seller, price) in enumerate(prices)
    ]
    source_dir = market(
        shop_orders=[order("o")], order_items=[*items, item("o", 9, "unrivalled")]
    )
    assert_same_rows(
        sales.seller_price_position(spark, source_dir)
        .drop("refym", "product_id")
        .collect(),
        [
            ("a", 2, 15.0, 2, 45.0, 1 / 3),
            ("b", 1, 30.0, 2, 30.0, 1.0),
            ("c", 1, 60.0, 2, 20.0, 3.0),
        ],
    )


def test_run_sql_can_query_stored_outputs(spark, market, output_dir):
    source_dir = market(shop_orders=[order("o")], order_items=[item("o")])
    sales.seller_monthly_sales(spark, source_dir, output_dir)
    statement = "SELECT price, amt_2 FROM seller_monthly_sales JOIN purchase_ledger USING (refym)"
    result_df = analyst.run_sql(
        spark.newSession(), source_dir, statement=statement, stored_in=output_dir
    )
    assert result_df.collect() == [(10, 11)]


def test_run_sql_resolves_sources_case_insensitively_and_binds_date_parameters(
    spark, market
):
    source_dir = market(
        shop_orders=[order("in", "2019-02-10 23:00"), order("out", "2019-02-11")]
    )
    result_df = analyst.run_sql(
        spark,
        source_dir,
        statement="""SELECT ORDER_ID FROM Shop_ORDERS
                     WHERE date(order_purchase_timestamp) BETWEEN :period_start AND :cutoff_day""",
        cutoff_day="20190210",
        start_month="201902",
    )
    assert result_df.collect() == [("in",)]
