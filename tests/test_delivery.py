"""Tests for distances, the delivery fact table and alerts against known expected values."""

import math
from datetime import date

import pytest

from stallbook.functions.geo import great_circle_km
from stallbook.plans import audits, delivery, notifications
from stallbook.sources.outputs import Outputs
from tests.builders import add_file, item, order, make_point
from tests.comparison import assert_same_rows


def test_great_circle_distances(spark):
    cases = {
        (45.7597, 4.8422, 48.8567, 2.3508): 392.2173,
        (-23.5, -46.6, -23.5, -46.6): 0.0,
        (0.0, 0.0, 0.0, 180.0): 20015.1144,
        (0.0, 179.5, 0.0, -179.5): 111.1951,
        (None, 0.0, 0.0, 0.0): None,
        (math.nan, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, 0.0, -math.inf): None,
    }
    pairs = spark.createDataFrame(list(cases), "a double, b double, c double, d double")
    distances = pairs.select(
        great_circle_km(*"abcd"), great_circle_km(*"cdab")
    ).collect()
    assert [forward for forward, _ in distances] == pytest.approx(
        list(cases.values()), abs=1e-4
    )
    assert [reverse for _, reverse in distances] == pytest.approx(
        [forward for forward, _ in distances]
    )


@pytest.fixture
def one_seller(market) -> str:
    timestamps = {
        "purchased": "2018-07-25 23:59",
        "approved": "2018-07-26 00:01",
        "handed_over": "2018-07-29",
        "arrived": "2018-08-01",
        "promised": "2018-08-05",
    }
    return market(
        shop_orders=[
            order(name, customer=name, **timestamps)
            for name in ("far", "near", "itemless")
        ],
        shop_customers=[("far", "u1", "02000", "SP"), ("near", "u2", "01000", "SP")],
        order_items=[
            item("far", limit="2018-07-28", freight="0"),
            item("near", limit="2018-07-28", freight="2"),
        ],
        sellers=[("s", "01000", "a", "SP")],
        geolocation=[
            make_point("01000", "a", 0.0, 0.0),
            make_point("02000", "a", 0.0, 0.5),
            make_point("02000", "a", 0.0, 1.5),
            *[make_point("02000", "b", 0.0, 2.0)] * 3,
        ],
    )


def test_lead_times_are_signed_calendar_days_and_geo_join_does_not_fan_out(
    spark, one_seller
):
    delivery.delivery_fact(spark, one_seller)
    columns = (
        "order_id, refym, carrier_dif, estimate_dif, reliabl_dif, dlv_time, cust_lng"
    )
    assert_same_rows(
        spark.sql(f"SELECT {columns} FROM delivery_fact").collect(),
        [
            ("far", "201807", 3, -4, 1, 7, 1.0),
            ("near", "201807", 3, -4, 1, 7, 0.0),
            ("itemless", "201807", 3, -4, None, 7, None),
        ],
    )


@pytest.mark.parametrize(
    ("city_rule", "km"), [("first", 111.19508), ("modal", 222.39016)]
)
def test_means_exclude_rows_with_zero_divisors(spark, one_seller, city_rule, km):
    summary = delivery.seller_monthly_delivery(spark, one_seller, city_rule=city_rule)
    (row,) = summary.where("seller_id = 's'").collect()
    assert (row.dlv_time_km, row.dlv_time_fv, row.cnt_ord) == pytest.approx(
        (7 / km, 3.5, 2)
    )


def test_city_rule_impact_reports_distances_for_both_rules(spark, one_seller):
    (row,) = audits.city_rule_impact(spark, one_seller).collect()
    assert (row.n_items, row.n_changed) == (2, 1)
    assert (row.first_mean_km, row.modal_mean_km) == pytest.approx(
        (111.19508 / 2, 111.19508)
    )


def test_delivery_curve_treats_open_orders_as_censored(spark, market):
    source_dir = market(
        shop_orders=[
            order("quick", "2018-08-01", arrived="2018-08-03"),
            order("slow", "2018-08-01", arrived="2018-08-21"),
            order("awaited for 3 days", "2018-08-31", "shipped"),
            order("arrives after the cut-off", "2018-08-01", arrived="2018-09-04"),
            order("lost", "2018-08-01", "canceled"),
            order("undated", "2018-08-01"),
        ]
    )
    assert_same_rows(
        delivery.delivery_time_curve(spark, source_dir).collect(),
        [("201808", 2, 4, 1, 0.25), ("201808", 20, 2, 1, 0.625)],
    )


def test_reminders_include_only_upcoming_open_deadlines(spark, market):
    orders = [
        order("waiting", promised="2018-09-06"),
        order("handed over", handed_over="2018-09-02", promised="2018-09-07"),
        order("arrived", arrived="2018-09-03 23:00", promised="2018-09-04"),
        order("overdue", handed_over="2018-09-01", promised="2018-09-02"),
    ]
    items = [item(row[0], limit="2018-09-03 18:00") for row in orders]
    reminders = notifications.deadline_reminders(
        spark, market(shop_orders=orders, order_items=items)
    )
    assert_same_rows(
        reminders.select("order_id", "deadline", "days_left").collect(),
        [("waiting", "handover", 0), ("waiting", "delivery", 3)],
    )


def test_warns_when_transit_time_exceeds_lane_p90(spark, market):
    orders = [
        *(
            order(str(n), handed_over="2018-07-31", arrived=f"2018-08-{n:02}")
            for n in range(1, 11)
        ),
        order("usual", handed_over="2018-08-25", promised="2018-09-10"),
        order(
            "slow",
            handed_over="2018-08-24",
            arrived="2018-09-04",
            promised="2018-09-10",
        ),
        order("overdue", handed_over="2018-08-01", promised="2018-09-02"),
    ]
    source_dir = market(
        shop_orders=orders, order_items=[item(row[0]) for row in orders]
    )
    warnings = notifications.slow_transit_warnings(spark, source_dir)
    assert warnings.collect() == [("slow", "s", None, None, 10, 7, 9, "lane")]


def test_low_volume_lane_falls_back_to_destination_or_marketplace_baseline(
    spark, market
):
    delivered = [
        order(
            str(n), customer="rio", handed_over="2018-07-31", arrived=f"2018-08-{n:02}"
        )
        for n in range(1, 11)
    ]
    in_transit = [
        order(
            destination,
            customer=destination,
            handed_over="2018-08-10",
            promised="2018-09-10",
        )
        for destination in ("rio", "acre")
    ]
    source_dir = market(
        shop_orders=delivered + in_transit,
        order_items=[
            item(row[0], seller="ab"[n > 6])
            for n, row in enumerate(delivered + in_transit)
        ],
        sellers=[("a", None, None, "SP"), ("b", None, None, "BA")],
        shop_customers=[("rio", None, None, "RJ"), ("acre", None, None, "AC")],
    )
    warnings = notifications.slow_transit_warnings(spark, source_dir)
    assert_same_rows(
        warnings.select("order_id", "usual_days", "basis").collect(),
        [("rio", 9, "destination"), ("acre", 9, "marketplace")],
    )


def test_backlog_tracks_age_of_oldest_pending_order(spark, market):
    source_dir = market(
        shop_orders=[
            order("a", approved="2018-08-28", handed_over="2018-08-31"),
            order("b", approved="2018-08-29", handed_over="2018-08-30"),
            order("c", approved="2018-08-30", arrived="2018-09-01"),
            order("stuck", approved="2018-09-02"),
        ],
        order_items=[
            item("a", limit="2018-08-28"),
            item("b"),
            item("c"),
            item("stuck"),
        ],
    )
    assert_same_rows(
        delivery.seller_daily_backlog(spark, source_dir).drop("seller_id").collect(),
        [
            (date(2018, 8, 28), 1, 0, 0),
            (date(2018, 8, 29), 2, 1, 1),
            (date(2018, 8, 30), 2, 1, 2),
            (date(2018, 8, 31), 1, 0, 1),
            (date(2018, 9, 2), 1, 0, 0),
            (date(2018, 9, 3), 1, 0, 1),
        ],
    )


def test_daily_alert_writes_are_idempotent_and_preserve_other_days(
    spark, small_dir, output_dir
):
    def run_alerts(day: str) -> list:
        alerts = notifications.delivery_issue_alerts(
            spark, small_dir, output_dir, cutoff_day=day
        )
        return alerts.collect()

    earlier_alerts = run_alerts("20180801")
    latest_alerts = run_alerts("20180903")
    assert_same_rows(run_alerts("20180903"), latest_alerts)
    stored_df = Outputs(spark, output_dir).read("delivery_issue_alerts/2018-08-01")
    assert_same_rows(stored_df.collect(), earlier_alerts)


def test_digest_rerun_appends_messages_only_for_new_sellers(spark, market, output_dir):
    def make_overdue_order(order_id: str) -> tuple:
        return order(order_id, status="shipped", promised="2018-09-01")

    source_dir = market(
        shop_orders=[make_overdue_order("o1")], order_items=[item("o1")]
    )
    notifications.seller_alert_digest(spark, source_dir, output_dir)
    add_file(source_dir, "shop_orders", [make_overdue_order("o2")])
    add_file(source_dir, "order_items", [item("o2"), item("o2", 2, seller="t")])
    notifications.seller_alert_digest(spark, source_dir, output_dir)
    outbox_df = spark.read.json(f"{output_dir}/outbox/2018-09-03")
    template = "Overdue orders: 1, worth 10.00 and up to 2 days late. Look into these first: {}."
    assert_same_rows(
        outbox_df.select("message_id", "message").collect(),
        [("20180903-s", template.format("o1")), ("20180903-t", template.format("o2"))],
    )


def test_dashboard_extracts_are_consistent(spark, small_dir, output_dir):
    overview = notifications.seller_dashboard_feed(
        spark, small_dir, output_dir
    ).toPandas()
    outputs = Outputs(spark, output_dir)
    categories = outputs.read("dashboard/categories").toPandas()
    alerts = outputs.read("dashboard/alerts").toPandas()
    assert float(categories.amount.sum()) == pytest.approx(overview.amount.sum())
    shares = (
        categories.dropna(subset="share").groupby(["seller_id", "refym"]).share.sum()
    )
    assert shares.tolist() == pytest.approx([1.0] * len(shares))
    for issue, count in alerts.issue.value_counts().items():
        assert overview[f"n_{issue}"].sum() == count
