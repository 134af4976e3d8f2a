"""Edge-case tests for each report, using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from stallbook.jobs import JOBS
from tests.builders import item, order, make_point, update
from tests.comparison import assert_same_rows

CUTOFF = date(2018, 9, 3)
KM_PER_DEGREE = 111.1950802335


@pytest.fixture
def check(spark, market):
    """Run a job on the given tables and compare the selected columns with the expected rows."""

    def assert_job_output(
        job_name: str, columns: str, expected: list[tuple], **tables
    ) -> None:
        result_df = JOBS[job_name](spark, market(**tables)).select(*columns.split())
        assert_same_rows(result_df.collect(), expected)

    return assert_job_output


def sale(day, price="10", seller="s", product="p", person=None, **state) -> tuple:
    return str(day), price, seller, product, person, state


def make_sales_tables(*sales: tuple) -> dict[str, list[tuple]]:
    """Build source tables with one single-item order per sale, using order IDs o0, o1, etc."""
    tables = {"shop_orders": [], "order_items": [], "shop_customers": []}
    for n, (day, price, seller, product, customer, order_kwargs) in enumerate(sales):
        shipping_limit = order_kwargs.pop("limit", None)
        tables["shop_orders"].append(
            order(f"o{n}", day, customer=f"c{n}", **order_kwargs)
        )
        tables["order_items"].append(
            item(f"o{n}", 1, product, seller, shipping_limit, price)
        )
        tables["shop_customers"].append((f"c{n}", customer, None, None))
    return tables


def days_before_cutoff(days: int) -> str:
    return str(CUTOFF - timedelta(days=days))


def test_products_with_category_joins_on_exact_category_name(check):
    check(
        "products_with_category",
        "product_category_name product_category_name_english display_name",
        [
            ("livros", "books", "books"),
            ("livros ", None, None),
            ("pc_gamer", "games", "pc_gamer"),
        ],
        products=[(code, code, None) for code in ("livros", "livros ", "pc_gamer")],
        category_translation=[
            ("livros", "books"),
            ("pc_gamer", "games"),
            ("unused", "unused"),
        ],
    )


def test_state_monthly_sales_groups_unmapped_states_together(check):
    check(
        "state_monthly_sales",
        "state_name n_sellers amount",
        [("Sao Paulo", 1, 10.0), ("CHK", 3, 30.0)],
        **make_sales_tables(*(sale("2018-01-05", seller=seller) for seller in "abcd")),
        sellers=[
            ("a", None, None, "SP"),
            ("b", None, None, "sp"),
            ("c", None, None, None),
        ],
    )


def test_seller_daily_sales_trend_uses_calendar_day_windows(check):
    prices_by_day = {
        "2018-01-05": "1",
        "2018-01-11": "2",
        "2018-01-12": "4",
        "2018-02-02": "8",
    }
    check(
        "seller_daily_sales_trend",
        "amount amount_7d amount_28d amount_mtd",
        [
            (1.0, 1.0, 1.0, 1.0),
            (2.0, 3.0, 3.0, 3.0),
            (4.0, 6.0, 7.0, 7.0),
            (8.0, 8.0, 14.0, 8.0),
        ],
        **make_sales_tables(
            *(sale(day, price) for day, price in prices_by_day.items())
        ),
    )


def test_seller_sales_growth_fills_months_without_sales(check):
    check(
        "seller_sales_growth",
        "refym amount prior_month_amount month_ratio",
        [
            ("201712", 10.0, None, None),
            ("201801", 0.0, 10.0, 0.0),
            ("201802", 5.0, 0.0, None),
        ],
        **make_sales_tables(sale("2017-12-31"), sale("2018-02-01", "5")),
    )


def test_seller_revenue_bridge_separates_price_and_volume_effects(check):
    january = [sale("2018-01-05", "10"), sale("2018-01-05", "7", product="lost")]
    february = [sale("2018-02-05", "12")] * 3 + [sale("2018-02-05", "5", product="new")]
    check(
        "seller_revenue_bridge",
        "refym gained_amount lost_amount kept_at_prior_prices price_index volume_index",
        [("201801", 17.0, 0.0, 0.0, None, None), ("201802", 5.0, 7.0, 30.0, 1.2, 3.0)],
        **make_sales_tables(*january, *february),
    )


def test_top_sellers_by_category_breaks_ties_by_id_and_computes_share_of_total(check):
    tied_sales = [sale("2018-01-05", seller=seller) for seller in "kjihgfedcba"]
    check(
        "top_sellers_by_category",
        "product_category_name place seller_id market_share",
        [(None, rank, seller, 1 / 11) for rank, seller in enumerate("abcdefghij", 1)],
        **make_sales_tables(*tied_sales, sale("2018-01-05", "-5", seller="refund")),
    )


def test_seller_product_abc_classifies_at_80_and_95_percent_boundaries(check):
    prices = {"p": "80", "q": "15", "r": "2.5", "s": "2.5", "free": "0"}
    check(
        "seller_product_abc",
        "product_id place cumulative_share abc_class",
        [
            ("p", 1, 0.8, "A"),
            ("q", 2, 0.95, "B"),
            ("r", 3, 0.975, "C"),
            ("s", 4, 1.0, "C"),
        ],
        **make_sales_tables(
            *(sale("2018-01-05", price, product=name) for name, price in prices.items())
        ),
    )


def test_zip_centroids_averages_lat_and_lng_independently(check):
    check(
        "zip_centroids",
        "zip_prefix city n_points lat lng",
        [("01", "Z", 2, 2.0, 5.0)],
        geolocation=[
            make_point("01", "Z", 1.0, None),
            make_point("01", "Z", 3.0, 5.0),
            make_point("01", "a"),
        ],
    )


def test_zip_city_conflicts_excludes_nulls_from_state_count(check):
    city_points = [make_point("1", city) for city in "abbcc"]
    state_points = [
        make_point(z, "a", state=state)
        for z, state in zip("2233", ("SP", "RJ", "SP", None))
    ]
    check(
        "zip_city_conflicts",
        "zip_prefix n_cities n_states first_city first_points modal_city modal_points",
        [("1", 3, 1, "a", 1, "b", 2), ("2", 1, 2, "a", 2, "a", 2)],
        geolocation=city_points + state_points,
    )


def test_geolocation_outliers_requires_three_points_and_interpolates_median(check):
    latitudes = {"1": (-0.25, -0.25, -0.25, 0.25, 1.0, 1.0, 91.0), "2": (0.0, 9.0)}
    check(
        "geolocation_outliers",
        "zip_prefix lat n_rows median_lat km",
        [("1", 1.0, 2, 0.0, KM_PER_DEGREE)],
        geolocation=[
            make_point(z, None, lat, 0.0)
            for z, lats in latitudes.items()
            for lat in lats
        ],
    )


def test_impute_missing_zip_coordinates_pads_prefix_before_matching(check):
    check(
        "missing_zip_coordinates",
        "zip_prefix shared_length n_donors lat",
        [("1234", 3, 2, 2.0), ("99999", 0, 0, None)],
        geolocation=[
            make_point("01200", "a", 1.0),
            make_point("01299", "a", 3.0),
            make_point("12340", "a", 9.0),
        ],
        sellers=[(prefix, prefix, None, None) for prefix in ("1234", "99999", "01200")],
    )


def test_seller_standard_city_normalizes_accents_but_not_inner_whitespace(check):
    verdicts = {"são tomé": "same", " SAO TOME": "spelling", "sao  tome": "different"}
    verdicts[None] = "unknown"
    check(
        "seller_standard_city",
        "seller_city verdict",
        list(verdicts.items()),
        geolocation=[
            make_point("1", "são tomé"),
            make_point("1", "são tomé"),
            make_point("1", "a"),
        ],
        sellers=[(str(city), "1", city, None) for city in verdicts],
    )


def test_delivery_by_distance_band_uses_null_band_for_missing_coordinates(check):
    check(
        "delivery_by_distance_band",
        "band_km n_items mean_km freight_share",
        [
            (0, 2, KM_PER_DEGREE, 0.1),
            (250, 1, 3 * KM_PER_DEGREE, 0.1),
            (None, 1, None, 0.1),
        ],
        shop_orders=[order("itemless"), *(order(z, customer=z) for z in "023x")],
        order_items=map(item, "023x"),
        shop_customers=[(z, None, z, None) for z in "023x"],
        sellers=[("s", "0", None, None)],
        geolocation=[make_point(z, "a", float(z), 0.0) for z in "023"],
    )


def make_delivered_sales(*days: int, **state) -> list[tuple]:
    return [sale("2017-12-31", arrived=f"2018-01-{day:02}", **state) for day in days]


def test_shipping_lane_performance_does_not_interpolate_percentiles(check):
    check(
        "shipping_lane_performance",
        "seller_state n_shipments mean_days median_days p90_days late_share",
        [(None, 4, 4.0, 2, 10, 0.5)],
        **make_sales_tables(
            *make_delivered_sales(1, 2),
            *make_delivered_sales(3, 10, promised="2018-01-03"),
        ),
    )


def test_slow_delivery_outliers_uses_exclusive_iqr_threshold(check):
    check(
        "slow_delivery_outliers",
        "dlv_time q1_days q3_days",
        [(8, 2, 4)],
        **make_sales_tables(*make_delivered_sales(2, 2, 2, 3, 3, 4, 4, 4, 7, 8)),
    )


def test_seller_on_time_scorecard_ranks_ties_equally_and_attributes_delays(check):
    deadlines = {"promised": "2018-01-08", "limit": "2018-01-03 08:00"}
    late_seller_sales = [
        *make_delivered_sales(9, handed_over="2018-01-04", **deadlines),
        *make_delivered_sales(9, handed_over="2018-01-03 23:00", **deadlines),
        *make_delivered_sales(9, 8, **deadlines),
    ]
    on_time_sales = [
        row
        for seller in "ab"
        for row in make_delivered_sales(8, seller=seller, **deadlines)
    ]
    check(
        "seller_on_time_scorecard",
        "seller_id late_by_seller late_by_carrier late_unexplained on_time_rate state_rank",
        [("a", 0, 0, 0, 1.0, 1), ("b", 0, 0, 0, 1.0, 1), ("s", 1, 1, 1, 0.25, 3)],
        **make_sales_tables(*late_seller_sales, *on_time_sales),
    )


def test_order_fulfilment_funnel_excludes_negative_durations_from_means(check):
    check(
        "order_fulfilment_funnel",
        "seller_id n_orders n_approved n_lost approval_hours handling_hours",
        [(None, 2, 2, 1, 1.5, None)],
        shop_orders=[
            order("a", "2018-07-01 12:00", approved="2018-07-01 13:30"),
            order("b", "2018-07-01 12:00", "canceled", approved="2018-07-01 11:00"),
        ],
    )


def test_seller_late_streaks_skip_unshipped_orders_and_end_at_on_time_shipment(check):
    handovers = [
        f"2018-01-{day:02}" if day else None for day in (2, 9, None, 5, 5, 7, 8)
    ]
    sales = [
        sale("2017-12-31", limit=f"2018-01-{day:02}", handed_over=handed_over)
        for day, handed_over in enumerate(handovers, 1)
    ]
    columns = "first_order_id last_order_id n_shipments max_days_late"
    check(
        "seller_late_streaks",
        columns,
        [("o0", "o3", 3, 7)],
        **make_sales_tables(*sales),
    )


def test_seller_history_at_purchase_covers_prior_90_days_excluding_purchase_day(check):
    promised = days_before_cutoff(2)
    past_sales = [
        sale("2017-01-01", arrived=days_before_cutoff(n), promised=promised)
        for n in (91, 90, 1, 0)
    ]
    check(
        "seller_record_at_purchase",
        "n_recent n_recent_late late_share",
        [(0, 0, None)] * 4 + [(2, 1, 0.5)],
        **make_sales_tables(*past_sales, sale(CUTOFF, status="created")),
    )


def test_regional_delivery_disruptions_uses_eight_week_lookback(check):
    arrivals_by_due_date = {
        "2018-01-01": "2018-01-01",
        "2018-03-04": None,
        "2018-04-30": None,
    }
    sales = [
        sale("2017-12-01", promised=p, arrived=a)
        for p, a in arrivals_by_due_date.items()
        for _ in range(8)
    ]
    check(
        "regional_delivery_disruptions",
        "week_start n_missed base_due z_score disrupted",
        [
            (date(2018, 1, 1), 0, 0, None, False),
            (date(2018, 2, 26), 8, 8, 4.0, True),
            (date(2018, 4, 30), 8, 0, None, False),
        ],
        **make_sales_tables(*sales),
    )


def make_order_csv_line(
    order_id: str, status: str, timestamp: str = "2018-01-05 00:00:00"
) -> str:
    return f"{order_id},c,{status},{timestamp},,,,"


def test_open_period_daily_sales_includes_orders_through_cutoff_day(check):
    timestamps = [
        "2018-07-31 23:59:59",
        "2018-08-01",
        "2018-09-03 23:59:59",
        "2018-09-04",
    ]
    check(
        "open_period_daily_sales",
        "purchase_date order_status n_itemless n_items amount",
        [(date(2018, 8, 1), None, 0, 2, 20.0), (CUTOFF, None, 1, 0, 0.0)],
        shop_orders=[order(ts, ts, None) for ts in timestamps],
        order_items=[item("2018-08-01")] * 2,
    )


def test_sales_publication_changes_reports_added_changed_and_removed_rows(check):
    days = ["2018-06-30", "2018-08-27", "2018-08-28", "2018-09-03"]
    check(
        "sales_publication_changes",
        "refym change amt_1 old_amt_1",
        [
            ("201807", "removed", None, 10.0),
            ("201808", "changed", 20.0, 10.0),
            ("201809", "added", 10.0, None),
        ],
        **make_sales_tables(*map(sale, days), sale("2018-07-01", status=None)),
    )


def test_find_unmapped_codes_includes_null_codes(check):
    check(
        "unmapped_codes",
        "kind code n_holders n_items amount",
        [("state", "RJ ", 1, 2, 20.0), ("category", None, 1, 0, 0.0)],
        sellers=[("s", None, None, "RJ "), ("t", None, None, "RJ")],
        products=[("p", "pc_gamer", None), ("q", None, None)],
        order_items=[item("o")] * 2,
    )


def test_find_orphan_keys_includes_null_keys(check):
    check(
        "broken_references",
        "problem key_value n_rows",
        [
            ("item_without_order", "gone", 2),
            ("order_without_items", "o", 1),
            ("unknown_product", "p", 2),
            ("unknown_customer", None, 1),
            ("unknown_seller_zip", "1037", 1),
        ],
        shop_orders=[order("o")],
        order_items=[item("gone")] * 2,
        sellers=[("s", "1037", None, None)],
        geolocation=[make_point("01037", "a"), make_point(None, "a")],
    )


def test_order_timeline_violations_uses_strict_comparisons(check):
    noon = "2018-07-01 12:00:00"
    just_before = "2018-07-01 11:59:59.5"
    check(
        "order_timeline_violations",
        "order_id violation gap_seconds",
        [("b", "approved_before_purchase", 0), ("b", "date_without_delivered", None)],
        shop_orders=[
            order("a", noon, approved=noon, handed_over=noon, arrived=noon),
            order("b", noon, "Delivered", approved=just_before, arrived=noon),
        ],
    )


def test_find_duplicate_items_distinguishes_duplicates_from_multiple_units(check):
    check(
        "repeated_item_rows",
        "order_item_id n_copies excess_price excess_freight",
        [(1, 3, 20.0, None)],
        order_items=[*[item("o", 1, freight=None)] * 3, item("o", 2, freight=None)],
    )


def test_month_close_restatement_uses_latest_update(check):
    check(
        "month_close_restatement",
        "provisional_amount confirmed_orders confirmed_amount dropped_orders dropped_amount",
        [(3.0, 2, 5.0, 1, 2.0)],
        **make_sales_tables(
            sale("2018-08-01", "1", status=None),
            sale("2018-08-31", "2"),
            sale("2018-09-01", "4"),
        ),
        order_updates=[
            update(1, order("o0", "2018-08-01", "canceled"), "2018-09-05"),
            update(2, order("o0", "2018-08-01"), "2018-09-05"),
            update(3, order("o1", "2018-08-31", "canceled"), "2018-09-05"),
            update(4, order("o2", "2018-08-31"), "2018-09-05"),
        ],
    )


def test_sales_delivery_reconciliation_lists_only_months_that_differ(check):
    september = [
        sale(CUTOFF, "1"),
        sale(CUTOFF, "2", status=None),
        sale("2018-09-04", "4"),
    ]
    check(
        "sales_delivery_reconciliation",
        "refym sales_amount delivery_amount sales_only_amount delivery_only_amount",
        [("201809", 3.0, 5.0, 2.0, 4.0)],
        **make_sales_tables(sale("2018-08-01"), *september),
    )


def test_legacy_boundary_impact_includes_orders_through_day_nine(check):
    ninth, tenth = "2018-08-09 23:59:59", "2018-08-10"
    check(
        "legacy_boundary_impact",
        "order_id price effect",
        [("o0", 10.0, "lost"), ("o1", 0.0, "null_amount")],
        **make_sales_tables(
            sale(ninth, status=None),
            sale(ninth, None),
            sale(ninth),
            sale(tenth, status=None),
        ),
    )


def test_order_status_history_handles_recurring_status_and_keeps_zero_length_periods(
    check,
):
    status_updates = [(None, 1), (None, 2), ("shipped", 3), (None, 3)]
    aug_1 = datetime(2018, 8, 1)
    aug_3 = datetime(2018, 8, 3)
    check(
        "order_status_history",
        "period_no order_status valid_from valid_to n_updates",
        [
            (1, None, aug_1, aug_3, 2),
            (2, "shipped", aug_3, aug_3, 1),
            (3, None, aug_3, None, 1),
        ],
        order_updates=[
            update(n, order("o", status=status), f"2018-08-0{day}")
            for n, (status, day) in 2 * list(enumerate(status_updates))
        ],
    )


def test_customer_rfm_scores_are_equal_for_ties(check):
    spend_by_customer = {"a": "1", "b": "1", "c": "2", "d": "3"}
    check(
        "customer_rfm_scores",
        "customer_unique_id r_score f_score m_score",
        [("a", 1, 1, 1), ("b", 1, 1, 1), ("c", 1, 1, 3), ("d", 4, 4, 4)],
        **make_sales_tables(
            *(
                sale("2018-01-01", price, person=customer)
                for customer, price in spend_by_customer.items()
            ),
            sale(CUTOFF, None, person="d"),
            sale("2018-09-04", person="a"),
        ),
    )


def test_customer_cohort_retention_counts_calendar_months(check):
    purchases = [
        ("2017-12-31", "a"),
        ("2018-01-01", "a"),
        ("2018-01-31", "a"),
        ("2017-12-01", "b"),
    ]
    check(
        "customer_cohort_retention",
        "cohort months_since n_active n_orders retention",
        [("201712", 0, 2, 2, 1.0), ("201712", 1, 1, 2, 0.5)],
        **make_sales_tables(
            sale("2017-11-01"),
            *(sale(day, person=customer) for day, customer in purchases),
        ),
    )


def test_seller_new_and_returning_customers_counts_entire_first_month_as_new(check):
    purchases = [
        ("2018-01-01", "s"),
        ("2018-01-31", "s"),
        ("2018-02-01", "s"),
        ("2018-02-01", "t"),
    ]
    check(
        "seller_new_and_returning_customers",
        "seller_id refym new_customers returning_customers new_amount unknown_amount",
        [
            ("s", "201801", 1, 0, 20.0, 0.0),
            ("s", "201802", 0, 1, 0.0, 3.0),
            ("t", "201802", 1, 0, 10.0, 0.0),
        ],
        **make_sales_tables(
            sale("2018-02-01", "3"),
            *(sale(day, seller=s, person="a") for day, s in purchases),
        ),
    )


def test_seller_lapsed_customers_lapse_on_day_181(check):
    repeat_sales = [
        sale(days_before_cutoff(n), person=f"p{recency}")
        for recency in (180, 181)
        for n in (recency, 300)
    ]
    check(
        "seller_lapsed_customers",
        "customer_unique_id n_orders buys_elsewhere",
        [("p181", 2, False)],
        **make_sales_tables(
            *repeat_sales, sale(days_before_cutoff(181), seller="t", person="p181")
        ),
    )


def test_repurchase_after_late_delivery_counts_days_1_to_180(check):
    late_delivery = {
        "arrived": days_before_cutoff(200),
        "promised": days_before_cutoff(201),
    }
    first_purchases = [
        sale("2018-01-05", person=f"p{gap}", **late_delivery) for gap in (0, 180, 181)
    ]
    repurchases = [
        sale(days_before_cutoff(200 - gap), person=f"p{gap}", status=None)
        for gap in (0, 180, 181)
    ]
    check(
        "repurchase_after_late_delivery",
        "was_late n_customers n_returned mean_days_to_return",
        [(True, 3, 1, 180.0)],
        **make_sales_tables(*first_purchases, *repurchases),
    )
