"""Tests that audits detect duplicate lookup keys and mismatches between the export and the feed."""

import pytest

from stallbook.operators.audits import RowCountError
from stallbook.plans.audits import export_feed_differences, join_row_count_audit
from stallbook.sources.outputs import Outputs
from tests.builders import item, order, make_point, update


def test_audit_fails_on_duplicate_keys_and_writes_stage_counts(
    spark, market, output_dir
):
    source_dir = market(
        shop_orders=[order("o", customer="c"), order("itemless")],
        order_items=[item("o")],
        sellers=[("s", "1", None, None)],
        products=[("p", "toys", None), ("p", "books", None)],
        category_translation=[("toys", "toys")],
        shop_customers=[
            ("c", "u", "1", None),
            ("c", "u", "2", None),
            ("c", "u", "2", None),
        ],
        geolocation=[make_point("1", "a"), make_point("1", "b")],
    )
    with pytest.raises(RowCountError):
        join_row_count_audit(spark, source_dir, output_dir)
    audit_rows = Outputs(spark, output_dir).read("join_row_count_audit").collect()
    assert {row.stage: row[1:] for row in audit_rows} == {
        "items": (2, 1),
        "sellers": (2, 1),
        "products": (3, 1),
        "translation": (3, 2),
        "customers": (7, 1),
        "customer_geo": (7, 5),
        "seller_geo": (7, 1),
    }


def test_export_is_compared_with_feed_as_of_export_time(spark, market):
    source_dir = market(
        shop_orders=[
            order("agrees", status="shipped"),
            order("lost update"),
            order("not in feed"),
        ],
        order_updates=[
            update(1, order("agrees", status="shipped"), "2018-09-17 23:59:59"),
            update(2, order("agrees"), "2018-09-18"),
            update(3, order("lost update", status=None), "2018-09-01"),
            update(4, order("not exported"), "2018-09-01"),
        ],
    )
    assert sorted(export_feed_differences(spark, source_dir).collect()) == [
        ("lost update", 3, "order_status", "delivered", None),
        ("not exported", 4, "order_id", None, "not exported"),
    ]
