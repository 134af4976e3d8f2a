"""Tests that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallbook.operators import sketches
from stallbook.plans import estimates
from tests.builders import item, order
from tests.comparison import query_duckdb


@pytest.fixture(params=["sample", "odd", "crowded"])
def source_dir(request, market) -> str:
    """Return a dataset path. "crowded" has more customers than a sketch can count exactly."""
    if request.param != "crowded":
        return request.getfixturevalue(f"{request.param}_dir")
    ids = [str(n) for n in range(40_000)]
    purchase_times = (
        pd.date_range("2017-11-20", "2018-02-01", len(ids)).floor("s").to_pydatetime()
    )
    return market(
        shop_orders=[
            order(n, ts, customer=n, arrived="2018-03-01")
            for n, ts in zip(ids, purchase_times)
        ],
        shop_customers=[(n, str(int(n) % 25_000), None, "SP") for n in ids],
        order_items=map(item, ids),
    )


def _assert_close_counts(estimated: dict, exact: dict) -> None:
    """Assert that each key's row count is exact and its distinct count is within tolerance."""
    assert {key: n for key, (n, _) in estimated.items()} == {
        k: n for k, (n, _) in exact.items()
    }
    errors = [
        (abs(estimated[key][1] - expected), expected)
        for key, (_, expected) in exact.items()
    ]
    assert all(error <= max(3, 0.15 * expected) for error, expected in errors)
    assert sum(
        error <= max(2, 0.05 * expected) for error, expected in errors
    ) >= 0.95 * len(errors)


def test_seller_customers(spark, source_dir):
    exact = query_duckdb(
        source_dir,
        """SELECT seller_id, period, count(*), count(DISTINCT customer_unique_id)
           FROM (SELECT *, unnest([refym, refym[:4], 'all']) AS period FROM (${confirmed_items}))
           WHERE customer_unique_id IS NOT NULL GROUP BY ALL""",
    )
    estimated = estimates.approx_seller_customers(spark, source_dir).collect()
    _assert_close_counts(
        {r[:2]: r[2:] for r in estimated}, {r[:2]: r[2:] for r in exact}
    )
    assert min(row.approx_customers for row in estimated) >= 1


def test_rolling_customers(spark, source_dir):
    exact = query_duckdb(
        source_dir,
        """WITH bought AS (SELECT * FROM (${order_days}) WHERE customer_unique_id IS NOT NULL)
           SELECT d.customer_state, d.purchased, count(*), count(DISTINCT customer_unique_id)
           FROM (SELECT DISTINCT customer_state, purchased FROM bought) d
           JOIN bought b ON b.customer_state IS NOT DISTINCT FROM d.customer_state
                        AND b.purchased BETWEEN d.purchased - 29 AND d.purchased
           GROUP BY ALL""",
    )
    estimated = estimates.approx_rolling_customers(spark, source_dir).collect()
    _assert_close_counts(
        {r[:2]: r[2:] for r in estimated}, {r[:2]: r[2:] for r in exact}
    )


def test_delivery_percentiles(spark, source_dir):
    exact = query_duckdb(
        source_dir,
        """SELECT seller_id, list_sort(list(
                      floor(epoch(order_delivered_customer_date - order_purchase_timestamp))))
           FROM (${shipments})
           WHERE is_delivered AND order_delivered_customer_date >= order_purchase_timestamp
           GROUP BY ALL""",
    )
    durations = dict(exact)
    estimated = estimates.approx_delivery_percentiles(spark, source_dir).collect()
    assert {row[0]: row[1] for row in estimated} == {
        s: len(d) for s, d in durations.items()
    }
    for seller_id, count, *percentiles in estimated:
        assert percentiles == sorted(percentiles)
        for quantile, seconds in zip((0.5, 0.9, 0.99), percentiles):
            assert seconds in durations[seller_id]
            assert (
                bisect_right(durations[seller_id], seconds) / count >= quantile - 0.01
            )
            assert bisect_left(durations[seller_id], seconds) / count <= quantile + 0.01


@pytest.mark.parametrize("partitions", [1, 300])
def test_finds_best_selling_products_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    total, row_id = 600_000, F.col("id")
    # Products in the first third of the rows have 1, 3, 5, ... units; the rest have one unit each.
    product = (
        F.when(row_id < total / 3, F.floor(F.sqrt(row_id)))
        .otherwise(row_id)
        .cast("string")
    )
    items = spark.range(total, numPartitions=partitions).select(
        product.alias("product_id")
    )
    exact = dict(items.groupBy("product_id").count().where("count > 1").collect())
    estimated = sketches.approx_best_selling_products(items, 0.001).collect()
    assert {p for p, n in exact.items() if n >= total * 0.001} <= {
        row[0] for row in estimated
    }
    for product_id, approx_units, total_units in estimated:
        assert total_units == total
        assert exact[product_id] >= total * 0.0005
        assert abs(approx_units - exact[product_id]) <= total * 0.0005
