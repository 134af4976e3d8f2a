"""Tests that product pair counts are exact regardless of the bulk basket size threshold."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stallbook.operators import baskets as baskets_module
from stallbook.operators.baskets import products_bought_together
from stallbook.sources.catalog import Sources
from tests.builders import item


def _check_against_all_pairs(
    spark, market, baskets: list[list[int]], **options
) -> None:
    sorted_baskets = [sorted(f"p{product}" for product in basket) for basket in baskets]
    items = [
        item(f"o{o}", n, p)
        for o, basket in enumerate(sorted_baskets)
        for n, p in enumerate(basket)
    ]
    pairs = products_bought_together(
        Sources(spark, market(order_items=items)).items, **options
    )
    counts = Counter(
        pair for basket in sorted_baskets for pair in combinations(basket, 2)
    )
    assert sorted(
        map(tuple, pairs.select("product_a", "product_b", "n_both").collect())
    ) == sorted((*pair, n) for pair, n in counts.items() if n >= 2)


@pytest.mark.parametrize("ordinary_size", [1, 1000])
def test_random_baskets_match_brute_force(spark, market, ordinary_size):
    rng = random.Random(ordinary_size)
    sizes = [1, 2, 3, 4] * 30 + [12, 25, 40, 40, 70]
    baskets = [rng.sample(range(100), size) for size in sizes]
    _check_against_all_pairs(spark, market, baskets, ordinary_size=ordinary_size)


def test_repeated_bulk_orders_match_brute_force(spark, market):
    _check_against_all_pairs(
        spark, market, [list(range(300))] * 3 + [[1, 2], [299, 300]]
    )


def test_large_basket_avoids_pair_explosion(spark):
    product_id = F.format_string("p%06d", "id").alias("product_id")
    large_basket = spark.range(200_000).select(
        F.lit("huge").alias("order_id"), product_id
    )
    small_baskets = spark.range(200_000).select(
        F.floor(F.col("id") / 2).cast("string"), product_id
    )
    pairs = products_bought_together(large_basket.union(small_baskets))
    assert pairs.groupBy("n_both").count().collect() == [(2, 100_000)]


def _make_overlapping_baskets(num_baskets: int) -> list[list[int]]:
    rng = random.Random(num_baskets)
    return [rng.sample(range(400), 200) for _ in range(num_baskets)]


def test_overlapping_bulk_baskets_match_brute_force(spark, market, monkeypatch):
    monkeypatch.setattr(baskets_module, "_BATCH_SIZE", 64)
    _check_against_all_pairs(spark, market, _make_overlapping_baskets(96))


def test_peak_row_count_scales_linearly_with_overlapping_bulk_baskets(spark, configure):
    def get_max_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_maxima = (
            get_max_output_rows(children.apply(n)) for n in range(children.size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])

    def measure_peak_rows(num_baskets: int) -> int:
        rows = [
            (o, p)
            for o, basket in enumerate(_make_overlapping_baskets(num_baskets))
            for p in basket
        ]
        pairs = products_bought_together(
            spark.createDataFrame(rows, ["order_id", "product_id"])
        )
        total_df = pairs.agg(F.sum("n_both"))
        total_df.collect()
        return get_max_output_rows(total_df._jdf.queryExecution().executedPlan())

    configure({"spark.sql.adaptive.enabled": "false"})
    assert measure_peak_rows(96) <= 3.1 * measure_peak_rows(32)
