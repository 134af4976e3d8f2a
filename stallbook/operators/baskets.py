"""Market basket analysis: find products that are frequently bought together.

Pair generation is quadratic in basket size, and nearly all pairs in a bulk order occur only once,
so bulk baskets are not exploded into pairs. Instead, each product keeps a list of its bulk baskets,
and bulk co-occurrences are counted by intersecting those lists. The counts are exact: a pair that
occurs twice is either in a regular basket or in the intersection of two bulk baskets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import safe_divide, total
from stallbook.operators.keyed import join_aggregated
from stallbook.sources.scratch import materialize

# A basket of up to this many products is never treated as bulk.
MAX_REGULAR_BASKET_SIZE = 16

# Approximate batch size when pairing products that have the same bulk baskets. Also the
# approximate number of batches per salt bucket when distributing a basket across tasks.
_BATCH_SIZE = 256

_PAIR_KEYS = ["product_a", "product_b"]


def products_bought_together(
    items: DataFrame, ordinary_size: int = MAX_REGULAR_BASKET_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    contents = materialize(items.select("order_id", "product_id").distinct())
    sizes = contents.groupBy("order_id").agg(F.count("*").alias("size"))
    n_baskets, bulk_threshold = _basket_count_and_bulk_threshold(sizes)
    bulk_baskets = sizes.filter(F.col("size") > max(ordinary_size, bulk_threshold))
    contents = join_aggregated(
        contents,
        bulk_baskets.select("order_id", F.col("order_id").alias("bulk_id")),
        ["order_id"],
        "left",
    )
    products = materialize(
        contents.groupBy("product_id")
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list("bulk_id")).alias("bulk"),
        )
        .filter(F.col("n") >= 2)
    )
    regular_contents = contents.filter(F.col("bulk_id").isNull()).join(
        products, "product_id", "left_semi"
    )
    n_shared_bulk = F.size(F.array_intersect("bulk_a", "bulk_b"))
    pairs = (
        _regular_basket_pairs(regular_contents)
        .unionByName(_bulk_overlap_pairs(products), allowMissingColumns=True)
        .groupBy(*_PAIR_KEYS)
        .agg(total("n_ordinary").alias("n_ordinary"), F.max("n_bulk").alias("n_bulk"))
        .join(products.toDF("product_a", "n_a", "bulk_a"), "product_a")
        .join(products.toDF("product_b", "n_b", "bulk_b"), "product_b")
        .withColumn("n_both", F.col("n_ordinary") + F.coalesce("n_bulk", n_shared_bulk))
    )
    return pairs.filter(F.col("n_both") >= 2).select(
        *_PAIR_KEYS,
        "n_both",
        "n_a",
        "n_b",
        safe_divide("n_both", "n_a").alias("confidence_ab"),
        safe_divide("n_both", "n_b").alias("confidence_ba"),
        (safe_divide("n_both", "n_a") * safe_divide(F.lit(n_baskets), "n_b")).alias(
            "lift"
        ),
    )


def _basket_count_and_bulk_threshold(sizes: DataFrame) -> tuple[int, int]:
    """Return the basket count and the smallest power of two T with at most T baskets above size T.

    T bounds both the size of a regular basket and the number of bulk baskets per product, and is
    at most twice the square root of the number of order-product rows.
    """
    counts_by_exponent = dict(sizes.groupBy(F.ceil(F.log2("size"))).count().collect())
    exponent = 0
    while (
        sum(
            n
            for size_exponent, n in counts_by_exponent.items()
            if size_exponent > exponent
        )
        > 2**exponent
    ):
        exponent += 1
    return sum(counts_by_exponent.values()), 2**exponent


def _explode_after_position(array_col: str, place: str) -> Column:
    return F.explode(F.slice(array_col, F.col(place) + 2, F.size(array_col)))


def _regular_basket_pairs(contents: DataFrame) -> DataFrame:
    baskets = contents.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("basket")
    )
    return baskets.select(
        "basket", F.posexplode("basket").alias("place", "product_a")
    ).select(
        "product_a",
        _explode_after_position("basket", "place").alias("product_b"),
        F.lit(1).alias("n_ordinary"),
    )


def _bulk_overlap_pairs(products: DataFrame) -> DataFrame:
    """Return distinct pairs sharing at least two bulk baskets. All appear in the final result.

    Products with identical basket lists are batched, so a repeated bulk order costs no more than
    generating its pairs once. The self-join matches two batches once per shared basket.
    """
    candidates = products.filter(F.size("bulk") >= 2)
    n_buckets = F.ceil(F.col("count") / _BATCH_SIZE)
    batches = materialize(
        join_aggregated(candidates, candidates.groupBy("bulk").count(), ["bulk"])
        .groupBy("bulk", F.pmod(F.xxhash64("product_id"), n_buckets))
        .agg(
            F.min("product_id").alias("batch"),
            F.collect_list("product_id").alias("members"),
        )
        .select("batch", "bulk", "members")
    )
    basket_batches = batches.select("batch", F.explode("bulk").alias("basket"))
    basket_batches = join_aggregated(
        basket_batches, basket_batches.groupBy("basket").count(), ["basket"]
    )
    salt = F.pmod(F.xxhash64("batch"), n_buckets).alias("tile")
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("tile")
    members = batches.select("batch", "members")
    return (
        basket_batches.select("basket", salt, "batch")
        .join(
            basket_batches.select("basket", all_salts, F.col("batch").alias("other")),
            ["basket", "tile"],
        )
        .filter(F.col("batch") <= F.col("other"))
        .groupBy("batch", "other")
        .agg(F.count("*").alias("n_bulk"))
        .filter(F.col("n_bulk") >= 2)
        .join(members, "batch")
        .join(members.toDF("other", "other_members"), "other")
        .withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("other_members"))
        .filter((F.col("batch") < F.col("other")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b"), F.greatest("a", "b"), "n_bulk")
        .toDF(*_PAIR_KEYS, "n_bulk")
    )
