"""Top-k product recommendations for each customer.

Customers tend to buy from the same sellers again, so each product appears in two rankings by buyer
count, identified by the ``shelf`` column: its primary seller's and the global one. Its score is the
probability that the customer buys from a ranking times the product's share of that ranking, taking
the higher of the two. The repeat-seller rate is estimated from order history.

Results are exact without cross joining customers and products. Each ranking is read to a depth of
k plus the number of its products the customer already bought; nothing lower can reach the top k.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from stallbook.functions.calendar import start_of_day
from stallbook.functions.money import total
from stallbook.operators.keyed import join_aggregated, deduplicate_by_key
from stallbook.operators.ordered import OrderedGroups
from stallbook.operators.orders import confirmed_items, with_known_person
from stallbook.sources.scratch import materialize

# Products per page when joining rankings to customers. Most customers need only the first page.
_PAGE_SIZE = 16

# Every customer joins to the global ranking's first page, so salt that key to avoid skew.
_FIRST_PAGE_REPLICAS = 4096


def product_recommendations(
    orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: date, top_k: int
) -> DataFrame:
    """Return the ``top_k`` unpurchased products for each customer who bought before ``as_of``."""
    history = with_known_person(
        orders.filter(F.col(PURCHASED_AT) < start_of_day(as_of)), customers
    )
    first_purchases = materialize(
        confirmed_items(history, items)
        .groupBy(CUSTOMER_UNIQUE_ID, "product_id")
        .agg(
            F.to_date(F.min(PURCHASED_AT)).alias("day"),
            F.min("seller_id").alias("seller_id"),
        )
    )
    product_seller_counts = first_purchases.groupBy("product_id", "seller_id").count()
    primary_sellers = deduplicate_by_key(
        product_seller_counts, ["product_id"], ["count", "seller_id"]
    ).drop("count")
    purchases = materialize(
        join_aggregated(
            first_purchases.drop("seller_id"), primary_sellers, ["product_id"]
        )
    )
    # A null shelf identifies the global ranking.
    purchases_by_ranking = purchases.withColumn(
        "shelf", F.explode(F.array("seller_id", F.lit(None)))
    )
    customer_pages = _category_page_probabilities(
        purchases_by_ranking, _repeat_seller_rate(purchases), top_k
    )
    candidates = (
        _join_page_products(
            customer_pages, _paginate_category_products(purchases_by_ranking)
        )
        .select(CUSTOMER_UNIQUE_ID, "chance", "depth", F.inline("products"))
        .filter(F.col("position") <= F.col("depth"))
        .select(
            CUSTOMER_UNIQUE_ID,
            "product_id",
            (F.col("chance") * F.col("share")).alias("score"),
        )
    )
    # Union in past purchases with a null score to exclude products the customer already bought.
    rank_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.unionByName(
            purchases.select(CUSTOMER_UNIQUE_ID, "product_id"), allowMissingColumns=True
        )
        .groupBy(CUSTOMER_UNIQUE_ID, "product_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .select(
            CUSTOMER_UNIQUE_ID,
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= top_k)
    )


def _repeat_seller_rate(purchases: DataFrame) -> float:
    """Estimate the share of returning customers' new products bought from a seller used before."""

    def count_after_first_day(*keys: str) -> int:
        daily_counts = purchases.groupBy(*keys, "day").count()
        repeat_counts = daily_counts.groupBy(*keys).agg(
            (F.sum("count") - F.min_by("count", "day")).alias("n")
        )
        return repeat_counts.agg(total("n")).first()[0]

    return (count_after_first_day(CUSTOMER_UNIQUE_ID, "seller_id") + 1) / (
        count_after_first_day(CUSTOMER_UNIQUE_ID) + 2
    )


def _category_page_probabilities(
    purchases_by_ranking: DataFrame, repeat_rate: float, top_k: int
) -> DataFrame:
    """Return one row per customer, ranking and page, with the ranking's probability and depth."""
    purchase_counts = purchases_by_ranking.groupBy(CUSTOMER_UNIQUE_ID, "shelf").agg(
        F.count("*").alias("n_owned")
    )
    customer_totals = purchase_counts.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.max("n_owned").alias("n_owned_in_all")
    )
    seller_probability = repeat_rate * F.col("n_owned") / F.col("n_owned_in_all")
    depth = F.col("n_owned") + top_k
    return join_aggregated(
        purchase_counts, customer_totals, [CUSTOMER_UNIQUE_ID]
    ).select(
        CUSTOMER_UNIQUE_ID,
        "shelf",
        F.when(F.col("shelf").isNull(), 1 - repeat_rate)
        .otherwise(seller_probability)
        .alias("chance"),
        depth.alias("depth"),
        F.explode(F.sequence(F.lit(1), F.ceil(depth / _PAGE_SIZE))).alias("page"),
    )


def _paginate_category_products(purchases_by_ranking: DataFrame) -> DataFrame:
    """Split each ranking into pages of products, with their position and share of buyers."""
    buyer_counts = purchases_by_ranking.groupBy("shelf", "product_id").count()
    ranked = OrderedGroups.of(buyer_counts, ["shelf"], [F.desc("count"), "product_id"])
    ranked = ranked.with_running_sums(position=F.lit(1), buyers=F.col("count")).rows()
    share = (F.col("count") / F.col("buyers_total")).alias("share")
    return ranked.groupBy(
        "shelf", F.ceil(F.col("position") / _PAGE_SIZE).alias("page")
    ).agg(F.collect_list(F.struct("product_id", "position", share)).alias("products"))


def _join_page_products(customer_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each customer page to its products, salting the global ranking's first page."""
    is_hot_key = F.col("shelf").isNull() & (F.col("page") == 1)
    n_replicas = F.when(is_hot_key, _FIRST_PAGE_REPLICAS).otherwise(1)
    salted_customer_pages = customer_pages.withColumn(
        "copy", F.pmod(F.hash(CUSTOMER_UNIQUE_ID), n_replicas)
    )
    replicated_pages = pages.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    return join_aggregated(
        salted_customer_pages, replicated_pages, ["shelf", "page", "copy"]
    )
