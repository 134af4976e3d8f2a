"""Seller rankings, product rankings and price comparisons based on confirmed sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import CATEGORY, PURCHASED_AT
from stallbook.functions.calendar import month_key
from stallbook.functions.money import safe_divide
from stallbook.operators.keyed import join_aggregated
from stallbook.operators.ordered import OrderedGroups
from stallbook.operators.orders import confirmed_items
from stallbook.sources.scratch import materialize

# A product is class A (or B) if higher-ranked products total less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_sellers_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` sellers per month and category, with their share of the total market.

    Spark applies the top-N limit within each task before the shuffle, so large markets are cheap.
    """
    market_keys = ["refym", CATEGORY]
    sales = materialize(
        confirmed_items(orders, items)
        .join(products, "product_id", "left")
        .groupBy(month_key(PURCHASED_AT).alias("refym"), CATEGORY, "seller_id")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.sum("price").alias("amount"),
        )
        .filter(F.col("amount") > 0)
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("amount"), "seller_id"
    )
    ranked = sales.withColumn("place", F.row_number().over(rank_window))
    market_totals = sales.groupBy(*market_keys).agg(
        F.sum("amount").alias("market_amount")
    )
    return join_aggregated(
        ranked.filter(F.col("place") <= top_n), market_totals, market_keys
    ).select(
        *market_keys,
        "place",
        "seller_id",
        "n_orders",
        "amount",
        safe_divide("amount", "market_amount").alias("market_share"),
    )


def seller_product_abc(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank each seller's products by revenue and assign ABC classes by cumulative share."""
    sales = (
        confirmed_items(orders, items)
        .groupBy("seller_id", "product_id")
        .agg(F.count("*").alias("n_units"), F.sum("price").alias("amount"))
        .filter(F.col("amount") > 0)
    )
    ranked = OrderedGroups.of(sales, ["seller_id"], [F.desc("amount"), "product_id"])
    ranked = ranked.with_running_sums(place=F.lit(1), earned=F.col("amount"))
    preceding_revenue_x100 = (F.col("earned") - F.col("amount")) * 100
    return ranked.rows().select(
        *sales.columns,
        F.col("place").cast("int"),
        safe_divide("earned", "earned_total").alias("cumulative_share"),
        F.when(preceding_revenue_x100 < F.col("earned_total") * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < F.col("earned_total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def seller_price_position(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each seller's mean price with that of competitors for the same product and month.

    Competitor metrics are the product totals minus the seller's own, which avoids a self-join.
    Units without a positive price and products with a single seller are excluded.
    """
    market_keys = ["refym", "product_id"]
    seller_totals = materialize(
        confirmed_items(orders, items.filter(F.col("price") > 0))
        .groupBy(month_key(PURCHASED_AT).alias("refym"), "product_id", "seller_id")
        .agg(F.count("*").alias("n_units"), F.sum("price").alias("amount"))
    )
    market_totals = seller_totals.groupBy(*market_keys).agg(
        (F.count("*") - 1).alias("n_rivals"),
        F.sum("n_units").alias("all_units"),
        F.sum("amount").alias("all_amount"),
    )
    seller_price = safe_divide("amount", "n_units")
    competitor_price = safe_divide(
        F.col("all_amount") - F.col("amount"), F.col("all_units") - F.col("n_units")
    )
    return join_aggregated(
        seller_totals, market_totals.filter(F.col("n_rivals") > 0), market_keys
    ).select(
        *market_keys,
        "seller_id",
        "n_units",
        seller_price.alias("mean_price"),
        "n_rivals",
        competitor_price.alias("rival_price"),
        (seller_price / competitor_price).alias("price_ratio"),
    )
