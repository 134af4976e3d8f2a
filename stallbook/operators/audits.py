"""Data quality checks on the source tables, used to diagnose or prevent reporting errors."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    CATEGORY,
    CUSTOMER_ZIP,
    SHIPPED_AT,
    GEOLOCATION_ZIP,
    PURCHASED_AT,
    SELLER_ZIP,
)
from stallbook.functions.calendar import seconds_between
from stallbook.functions.money import total
from stallbook.functions.names import UNMAPPED_STATE, state_name
from stallbook.functions.status import is_delivered
from stallbook.operators.keyed import join_aggregated
from stallbook.operators.orders import filter_delivered, with_items

# Maps each violation to two timestamp columns, where the second must not precede the first.
_SEQUENCE_RULES = {
    "approved_before_purchase": (PURCHASED_AT, APPROVED_AT),
    "carrier_before_approval": (APPROVED_AT, SHIPPED_AT),
    "delivered_before_carrier": (SHIPPED_AT, DELIVERED_AT),
}


class RowCountError(RuntimeError):
    """Raised when a lookup join changes the row count, which would corrupt downstream totals."""


def unmapped_codes(
    items: DataFrame, sellers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return state and category codes that have no display name, with their sales totals."""

    def aggregate_sales_by_code(
        kind: str, dimension: DataFrame, join_key: str, code_col: str
    ) -> DataFrame:
        sales = items.groupBy(join_key).agg(
            F.count("*").alias("n_items"), total("price").alias("amount")
        )
        return (
            dimension.join(sales, join_key, "left")
            .groupBy(F.lit(kind).alias("kind"), F.col(code_col).alias("code"))
            .agg(
                F.count("*").alias("n_holders"),
                total("n_items").alias("n_items"),
                total("amount").alias("amount"),
            )
        )

    unmapped_sellers = sellers.filter(state_name("seller_state") == UNMAPPED_STATE)
    unmapped_products = catalogue.filter(F.col("display_name").isNull())
    state_totals = aggregate_sales_by_code(
        "state", unmapped_sellers, "seller_id", "seller_state"
    )
    return state_totals.union(
        aggregate_sales_by_code("category", unmapped_products, "product_id", CATEGORY)
    )


def join_row_count_audit(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    customers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Count total and unmatched rows after each lookup join in the delivery job.

    Each join is executed once. Lookup rows are numbered within each join key, so a stage's row
    count is recovered by counting the rows that took the first match (or none) in all later joins.
    """
    prefixes = centroids.select("zip_prefix")
    lookups = {
        "sellers": sellers.select("seller_id", SELLER_ZIP),
        "products": products.select("product_id", CATEGORY),
        "translation": translations.select(CATEGORY),
        "customers": customers.select("customer_id", CUSTOMER_ZIP),
        "customer_geo": prefixes.toDF(CUSTOMER_ZIP),
        "seller_geo": prefixes.toDF(SELLER_ZIP),
    }
    joined = with_items(filter_delivered(orders), items.withColumn("items", F.lit(1)))
    for stage, lookup in lookups.items():
        join_key = lookup.columns[0]
        match_number = F.row_number().over(
            Window.partitionBy(join_key).orderBy(*lookup.columns)
        )
        numbered = lookup.filter(F.col(join_key).isNotNull()).withColumn(
            stage, match_number
        )
        joined = join_aggregated(joined, numbered, [join_key], "left")

    stages = ["items", *lookups]
    counts = []
    for index, stage in enumerate(stages):
        first_matches = [
            F.coalesce(later_stage, F.lit(1)) == 1
            for later_stage in stages[index + 1 :]
        ]
        in_stage = reduce(and_, first_matches, F.lit(True))
        counts.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.count_if(in_stage).alias("n_rows"),
                F.count_if(in_stage & F.col(stage).isNull()).alias("n_unmatched"),
            )
        )
    return joined.agg(F.array(*counts).alias("stages")).select(F.inline("stages"))


def validate_row_counts(audit: DataFrame) -> None:
    """Raise ``RowCountError`` if row counts differ between ``join_row_count_audit`` stages."""
    counts = {row.stage: row.n_rows for row in audit.collect()}
    if len(set(counts.values())) > 1:
        raise RowCountError(f"a lookup changed the number of delivery rows: {counts}")


def broken_references(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return foreign key values with no match in the referenced table, with their row counts."""
    prefixes = geolocation.select(GEOLOCATION_ZIP).distinct()
    foreign_keys = {
        "unknown_seller": (items, "seller_id", sellers.select("seller_id")),
        "unknown_product": (items, "product_id", products.select("product_id")),
        "unknown_customer": (orders, "customer_id", customers.select("customer_id")),
        "unknown_customer_zip": (customers, CUSTOMER_ZIP, prefixes),
        "unknown_seller_zip": (sellers, SELLER_ZIP, prefixes),
    }
    orphans = [
        child.groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("n_rows"))
        .join(parent_keys.toDF("key_value"), "key_value", "left_anti")
        .select(F.lit(problem).alias("problem"), "key_value", "n_rows")
        for problem, (child, key, parent_keys) in foreign_keys.items()
    ]
    return reduce(DataFrame.union, orphans, _find_unmatched_orders(orders, items))


def _find_unmatched_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find items without an order and orders without items, shuffling each table once."""
    item_counts = items.groupBy("order_id").agg(F.count("*").alias("n_items"))
    order_keys = orders.select("order_id", F.lit(1).alias("n_orders"))
    is_orphan = F.col("n_orders").isNull()
    is_itemless = F.col("n_items").isNull()
    problem = F.when(is_orphan, "item_without_order").otherwise("order_without_items")
    return (
        order_keys.join(item_counts, "order_id", "full")
        .filter(is_orphan | is_itemless)
        .select(problem, "order_id", F.coalesce("n_items", "n_orders"))
        .toDF("problem", "key_value", "n_rows")
    )


def order_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and timestamp violation (missing, out of order or inconsistent)."""

    def build_violation(
        name: str, condition: Column, gap: Column | None = None
    ) -> Column:
        gap_seconds = F.lit(gap).cast("long").alias("gap_seconds")
        return F.struct(
            F.lit(name).alias("violation"), condition.alias("holds"), gap_seconds
        )

    has_delivery_date = F.col(DELIVERED_AT).isNotNull()
    checks = F.array(
        *(
            build_violation(
                name,
                F.col(end_col) < F.col(start_col),
                F.floor(seconds_between(end_col, start_col)),
            )
            for name, (start_col, end_col) in _SEQUENCE_RULES.items()
        ),
        build_violation("missing_purchase", F.col(PURCHASED_AT).isNull()),
        build_violation("delivered_without_date", is_delivered() & ~has_delivery_date),
        build_violation("date_without_delivered", ~is_delivered() & has_delivery_date),
    )
    violations = orders.select("order_id", "order_status", F.inline(checks)).filter(
        "holds"
    )
    return violations.select("order_id", "violation", "order_status", "gap_seconds")


def repeated_item_rows(items: DataFrame) -> DataFrame:
    """Return duplicated order items with the excess price and freight that the duplicates add."""
    n_duplicates = F.count("*") - 1
    return (
        items.groupBy("order_id", "order_item_id", "seller_id")
        .agg(
            F.count("*").alias("n_copies"),
            (F.max("price") * n_duplicates).alias("excess_price"),
            (F.max("freight_value") * n_duplicates).alias("excess_freight"),
        )
        .filter(F.col("n_copies") > 1)
    )
