"""Sales aggregates for the reporting period: by seller, by state, and as a cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.columns import (
    CATEGORY,
    CATEGORY_ENGLISH,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from stallbook.functions.calendar import month_key
from stallbook.functions.money import safe_divide, total
from stallbook.functions.names import category_display_name, state_name
from stallbook.operators.keyed import BucketSizes, repartition_by_keys
from stallbook.operators.orders import summarise_items, with_person
from stallbook.period import ReportingPeriod
from stallbook.sources.scratch import materialize

# The ledger columns that ``seller_monthly_sales`` groups by.
SALES_GROUP_KEYS = (
    "refym",
    "seller_id",
    "order_status",
    "seller_state",
    "seller_city",
    CATEGORY,
    CATEGORY_ENGLISH,
)

# The cube dimensions and the bit each sets in the rolled_up bitmask when it is rolled up.
_DIMENSION_BITS = {"refym": 4, "seller_state": 2, CATEGORY: 1}
_N_GROUPING_SETS = 2 ** len(_DIMENSION_BITS)


def seller_monthly_sales(
    ledger: DataFrame, bucket_sizes: BucketSizes | None = None
) -> DataFrame:
    """Aggregate each seller's orders, customers and revenue by month, status and category.

    Groups without revenue are excluded. An order may span categories and a customer may span
    months, so ``cnt_order`` and ``cnt_cust`` are not additive across rows; use ``sales_cube`` for
    those subtotals. Canceled orders in the open period appear under their own status.
    ``bucket_sizes``, if given, are the ledger's bucket sizes by ``SALES_GROUP_KEYS``.
    """
    amount_cols = ["price", "price2", "freight_value"]
    summary = summarise_items(
        ledger, SALES_GROUP_KEYS, sums=amount_cols, sizes=bucket_sizes
    )
    labeled = summary.withColumn(CATEGORY_ENGLISH, category_display_name())
    return labeled.filter(F.col("price") > 0).select(
        *SALES_GROUP_KEYS,
        state_name("seller_state").alias("id"),
        F.col("n_orders").alias("cnt_order"),
        F.col("n_customers").alias("cnt_cust"),
        F.col("price").alias("amt_1"),
        F.col("price2").alias("amt_2"),
        F.col("freight_value").alias("f_value"),
        safe_divide("price", "n_customers").alias("unit_amt"),
    )


def diff_sales_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``seller_monthly_sales`` that were 'added', 'changed' or 'removed'."""
    join_key = F.struct("refym", "seller_id", "order_status", CATEGORY).alias("key")
    measures = F.struct("cnt_order", "cnt_cust", "amt_1", "amt_2", "f_value")
    joined = old.select(join_key, measures.alias("old")).join(
        new.select(join_key, measures.alias("new")), "key", "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "key.*",
        change_type.alias("change"),
        "new.*",
        F.col("old.amt_1").alias("old_amt_1"),
    )


def _reported_items(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, period: ReportingPeriod
) -> DataFrame:
    reported_orders = orders.filter(period.is_reported()).withColumn(
        "refym", month_key(PURCHASED_AT)
    )
    return reported_orders.join(items, "order_id").join(sellers, "seller_id", "left")


def state_monthly_sales(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Aggregate seller counts, order counts and revenue by month and seller state name."""
    return (
        _reported_items(orders, items, sellers, period)
        .groupBy("refym", state_name("seller_state").alias("state_name"))
        .agg(
            F.count_distinct("seller_id").alias("n_sellers"),
            F.count_distinct("order_id").alias("n_orders"),
            total("price").alias("amount"),
        )
    )


def sales_cube(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    period: ReportingPeriod,
) -> DataFrame:
    """Compute exact subtotals for every grouping set of month, seller state and category.

    ``rolled_up`` is a bitmask of rolled-up dimensions: 4 for month, 2 for state, 1 for category.
    """
    facts = materialize(
        _reported_items(with_person(orders, customers), items, sellers, period)
        .join(products, "product_id", "left")
        .select(
            *_DIMENSION_BITS,
            "order_id",
            CUSTOMER_UNIQUE_ID,
            "seller_id",
            "price",
            "freight_value",
        )
    )
    distinct_count_cols = {
        "n_orders": "order_id",
        "n_customers": CUSTOMER_UNIQUE_ID,
        "n_sellers": "seller_id",
    }
    amounts = facts.groupBy(*_DIMENSION_BITS).agg(
        F.sum("price").alias("amount"), F.sum("freight_value").alias("freight")
    )
    partial_aggs = _expand_grouping_sets(amounts)
    n_rows = facts.count()
    for output_col, value_col in distinct_count_cols.items():
        counts = _distinct_counts(facts, n_rows, value_col, output_col)
        partial_aggs = partial_aggs.unionByName(counts, allowMissingColumns=True)
    measures = [
        total(name).alias(name) for name in (*distinct_count_cols, "amount", "freight")
    ]
    return partial_aggs.groupBy("rolled_up", *_DIMENSION_BITS).agg(*measures)


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, with the rolled-up dimensions set to null."""
    expanded = df.withColumn(
        "rolled_up", F.explode(F.lit(list(range(_N_GROUPING_SETS))))
    )
    return expanded.withColumns(
        {
            name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
            for name, bit in _DIMENSION_BITS.items()
        }
    )


def _distinct_counts(
    df: DataFrame, n_rows: int, value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct values of ``value_col`` in each cell of the cube.

    Spark's built-in cube would shuffle all eight copies of a row. Repartitioning by value first
    lets each value be expanded and counted within one task. Skew is bounded, as a value has at most
    one cell per combination of month, state and category. Tasks hold the expanded rows in memory,
    so the partition count is sized for ``n_rows`` rows after expansion.
    """
    cells = repartition_by_keys(
        df.select(*_DIMENSION_BITS, value_col).distinct(),
        [value_col],
        _N_GROUPING_SETS * n_rows,
    )
    deduplicated = _expand_grouping_sets(cells).distinct()
    return deduplicated.groupBy("rolled_up", *_DIMENSION_BITS).agg(
        F.count(value_col).alias(output_col)
    )
