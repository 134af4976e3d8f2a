"""The sales job, which writes the purchase ledger and its summary, and the sales reports."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.columns import CATEGORY, PURCHASED_AT
from stallbook.functions.calendar import month_key
from stallbook.functions.money import cast_decimals_to_double
from stallbook.operators import baskets, categories, ledger, rankings, sales, trends
from stallbook.operators.orders import order_lines
from stallbook.period import (
    DEFAULT_CUTOFF_DAY,
    DEFAULT_START_MONTH,
    ReportingPeriod,
    parse_day,
)
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged
from stallbook.sources.stored import StoredTable

LEDGER_SOURCES = (
    "shop_orders",
    "order_items",
    "sellers",
    "products",
    "category_translation",
    "shop_customers",
)

# This sort order clusters similar rows within a month, improving file and shuffle compression.
_SORT_KEYS = ("seller_id", CATEGORY, "order_id")


def build_order_lines(sources: Sources, orders: DataFrame) -> DataFrame:
    """Join ``orders`` to the source tables to build ``order_lines`` with product categories."""
    # The products table quickly gets too large to broadcast, so join it while rows are narrow.
    items = categories.with_category_code(sources.items, sources.products)
    return order_lines(orders, items, sources.sellers, sources.customers).drop(
        "customer_state"
    )


def stage_by_month(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage ``lines`` partitioned by purchase month so that the joins run only once."""
    lines_with_month = lines.withColumn("refym", month_key(PURCHASED_AT))
    sorted_lines = lines_with_month.sortWithinPartitions("refym", *_SORT_KEYS)
    return staged(lines.sparkSession, sorted_lines, partition_by="refym")


def build_ledger(
    sources: Sources, orders: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Build the purchase ledger for ``orders`` using the items and lookup tables in ``sources``."""
    lines = build_order_lines(sources, orders.filter(period.is_reported()))
    return ledger.purchase_ledger(lines, sources.translations, period)


def build_prepartitioned_ledger(
    sources: Sources, lines: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Build the ledger from ``stage_by_month`` output so it can be written without a shuffle."""
    ledger_df = ledger.purchase_ledger(lines, sources.translations, period)
    return ledger_df.sortWithinPartitions("refym", *_SORT_KEYS)


def ledger_table(outputs: Outputs) -> StoredTable:
    """Return the output table for the purchase ledger, partitioned by month."""
    return outputs.table("purchase_ledger", partition_by="refym")


def sales_table(outputs: Outputs) -> StoredTable:
    """Return the output table for the seller sales summary."""
    return outputs.table("seller_monthly_sales")


def store_ledger(
    outputs: Outputs,
    ledger_df: DataFrame,
    period: ReportingPeriod,
    gathered: bool = False,
) -> DataFrame:
    """Write the ledger for ``period`` and register it as the purchase_ledger temp view."""
    stored_ledger = ledger_table(outputs).write(ledger_df, period.as_note(), gathered)
    stored_ledger.createOrReplaceTempView("purchase_ledger")
    return stored_ledger


def store_summary(outputs: Outputs, stored_ledger: DataFrame) -> DataFrame:
    """Write monthly sales per seller, using the stored ledger to avoid repeating the joins."""
    return sales_table(outputs).write(sales.seller_monthly_sales(stored_ledger))


def _roll_outputs_forward(
    sources: Sources, outputs: Outputs, lines: DataFrame, period: ReportingPeriod
) -> Column:
    """Incrementally update the ledger and summary just published from ``lines`` to ``period``.

    Only the months that differ between the two periods are rebuilt. Returns a predicate that
    selects those months.
    """
    table = ledger_table(outputs)
    changed_months = sorted(
        period.months_changed_from(ReportingPeriod.from_note(table.note()))
    )
    month_filter = F.col("refym").isin(changed_months)
    rebuilt_df = build_prepartitioned_ledger(
        sources, lines.filter(month_filter), period
    )
    table.replace_partitions(
        rebuilt_df, changed_months, period.as_note(), gathered=True
    )
    stored_ledger = table.read()
    stored_ledger.createOrReplaceTempView("purchase_ledger")
    sales_table(outputs).replace_where(
        month_filter, sales.seller_monthly_sales(stored_ledger.filter(month_filter))
    )
    return month_filter


def _run_ledger(
    sources: Sources, outputs: Outputs, period: ReportingPeriod
) -> DataFrame:
    sources.verify(*LEDGER_SOURCES)
    return store_ledger(outputs, build_ledger(sources, sources.orders, period), period)


def purchase_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
    legacy_boundary: bool = False,
) -> DataFrame:
    """Write the item-level ledger: past delivered orders plus all orders in the open period."""
    period = ReportingPeriod.parse(cutoff_day, start_month, legacy_boundary)
    stored_ledger = _run_ledger(
        Sources(spark, source_dir), Outputs(spark, output_dir), period
    )
    return cast_decimals_to_double(stored_ledger)


def purchase_ledger_legacy_boundary(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Reproduce a legacy ledger, whose period starts on the 10th, without writing it."""
    period = ReportingPeriod.parse(cutoff_day, start_month, legacy_boundary=True)
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(build_ledger(sources, sources.orders, period))


def seller_monthly_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
    legacy_boundary: bool = False,
) -> DataFrame:
    """Write the ledger, then each seller's monthly sales by order status and category."""
    period = ReportingPeriod.parse(cutoff_day, start_month, legacy_boundary)
    outputs = Outputs(spark, output_dir)
    stored_ledger = _run_ledger(Sources(spark, source_dir), outputs, period)
    return cast_decimals_to_double(store_summary(outputs, stored_ledger))


def sales_publication_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
    first_cutoff_day: str = "20180827",
    first_start_month: str = "201807",
) -> DataFrame:
    """Republish the ledger and its summary, and write a change log of the summary rows.

    On the initial run, the first period is published as a baseline. Both periods then share one
    join of the sources, so only the months in which they differ are rebuilt and compared.
    Output from an earlier run may be based on different source data, so it is fully rebuilt.
    A rerun for the same cutoff day is still compared with the publication before that day.
    """
    period = ReportingPeriod.parse(cutoff_day, start_month)
    first_period = ReportingPeriod.parse(first_cutoff_day, first_start_month)
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    summary = sales_table(outputs)
    baseline = outputs.table("sales_changes/baseline")
    sources.verify(*LEDGER_SOURCES)
    is_first_run = not summary.exists()
    order_filter = (
        period.is_reported() | first_period.is_reported()
        if is_first_run
        else period.is_reported()
    )
    joined = build_order_lines(sources, sources.orders.filter(order_filter)).select(
        *ledger.LINE_COLUMNS
    )
    with stage_by_month(joined) as lines:

        def publish(target_period: ReportingPeriod) -> DataFrame:
            ledger_df = build_prepartitioned_ledger(sources, lines, target_period)
            return store_summary(
                outputs, store_ledger(outputs, ledger_df, target_period, gathered=True)
            )

        baseline_meta = {"before": period.cutoff.isoformat()}
        if is_first_run:
            baseline.write(publish(first_period), baseline_meta)
            month_filter = _roll_outputs_forward(sources, outputs, lines, period)
            old_df, new_df = baseline.read().filter(
                month_filter
            ), summary.read().filter(month_filter)
        else:
            if baseline.note() != baseline_meta:
                baseline.write(summary.read(), baseline_meta)
            old_df, new_df = baseline.read(), publish(period)
    change_log = outputs.table(f"sales_changes/{period.cutoff}")
    return cast_decimals_to_double(
        change_log.write(sales.diff_sales_summaries(old_df, new_df))
    )


def products_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add English category names to products and register the products_with_category temp view."""
    sources = Sources(spark, source_dir)
    products = categories.products_with_category(sources.products, sources.translations)
    products.createOrReplaceTempView("products_with_category")
    return products


def state_monthly_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Aggregate sales by month and seller state for the sales map; unmapped states show as CHK."""
    period = ReportingPeriod.parse(cutoff_day, start_month)
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        sales.state_monthly_sales(
            sources.orders, sources.items, sources.sellers, period
        )
    )


def sales_cube(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Compute exact subtotals for every combination of month, seller state and category."""
    period = ReportingPeriod.parse(cutoff_day, start_month)
    sources = Sources(spark, source_dir)
    cube = sales.sales_cube(
        sources.orders,
        sources.items,
        sources.sellers,
        sources.products,
        sources.customers,
        period,
    )
    return cast_decimals_to_double(cube)


def seller_month_to_date(
    spark: SparkSession, source_dir: str, *, cutoff_day: str = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Compare each seller's month-to-date sales with the same days of the previous month."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        trends.seller_month_to_date(
            sources.orders, sources.items, sources.customers, cutoff
        )
    )


def seller_daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each seller's daily revenue with 7-day, 28-day and month-to-date totals."""
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        trends.seller_daily_sales_trend(sources.orders, sources.items)
    )


def seller_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each seller's MoM and YoY revenue growth, including months with no sales."""
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        trends.seller_sales_growth(sources.orders, sources.items)
    )


def seller_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each seller's monthly revenue change into price, volume and product effects."""
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        trends.seller_revenue_bridge(sources.orders, sources.items)
    )


def top_sellers_by_category(
    spark: SparkSession, source_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the top sellers in each category and month, with their market share."""
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        rankings.top_sellers_by_category(
            sources.orders, sources.items, sources.products, places
        )
    )


def seller_product_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each seller's products by revenue and assign ABC (Pareto) classes."""
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        rankings.seller_product_abc(sources.orders, sources.items)
    )


def seller_price_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each seller's monthly prices with competitors' prices for the same products."""
    sources = Sources(spark, source_dir)
    return rankings.seller_price_position(sources.orders, sources.items)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, as bundle candidates."""
    return baskets.products_bought_together(Sources(spark, source_dir).items)
