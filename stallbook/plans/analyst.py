"""Ad hoc SQL over the source tables, for analysis not covered by an existing job."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.money import cast_decimals_to_double
from stallbook.period import DEFAULT_CUTOFF_DAY, DEFAULT_START_MONTH, ReportingPeriod
from stallbook.plans.ingestion import load_source_folder
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs

_DAILY_SALES_SQL = """
WITH open_orders AS (
    SELECT order_id, to_date(order_purchase_timestamp) AS purchase_date, order_status
    FROM shop_orders
    WHERE to_date(order_purchase_timestamp) >= :period_start
      AND to_date(order_purchase_timestamp) <= :cutoff_day
), sold AS (
    SELECT order_id, count(*) AS n_items, sum(price) AS amount, sum(freight_value) AS freight
    FROM open_orders
    JOIN order_items USING (order_id)
    GROUP BY order_id
)
SELECT purchase_date,
       order_status,
       count(*) AS n_orders,
       count_if(n_items IS NULL) AS n_itemless,
       coalesce(sum(n_items), 0) AS n_items,
       coalesce(sum(amount), 0) AS amount,
       coalesce(sum(freight), 0) AS freight
FROM open_orders
LEFT JOIN sold USING (order_id)
GROUP BY purchase_date, order_status
"""


def run_sql(
    spark: SparkSession,
    source_dir: str,
    *,
    statement: str,
    stored_in: str | None = None,
    all_files: bool = False,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Run Spark SQL over the source tables, with the dates :period_start and :cutoff_day bound.

    The dates are passed as parameters and never interpolated into the statement. The statement can
    also reference tables that jobs have written to the ``stored_in`` directory and, with
    ``all_files``, any CSV file in the source directory.
    """
    period = ReportingPeriod.parse(cutoff_day, start_month)
    if all_files:
        load_source_folder(spark, source_dir)
    Sources(spark, source_dir).register_views()
    if stored_in:
        Outputs(spark, stored_in).register_views()
    return spark.sql(
        statement, args={"period_start": period.start, "cutoff_day": period.cutoff}
    )


def open_period_daily_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Aggregate the open period's orders and revenue by day and status using the SQL interface."""
    daily_sales = run_sql(
        spark,
        source_dir,
        statement=_DAILY_SALES_SQL,
        cutoff_day=cutoff_day,
        start_month=start_month,
    )
    return cast_decimals_to_double(daily_sales)
