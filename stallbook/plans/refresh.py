"""Nightly refresh that runs the geolocation, sales and delivery jobs as one resumable pipeline."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.status import is_delivered
from stallbook.operators.delivery import (
    DELIVERY_GROUP_KEYS,
    delivery_fact,
    seller_monthly_delivery,
    with_distance,
)
from stallbook.operators.geolocation import CityRule, canonical_points, zip_centroids
from stallbook.operators.keyed import BucketSizes, hash_bucket
from stallbook.operators.sales import SALES_GROUP_KEYS, seller_monthly_sales
from stallbook.period import DEFAULT_CUTOFF_DAY, DEFAULT_START_MONTH, ReportingPeriod
from stallbook.plans.delivery import (
    DELIVERY_SOURCES,
    centroids_table,
    export_table,
    city_rule_metadata,
    summary_table,
)
from stallbook.plans.geography import points_table
from stallbook.plans.sales import (
    build_prepartitioned_ledger,
    ledger_table,
    build_order_lines,
    sales_table,
    stage_by_month,
)
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.stored import StoredTable

_log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Write the five core outputs and return the row count and revenue of each.

    Each output is written with metadata identifying its source files and parameters, and is
    rebuilt only when that metadata changes. An interrupted run therefore resumes at the first
    incomplete output, and new sources or a new period never yield stale results. The ledger and
    the delivery table share one join of the sources. Each is counted once after it is written,
    both for the report and to size the tasks of its summary.
    """
    period = ReportingPeriod.parse(cutoff_day, start_month)
    sources = Sources(spark, source_dir)
    sources.verify(*DELIVERY_SOURCES)
    outputs = Outputs(spark, output_dir)
    source_meta = {"sources": sources.fingerprint(*DELIVERY_SOURCES)}
    sales_meta = {**source_meta, **period.as_note()}

    points = _read_or_build(
        points_table(outputs), source_meta, lambda: canonical_points(sources.points)
    )
    with ExitStack() as stack:

        @cache
        def get_staged_lines() -> DataFrame:
            orders = sources.orders.filter(period.is_reported() | is_delivered())
            return stack.enter_context(
                stage_by_month(build_order_lines(sources, orders))
            )

        @cache
        def get_delivery_fact() -> DataFrame:
            centroids = centroids_table(outputs, CityRule.FIRST).write(
                zip_centroids(points)
            )
            return with_distance(
                delivery_fact(get_staged_lines(), sources.translations, centroids)
            )

        ledger = _read_or_build(
            ledger_table(outputs),
            sales_meta,
            lambda: build_prepartitioned_ledger(sources, get_staged_lines(), period),
            gathered=True,
        )
        ledger_metrics, ledger_sizes = _item_metrics_and_bucket_sizes(
            "purchase_ledger", ledger, SALES_GROUP_KEYS
        )
        sales = _read_or_build(
            sales_table(outputs),
            sales_meta,
            lambda: seller_monthly_sales(ledger, ledger_sizes),
        )
        export = _read_or_build(export_table(outputs), source_meta, get_delivery_fact)
        export_metrics, export_sizes = _item_metrics_and_bucket_sizes(
            "delivery_distance_export", export, DELIVERY_GROUP_KEYS
        )
        delivery_meta = {**source_meta, **city_rule_metadata(CityRule.FIRST)}
        deliveries = _read_or_build(
            summary_table(outputs),
            delivery_meta,
            lambda: seller_monthly_delivery(get_delivery_fact(), export_sizes),
        )

    metrics = [
        _output_metrics("canonical_geolocation", points, None),
        ledger_metrics,
        _output_metrics("seller_monthly_sales", sales, "amt_1"),
        export_metrics,
        _output_metrics("seller_monthly_delivery", deliveries, "sum_amt"),
    ]
    return reduce(DataFrame.union, metrics)


def _read_or_build(
    table: StoredTable,
    metadata: dict,
    build: Callable[[], DataFrame],
    gathered: bool = False,
) -> DataFrame:
    if table.note() != metadata:
        return table.write(build(), metadata, gathered)
    _log.info("%s is up to date", table.root)
    return table.read()


def _output_metrics(name: str, df: DataFrame, amount_col: str | None) -> DataFrame:
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("n_rows"),
        (F.sum(amount_col) if amount_col else F.lit(None))
        .cast("double")
        .alias("amount"),
    )


def _item_metrics_and_bucket_sizes(
    name: str, df: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, BucketSizes]:
    """Compute an item-level table's metrics row and bucket sizes by ``group_keys`` in one scan."""
    bucket_stats = (
        df.groupBy(hash_bucket(group_keys)).agg(F.count("*"), F.sum("price")).collect()
    )
    bucket_sizes = {bucket: size for bucket, size, _ in bucket_stats}
    amounts = [amount for _, _, amount in bucket_stats if amount is not None]
    metrics = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(name).alias("output_name"),
        F.lit(sum(bucket_sizes.values())).cast("long").alias("n_rows"),
        F.lit(sum(amounts) if amounts else None).cast("double").alias("amount"),
    )
    return metrics, bucket_sizes
