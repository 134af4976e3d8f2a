"""Exact quantiles and ranks computed from value counts, so that no task holds an entire group.

A distribution has one row per group and distinct value, with the columns ``n_rows``,
``at_or_below`` and ``group_size``. The ``quantile`` and ``median`` aggregates take it as input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.ordered import OrderedGroups


def _value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("n_rows"), *extra_aggs)


def distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the cumulative distribution of a potentially high-cardinality column per group."""
    counts = OrderedGroups.of(_value_counts(df, keys, value_col), keys, [value_col])
    cumulative_counts = counts.with_running_sums(at_or_below=F.col("n_rows")).rows()
    return cumulative_counts.withColumnRenamed("at_or_below_total", "group_size")


def day_distribution(
    df: DataFrame, keys: Sequence[str], days_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the cumulative distribution of a day count, with ``extra_aggs`` for each value.

    Day counts have low cardinality, so a plain window is sufficient.
    """
    group_window = Window.partitionBy(*keys)
    return _value_counts(df, keys, days_col, *extra_aggs).withColumns(
        {
            "at_or_below": F.sum("n_rows").over(group_window.orderBy(days_col)),
            "group_size": F.sum("n_rows").over(group_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` of the group at or below it."""
    meets_threshold = F.col("at_or_below") * 100 >= F.col("group_size") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate to the median, averaging the two middle values if the group size is even."""
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("group_size"), F.col(value_col))
    )
    return (quantile(value_col, 50) + upper_median) / 2
