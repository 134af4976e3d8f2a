"""Monetary helpers. Amounts are summed as exact decimals and cast to double only for output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def coalesce_zero(col: Column | str) -> Column:
    """Replace nulls in ``col`` with 0."""
    return F.coalesce(col, F.lit(0))


def total(col: Column | str, condition: Column | None = None) -> Column:
    """Sum ``col`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce_zero(
        F.sum(col if condition is None else F.when(condition, _to_column(col)))
    )


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide in double precision, returning null if the divisor is null or 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type that dashboards expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
