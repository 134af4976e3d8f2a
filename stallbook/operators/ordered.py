"""Window functions over groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.functions.money import coalesce_zero
from stallbook.operators.keyed import join_aggregated
from stallbook.session import SHUFFLE_PARTITIONS
from stallbook.sources.scratch import materialize

_SLICE = "_slice"
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group has more rows than the average shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    return bool(
        group_sizes.agg(F.max("_size") * n_partitions > F.sum("_size")).first()[0]
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, range-partitioned into slices of roughly equal size.

    A window partitioned by seller processes the largest seller in a single task. Here the rows are
    range-partitioned by group and sort keys, so a large group spans many slices. Windows run within
    each slice, and values needed from other slices are joined in afterwards.

    Only the first and last group of a slice can cross its boundaries. The tables of cross-slice
    values therefore hold at most two rows per slice, which is why they are broadcast.
    """

    sliced: DataFrame
    edge_groups: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Wrap ``df``, slicing it if skewed. ``order_by`` must be unique within each group."""
        df = materialize(df)
        if not _has_skewed_group(df, keys):
            return cls(
                df.withColumn(_SLICE, F.lit(0)),
                df.select(*keys).limit(0),
                keys,
                order_by,
            )
        partitioned = df.repartitionByRange(*keys, *order_by)
        sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        group_key = F.struct(*keys)
        boundaries = sliced.groupBy(_SLICE).agg(
            F.array(F.min(group_key), F.max(group_key)).alias("ends")
        )
        return cls(sliced, boundaries.select(F.inline("ends")), keys, order_by)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.sliced.drop(_SLICE)

    def with_running_sums(self, **values: Column) -> "OrderedGroups":
        """Add each value's running sum as ``name`` and its group total as ``name_total``."""
        slice_sums = self._edge_rows().groupBy(*self.keys, _SLICE)
        slice_sums = slice_sums.agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        group_window = self._across_slices().rowsBetween(*_UNBOUNDED_FRAME)
        cross_slice_sums = slice_sums.select(
            *self.keys,
            _SLICE,
            F.struct(*(F.sum(n).over(preceding_window).alias(n) for n in values)).alias(
                "_earlier"
            ),
            F.struct(*(F.sum(n).over(group_window).alias(n) for n in values)).alias(
                "_total"
            ),
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = self._within_slice().rowsBetween(*_UNBOUNDED_FRAME)
        sums = {}
        for name, value in values.items():
            sums[name] = coalesce_zero(
                F.sum(value).over(running_window)
            ) + coalesce_zero(f"_earlier.{name}")
            sums[f"{name}_total"] = F.coalesce(
                f"_total.{name}", F.sum(value).over(slice_window)
            )
        with_sums = self._carry(cross_slice_sums).withColumns(sums)
        return replace(self, sliced=with_sums.drop("_earlier", "_total"))

    def with_next(self, name: str, *columns: str) -> "OrderedGroups":
        """Add the next row's ``columns`` as the struct ``name``, null for a group's last row."""
        value = F.struct(*columns)
        row_number = F.row_number().over(self._within_slice())
        first_rows = (
            self._edge_rows()
            .withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
        )
        next_slice_value = F.lead(value).over(self._across_slices())
        boundary_values = first_rows.select(
            *self.keys, _SLICE, next_slice_value.alias(name)
        )
        next_value = F.coalesce(F.lead(value).over(self._within_slice()), name)
        return replace(
            self, sliced=self._carry(boundary_values).withColumn(name, next_value)
        )

    def _edge_rows(self) -> DataFrame:
        return join_aggregated(
            self.sliced, F.broadcast(self.edge_groups), self.keys, "left_semi"
        )

    def _carry(self, boundary_values: DataFrame) -> DataFrame:
        return join_aggregated(
            self.sliced, F.broadcast(boundary_values), [*self.keys, _SLICE], "left"
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
