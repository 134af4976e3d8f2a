"""Skew-tolerant cumulative sums over ordered groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.tables import shuffle_partitions
from stallbook.sources.scratch import materialize

_SLICES_PER_PARTITION = 4


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


@dataclass(frozen=True)
class Offsets:
    """Per-group cumulative weights and totals.

    ``rows`` has two added columns: ``offset``, the total weight of the preceding rows in the
    group, and ``total``, the weight of the whole group.

    Rows are ordered by ``place``, a column uniformly distributed over [0, 1). Equal-width ranges
    of it split each group into similarly sized slices without a sampling pass, so a skewed group
    is spread across all tasks. A first pass over only the required columns sums each slice; the
    full rows are shuffled only once.
    """

    rows: DataFrame
    totals: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        tiebreak_cols: Sequence[str],
        weight: Column,
    ) -> "Offsets":
        """Compute offsets per group, ordered by ``place`` and then ``tiebreak_cols``.

        Null keys form their own group.
        """
        n_slices = _SLICES_PER_PARTITION * shuffle_partitions(df)
        slice_index = F.floor(F.col("place") * n_slices).alias("number")
        sliced_df = df.withColumn("slice", F.struct(*group_cols, slice_index))

        slice_sums_df = sliced_df.groupBy("slice").agg(F.sum(weight).alias("weight"))
        group_window = Window.partitionBy(F.col("slice").withField("number", F.lit(0)))
        slice_end = F.sum("weight").over(group_window.orderBy("slice.number"))
        slice_offsets_df = materialize(
            slice_sums_df.select(
                "slice",
                (slice_end - F.col("weight")).alias("offset"),
                F.sum("weight").over(group_window).alias("total"),
            )
        )

        slice_window = Window.partitionBy("slice").orderBy("place", *tiebreak_cols)
        local_offset = (
            F.sum(weight).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
            - weight
        )
        offsets_df = sliced_df.join(slice_offsets_df, "slice").withColumn(
            "offset", F.col("offset") + local_offset
        )
        totals_df = slice_offsets_df.select(
            *(f"slice.{name}" for name in group_cols), "total"
        ).distinct()
        return cls(offsets_df.drop("slice"), totals_df)
