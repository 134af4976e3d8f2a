"""Tests that lazy query results can be recomputed after executor state is lost."""

import pytest

from stallbook.llm import queries


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.source_mix, queries.stratified_shards]
)
def test_recomputes_same_rows_after_shuffle_output_loss(
    spark, small_dir, as_if_large, query
):
    result_df = query(spark, small_dir)
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected
