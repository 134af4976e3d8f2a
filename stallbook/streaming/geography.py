"""A lookup table of each zip prefix's most frequent city, updated from the geolocation stream."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.geolocation import CityRule, city_totals, resolve_cities
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged
from stallbook.streaming.running import run_stream


def stream_zip_centroids(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a lookup table of each zip prefix's most frequent city and that city's centroid.

    Running totals are kept for every city in a prefix, so when the most frequent city changes, its
    centroid includes all of its earlier points. Individual points are not held in state.
    """
    outputs = Outputs(spark, output_dir)
    totals = city_totals(
        Sources(spark, source_dir).stream("geolocation", files_per_batch)
    )
    cities = outputs.keyed_table(
        "live_zip_cities", ["zip_prefix", "city"], totals.schema
    )
    lookup = outputs.keyed_table("live_zip_centroids", ["zip_prefix"], totals.schema)

    def upsert_centroids(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df) as updated_totals:
            cities.upsert(updated_totals, batch_id)
            candidate_cities = cities.read(matching=updated_totals.select("zip_prefix"))
            lookup.upsert(resolve_cities(candidate_cities, CityRule.MODAL), batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_centroids)
    run_stream(writer, outputs, "live_zip_centroids", interval)
    return lookup.read()
