"""The geolocation job, which picks a canonical city per zip prefix, and geospatial reports."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.models import hubs
from stallbook.operators import coverage, gazetteer, geolocation, median_centres
from stallbook.operators.geolocation import CityRule, prefix_locations
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.stored import StoredTable


def points_table(outputs: Outputs, name: str = "canonical_geolocation") -> StoredTable:
    """Return the CSV table that holds the points of each prefix's canonical city."""
    return outputs.table(name, file_format="csv")


def _store_points(sources: Sources, table: StoredTable, rule: CityRule) -> DataFrame:
    sources.verify("geolocation")
    return table.write(geolocation.canonical_points(sources.points, rule))


def canonical_geolocation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each prefix to its first city in code-point order and write that city's points."""
    table = points_table(Outputs(spark, output_dir))
    return _store_points(Sources(spark, source_dir), table, CityRule.FIRST)


def canonical_geolocation_modal(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each prefix to its most frequent city and write that city's points."""
    table = points_table(Outputs(spark, output_dir), "canonical_geolocation_modal")
    return _store_points(Sources(spark, source_dir), table, CityRule.MODAL)


def zip_centroids(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    city_rule: CityRule = CityRule.FIRST,
) -> DataFrame:
    """Write the lookup table used for all distances, with one city and centroid per prefix."""
    centroids = geolocation.zip_centroids(Sources(spark, source_dir).points, city_rule)
    return Outputs(spark, output_dir).table("zip_centroids").write(centroids)


def zip_city_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the prefixes that map to multiple cities or states, and the city each rule picks."""
    return geolocation.zip_city_conflicts(Sources(spark, source_dir).points)


def zip_city_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster prefixes into localities by shared city names."""
    return geolocation.zip_city_clusters(Sources(spark, source_dir).points)


def zip_median_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the geometric median of each prefix's points, which is robust to outliers."""
    return median_centres.zip_median_centres(Sources(spark, source_dir).points)


def geolocation_outliers(
    spark: SparkSession, source_dir: str, *, beyond_km: float = 50.0
) -> DataFrame:
    """Find outlier points that lie far from the other points in their prefix."""
    return geolocation.geolocation_outliers(
        Sources(spark, source_dir).points, beyond_km
    )


def missing_zip_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing customer and seller coordinates from the numerically nearest prefixes."""
    sources = Sources(spark, source_dir)
    locations = prefix_locations(sources.points)
    return geolocation.missing_zip_coordinates(
        sources.customers, sources.sellers, locations
    )


def seller_standard_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise seller city names by prefix, so spelling variants don't split report groups."""
    sources = Sources(spark, source_dir)
    return geolocation.seller_standard_city(sources.sellers, sources.points)


def city_name_matching(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a gazetteer that maps each spelling variant to a canonical city."""
    sources = Sources(spark, source_dir)
    city_mapping = gazetteer.city_gazetteer(sources.points, sources.sellers)
    return Outputs(spark, output_dir).table("city_gazetteer").write(city_mapping)


def nearest_category_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the nearest seller of each category purchased in each customer prefix."""
    sources = Sources(spark, source_dir)
    return coverage.nearest_category_seller(
        sources.orders,
        sources.items,
        sources.products,
        sources.sellers,
        sources.customers,
        prefix_locations(sources.points),
    )


def seller_local_market_share(
    spark: SparkSession, source_dir: str, *, radius_km: float = 50.0
) -> DataFrame:
    """Compute the demand within ``radius_km`` of each seller and the seller's share of it."""
    sources = Sources(spark, source_dir)
    locations = prefix_locations(sources.points)
    return coverage.seller_local_market_share(
        sources.orders,
        sources.items,
        sources.sellers,
        sources.customers,
        locations,
        radius_km,
    )


def _prefix_demand(sources: Sources) -> DataFrame:
    locations = prefix_locations(sources.points)
    return coverage.prefix_demand(sources.orders, sources.customers, locations)


def demand_zones(
    spark: SparkSession, source_dir: str, *, reach_km: float = 15.0
) -> DataFrame:
    """Cluster neighbouring customer prefixes into contiguous zones and aggregate their demand."""
    return coverage.demand_zones(_prefix_demand(Sources(spark, source_dir)), reach_km)


def delivery_hub_placement(
    spark: SparkSession, source_dir: str, *, n_hubs: int = 12
) -> DataFrame:
    """Place delivery hubs close to demand and assign each customer prefix to its nearest hub."""
    return hubs.assign_hubs(_prefix_demand(Sources(spark, source_dir)), n_hubs)
