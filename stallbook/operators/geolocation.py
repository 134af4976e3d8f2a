"""Resolve raw address points to one city and one location per postal prefix.

Points can be heavily skewed by prefix. They are therefore pre-aggregated by prefix and city before
a city is selected, and raw points are only ever joined, never windowed, by prefix.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import CUSTOMER_ZIP, GEOLOCATION_ZIP, SELLER_ZIP
from stallbook.functions.geo import great_circle_km, is_finite, is_valid_coordinate
from stallbook.functions.text import normalize_text
from stallbook.operators.components import with_component
from stallbook.operators.keyed import join_aggregated, deduplicate_by_key
from stallbook.operators.quantiles import distribution, median
from stallbook.sources.scratch import materialize

PREFIX_LENGTH = 5

# With fewer points than this, it is impossible to tell which one is the outlier.
MIN_POINTS_FOR_OUTLIERS = 3


class CityRule(StrEnum):
    """Strategy for choosing the canonical city when a prefix's points have several."""

    FIRST = "first"
    """The first name in code-point order, regardless of frequency. Used by published reports."""

    MODAL = "modal"
    """The name with the most points, with ties broken by code-point order."""

    def pick(self, value: Column | str) -> Column:
        """Aggregate a prefix's ``city_totals`` to the ``value`` of the city this rule selects."""
        sort_key = (
            F.col("city")
            if self is CityRule.FIRST
            else F.struct(-F.col("n_points"), "city")
        )
        return F.min_by(value, sort_key)


def pad_zip_prefix(column: str) -> Column:
    """Left-pad a prefix to restore missing leading zeros, without truncating longer values."""
    return F.lpad(column, F.greatest(F.length(column), F.lit(PREFIX_LENGTH)), "0")


def rename_point_columns(points: DataFrame) -> DataFrame:
    """Select the geolocation columns as zip_prefix, lat, lng, city and state."""
    aliased_cols = [
        F.col(f"geolocation_{name}").alias(name)
        for name in ("lat", "lng", "city", "state")
    ]
    return points.select(F.col(GEOLOCATION_ZIP).alias("zip_prefix"), *aliased_cols)


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Return zip_prefix, lat and lng for points with a non-null prefix and valid coordinates."""
    is_valid = F.col("zip_prefix").isNotNull() & is_valid_coordinate("lat", "lng")
    return (
        rename_point_columns(points).filter(is_valid).select("zip_prefix", "lat", "lng")
    )


def city_totals(points: DataFrame) -> DataFrame:
    """Compute the point count and mean coordinates per prefix and city, in batch or streaming."""
    return (
        rename_point_columns(points)
        .dropna(subset=["zip_prefix", "city"])
        .groupBy("zip_prefix", "city")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("lat").alias("lat"),
            F.avg("lng").alias("lng"),
        )
    )


def resolve_cities(totals: DataFrame, rule: CityRule) -> DataFrame:
    """Select one ``city_totals`` row per prefix according to ``rule``."""
    selected = CityRule(rule).pick(F.struct("city", "n_points", "lat", "lng"))
    return (
        totals.groupBy("zip_prefix")
        .agg(selected.alias("won"))
        .select("zip_prefix", "won.*")
    )


def zip_centroids(points: DataFrame, rule: CityRule = CityRule.FIRST) -> DataFrame:
    """Return each prefix's canonical city, with that city's point count and mean coordinates."""
    return resolve_cities(city_totals(points), rule)


def canonical_points(points: DataFrame, rule: CityRule = CityRule.FIRST) -> DataFrame:
    """Filter to the points that match their prefix's canonical city, keeping duplicates."""
    canonical_cities = zip_centroids(points, rule).select("zip_prefix", "city")
    join_keys = [GEOLOCATION_ZIP, "geolocation_city"]
    matched = points.join(
        materialize(canonical_cities).toDF(*join_keys), join_keys, "left_semi"
    )
    return matched.select(*points.columns)


def prefix_locations(points: DataFrame) -> DataFrame:
    """Return zip_prefix, lat and lng for prefixes whose centroid has finite coordinates."""
    valid_centroids = zip_centroids(points).filter(is_finite("lat") & is_finite("lng"))
    return materialize(valid_centroids.select("zip_prefix", "lat", "lng"))


def approx_median_centres(points: DataFrame) -> DataFrame:
    """Approximate each prefix's median lat and lng, which are more outlier-robust than means."""
    medians = [
        F.percentile_approx(axis, 0.5, 100).alias(axis) for axis in ("lat", "lng")
    ]
    return materialize(filter_valid_points(points).groupBy("zip_prefix").agg(*medians))


def with_party_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add cust_lat, cust_lng, seller_lat and seller_lng by zip prefix, null where unknown."""
    lookup = locations.select("zip_prefix", "lat", "lng")
    for zip_col, party in ((CUSTOMER_ZIP, "cust"), (SELLER_ZIP, "seller")):
        df = df.join(
            lookup.toDF(zip_col, f"{party}_lat", f"{party}_lng"), zip_col, "left"
        )
    return df


def zip_city_conflicts(points: DataFrame) -> DataFrame:
    """Return prefixes with multiple cities or states, and the city each rule would select."""
    rule_aggs = [
        rule.pick(column).alias(f"{rule}_{suffix}")
        for rule in CityRule
        for column, suffix in (("city", "city"), ("n_points", "points"))
    ]
    # The window runs on pre-aggregated rows, one per state for each prefix and city.
    city_point_count = F.sum("count").over(Window.partitionBy("zip_prefix", "city"))
    return (
        rename_point_columns(points)
        .dropna(subset=["zip_prefix", "city"])
        .groupBy("zip_prefix", "city", "state")
        .count()
        .withColumn("n_points", city_point_count)
        .groupBy("zip_prefix")
        .agg(
            F.sum("count").alias("n_points"),
            F.count_distinct("city").alias("n_cities"),
            F.count_distinct("state").alias("n_states"),
            *rule_aggs,
        )
        .filter((F.col("n_cities") > 1) | (F.col("n_states") > 1))
    )


def zip_city_clusters(points: DataFrame) -> DataFrame:
    """Cluster prefixes into connected components linked by shared (state, city) pairs."""
    city_keys = ["state", "city"]
    mentions = materialize(
        rename_point_columns(points)
        .select("zip_prefix", *city_keys)
        .dropna()
        .distinct()
    )
    # Link each prefix to its city's smallest prefix to avoid generating all pairwise edges.
    anchors = mentions.groupBy(*city_keys).agg(F.min("zip_prefix").alias("anchor"))
    edges = join_aggregated(mentions, anchors, city_keys).select("zip_prefix", "anchor")
    vertices = edges.groupBy("zip_prefix").agg(
        F.count_if(F.col("zip_prefix") == F.col("anchor")).alias("n_anchored")
    )
    members = with_component(vertices, "zip_prefix", edges, "cluster_id")
    cluster_stats = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_prefixes"), F.sum("n_anchored").alias("n_names")
    )
    return join_aggregated(members.drop("n_anchored"), cluster_stats, ["cluster_id"])


def geolocation_outliers(points: DataFrame, threshold_km: float) -> DataFrame:
    """Return distinct points over ``threshold_km`` from their prefix's exact median coordinates."""
    valid_points = filter_valid_points(points)
    coordinates = valid_points.unpivot("zip_prefix", ["lat", "lng"], "axis", "degrees")
    centres = materialize(
        distribution(coordinates, ["zip_prefix", "axis"], "degrees")
        .filter(F.col("group_size") >= MIN_POINTS_FOR_OUTLIERS)
        .groupBy("zip_prefix")
        .pivot("axis", ["lat", "lng"])
        .agg(median("degrees"))
        .toDF("zip_prefix", "median_lat", "median_lng")
    )
    return (
        valid_points.join(centres, "zip_prefix")
        .withColumn("km", great_circle_km("lat", "lng", "median_lat", "median_lng"))
        .filter(F.col("km") > threshold_km)
        .groupBy(*valid_points.columns, "median_lat", "median_lng", "km")
        .agg(F.count("*").alias("n_rows"))
        .select(*valid_points.columns, "n_rows", "median_lat", "median_lng", "km")
    )


def missing_zip_coordinates(
    customers: DataFrame, sellers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Impute coordinates for customer and seller prefixes that have no location.

    Prefixes are numbered by region, so each missing prefix is zero-padded and assigned the mean
    location of the known prefixes that share the most leading characters with it.
    """
    is_seller = F.col("sells")
    customer_zips = customers.select(
        F.col(CUSTOMER_ZIP).alias("zip_prefix"), F.lit(False).alias("sells")
    )
    missing = (
        customer_zips.union(sellers.select(SELLER_ZIP, F.lit(True)))
        .filter(F.col("zip_prefix").isNotNull())
        .groupBy("zip_prefix")
        .agg(
            F.count_if(~is_seller).alias("n_customers"),
            F.count_if(is_seller).alias("n_sellers"),
        )
        .join(locations, "zip_prefix", "left_anti")
    )
    donors = (
        _explode_prefixes(locations, F.col("zip_prefix"))
        .filter(F.col("stem") != "")
        .groupBy("stem")
        .agg(
            F.count("*").alias("n_donors"),
            F.avg("lat").alias("lat"),
            F.avg("lng").alias("lng"),
        )
        .withColumn("shared_length", F.length("stem"))
    )
    stems = _explode_prefixes(missing, pad_zip_prefix("zip_prefix"))
    candidates = join_aggregated(stems, donors, ["stem"], "left").fillna(
        0, ["shared_length", "n_donors"]
    )
    best_matches = deduplicate_by_key(candidates, ["zip_prefix"], ["shared_length"])
    return best_matches.select(
        *missing.columns, "shared_length", "n_donors", "lat", "lng"
    )


def _explode_prefixes(df: DataFrame, text: Column) -> DataFrame:
    """Explode ``text`` into one row per leading substring, from empty to full length."""
    stems = F.transform(
        F.sequence(F.lit(0), F.length(text)), lambda length: F.left(text, length)
    )
    return df.withColumn("stem", F.explode(stems))


def seller_standard_city(sellers: DataFrame, points: DataFrame) -> DataFrame:
    """Compare each seller's city with the most frequent city for its prefix."""
    modal_cities = zip_centroids(points, CityRule.MODAL).select(
        F.col("zip_prefix").alias(SELLER_ZIP), F.col("city").alias("standard_city")
    )
    city = F.col("seller_city")
    standard_city = F.col("standard_city")
    joined = join_aggregated(sellers, materialize(modal_cities), [SELLER_ZIP], "left")
    mismatches = (
        joined.filter(city != standard_city).select(city, standard_city).distinct()
    )
    compared = mismatches.withColumn(
        "is_alike", normalize_text(city) == normalize_text(standard_city)
    )
    return join_aggregated(joined, compared, mismatches.columns, "left").select(
        "seller_id",
        city,
        standard_city,
        F.when(city.isNull() | standard_city.isNull(), "unknown")
        .when(city == standard_city, "same")
        .when(F.col("is_alike"), "spelling")
        .otherwise("different")
        .alias("verdict"),
    )
