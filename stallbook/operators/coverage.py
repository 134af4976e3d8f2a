"""Geographic demand and seller coverage metrics.

Orders are aggregated by zip prefix before distances are computed, so the spatial work scales with
the number of prefixes, not order volume. ``locations`` is the output of ``prefix_locations``.
"""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.columns import CATEGORY, CUSTOMER_ZIP, SELLER_ZIP
from stallbook.functions.geo import AXES, chord_km, to_cartesian
from stallbook.functions.money import coalesce_zero, safe_divide
from stallbook.operators.components import with_component
from stallbook.operators.delivery import seller_to_customer_km
from stallbook.operators.geolocation import with_party_locations
from stallbook.operators.keyed import join_aggregated
from stallbook.operators.orders import filter_delivered, shipments
from stallbook.operators.proximity import (
    box_within_radius,
    bounding_box,
    with_nearest_site,
    sum_within_radius,
)
from stallbook.sources.scratch import materialize

# Neighbours are at most two cells away per axis. Edges are undirected, so half the offsets suffice.
_NEIGHBOUR_CELL_OFFSETS = [
    list(offset) for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def _destinations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each delivered order with its customer's zip prefix, or null if unknown."""
    return (
        filter_delivered(orders)
        .join(customers, "customer_id", "left")
        .select("order_id", CUSTOMER_ZIP)
    )


def prefix_demand(
    orders: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return zip_prefix, n_orders, lat and lng for each geocoded prefix with a delivered order."""
    return materialize(
        filter_delivered(orders)
        .groupBy("customer_id")
        .count()
        .join(customers, "customer_id")
        .groupBy(F.col(CUSTOMER_ZIP).alias("zip_prefix"))
        .agg(F.sum("count").alias("n_orders"))
        .join(locations, "zip_prefix")
    )


def nearest_category_seller(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """For each prefix and category bought there, find the nearest seller that has delivered it."""
    delivered_items = (
        _destinations(orders, customers)
        .join(items, "order_id")
        .join(products.filter(F.col(CATEGORY).isNotNull()), "product_id")
    )
    # Aggregate both demand and supply per category in a single pass over the items.
    null_col = F.lit(None)
    buyer = F.struct(
        F.col(CUSTOMER_ZIP).alias("zip_prefix"), "order_id", null_col.alias("seller_id")
    )
    seller = F.struct(
        null_col.alias("zip_prefix"), null_col.alias("order_id"), "seller_id"
    )
    supply_and_demand = materialize(
        delivered_items.select(CATEGORY, F.inline(F.array(buyer, seller)))
        .groupBy("zip_prefix", CATEGORY, "seller_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )
    demand = supply_and_demand.drop("seller_id").join(locations, "zip_prefix")
    supply = (
        supply_and_demand.select(CATEGORY, "seller_id")
        .join(sellers.withColumnRenamed(SELLER_ZIP, "zip_prefix"), "seller_id")
        .join(locations, "zip_prefix")
    )
    return with_nearest_site(demand, supply, CATEGORY, "seller_id").drop("lat", "lng")


def seller_local_market_share(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    radius_km: float,
) -> DataFrame:
    """Compute each geocoded seller's share of the delivered orders within ``radius_km``."""
    seller_prefixes = sellers.select("seller_id", F.col(SELLER_ZIP).alias("zip_prefix"))
    local_demand = sum_within_radius(
        locations.join(seller_prefixes, "zip_prefix", "left_semi"),
        prefix_demand(orders, customers, locations),
        "n_orders",
        radius_km,
    ).withColumnRenamed("n_orders", "local_orders")
    seller_shipments = shipments(_destinations(orders, customers), items).join(
        sellers, "seller_id"
    )
    own_order_counts = (
        with_party_locations(seller_shipments, locations)
        .filter(seller_to_customer_km() <= radius_km)
        .groupBy("seller_id")
        .count()
    )
    return (
        join_aggregated(seller_prefixes, local_demand, ["zip_prefix"])
        .join(own_order_counts, "seller_id", "left")
        .select("seller_id", "local_orders", coalesce_zero("count").alias("own_orders"))
        .withColumn("local_share", safe_divide("own_orders", "local_orders"))
    )


def demand_zones(demand: DataFrame, radius_km: float) -> DataFrame:
    """Cluster ``prefix_demand`` into connected components, linking prefixes within ``radius_km``.

    Prefixes are bucketed into cubic grid cells with a diagonal shorter than the radius, so those
    in the same cell are connected without pairwise comparison. Two neighbouring cells are
    connected if any prefix in one has its nearest prefix in the other within the radius.
    """
    cell_size_km = 0.99 * chord_km(radius_km) / math.sqrt(3)
    cell_index = F.array(*(F.floor(F.col(axis) / cell_size_km) for axis in AXES))
    indexed_demand = demand.withColumns(to_cartesian("lat", "lng")).withColumn(
        "cube", cell_index
    )
    cells = materialize(
        indexed_demand.groupBy("cube").agg(
            F.min("zip_prefix").alias("cube_id"), *bounding_box()
        )
    )
    cell_prefixes = indexed_demand.join(cells.select("cube", "cube_id"), "cube").drop(
        "cube"
    )
    neighbour_cells = (
        cells.select(
            "cube_id", "cube", F.explode(F.lit(_NEIGHBOUR_CELL_OFFSETS)).alias("step")
        )
        .select(
            "cube_id",
            F.zip_with("cube", "step", lambda index, offset: index + offset).alias(
                "cube"
            ),
        )
        .join(cells.withColumnRenamed("cube_id", "other_cube"), "cube")
    )
    candidates = cell_prefixes.join(neighbour_cells, "cube_id").filter(
        box_within_radius(radius_km)
    )
    nearest_prefixes = with_nearest_site(
        candidates.select("cube_id", "other_cube", "lat", "lng").distinct(),
        cell_prefixes.withColumnRenamed("cube_id", "other_cube"),
        "other_cube",
        "zip_prefix",
        cell_degrees=(1 / 32, 1 / 256),
    )
    edges = nearest_prefixes.filter(F.col("km") <= radius_km).select(
        "cube_id", "other_cube"
    )
    prefix_zones = with_component(cell_prefixes, "cube_id", edges, "zone_id")
    zone_totals = prefix_zones.groupBy("zone_id").agg(
        F.count("*").alias("zone_prefixes"), F.sum("n_orders").alias("zone_orders")
    )
    return join_aggregated(
        prefix_zones.select("zip_prefix", "n_orders", "zone_id"),
        zone_totals,
        ["zone_id"],
    )
