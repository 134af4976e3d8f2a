"""Tests for city rules, spatial joins, connected components, geometric medians and city matching."""

import math
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from stallbook.operators.components import with_component
from stallbook.operators.coverage import demand_zones
from stallbook.operators.geolocation import (
    CityRule,
    canonical_points,
    filter_valid_points,
)
from stallbook.operators.proximity import with_nearest_site, sum_within_radius
from stallbook.plans import geography
from stallbook.sources.catalog import Sources
from tests.builders import make_point
from tests.comparison import assert_same_rows, query_duckdb


def _haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlng = math.sin((lng_b - lng_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlng**2
    return 2 * 6371.0088 * math.asin(math.sqrt(haversine))


def _generate_points(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate random points in a dense city, in its region, near the date line and worldwide."""
    clusters = [
        (-23.5, -46.6, 0.02),
        (-23.5, -46.6, 0.5),
        (0.0, 180.0, 0.3),
        (0.0, 0.0, 60.0),
    ]
    samples = [
        (rng.gauss(y, s), rng.gauss(x, s)) for y, x, s in rng.choices(clusters, k=count)
    ]
    return [
        (max(-90.0, min(90.0, lat)), (lng + 180) % 360 - 180) for lat, lng in samples
    ]


def _get_shuffle_row_counts(plan, column: str) -> list[int]:
    """Return the row count of each shuffle that includes ``column`` in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _get_shuffle_row_counts(plan.executedPlan(), column)
    if node_type.endswith("QueryStageExec"):
        return _get_shuffle_row_counts(plan.plan(), column)
    children = map(plan.children().apply, range(plan.children().size()))
    row_counts = [
        count for child in children for count in _get_shuffle_row_counts(child, column)
    ]
    if node_type == "ShuffleExchangeExec" and column in list(
        plan.schema().fieldNames()
    ):
        row_counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def _label_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        (CityRule.FIRST, ["1a", "2x", "4c"]),
        (CityRule.MODAL, ["1b", "1b", "1b", "2x", "4c"]),
    ],
)
def test_city_rules(spark, market, rule, kept):
    cities = {"1": "bbba", "2": "x", "3": [None], "4": "dc", None: "z"}
    rows = [
        make_point(prefix, city) for prefix, names in cities.items() for city in names
    ]
    canonical_df = canonical_points(
        Sources(spark, market(geolocation=rows)).points, rule
    )
    assert (
        sorted(row[0] + row.geolocation_city for row in canonical_df.collect()) == kept
    )
    assert_same_rows(
        canonical_points(canonical_df, rule).collect(), canonical_df.collect()
    )


def test_nearest_site_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    sites = [
        (rng.choice("aab"), n, *pt) for n, pt in enumerate(_generate_points(rng, 400))
    ]
    sites += [("tie", 2, 0.0, 1.0), ("tie", 1, 0.0, -1.0 - 1e-12), ("tie", 3, 0.0, 1.0)]
    places = [(rng.choice("abc"), *pt) for pt in _generate_points(rng, 400)] + [
        ("tie", 0.0, 0.0)
    ]
    result_df = with_nearest_site(
        spark.createDataFrame(places, "kind string, lat double, lng double"),
        spark.createDataFrame(sites, "kind string, site int, lat double, lng double"),
        "kind",
        "site",
    )
    expected = [
        (
            kind,
            *pt,
            min(
                (round(_haversine_km(pt, s[2:]), 6), s[1])
                for s in sites
                if s[0] == kind
            )[1],
        )
        for kind, *pt in places
        if kind != "c"
    ]
    assert_same_rows(result_df.drop("km").collect(), expected)


def test_nearest_site_limits_shuffle_size_with_dense_sites(spark, as_if_large):
    rng = random.Random(6)
    points = [
        (n, rng.uniform(-23.5, -23), rng.uniform(-47, -46.5)) for n in range(1200)
    ]
    places, sites = points[:200], points[200:]
    result_df = with_nearest_site(
        spark.createDataFrame(
            [("a", *row) for row in places], ["kind", "place", "lat", "lng"]
        ),
        spark.createDataFrame(
            [("a", *row) for row in sites], ["kind", "site", "lat", "lng"]
        ),
        "kind",
        "site",
    )
    expected = {
        n: min((round(_haversine_km(pt, s[1:]), 6), s[0]) for s in sites)[1]
        for n, *pt in places
    }
    assert {row.place: row.site for row in result_df.collect()} == expected
    row_counts = _get_shuffle_row_counts(
        result_df._jdf.queryExecution().executedPlan(), "place"
    )
    assert max(row_counts) < 8 * len(places)


@pytest.mark.parametrize("radius_km", [0.0, 50.0, 3000.0])
def test_sum_within_radius_matches_brute_force(spark, as_if_large, radius_km):
    rng = random.Random(2)
    sites = [(*pt, rng.randint(1, 9)) for pt in _generate_points(rng, 500)]
    places = _generate_points(rng, 200) + [sites[0][:2]]
    result_df = sum_within_radius(
        spark.createDataFrame(places, "lat double, lng double"),
        spark.createDataFrame(sites, "lat double, lng double, n bigint"),
        "n",
        radius_km,
    )
    expected = [
        (*pt, sum(s[2] for s in sites if _haversine_km(pt, s[:2]) <= radius_km))
        for pt in places
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("reach_km", [5.0, 15.0])
def test_demand_zones_match_brute_force(spark, reach_km):
    places = {
        f"{n:05d}": pt for n, pt in enumerate(_generate_points(random.Random(3), 600))
    }
    demand_df = spark.createDataFrame(
        [(prefix, 1, *pt) for prefix, pt in places.items()],
        "zip_prefix string, n_orders bigint, lat double, lng double",
    )
    edges = [
        (a, b)
        for a in places
        for b in places
        if _haversine_km(places[a], places[b]) <= reach_km
    ]
    zones_df = demand_zones(demand_df, reach_km).select("zip_prefix", "zone_id")
    assert dict(zones_df.collect()) == _label_connected_components(places, edges)


def test_connected_components_of_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 1000)
    edges = list(zip(chain, chain[1:])) + [(n, n + 1) for n in range(1000, 1300)]
    edges += [(1999, n) for n in range(1500, 2000)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    result_df = with_component(
        spark.range(2500), "id", spark.createDataFrame(edges), "smallest"
    )
    assert dict(result_df.collect()) == _label_connected_components(range(2500), edges)


def _minimize_mean_distance(points: np.ndarray) -> float:
    """Return the minimum mean distance from any centre to ``points``.

    The objective is convex, so nested golden-section searches (one per coordinate) suffice.
    """

    def minimize(cost, values: np.ndarray) -> float:
        low = values.min()
        high = values.max()
        inv_phi = (math.sqrt(5) - 1) / 2
        for _ in range(45):
            left = high - inv_phi * (high - low)
            right = low + inv_phi * (high - low)
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    def minimize_over_lng(lat: float) -> float:
        return minimize(
            lambda lng: np.abs(points - complex(lat, lng)).mean(), points.imag
        )

    return minimize(minimize_over_lng, points.real)


def test_median_centres_minimize_mean_distance_within_tolerance(spark, market):
    rng = random.Random(5)

    def make_blob(lat: float, lng: float, stddev: float, count: int) -> list:
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(count)]

    cases = {
        "single": [(1.0, 2.0)],
        "coincident": [(1.5, 2.5)] * 5,
        "pair": [(0.0, 0.0), (10.0, 10.0)],
        "line": [(n, 2.0 * n) for n in (0.0, 1.0, 5.0, 30.0)],
        "on a point": [(0.0, 0.0)] * 3 + [(1.0, 0.0), (0.0, 1.0), (1.0, 1.0)],
        "barely off a point": [(0.0, 0.0), (1.0, 1.73), (1.0, -1.73)],
        "flat valley": make_blob(0, 0, 0.01, 2) + make_blob(40, -40, 0.01, 2),
        "two towns": make_blob(0, 0, 0.01, 300) + make_blob(5, -5, 0.01, 300),
        "three towns": make_blob(0, 0, 0.001, 200)
        + make_blob(9, 1, 0.001, 199)
        + make_blob(1, 9, 0.001, 5),
        "strays": make_blob(-23, -46, 0.01, 3000)
        + [(0.0, 0.0), (23.0, -46.0), (95.0, 0.0)] * 5,
        **{
            f"random {n}": make_blob(0, 0, 10 ** rng.uniform(-5, 1), 3 + n)
            for n in range(15)
        },
    }
    rows = [
        make_point(prefix, None, *pt)
        for prefix, coords in cases.items()
        for pt in coords
    ]
    source_dir = market(geolocation=rows)
    points_by_prefix = (
        filter_valid_points(Sources(spark, source_dir).points)
        .toPandas()
        .groupby("zip_prefix")
    )
    centres = geography.zip_median_centres(spark, source_dir).collect()
    assert sorted(row.zip_prefix for row in centres) == sorted(cases)
    for row in centres:
        group = points_by_prefix.get_group(row.zip_prefix)
        points = (group.lat + 1j * group.lng).to_numpy()
        assert row.n_points == len(points)
        assert row.mean_distance == pytest.approx(
            np.abs(points - complex(row.lat, row.lng)).mean()
        )
        assert (
            row.mean_distance <= 1.001 * _minimize_mean_distance(points) + 1e-6
        ), row.zip_prefix


def test_gazetteer_merges_name_variants_but_not_distinct_places(spark, market):
    # These places and their misspellings are made up for the test.
    expected = {
        ("01000", "SP", "são tomé"): ("SP/sao tome", "exact"),
        ("01001", "SP", "são tomé"): ("SP/sao tome", "exact"),
        ("01000", "RJ", "são tomé"): ("SP/sao tome", "exact"),
        ("01000", "SP", " SAO  TOME"): ("SP/sao tome", "spelling"),
        ("01000", "SP", 'sao tome, zona "b"'): ("SP/sao tome", "annotated"),
        ("01000", "SP", "sao tome \\ sp"): ("SP/sao tome", "annotated"),
        ("01000", "SP", "sao tme"): ("SP/sao tome", "typo"),
        ("01001", "SP", "sao tmoe"): ("SP/sao tome", "typo"),
        ("09000", "SP", "sao tone"): ("SP/sao tone", "exact"),
        ("80000", "PR", "são tomé"): ("PR/sao tome", "exact"),
        ("80001", "PR", "vila alta"): ("PR/vila alta", "exact"),
        ("01000", "PR", "vila alta"): ("PR/vila alta", "exact"),
    }
    expected_sellers = {
        ("1000", "XX", "Sao Tome - SP"): ("SP/sao tome", "annotated"),
        (None, "sp", "sao tomme"): ("SP/sao tome", "typo"),
        (None, None, "nowhere"): ("CHK/nowhere", "exact"),
    }
    source_dir = market(
        geolocation=[
            make_point(prefix, city, state=state) for prefix, state, city in expected
        ],
        sellers=[
            (city, prefix, city, state) for prefix, state, city in expected_sellers
        ],
    )
    gazetteer = geography.city_name_matching(spark, source_dir).collect()
    assert {
        row[:3]: (row.place_id, row.match) for row in gazetteer
    } == expected | expected_sellers
    assert {row.place_name for row in gazetteer if row.place_id == "SP/sao tome"} == {
        "são tomé"
    }


def test_gazetteer_merges_rare_short_typos_and_state_suffixes(spark, market):
    # The misspellings are made up for the test.
    expected = {
        ("59000", "RN", "natal"): (50, "RN/natal", "exact"),
        ("59000", "RN", "natl"): (1, "RN/natal", "typo"),
        ("59000", "RN", "natal-rn"): (1, "RN/natal", "annotated"),
        ("59000", None, "Natal RN"): (1, "RN/natal", "annotated"),
        ("13300", "SP", "itu"): (50, "SP/itu", "exact"),
        ("13300", "SP", "ituu"): (1, "SP/itu", "typo"),
        ("13300", "SP", "ita"): (20, "SP/ita", "exact"),
        ("17200", "SP", "iau"): (1, "SP/iau", "exact"),
        ("17200", "SP", "vila se"): (1, "SP/vila se", "exact"),
    }
    points = []
    for (prefix, state, city), (count, *_) in expected.items():
        points += [make_point(prefix, city, state=state)] * count
    source_dir = market(geolocation=points, sellers=[("s", "13300", "iut", "SP")])
    rows = geography.city_name_matching(spark, source_dir).collect()
    actual = {row[:3]: (row.n_points, row.place_id, row.match) for row in rows}
    assert actual == expected | {("13300", "SP", "iut"): (0, "SP/itu", "typo")}


def test_nearest_seller_returns_all_rows_when_run_concurrently(
    spark, odd_dir, tmp_path
):
    def run_and_count_rows(run_id: int) -> tuple[int, int, int]:
        nearest_df = geography.nearest_category_seller(spark, odd_dir)
        nearest_df.write.parquet(path := str(tmp_path / str(run_id)))
        return (
            nearest_df.count(),
            spark.read.parquet(path).count(),
            len(nearest_df.collect()),
        )

    expected = len(query_duckdb(odd_dir, "${nearest_category_seller}"))
    with ThreadPoolExecutor(6) as pool:
        assert set(pool.map(run_and_count_rows, range(6))) == {(expected,) * 3}


def test_gazetteer_counts_every_point_and_seller_with_non_null_city(spark, odd_dir):
    sources = Sources(spark, odd_dir)
    gazetteer = geography.city_name_matching(spark, odd_dir).toPandas()
    assert not gazetteer.duplicated(["zip_prefix", "state", "city"]).any()
    assert (
        gazetteer.n_points.sum()
        == sources.points.dropna(subset="geolocation_city").count()
    )
    assert (
        gazetteer.n_sellers.sum()
        == sources.sellers.dropna(subset="seller_city").count()
    )
