"""Tests that models beat simple baselines on held-out data and do not leak future data."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallbook.jobs import JOBS
from stallbook.models import clustering
from stallbook.plans import geography, predictions
from tests.builders import item, order, make_point, read_sources
from tests.comparison import assert_same_rows, query_duckdb


def _roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def trade_dir(request, data_root) -> str:
    return str(data_root / request.param)


def test_late_delivery_risk_meets_auc_threshold(spark, trade_dir):
    labelled = predictions.late_delivery_risk(spark, trade_dir).dropna().toPandas()
    assert _roc_auc(labelled.was_late, labelled.risk) >= 0.65


def test_orders_without_promised_date_do_not_affect_risk(spark, market, small_dir):
    tables = read_sources(small_dir)
    for n, (seller, *_) in enumerate(tables["sellers"]):
        slow_order = order(
            f"x{n}", "2018-01-01", handed_over="2018-03-01", arrived="2018-04-01"
        )
        tables["shop_orders"].append(slow_order)
        tables["order_items"].append(item(f"x{n}", seller=seller))
    assert_same_rows(
        predictions.late_delivery_risk(spark, market(**tables)).collect(),
        predictions.late_delivery_risk(spark, small_dir).collect(),
    )


def test_customer_forecast_matches_totals_and_identifies_high_value_customers(
    spark, trade_dir
):
    buyers = predictions.customer_value_forecast(spark, trade_dir).toPandas()
    assert buyers.expected_orders.sum() == pytest.approx(
        buyers.actual_orders.sum(), rel=0.25
    )
    if len(buyers) >= 20_000:
        assert buyers.expected_amount.sum() == pytest.approx(
            buyers.actual_amount.sum(), rel=0.25
        )
        top_decile = buyers.nlargest(len(buyers) // 10, "expected_amount")
        assert top_decile.actual_amount.sum() >= 0.18 * buyers.actual_amount.sum()


def test_fit_centroids_converges_or_raises(spark, monkeypatch):
    def fit() -> list[float]:
        points_df = spark.range(1000).select(F.col("id").cast("double").alias("x"))
        return [
            x for (x,) in clustering.fit_centroids(points_df, ["x"], F.lit(1), 2, 0.1)
        ]

    monkeypatch.setattr(clustering, "_FIRST_STEPS", 1)
    assert fit() == pytest.approx([249.5, 749.5], abs=1)
    monkeypatch.setattr(clustering, "_MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="settled"):
        fit()


def test_delivery_estimate_beats_median_and_promises_cover_about_90_percent(
    spark, trade_dir
):
    ((median,),) = query_duckdb(
        trade_dir,
        """SELECT median(arrived - purchased) FROM (${order_days})
           WHERE is_delivered AND purchased < '2018-05-01' AND arrived < '2018-05-01'""",
    )
    rows = predictions.delivery_days_estimate(spark, trade_dir).dropna().toPandas()
    mae = (rows.actual_days - rows.expected_days).abs().mean()
    assert mae <= 0.9 * (rows.actual_days - median).abs().mean()
    assert 0.85 <= (rows.actual_days <= rows.promise_days).mean() <= 0.96
    assert (rows.promise_days >= rows.expected_days).all()


def test_freight_estimate_beats_median_baseline(spark, trade_dir):
    ((median,),) = query_duckdb(
        trade_dir,
        """SELECT median(freight_value::DOUBLE)
           FROM (${order_days}) JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
           WHERE purchased < '2018-05-01' AND freight_value > 0""",
    )
    rows = (
        predictions.freight_estimate(spark, trade_dir)
        .where("freight_value > 0")
        .toPandas()
    )
    mae = (rows.freight_value - rows.expected_freight).abs().mean()
    assert mae <= 0.6 * (rows.freight_value - median).abs().mean()


def test_seller_churn_risk_meets_auc_threshold(spark, trade_dir):
    sellers = predictions.seller_churn_risk(spark, trade_dir).toPandas()
    assert _roc_auc(sellers.churned, sellers.risk) >= 0.65


def test_seller_forecast_beats_last_week_baseline(spark, trade_dir):
    last_week = query_duckdb(
        trade_dir,
        """SELECT seller_id, count(*) FROM (${shipments})
           WHERE purchased BETWEEN '2018-07-30' AND '2018-08-05' GROUP BY ALL""",
    )
    rows = predictions.seller_order_forecast(spark, trade_dir).toPandas()
    baseline = rows.seller_id.map(dict(last_week)).fillna(0)
    mae = (rows.actual_orders - rows.forecast_orders).abs().mean()
    assert mae <= (rows.actual_orders - baseline).abs().mean()
    assert rows.forecast_orders.sum() == pytest.approx(
        rows.actual_orders.sum(), rel=0.25
    )


def _load_train_test_purchases(
    source_dir: str,
) -> tuple[dict[str, set], dict[str, set]]:
    """Return the products each customer bought before May 2018 (train) and from then on (test)."""
    train, test = defaultdict(set), defaultdict(set)
    for customer, product, is_train in query_duckdb(
        source_dir,
        """SELECT customer_unique_id, product_id, purchased < '2018-05-01'
           FROM (${confirmed_items}) WHERE customer_unique_id IS NOT NULL""",
    ):
        (train if is_train else test)[customer].add(product)
    return train, test


def _get_validated_recommendations(
    spark, source_dir: str, train: dict[str, set]
) -> dict[str, set]:
    """Validate the recommendation lists and return the recommended products per customer."""
    catalog = set().union(*train.values())
    recs = defaultdict(list)
    for row in sorted(predictions.product_recommendations(spark, source_dir).collect()):
        recs[row.customer_unique_id].append(row)
    assert recs.keys() == {
        customer for customer in train if len(train[customer]) < len(catalog)
    }
    for customer, rows in recs.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(
            range(1, 1 + min(10, len(catalog) - len(train[customer])))
        )
        assert len((set(products) & catalog) - train[customer]) == len(products)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
    return {
        customer: {row.product_id for row in rows} for customer, rows in recs.items()
    }


def test_recommendations_beat_popularity_baseline(spark, trade_dir):
    train, test = _load_train_test_purchases(trade_dir)
    recs = _get_validated_recommendations(spark, trade_dir, train)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_popular(customer: str) -> set:
        return set(
            [
                p
                for p in ranking[: 10 + len(train[customer])]
                if p not in train[customer]
            ][:10]
        )

    hits = sum(bool(recs[customer] & test[customer]) for customer in train)
    assert hits > sum(
        bool(recommend_popular(customer) & test[customer]) for customer in train
    )


def test_recommendations_are_complete_when_customer_owns_most_products(
    spark, market, as_if_large
):
    sizes = {"all": 60, "nearly all": 57, "many": 45, "one": 1}
    source_dir = market(
        shop_orders=[order(name, "2018-01-01", customer=name) for name in sizes],
        shop_customers=[(name, name, None, None) for name in sizes],
        order_items=[
            item(o, n, f"p{n}", f"s{n % 2}") for o in sizes for n in range(sizes[o])
        ],
    )
    assert (
        len(
            _get_validated_recommendations(
                spark, source_dir, _load_train_test_purchases(source_dir)[0]
            )
        )
        == 3
    )


def test_seller_segments_are_compact_and_non_empty(spark, trade_dir):
    sellers = predictions.seller_segments(spark, trade_dir).toPandas()
    features = sellers[["mean_days", "late_share"]].assign(
        size=np.log(sellers.n_shipments),
        value=np.log1p(sellers.mean_amount.clip(lower=0)),
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(sellers.segment).mean()
    distances = _squared_distances(scaled.to_numpy(), centroids.to_numpy())
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == sellers.segment).mean() >= 0.98
    assert (
        distances[sellers.index, sellers.segment].sum()
        <= 0.55 * (scaled**2).to_numpy().sum()
    )


def test_hubs_are_weighted_centroids_of_their_nearest_prefixes(spark, trade_dir):
    rows = geography.delivery_hub_placement(spark, trade_dir).toPandas()
    points = rows[["lat", "lng"]].to_numpy()
    weights = rows.n_orders.to_numpy()
    hubs = (
        rows[["hub_id", "hub_lat", "hub_lng"]]
        .drop_duplicates()
        .set_index("hub_id")
        .sort_index()
    )
    assert hubs.index.tolist() == list(range(12))
    distances = _squared_distances(points, hubs.to_numpy())
    assert (distances.argmin(axis=1) == rows.hub_id).all()
    for hub_id, hub in hubs.iterrows():
        centroid = np.average(points, axis=0, weights=weights * (rows.hub_id == hub_id))
        assert math.dist(centroid, hub) <= 0.01
    baseline = _squared_distances(
        points, np.average(points, axis=0, weights=weights)[None]
    )
    assert weights @ distances.min(axis=1) <= 0.15 * weights @ baseline[:, 0]


@pytest.mark.parametrize("n_locations", [3, 13])
def test_every_hub_is_used_even_with_few_locations(spark, market, n_locations):
    prefixes = [str(n) for n in range(2 * n_locations)]
    source_dir = market(
        shop_orders=[order(p, customer=p) for p in prefixes],
        shop_customers=[(p, p, p, None) for p in prefixes],
        geolocation=[
            make_point(p, "a", 0.0, 80.0 / 3 ** (int(p) // 2)) for p in prefixes
        ],
    )
    hubs_df = geography.delivery_hub_placement(spark, source_dir)
    assert {row.hub_id for row in hubs_df.collect()} == set(range(min(n_locations, 12)))


# Reference SQL for the keys and observed values each model outputs alongside its predictions.
GROUND_TRUTH_QUERIES = {
    "late_delivery_risk": """
        SELECT order_id, CASE WHEN is_delivered THEN arrived > promised END
        FROM (${order_days}) WHERE purchased >= '2018-05-01'""",
    "delivery_days_estimate": """
        SELECT order_id, CASE WHEN is_delivered THEN arrived - purchased END
        FROM (${order_days}) WHERE purchased >= '2018-05-01'""",
    "freight_estimate": """
        SELECT DISTINCT order_id, order_item_id, freight_value::DOUBLE
        FROM (${order_days}) JOIN order_items USING (order_id) WHERE purchased >= '2018-05-01'""",
    "seller_churn_risk": """
        SELECT seller_id, count(*) FILTER (ahead BETWEEN -90 AND -1) AS recent,
               count(*) FILTER (ahead BETWEEN 0 AND 89) = 0
        FROM (SELECT *, purchased - DATE '2018-06-01' AS ahead FROM (${shipments}))
        GROUP BY ALL HAVING recent > 0""",
    "customer_value_forecast": """
        SELECT customer_unique_id, count(DISTINCT order_id) FILTER (ahead BETWEEN 0 AND 89),
               coalesce(sum(price) FILTER (ahead BETWEEN 0 AND 89), 0)::DOUBLE
        FROM (SELECT *, purchased - DATE '2018-06-01' AS ahead FROM (${order_days}))
        LEFT JOIN order_items USING (order_id)
        WHERE customer_unique_id IS NOT NULL GROUP BY ALL HAVING min(ahead) < 0""",
    "seller_order_forecast": """
        WITH weeks AS (
            SELECT seller_id, DATE '2018-08-06' + unnest([0, 7, 14, 21]) AS starts
            FROM (${shipments}) WHERE DATE '2018-08-06' - purchased BETWEEN 1 AND 84
            GROUP BY seller_id)
        SELECT seller_id, starts, count(*) FILTER (purchased - starts BETWEEN 0 AND 6)
        FROM weeks JOIN (${shipments}) USING (seller_id) GROUP BY ALL""",
    "seller_segments": """
        SELECT seller_id, count(*), avg(amount::DOUBLE), avg(arrived - purchased),
               avg((arrived > promised)::INTEGER)
        FROM (${shipments})
        WHERE is_delivered AND arrived - purchased IS NOT NULL AND promised IS NOT NULL
        GROUP BY ALL""",
}


@pytest.mark.parametrize("name", GROUND_TRUTH_QUERIES)
def test_every_edge_case_row_gets_a_valid_prediction(spark, odd_dir, as_if_large, name):
    expected = query_duckdb(odd_dir, GROUND_TRUTH_QUERIES[name])
    rows = JOBS[name](spark, odd_dir).collect()
    n_columns, upper_bound = len(expected[0]), 1 if name.endswith("risk") else 10_000
    if name == "customer_value_forecast":
        upper_bound = 2 * max(amount for _, _, amount in expected)
    assert_same_rows([row[:n_columns] for row in rows], expected)
    assert all(0 <= value <= upper_bound for row in rows for value in row[n_columns:])


def _mask_future_data(
    tables: dict, as_of: datetime, keep_indices: tuple[int, ...]
) -> dict:
    """Return the tables with orders placed on or after ``as_of`` masked.

    Their columns outside ``keep_indices`` are set to null and their items get a dummy freight value.
    """
    future_ids = {row[0] for row in tables["shop_orders"] if row[3] and row[3] >= as_of}
    orders = [
        tuple(
            value if row[0] not in future_ids or n in keep_indices else None
            for n, value in enumerate(row)
        )
        for row in tables["shop_orders"]
    ]
    items = [
        (*row[:-1], Decimal(999)) if row[0] in future_ids else row
        for row in tables["order_items"]
    ]
    return {**tables, "shop_orders": orders, "order_items": items}


@pytest.mark.parametrize(
    ("name", "as_of", "kept", "outcome"),
    [
        ("late_delivery_risk", "2018-05-01", (0, 1, 3, 7), "was_late"),
        ("delivery_days_estimate", "2018-05-01", (0, 1, 3), "actual_days"),
        ("freight_estimate", "2018-05-01", (0, 1, 3), "freight_value"),
        ("seller_churn_risk", "2018-06-01", (0,), "churned"),
        ("customer_value_forecast", "2018-06-01", (0,), "actual_orders actual_amount"),
        ("seller_order_forecast", "2018-08-06", (0,), "actual_orders"),
        ("product_recommendations", "2018-05-01", (0,), "none"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, market, small_dir, name, as_of, kept, outcome
):
    masked_tables = _mask_future_data(
        read_sources(small_dir), datetime.fromisoformat(as_of), kept
    )
    assert_same_rows(
        JOBS[name](spark, market(**masked_tables)).drop(*outcome.split()).collect(),
        JOBS[name](spark, small_dir).drop(*outcome.split()).collect(),
    )
