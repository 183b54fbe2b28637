"""Model tests, including evaluation on held-out data against naive baselines."""

import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest

from tallymill.models import queries
from tallymill.models.clusters import cluster_customers
from tallymill.models.forecast import forecast_sales
from tallymill.models.latency import predict_unknown_latencies
from tallymill.models.recommendations import recommend_products
from tallymill.models.segments import predict_segments
from tallymill.models.unusual_hours import detect_anomalous_hours
from tallymill.plans.logs.requests import get_valid_requests
from tallymill.plans.logs.sql import COLLECTED_REQUESTS
from tallymill.plans.orders.sql import CUSTOMER_ACTIVITY
from tallymill.plans.sales.sql import DAILY_CATEGORY_SALES
from tallymill.schemas import (
    API_LOGS,
    CUSTOMER_MASTER,
    ORDER_LINES,
    SALES,
    SALES_ORDERS,
)
from tallymill.session import ROWS_PER_TASK, session_settings
from tests.compare import assert_matches_sql, connect
from tests.frames import make_df, rows
from tests.plans import recorded_shuffles


def test_forecast_beats_trailing_mean_baseline(spark, large_data_dir):
    start = date(2025, 12, 4)
    daily = connect(large_data_dir).sql(DAILY_CATEGORY_SALES).fetchall()
    sales = defaultdict(
        float, {(category, day): float(total) for category, day, total in daily}
    )
    forecast = rows(queries.category_sales_forecast(spark, large_data_dir, start))
    assert len(forecast) == 28 * len(
        {category for category, day, _ in daily if day < start}
    )
    error = baseline_error = 0
    for category, day, predicted, actual in forecast:
        assert actual == sales[category, day]
        mean = np.mean(
            [sales[category, start - timedelta(lag)] for lag in range(1, 29)]
        )
        error += abs(predicted - actual)
        baseline_error += abs(mean - actual)
    assert error <= 0.8 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    start = date(2030, 1, 7)
    days = [start - timedelta(lag) for lag in range(1, 71)]
    lines = [(str(day), "Mug", "Kitchen", day.weekday(), 10) for day in days]
    lines += [
        ("2029-12-25", "Mug", "Kitchen", 1000, 10),
        (str(start), "Mug", "Kitchen", 5000, 1),
    ]
    lines += [(str(start), "Hoe", "Garden", 1, 1)]
    forecast = forecast_sales(make_df(spark, SALES, lines), start, days=7)
    assert [row[2] for row in rows(forecast, "day")] == pytest.approx(
        [0, 10, 20, 30, 40, 50, 60]
    )


def test_forecast_includes_long_inactive_category(spark):
    start = date(2030, 1, 7)
    lines = [
        (str(start - timedelta(lag)), "Mug", "Kitchen", 1, 10) for lag in range(1, 29)
    ]
    lines += [
        (str(start - timedelta(lag)), "Hoe", "Garden", 1, 10) for lag in range(701, 729)
    ]
    forecast = rows(
        forecast_sales(make_df(spark, SALES, lines), start, days=1), "category"
    )
    assert 0 < forecast[0][2] < 0.1 and sum(
        row[2] for row in forecast
    ) == pytest.approx(10)


def test_latency_model_beats_median_baseline(spark, large_data_dir):
    requests = connect(large_data_dir).sql(
        f"SELECT DISTINCT log_id, latency FROM ({COLLECTED_REQUESTS})"
    )
    latencies = {
        n: ms if ms is not None and ms >= 0 else None for n, ms in requests.fetchall()
    }
    median = np.median([ms for n, ms in latencies.items() if ms is not None and n % 5])
    predictions = rows(queries.latency_fill_model(spark, large_data_dir), "log_id")
    assert [row[:3] for row in predictions] == [
        (n, "missing" if ms is None else "held_out", ms)
        for n, ms in sorted(latencies.items())
        if ms is None or n % 5 == 0
    ]
    assert all(0 <= row[3] < np.inf for row in predictions)
    actual, predicted = np.array(
        [row[2:] for row in predictions if row[1] == "held_out"]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_held_out_latencies_are_excluded_from_training(spark):
    def predict(*latencies: tuple[int, str]) -> list[tuple]:
        logs = [
            (n, "2030-01-01", f"/only/{chr(97 + n)}", None, None, ms)
            for n, ms in latencies
        ]
        return rows(predict_unknown_latencies(make_df(spark, API_LOGS, logs)), "log_id")

    assert predict((1, "30"), (2, "-1"), (5, "9000"), (5, "9000")) == [
        (2, "missing", None, pytest.approx(30)),
        (5, "held_out", 9000, pytest.approx(30)),
    ]
    assert predict((5, "9000")) == [(5, "held_out", 9000, None)]


def test_segment_model_beats_majority_class_baseline(spark, large_data_dir):
    predictions = rows(queries.customer_segment_prediction(spark, large_data_dir))
    train_counts = Counter(
        label for _, split, label, _ in predictions if split == "train"
    )
    held_out = [
        (label, pred) for _, split, label, pred in predictions if split == "held_out"
    ]
    assert {pred for *_, pred in predictions} <= set(train_counts)
    accuracy = np.mean([label == pred for label, pred in held_out])
    assert (
        accuracy
        >= np.mean([label == train_counts.most_common()[0][0] for label, _ in held_out])
        + 0.25
    )


def test_held_out_segments_are_excluded_from_training(spark, either_path):
    customers = [
        (1, "K1", "", "Home", ""),
        (4, "K2", "", "Home", ""),
        (5, "K2", "", "Trade", ""),
    ]
    master = make_df(spark, CUSTOMER_MASTER, customers)
    orders = [("K1", "Mug", 1), ("K2", "Saw", 90), ("K3", None, None), (None, "Saw", 1)]
    lines = make_df(spark, ORDER_LINES, [(None, None, *line, None) for line in orders])
    assert rows(predict_segments(lines, master), "customer_id") == [
        ("K1", "train", "Home", "Home"),
        ("K2", "held_out", "Trade", "Home"),
        ("K3", "unknown", None, "Home"),
    ]
    assert {row[3] for row in rows(predict_segments(lines, master.limit(0)))} == {None}


def test_segment_model_supports_high_cardinality_labels(spark):
    master = make_df(
        spark,
        CUSTOMER_MASTER,
        [(5 * n + 1, f"K{n}", "", f"G{n}", "") for n in range(1100)],
    )
    orders = [
        (None, None, f"{prefix}{n}", f"P{n}", 2 ** (n % 60), None)
        for n in range(1100)
        for prefix in "KU"
    ]
    predictions = rows(predict_segments(make_df(spark, ORDER_LINES, orders), master))
    assert len(predictions) == 2200 and all(
        row[3][1:] == row[0][1:] for row in predictions
    )


@pytest.mark.parametrize("buyers", [200, 1600])
def test_segment_scoring_bounds_rows_per_task_as_input_grows(
    spark, as_if_large, buyers
):
    customers = [(5 * n + 1, f"K{n}", "", f"G{n % 11}", "") for n in range(buyers)]
    orders = [
        (None, None, f"K{n}", f"P{(n + k) % 20}", 1, None)
        for n in range(buyers)
        for k in range(10)
    ]
    lines = make_df(spark, ORDER_LINES, orders)
    master = make_df(spark, CUSTOMER_MASTER, customers)
    with session_settings(
        spark, {ROWS_PER_TASK: "500"}
    ), recorded_shuffles() as shuffles:
        settings = spark.conf.getAll
        assert predict_segments(lines, master).count() == buyers
        assert spark.conf.getAll == settings
    # Each order line yields two features, regardless of how many segments share them.
    assert len(orders) <= max(row_count for row_count, _ in shuffles) <= 2 * len(orders)
    assert max(row_count / task_count for row_count, task_count in shuffles) <= 2 * 500


def test_features_contribute_to_every_segment_they_occur_in(spark, either_path):
    segments = np.arange(60) % 4
    counts = np.random.default_rng(7).poisson(0.6, (120, 25))
    customers = [
        (5 * n + 1, f"K{n:03}", "", f"G{label}", "") for n, label in enumerate(segments)
    ]
    orders = [
        (None, None, f"K{n:03}", f"P{product}", 1, None)
        for (n, product), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    weights = np.log2(1 + np.column_stack([counts, counts.sum(1)]))
    totals = np.array([weights[:60][segments == label].sum(0) for label in range(4)])
    probs = (totals + 1000 * totals.sum(0) / totals.sum()) / (
        totals.sum(1, keepdims=True) + 1000
    )
    log_likelihoods = weights @ np.log(probs).T / np.sqrt(weights.sum(1, keepdims=True))
    expected = (np.log(np.bincount(segments)) + 2 * log_likelihoods).argmax(1)
    assert len(set(expected)) == 4
    lines = make_df(spark, ORDER_LINES, orders)
    master = make_df(spark, CUSTOMER_MASTER, customers)
    predictions = rows(predict_segments(lines, master), "customer_id")
    assert [row[3] for row in predictions] == [f"G{label}" for label in expected]


def test_clustering_converges_with_low_inertia(spark, data_dir):
    clustered = queries.customer_behavior_clusters(spark, data_dir)
    assert_matches_sql(clustered.drop("cluster_id"), CUSTOMER_ACTIVITY, data_dir)
    values = np.array([row[1:] for row in rows(clustered)])
    points, labels = np.log1p(values[:, :3].clip(0)), values[:, 3].astype(int)
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == set(range(5))
    distances = np.array(
        [((points - points[labels == k].mean(0)) ** 2).sum(1) for k in range(5)]
    )
    assert np.mean(distances.argmin(0) == labels) >= 0.98
    assert distances[labels, np.arange(len(labels))].sum() <= 0.35 * (points**2).sum()


def test_customers_with_identical_features_share_a_cluster(spark):
    orders = [(f"S{n}", "2030-01-01", f"K{n}", "", "", "", -5) for n in range(3)]
    assert (
        len(
            {
                row[4]
                for row in rows(cluster_customers(make_df(spark, SALES_ORDERS, orders)))
            }
        )
        == 1
    )


def test_recommendations_beat_popularity_baseline(spark, large_data_dir):
    purchases = connect(large_data_dir).sql(
        "SELECT customer_id, product, order_date < '2025-10-01' FROM order_lines"
        " WHERE quantity > 0 AND customer_id IS NOT NULL AND product IS NOT NULL"
        " AND try_cast(order_date AS DATE)::VARCHAR = order_date"
    )
    train = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, is_train in purchases.fetchall():
        (train if is_train else held_out)[customer].add(product)
    for customer, *entry in rows(
        queries.product_recommendations(spark, large_data_dir), "position"
    ):
        recommended[customer].append(entry)

    assert recommended.keys() == train.keys()
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, entries in recommended.items():
        positions, products, scores = zip(*entries)
        assert positions == (0, 1, 2, 3, 4) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) - train[customer]) == 5
        candidates = (
            product for product in best_sellers if product not in train[customer]
        )
        hits += not held_out[customer].isdisjoint(products)
        baseline_hits += not held_out[customer].isdisjoint(islice(candidates, 5))
    assert hits >= 1.25 * baseline_hits


def test_returns_fewer_recommendations_only_when_candidates_run_out(spark, either_path):
    orders = (
        [("all", n) for n in range(1500)]
        + [("most", n) for n in range(1498)]
        + [("one", 0)]
    )
    lines = [
        (None, "2030-01-01", customer, f"P{n:04}", 1, None) for customer, n in orders
    ]
    lines += [
        (None, "2030-02-01", "late", "New", 1, None),
        (None, "2030-01-01", "one", "Back", -1, 1),
    ]
    recommended = recommend_products(
        make_df(spark, ORDER_LINES, lines), date(2030, 2, 1)
    )
    assert [row[:3] for row in rows(recommended, "customer_id", "position")] == [
        ("most", 0, "P1498"),
        ("most", 1, "P1499"),
        *(("one", n, f"P000{n + 1}") for n in range(5)),
    ]


def test_single_co_purchase_influences_recommendations(spark):
    baskets = {
        "ann": "Oar Oar",
        "bob": "Oar Oar Sail",
        **{f"K{n}": "Mug" for n in range(2)},
    }
    baskets |= {f"other {n}": f"P{n}" for n in range(30)}
    lines = [
        (None, "2030-01-01", customer, item, 1, None)
        for customer, items in baskets.items()
        for item in items.split()
    ]
    recommended = recommend_products(
        make_df(spark, ORDER_LINES, lines), date(2030, 2, 1), count=2
    )
    assert [row[2] for row in rows(recommended, "position") if row[0] == "ann"] == [
        "Sail",
        "Mug",
    ]


def test_flags_every_hour_of_long_traffic_gap_and_ignores_outlier_dates(spark):
    start = datetime(2030, 1, 7, tzinfo=UTC)
    gap_hours = range(500, 836)
    timestamps = [
        (start + timedelta(hours=hour)).isoformat()
        for hour in range(1200)
        if hour not in gap_hours
    ]
    logs = [
        (0, ts, "/a", "GET", "200", "10")
        for ts in [*timestamps * 40, "0025-01-01", "2999-01-01"]
    ]
    anomalies = detect_anomalous_hours(
        get_valid_requests(make_df(spark, API_LOGS, logs))
    ).filter("request_count = 0")
    assert {hour for (hour,) in rows(anomalies.select("hour_start"))} == {
        start + timedelta(hours=hour) for hour in gap_hours
    }


def test_flags_exactly_the_hours_of_missing_year_as_traffic_drops(spark):
    hours = [
        datetime(2023, 12, 25, tzinfo=UTC) + timedelta(hours=n) for n in range(380 * 24)
    ]
    timestamps = [hour.isoformat() for hour in hours if hour.year != 2024]
    logs = [(0, ts, "/a", "GET", "200", "10") for ts in timestamps * 20]
    anomalies = detect_anomalous_hours(
        get_valid_requests(make_df(spark, API_LOGS, logs))
    )
    assert dict(rows(anomalies.select("hour_start", "signals"))) == {
        hour: "traffic_drop" for hour in hours if hour.year == 2024
    }


def test_detected_anomalies_match_injected_incidents(spark):
    rng = random.Random(4)
    start = datetime(2030, 1, 7, tzinfo=UTC)
    incidents = {108: "errors", 205: "slow", 302: "traffic_drop", 410: "traffic_surge"}
    incidents[500] = outage = "errors,traffic_surge"
    logs = []
    for hour in range(24 * 28):
        incident = incidents.get(hour)
        is_night = hour % 24 < 6
        volumes = {"traffic_drop": 0, "traffic_surge": 60, outage: 9000}
        volume = volumes.get(incident, 5 if is_night else 60)
        error_rate = 0.5 if incident in ("errors", outage) else 0.01
        # Latency is always high at night, so the same value is anomalous only during the day.
        median_ms = 300 if is_night or incident == "slow" else 50
        for _ in range(volume):
            status = "500" if rng.random() < error_rate else "200"
            ts = start + timedelta(hours=hour)
            latency = median_ms * rng.lognormvariate(0, 0.3)
            logs.append(
                (0, ts.isoformat(), f"/parcel/{len(logs)}", "GET", status, str(latency))
            )
    anomalies = detect_anomalous_hours(
        get_valid_requests(make_df(spark, API_LOGS, logs))
    )
    assert set(rows(anomalies.select("endpoint", "hour_start", "signals"))) == {
        ("/parcel/:id", start + timedelta(hours=hour), signal)
        for hour, signal in incidents.items()
    }
