"""Traffic, errors and latency per endpoint and per day. Missing latencies are not imputed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, trunc

from tallymill.functions.times import utc_day
from tallymill.operators.aggregates import sum_columns
from tallymill.operators.cleaning import flag_outliers
from tallymill.operators.quantiles import exact_median, quantile, rank_values
from tallymill.plans.logs.latency import SKETCH_ACCURACY
from tallymill.plans.logs.requests import IS_CLIENT_ERROR, IS_SERVER_ERROR
from tallymill.workspace import stage_table

_REPORTED_QUANTILES = {"median_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_endpoint_health(requests: DataFrame) -> DataFrame:
    """Compute traffic, errors and exact latency quantiles per endpoint and method in one scan."""
    group_keys = ["endpoint", "method"]
    error_counts = {
        "client_errors": expr(f"count_if({IS_CLIENT_ERROR})"),
        "server_errors": expr(f"count_if({IS_SERVER_ERROR})"),
    }
    return (
        rank_values(requests, "response_time_ms", group_keys, error_counts)
        .groupBy(group_keys)
        .agg(
            expr("max(row_count) AS request_count"),
            *sum_columns(*error_counts),
            expr("sum(server_errors) / max(row_count) AS error_rate"),
            expr("max(value_count) AS latency_count"),
            *(quantile(prob).alias(name) for name, prob in _REPORTED_QUANTILES.items()),
        )
    )


def estimate_endpoint_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate median and tail latency per endpoint.

    Uses mergeable sketches to handle logs that are too large to sort.
    """
    probabilities = ", ".join(map(str, _REPORTED_QUANTILES.values()))
    sketch = f"percentile_approx(response_time_ms, array({probabilities}), {SKETCH_ACCURACY})"
    estimates = requests.groupBy("endpoint").agg(
        count("response_time_ms").alias("latency_count"),
        *(
            expr(f"{sketch}[{i}] AS {name}")
            for i, name in enumerate(_REPORTED_QUANTILES)
        ),
    )
    return estimates.filter("latency_count > 0")


def find_endpoint_outliers(requests: DataFrame) -> DataFrame:
    """Return requests whose latency is outside the IQR bounds for their endpoint."""
    latencies = stage_table(requests.select("log_id", "endpoint", "response_time_ms"))
    flagged = flag_outliers(latencies, "response_time_ms", by=["endpoint"])
    return flagged.filter("is_outlier").drop("is_outlier")


def compute_weekly_latency_change(requests: DataFrame) -> DataFrame:
    """Compute week-over-week change in median latency per endpoint. Weeks start on Monday."""
    weekly = requests.withColumn("week_start", trunc(utc_day(col("logged_at")), "week"))
    endpoint_window = "PARTITION BY endpoint ORDER BY week_start"
    previous_week_window = (
        f"{endpoint_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    )
    medians = exact_median(
        weekly, "response_time_ms", ["endpoint", "week_start"]
    ).selectExpr(
        "endpoint",
        "week_start",
        "value_count AS latency_count",
        "median AS median_ms",
        f"max(median) OVER ({previous_week_window}) AS previous_median_ms",
    )
    return medians.selectExpr(
        "*",
        "if(previous_median_ms > 0, median_ms / previous_median_ms, NULL) AS change_ratio",
    )


def join_daily_errors_and_revenue(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each logged day's server errors to its orders, revenue and revenue a week earlier."""
    traffic = requests.groupBy(utc_day(col("logged_at")).alias("day")).agg(
        expr("count(*) AS request_count"),
        expr(f"count_if({IS_SERVER_ERROR}) AS server_errors"),
    )
    daily_sales = orders.groupBy(col("order_date").alias("day")).agg(
        expr("count(*) AS order_count"), expr("double(sum(order_amount)) AS revenue")
    )
    # Emit each day's sales for that day and a week later, so the comparison needs only one scan.
    shifted = daily_sales.selectExpr(
        "stack(2, day, order_count, revenue, NULL, day + 7, NULL, NULL, revenue)"
        " AS (day, order_count, revenue, revenue_week_before)"
    )
    return (
        traffic.join(shifted, "day", "left")
        .groupBy(*traffic.columns)
        .agg(
            expr("server_errors / request_count AS error_rate"),
            *sum_columns("order_count", "revenue", "revenue_week_before"),
        )
    )
