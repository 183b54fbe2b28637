"""Queries that fit and apply each model on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.models.clusters import cluster_customers
from tallymill.models.forecast import forecast_sales
from tallymill.models.latency import predict_unknown_latencies
from tallymill.models.recommendations import recommend_products
from tallymill.models.segments import predict_segments
from tallymill.models.unusual_hours import detect_anomalous_hours
from tallymill.plans.logs.requests import get_valid_requests
from tallymill.sources.tables import load_table


def category_sales_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 12, 4)
) -> DataFrame:
    """Forecast four weeks of daily sales per category, alongside the actual sales."""
    return forecast_sales(load_table(spark, data_dir, "sales_records"), start)


def latency_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and held-out latencies from endpoint, method, status and time."""
    return predict_unknown_latencies(load_table(spark, data_dir, "api_logs"))


def log_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when an endpoint's traffic, errors or latency were anomalous for that time."""
    return detect_anomalous_hours(
        get_valid_requests(load_table(spark, data_dir, "api_logs"))
    )


def customer_segment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segments from purchases, including for customers reported as Unknown."""
    customer_master = load_table(spark, data_dir, "customer_master")
    return predict_segments(load_table(spark, data_dir, "order_lines"), customer_master)


def customer_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and monetary value (RFM)."""
    return cluster_customers(load_table(spark, data_dir, "sales_orders"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 10, 1)
) -> DataFrame:
    """Recommend five unpurchased products per customer, using all orders before ``cut_off``."""
    return recommend_products(load_table(spark, data_dir, "order_lines"), cut_off)
