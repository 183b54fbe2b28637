"""Entry points that run the streaming jobs on all available data in a folder of Parquet tables.

Each returns its stored result. When rerun with the same ``output_dir``, a job processes only the
files added to its source table since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import load_table, stream_table
from tallymill.streaming import day_close, logs, sales
from tallymill.workspace import resolve_output_folder


def stream_api_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming JSON log lines, clean each record and store them partitioned by day."""
    job = logs.LogIngest(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "api_log_lines"))


def stream_log_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate requests from a log feed with at-least-once delivery."""
    job = logs.LogDeduplication(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "api_logs"))


def stream_endpoint_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly traffic, error and latency metrics per endpoint, including late data."""
    job = logs.EndpointHours(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "api_logs"))


def stream_latency_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on incoming requests whose latency exceeds the upper IQR bound from historical logs."""
    baseline = load_table(spark, data_dir, "api_logs")
    job = logs.LatencyAlerts(spark, resolve_output_folder(spark, output_dir), baseline)
    return job.catch_up(stream_table(spark, data_dir, "api_log_lines"))


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect incidents: three or more server errors on an endpoint, at most five minutes apart."""
    job = logs.ErrorBursts(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "api_logs"))


def stream_log_day_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily requests by arrival state: on time for the day close, late or unconfirmed."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("api_logs", "api_log_receipts")
    )
    job = day_close.DayClose(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(day_close.union_requests_and_receipts(*streams))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by day and category, including late data."""
    job = sales.DailySales(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "sales_records"))


def stream_segment_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming order lines into sales, orders, buyers and orphans by customer segment."""
    customers = load_table(spark, data_dir, "customer_master")
    job = sales.SegmentSales(spark, resolve_output_folder(spark, output_dir), customers)
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected orders into the order table and return its daily metrics."""
    orders = load_table(spark, data_dir, "sales_orders")
    job = sales.OrderUpserts(spark, resolve_output_folder(spark, output_dir), orders)
    return job.catch_up(stream_table(spark, data_dir, "sales_order_feed"))
