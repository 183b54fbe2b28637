"""Entry points for the log jobs, which read from a directory of Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.times import utc_day
from tallymill.plans.logs import arrivals, cleaning, drift, endpoints, latency
from tallymill.plans.logs.requests import (
    get_requests_with_latency,
    parse_log_records,
    get_valid_requests,
)
from tallymill.schemas import LOG_FIELDS
from tallymill.sources.json_lines import flatten_json_lines, parse_json_lines
from tallymill.sources.tables import load_table, ensure_min_partitions
from tallymill.workspace import resolve_output_folder

FLATTENED_PATHS = (
    "endpoint",
    "endpoint.path",
    "client",
    "client.app",
    "client.version",
    "client.geo.zone",
    "upstream.host",
    "upstream.attempts",
    "upstream.status",
    "error.trace",
    "cached",
    "tags",
)


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_min_partitions(
        load_table(spark, data_dir, "api_log_lines").select(*columns, "line")
    )


def _load_log_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return parse_json_lines(
        _lines(spark, data_dir, *columns), LOG_FIELDS, skip_malformed=True
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_requests(load_table(spark, data_dir, "api_logs"))


def _load_requests_with_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_requests_with_latency(load_table(spark, data_dir, "api_logs"))


def read_api_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON Lines log records into a typed table without dropping records or filling values."""
    return parse_log_records(_load_log_records(spark, data_dir, "line_id"))


def flatten_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested objects in log records into string columns without exploding arrays."""
    return flatten_json_lines(_lines(spark, data_dir, "line_id"), FLATTENED_PATHS)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key path and value type in the logs, with the days first and last seen."""
    return drift.profile_key_paths(_lines(spark, data_dir))


def api_log_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of valid, filled and flagged log records, along with the outlier bounds."""
    quality = cleaning.compute_log_quality(
        get_valid_requests(_load_log_records(spark, data_dir))
    )
    return cleaning.summarize_log_quality(quality)


def api_log_flagged_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the anomalous requests and latency outliers in the cleaned logs."""
    with cleaning.clean_logs(_load_log_records(spark, data_dir)) as logs:
        return logs.write_flagged(resolve_output_folder(spark, output_dir))


def api_log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid log lines with their source file and rejection reason."""
    lines = _lines(spark, data_dir, "line_id", "file_name")
    return cleaning.quarantine_lines(
        lines, f"{resolve_output_folder(spark, output_dir)}/quarantine"
    )


def daily_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality counts, median latency and IQR bounds independently for each day."""
    requests = _requests(spark, data_dir).withColumn("day", utc_day(col("logged_at")))
    return cleaning.compute_log_quality(requests, by=["day"])


def latency_exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency quartiles and tail quantiles."""
    return latency.compute_latency_quantiles(_requests(spark, data_dir))


def latency_fences_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove latency outliers and recompute the IQR bounds until no outliers remain."""
    return latency.iterate_iqr_bounds(_requests(spark, data_dir))


def approx_latency_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fill value and IQR bounds for log cleaning, and count the resulting outliers."""
    return latency.estimate_iqr_bounds(_requests(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per endpoint with a bounded rank error."""
    return endpoints.estimate_endpoint_quantiles(_requests(spark, data_dir))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, errors and exact latency quantiles per endpoint and method."""
    return endpoints.compute_endpoint_health(_requests(spark, data_dir))


def endpoint_latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that are latency outliers for their endpoint."""
    return endpoints.find_endpoint_outliers(
        _load_requests_with_latency(spark, data_dir)
    )


def endpoint_weekly_latency_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's median latency week over week to detect regressions."""
    return endpoints.compute_weekly_latency_change(
        _load_requests_with_latency(spark, data_dir)
    )


def daily_errors_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily API errors with revenue for the same day and for a week earlier."""
    orders = load_table(spark, data_dir, "sales_orders")
    return endpoints.join_daily_errors_and_revenue(_requests(spark, data_dir), orders)


def read_log_time_formats(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, str] = arrivals.GATEWAY_FORMATS,
) -> DataFrame:
    """Parse each receipt's timestamp to UTC and report the format its gateway used."""
    parsed = arrivals.parse_receipt_times(
        load_table(spark, data_dir, "api_log_receipts"), formats
    )
    return parsed.select("receipt_id", "gateway", "time_format", "received_utc")


def log_arrival_delays(
    spark: SparkSession, data_dir: str, final_share: float = 0.99
) -> DataFrame:
    """Compute daily log arrival delays and when each day's metrics can be considered final."""
    receipts = arrivals.get_valid_receipts(
        load_table(spark, data_dir, "api_log_receipts")
    )
    return arrivals.compute_arrival_delays(
        _requests(spark, data_dir), receipts, final_share
    )
