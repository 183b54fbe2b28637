"""Log cleaning: drop invalid timestamps, fill missing values, flag anomalies and latency outliers.

Order matters: the median is computed after invalid rows are dropped, and the quartiles after
missing latencies are imputed with that median.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, when

from tallymill.functions.money import round_money
from tallymill.functions.numbers import truncate_int
from tallymill.functions.times import format_time
from tallymill.operators.aggregates import sum_columns
from tallymill.operators.columns import union_all
from tallymill.operators.joins import attach_statistics
from tallymill.operators.quantiles import (
    IQR_FACTOR,
    is_outlier,
    quantile,
    quantile_after_median_fill,
    rank_values,
    with_iqr_bounds,
)
from tallymill.operators.ranking import ascending, sort_rows
from tallymill.plans.logs.requests import (
    DEFAULTS,
    IS_IMPOSSIBLE_STATUS,
    is_anomaly,
    validate_log_lines,
    get_valid_requests,
)
from tallymill.schemas import LOG_FIELDS
from tallymill.sinks.datasets import write_dataset, write_and_read_partitioned
from tallymill.sinks.reports import sink_report_json
from tallymill.sources.json_lines import scan_jsonl
from tallymill.workspace import materialize, staged

_SECTION_FLAGS = {"anomalies": "is_anomaly", "outliers": "is_outlier"}
_STATISTICS = ("median_ms", "lower_bound", "upper_bound")


def compute_log_quality(
    requests: DataFrame, by: Sequence[str] = (), factor: float = IQR_FACTOR
) -> DataFrame:
    """Compute fill and flag counts, median and IQR bounds per group of `get_valid_requests` rows.

    All metrics derive from counts per distinct latency, so the requests are scanned only once.
    """
    fill_counts = {
        f"filled_{field}_count": count_if(f"{field}_invalid") for field in DEFAULTS
    }
    aggregates = {
        **fill_counts,
        "impossible": expr(f"count_if({IS_IMPOSSIBLE_STATUS})"),
    }
    latencies = rank_values(requests, "response_time_ms", by, aggregates)
    quartiles = latencies.groupBy(*by).agg(
        quantile(0.5).alias("median_ms"),
        quantile_after_median_fill(0.25).alias("q1"),
        quantile_after_median_fill(0.75).alias("q3"),
    )
    with_bounds = attach_statistics(latencies, with_iqr_bounds(quartiles, factor), by)
    latency = coalesce("value", "median_ms")
    counts = {
        "total_records": col("frequency"),
        "filled_response_time_count": expr("if(value IS NULL, frequency, 0)"),
        **{name: col(name) for name in fill_counts},
        "anomaly_count": when(latency < 0, col("frequency")).otherwise(
            col("impossible")
        ),
        "outlier_count": when(is_outlier(latency), col("frequency")),
    }
    statistics = (F.max(name).alias(name) for name in _STATISTICS)
    return (
        with_bounds.withColumns(counts)
        .groupBy(*by)
        .agg(*sum_columns(*counts), *statistics)
    )


def summarize_log_quality(quality: DataFrame) -> DataFrame:
    """Format ungrouped `compute_log_quality` output for reporting: counts and rounded bounds."""
    rounded = {name: round_money(name) for name in ("lower_bound", "upper_bound")}
    return quality.withColumns(rounded).drop("median_ms")


@dataclass(frozen=True)
class CleanedLogs:
    """Filled and flagged ``requests`` (unrounded), with their single `compute_log_quality` row."""

    requests: DataFrame
    quality: DataFrame

    def write(
        self, output_dir: str, filters: Mapping[str, str], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write and return one dataset of requests per named filter, sorted by timestamp.

        Filtering preserves row order, so all datasets share a single sort.
        """
        sort_order = ascending(
            "logged_at", "endpoint", "method", "status", "response_time_ms"
        )
        filtered = self.requests.filter(" OR ".join(filters.values()))
        rows = materialize(
            sort_rows(filtered, sort_order).select(
                format_time(col("logged_at")).alias("timestamp"),
                "endpoint",
                "method",
                truncate_int(col("status")).alias("status"),
                round_money("response_time_ms").alias("response_time_ms"),
                *_SECTION_FLAGS.values(),
            )
        )
        return {
            name: write_dataset(
                rows.filter(condition), f"{output_dir}/{name}", file_format=file_format
            )
            for name, condition in filters.items()
        }

    def write_flagged(self, output_dir: str, file_format: str = "parquet") -> DataFrame:
        """Write ``anomalies`` and ``outliers``, and return their union labeled by ``section``."""
        datasets = self.write(output_dir, _SECTION_FLAGS, file_format)
        return union_all(
            rows.selectExpr(f"'{name}' AS section", "*")
            for name, rows in datasets.items()
        )


@contextmanager
def clean_logs(
    records: DataFrame, factor: float = IQR_FACTOR, time_formats: Sequence[str] = ()
) -> Iterator[CleanedLogs]:
    """Clean the five raw string fields, parsing them once for all outputs in the ``with`` block."""
    with staged(
        get_valid_requests(records.select(*LOG_FIELDS), time_formats)
    ) as requests:
        quality = materialize(compute_log_quality(requests, factor=factor))
        with_stats = attach_statistics(requests, quality.select(*_STATISTICS))
        latency = coalesce("response_time_ms", "median_ms")
        flagged = with_stats.withColumn("response_time_ms", latency).select(
            "logged_at",
            "endpoint",
            "method",
            "status",
            "response_time_ms",
            is_anomaly().alias("is_anomaly"),
            is_outlier(col("response_time_ms")).alias("is_outlier"),
        )
        yield CleanedLogs(flagged, quality)


def run_log_cleaning(
    spark: SparkSession,
    logs_path: str,
    output_dir: str,
    *,
    skip_malformed: bool = False,
    time_formats: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Clean JSON Lines logs, write the results to ``output_dir`` and return the cleaned logs.

    The outputs are ``cleaned_logs``, ``anomalies``, ``outliers`` and ``summary.json``. A line that
    is not a JSON object fails the job unless ``skip_malformed`` is set. ``time_formats`` lists
    Spark datetime patterns to accept in addition to ISO.
    """
    records = scan_jsonl(spark, logs_path, LOG_FIELDS, skip_malformed=skip_malformed)
    with clean_logs(records, time_formats=time_formats) as logs:
        datasets = logs.write(
            output_dir, {"cleaned_logs": "true", **_SECTION_FLAGS}, file_format
        )
    counts = summarize_log_quality(logs.quality).first().asDict()
    bounds = {"lower": counts.pop("lower_bound"), "upper": counts.pop("upper_bound")}
    report = {"summary": counts, "response_time_bounds": bounds}
    sink_report_json(spark, f"{output_dir}/summary.json", report)
    return datasets["cleaned_logs"]


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write invalid log lines unchanged to ``path``, partitioned by ``reason``."""
    invalid = validate_log_lines(lines).filter("reason IS NOT NULL")
    source_cols = [name for name in lines.columns if name != "line"]
    return write_and_read_partitioned(
        invalid.select(*source_cols, "reason", "line"), path, "reason"
    )
