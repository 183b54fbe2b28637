"""Entry points for running the sales jobs against a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.columns import flatten_structs
from tallymill.plans.sales import analysis, exports, kpis, quality, reconciliation
from tallymill.plans.sales.report import build_sales_report, publish_sales_report
from tallymill.schemas import SALES
from tallymill.sources.json_arrays import parse_json_arrays
from tallymill.sources.tables import load_table, ensure_min_partitions
from tallymill.workspace import resolve_output_folder


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sales_records")


def _load_json_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    files = ensure_min_partitions(
        load_table(spark, data_dir, "sales_json_files").select("body")
    )
    return parse_json_arrays(files, SALES, skip_malformed=True)


def sales_report_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales report as a single JSON file and return its contents."""
    path = f"{resolve_output_folder(spark, output_dir)}/sales_report.json"
    publish_sales_report(_sales(spark, data_dir), path)
    return spark.read.text(path, wholetext=True).toDF("document")


def sales_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary sentences and sales amounts for the top day, category and product."""
    return kpis.insights(build_sales_report(_sales(spark, data_dir)))


def sales_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered, scaled data points for the daily, category and top-product charts."""
    return kpis.chart_series(build_sales_report(_sales(spark, data_dir)))


def format_differences_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions where the reports built from JSON and Parquet differ."""
    json_report = build_sales_report(_load_json_sales(spark, data_dir))
    parquet_report = build_sales_report(_sales(spark, data_dir))
    return flatten_structs(
        reconciliation.diff_reports(json_report, parquet_report), "_"
    )


def format_differences_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differences between the JSON and Parquet datasets by date and product."""
    return reconciliation.differences_by_key(
        _load_json_sales(spark, data_dir), _sales(spark, data_dir)
    )


def format_record_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are missing, duplicated or changed between JSON and Parquet."""
    return reconciliation.diff_records(
        _load_json_sales(spark, data_dir), _sales(spark, data_dir)
    )


def sales_month_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str = "2025-07",
    last_month: str = "2026-01",
) -> DataFrame:
    """Create the partitioned table if needed, backfill months from JSON and return monthly totals."""
    path = f"{resolve_output_folder(spark, output_dir)}/sales_by_month"
    if not exports.is_stored(spark, path):
        exports.write_monthly_partitions(_sales(spark, data_dir), path)
    table = exports.backfill_months(
        _load_json_sales(spark, data_dir), path, first_month, last_month
    )
    return exports.compute_monthly_totals(table, first_month, last_month)


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue share for Pareto analysis."""
    return analysis.rank_products(_sales(spark, data_dir))


def sales_month_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and category, with subtotals for each and a grand total."""
    return analysis.month_category_totals(_sales(spark, data_dir))


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily category sales with a 7-day moving average and month-to-date total."""
    return analysis.compute_category_trend(_sales(spark, data_dir))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per category and month, with their previous month's rank."""
    return analysis.rank_monthly_top_products(_sales(spark, data_dir))


def product_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices outside their product's interquartile range (IQR) outlier bounds."""
    return analysis.find_price_outliers(_sales(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name variants that split a product's sales, each with the most frequent spelling."""
    return quality.find_name_variants(_sales(spark, data_dir))


def sales_suspect_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose line count is zero, at most half or at least twice the weekday baseline."""
    return quality.find_volume_anomalies(_sales(spark, data_dir))


def sales_json_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, record count and date range of each JSON export."""
    return exports.build_export_inventory(
        ensure_min_partitions(load_table(spark, data_dir, "sales_json_files"))
    )
