"""Entry points that run the repair jobs on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.repair import analysis, branch_files, etl
from tallymill.plans.repair.rules import repair_orders
from tallymill.sources.tables import load_table, ensure_min_partitions
from tallymill.workspace import resolve_output_folder


def _load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_orders")


def orders_etl_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and write the raw orders, and summarize the rows read, dropped, imputed and loaded."""
    path = f"{resolve_output_folder(spark, output_dir)}/cleaned_orders"
    return etl.load_repaired(_load_raw_orders(spark, data_dir), path).summary


def orders_etl_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three repaired orders by date and ID."""
    return etl.preview_orders(repair_orders(_load_raw_orders(spark, data_dir)))


def order_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row dropped and every field imputed during repair, with the reason."""
    return analysis.audit_repairs(_load_raw_orders(spark, data_dir))


def raw_orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, padded, distinct and most frequent values of each raw column."""
    return analysis.profile_columns(_load_raw_orders(spark, data_dir))


def orders_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the latest version so resubmissions are not double-counted."""
    return analysis.get_latest_versions(_load_raw_orders(spark, data_dir))


def orders_fill_by_product_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute invalid prices with the per-product median rather than the overall median."""
    return analysis.impute_prices_by_product_median(_load_raw_orders(spark, data_dir))


def cleaned_orders_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired sales by month and segment, with the amount based on imputed values."""
    customer_master = load_table(spark, data_dir, "customer_master")
    return analysis.monthly_segment_sales(
        _load_raw_orders(spark, data_dir), customer_master
    )


def order_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors per order file and whether a strictly typed read would accept it."""
    return branch_files.validate_files(
        ensure_min_partitions(load_table(spark, data_dir, "order_csv_files"))
    )
