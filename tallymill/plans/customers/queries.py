"""Entry points that run the customer jobs on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.joins import LookupTable
from tallymill.plans.customers import baskets, master, order_lines, segments
from tallymill.sources.tables import load_table
from tallymill.workspace import resolve_output_folder


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_lines")


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_master")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.count_master_rows(_master(spark, data_dir))


def _load_master_lookup(spark: SparkSession, data_dir: str) -> LookupTable:
    return segments.build_master_lookup(_listings(spark, data_dir))


def segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and customers per segment, with and without unknown customers."""
    totals_df = segments.aggregate_customer_totals(_lines(spark, data_dir))
    return segments.segment_sales(totals_df, _listings(spark, data_dir))


def customer_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, lines, joined rows and orphans to audit row loss and join fan-out."""
    totals_df = segments.aggregate_customer_totals(_lines(spark, data_dir))
    return segments.audit_join(totals_df, _listings(spark, data_dir))


def orphan_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the order lines that have no customer name after the join."""
    path = f"{resolve_output_folder(spark, output_dir)}/orphan_orders"
    return segments.publish_orphans(
        _lines(spark, data_dir), _load_master_lookup(spark, data_dir), path
    )


def segment_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units sold by customer segment and product."""
    sales_df = segments.sales_by_segment_and_product(
        _lines(spark, data_dir), _load_master_lookup(spark, data_dir)
    )
    return sales_df.withColumn("total_sales", col("total_sales").cast("double"))


def top_product_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product in each customer segment."""
    return segments.rank_segment_top_products(
        _lines(spark, data_dir), _load_master_lookup(spark, data_dir)
    )


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose customer id is not in the master."""
    return master.find_orphan_lines(_lines(spark, data_dir), _master(spark, data_dir))


def orders_with_latest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its customer's latest master row, avoiding join fan-out."""
    return master.with_current_customer(
        _lines(spark, data_dir), _master(spark, data_dir)
    )


def unmatched_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched customer id in the orders, with its sales and a suggested match."""
    return master.find_unmatched_ids(_lines(spark, data_dir), _master(spark, data_dir))


def customer_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the master and how much they inflate joined sales."""
    return master.find_duplicate_ids(_master(spark, data_dir), _lines(spark, data_dir))


def order_segment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database orders whose customer has a missing or different master segment."""
    orders_df = load_table(spark, data_dir, "sales_orders")
    return master.find_segment_mismatches(orders_df, _master(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the master who have neither order lines nor database orders."""
    orders_df = load_table(spark, data_dir, "sales_orders")
    return master.find_customers_without_orders(
        _master(spark, data_dir), _lines(spark, data_dir), orders_df
    )


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster master rows into companies by transitive matches on id or name."""
    return master.find_duplicate_groups(_master(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in three or more orders, with their lift."""
    return baskets.find_product_pairs(_lines(spark, data_dir))


def order_lines_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all order lines, globally sorted, each with its position and line total."""
    path = f"{resolve_output_folder(spark, output_dir)}/order_lines"
    return order_lines.export_sorted(_lines(spark, data_dir), path)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and products that each account for at least 0.5% of order lines."""
    return order_lines.find_heavy_keys(_lines(spark, data_dir))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that were likely ingested twice, and how much they inflate sales."""
    return order_lines.find_duplicate_lines(_lines(spark, data_dir))
