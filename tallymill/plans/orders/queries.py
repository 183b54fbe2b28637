"""Entry points that run the order jobs on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.orders import analysis
from tallymill.plans.orders.consolidation import consolidate_orders
from tallymill.sinks.datasets import write_dataset
from tallymill.sources.tables import load_table, ensure_min_partitions
from tallymill.workspace import resolve_output_folder


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sales_orders")


def orders_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders from all four sources to one table, with segments and amounts."""
    return consolidate_orders(
        lines=load_table(spark, data_dir, "order_lines"),
        hand_kept=load_table(spark, data_dir, "raw_orders"),
        branch_files=ensure_min_partitions(
            load_table(spark, data_dir, "order_csv_files")
        ),
        database=_orders(spark, data_dir),
        master=load_table(spark, data_dir, "customer_master"),
        output_dir=resolve_output_folder(spark, output_dir),
    )


def payment_mix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's revenue share and month-over-month growth by region."""
    return analysis.compute_payment_mix(_orders(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value (RFM) scores from 1 to 5."""
    return analysis.compute_rfm_scores(_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first-order month."""
    return analysis.compute_cohort_retention(_orders(spark, data_dir))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per month and segment, and estimate distinct buyers per rollup."""
    path = f"{resolve_output_folder(spark, output_dir)}/buyer_sketches"
    sketches = write_dataset(analysis.buyer_sketches(_orders(spark, data_dir)), path)
    return analysis.roll_up_buyers(sketches)
