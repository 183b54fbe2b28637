"""Sales per customer segment, and an audit of the underlying join.

Results are equivalent to a null-safe join of order lines to the master on ``customer_id``, where
an id with two master rows counts its lines twice. The full join is never computed: both sides are
pre-aggregated per customer, and totals are multiplied by the number of master rows.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tallymill.functions.money import line_total, safe_divide, round_money
from tallymill.operators.aggregates import sales_measures, filter_not_null
from tallymill.operators.joins import LookupTable
from tallymill.operators.ranking import (
    ascending,
    ranking_order,
    get_top_per_group,
    with_position_in_group,
)
from tallymill.schemas import CUSTOMERS, ORDER_LINES
from tallymill.sinks.datasets import write_sorted
from tallymill.sinks.reports import sink_report_json
from tallymill.sources.csv_files import scan_csv, scan_csv_raw
from tallymill.sources.exact_numbers import compute_with_exact_types, exact_arithmetic
from tallymill.workspace import materialize, materialize_and_measure, staged

UNKNOWN_SEGMENT = "Unknown"


def count_master_rows(master_df: DataFrame) -> DataFrame:
    """Count master rows (``listings``) and null names (``nameless``) per customer and segment."""
    return master_df.groupBy("customer_id", "segment").agg(
        expr("count(*) AS listings"),
        expr("count_if(customer_name IS NULL) AS nameless"),
    )


def aggregate_customer_totals(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate exact ``sales``, counts and ``extra_aggs`` per ``customer_id``, including null."""
    return lines_df.groupBy("customer_id").agg(
        *sales_measures("unit_price"),
        expr("count(order_id) AS order_count"),
        expr("count(quantity, unit_price) AS priced_count"),
        *extra_aggs,
    )


def join_master_counts(totals_df: DataFrame, master_counts_df: DataFrame) -> DataFrame:
    """Left-join customer totals to master row counts. Both are aggregated, so neither is skewed."""
    renamed_df = master_counts_df.withColumnRenamed("customer_id", "listed_id")
    return totals_df.join(renamed_df, expr("customer_id <=> listed_id"), "left").drop(
        "listed_id"
    )


def segment_sales(totals_df: DataFrame, master_counts_df: DataFrame) -> DataFrame:
    """Rank segments by sales from `aggregate_customer_totals`, once per join type.

    ``join_kind`` 'inner' covers matched customers that have a segment; 'left' covers all lines
    and assigns the rest to 'Unknown'.
    """
    stacked_df = join_master_counts(totals_df, master_counts_df).selectExpr(
        "* EXCEPT (segment, listings)",
        "coalesce(listings, 1) AS copies",
        f"stack(2, 'inner', segment, 'left', coalesce(segment, '{UNKNOWN_SEGMENT}'))"
        " AS (join_kind, segment)",
    )
    segment_totals_df = (
        filter_not_null(stacked_df, "segment")
        .groupBy("join_kind", "segment")
        .agg(
            expr("sum(sales * copies) AS sales"),
            expr("sum(order_count * copies) AS order_count"),
            expr("sum(priced_count * copies) AS priced_count"),
            expr("count(DISTINCT customer_id) AS unique_customers"),
        )
    )
    return with_position_in_group(
        segment_totals_df, ["join_kind"], ranking_order("sales", "segment")
    ).select(
        "join_kind",
        "segment",
        "position",
        round_money("sales").alias("total_sales"),
        "order_count",
        round_money(safe_divide(col("sales"), col("priced_count"))).alias(
            "avg_order_amount"
        ),
        "unique_customers",
    )


def audit_join(totals_df: DataFrame, master_counts_df: DataFrame) -> DataFrame:
    """Return a one-row summary of row loss and join fan-out, from `aggregate_customer_totals`."""
    per_customer_df = (
        totals_df.select("customer_id", "line_count")
        .unionByName(master_counts_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "listings", "nameless")
            )
        )
    )
    count_exprs = {
        "customers_count": "listings",
        "orders_count": "line_count",
        "inner_join_rows": "line_count * listings",
        "left_join_rows": "line_count * coalesce(listings, 1)",
        "orphan_order_count": "line_count * coalesce(nameless, 1)",
    }
    return per_customer_df.selectExpr(
        *(f"coalesce(sum({v}), 0) AS {k}" for k, v in count_exprs.items())
    )


def build_master_lookup(master_counts_df: DataFrame) -> LookupTable:
    """Build a reusable lookup table from `count_master_rows` output, for joins with order lines."""
    return LookupTable(master_counts_df, ["customer_id"])


def sales_by_segment_and_product(
    lines_df: DataFrame, master_lookup: LookupTable
) -> DataFrame:
    """Aggregate exact sales and quantity totals by segment and product for matched customers."""
    return (
        filter_not_null(
            master_lookup.join(filter_not_null(lines_df, "product"), "inner"), "segment"
        )
        .groupBy("segment", "product")
        .agg(
            expr("coalesce(sum(quantity * listings * unit_price), 0) AS total_sales"),
            expr("bigint(coalesce(sum(quantity * listings), 0)) AS total_quantity"),
        )
    )


def rank_segment_top_products(
    lines_df: DataFrame, master_lookup: LookupTable
) -> DataFrame:
    """Return each segment's best-selling product, ranked by sales. Ties are broken by name."""
    sales_df = sales_by_segment_and_product(lines_df, master_lookup)
    top_df = get_top_per_group(
        sales_df, ["segment"], ranking_order("total_sales", "product"), 1
    )
    # Every row has position 0, so they form a single small window partition.
    ranked_df = with_position_in_group(
        top_df, ["position"], ranking_order("total_sales", "segment")
    )
    return ranked_df.select(
        "segment",
        "position",
        "product",
        round_money("total_sales").alias("total_sales"),
        "total_quantity",
    )


def find_orphan_lines(lines_df: DataFrame, master_lookup: LookupTable) -> DataFrame:
    """Return lines with no customer name: once if unmatched, else once per null-name master row."""
    return (
        master_lookup.join(lines_df)
        .filter("coalesce(nameless, 1) > 0")
        .withColumn("copy", expr("explode(sequence(1, coalesce(nameless, 1)))"))
        .select(
            "order_id",
            "order_date",
            "customer_id",
            "product",
            round_money(line_total()).alias("line_total"),
        )
    )


def publish_orphans(
    lines_df: DataFrame,
    master_lookup: LookupTable,
    path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write and return the `find_orphan_lines` output, sorted by date and order id."""
    orphans_df = materialize(find_orphan_lines(lines_df, master_lookup))
    return write_sorted(
        orphans_df, path, ascending("order_date", "order_id"), file_format=file_format
    )


def publish_customer_report(
    lines_df: DataFrame,
    master_counts_df: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``report.json`` and ``orphan_orders`` to ``output_dir`` and return segment sales."""
    # The totals double as skew statistics: which customers are hot keys, and their partition span.
    tagged_df = lines_df.withColumn("part", spark_partition_id())
    totals_df, metrics = materialize_and_measure(
        aggregate_customer_totals(
            tagged_df, expr("max(part) - min(part) + 1 AS parts")
        ),
        lines=expr("coalesce(sum(line_count), 0)"),
    )
    key_counts_df = totals_df.selectExpr(
        "*", "line_count AS rows", "line_count / parts AS together"
    )
    master_lookup = build_master_lookup(master_counts_df)
    master_lookup.expect(key_counts_df, metrics["lines"])
    segment_sales_df = materialize(segment_sales(totals_df, master_counts_df))
    publish_orphans(lines_df, master_lookup, f"{output_dir}/orphan_orders", file_format)
    report = {
        "summary": audit_join(totals_df, master_counts_df).first(),
        "segment_sales_inner": segment_sales_df.filter("join_kind = 'inner'").drop(
            "join_kind"
        ),
        "segment_sales_left": segment_sales_df.filter("join_kind = 'left'").drop(
            "join_kind"
        ),
        "top_products_by_segment_inner": rank_segment_top_products(
            lines_df, master_lookup
        ),
    }
    sink_report_json(lines_df.sparkSession, f"{output_dir}/report.json", report)
    return segment_sales_df


def run_customer_report(
    spark: SparkSession,
    customers_csv: str,
    orders_csv: str,
    output_dir: str,
    *,
    file_format: str = "parquet",
    multiline: bool = True,
) -> DataFrame:
    """Write the segment sales report and orphan order lines from customer and order CSV files.

    Quantities and prices may have any number of decimal places. Each file is parsed once.
    """
    master_counts_df = materialize(
        count_master_rows(
            scan_csv(spark, customers_csv, CUSTOMERS, multiline=multiline)
        )
    )
    raw_df = scan_csv_raw(spark, orders_csv, ORDER_LINES.names, multiline=multiline)
    with ExitStack() as stack, exact_arithmetic(spark):
        lines_df = compute_with_exact_types(
            raw_df, ORDER_LINES, lambda typed_df: stack.enter_context(staged(typed_df))
        )
        return publish_customer_report(
            lines_df, master_counts_df, output_dir, file_format
        )
