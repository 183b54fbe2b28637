"""Order line jobs: sorted export, duplicate detection and heavy hitter detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit

from tallymill.functions.money import line_total
from tallymill.operators.aggregates import filter_not_null
from tallymill.operators.ranking import ascending, with_position
from tallymill.sinks.datasets import write_dataset

_EXPORT_SORT_COLUMNS = (
    "order_date",
    "order_id",
    "customer_id",
    "product",
    "quantity",
    "unit_price",
)


def export_sorted(lines_df: DataFrame, path: str) -> DataFrame:
    """Write numbered lines sorted by date and order id. File name order matches the sort order.

    The remaining columns break ties, so the export is deterministic.
    """
    numbered_df = with_position(lines_df, ascending(*_EXPORT_SORT_COLUMNS))
    return write_dataset(
        numbered_df.withColumn("line_total", line_total().cast("double")), path
    )


def find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return exact duplicate order lines and the amount by which they overstate sales.

    The reports do not deduplicate lines. Lines with a null order id are excluded here because
    identical ones may belong to different orders.
    """
    with_order_id_df = filter_not_null(lines_df, "order_id")
    counts_df = with_order_id_df.groupBy(lines_df.columns).agg(
        count("*").alias("copies")
    )
    overstated_sales = coalesce(line_total() * expr("copies - 1"), lit(0)).cast(
        "double"
    )
    return counts_df.filter("copies > 1").withColumn(
        "overstated_sales", overstated_sales
    )


def find_heavy_keys(
    lines_df: DataFrame,
    columns: Sequence[str] = ("customer_id", "product"),
    min_support: float = 0.005,
) -> DataFrame:
    """Return each column's non-null values found in at least a ``min_support`` fraction of lines.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan
    computes exact counts for only those, so the long tail of rare values is never shuffled.
    """
    frequent_items_df = lines_df.freqItems(list(columns), min_support / 2).toDF(
        *columns
    )
    candidates_df = frequent_items_df.unpivot(
        [], list(columns), "column_name", "listed"
    ).selectExpr("column_name", "explode(listed) AS key_value", "true AS is_candidate")
    unpivoted_df = lines_df.unpivot([], list(columns), "column_name", "key_value")
    return (
        unpivoted_df.join(
            broadcast(candidates_df), ["column_name", "key_value"], "left"
        )
        .groupBy("column_name", expr("if(is_candidate, key_value, NULL) AS key_value"))
        .agg(count("*").alias("line_count"))
        .selectExpr(
            "*", "sum(line_count) OVER (PARTITION BY column_name) AS total_lines"
        )
        .filter(f"key_value IS NOT NULL AND line_count >= {min_support} * total_lines")
    )
