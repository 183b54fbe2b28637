"""Profile raw orders and analyze the effects of repairing them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, isnotnull, lit, when

from tallymill.functions.money import sum_money
from tallymill.operators.aggregates import get_latest_per_key
from tallymill.operators.joins import attach_statistics, join_left
from tallymill.operators.quantiles import exact_median
from tallymill.plans.customers.master import with_current_segment
from tallymill.plans.repair.rules import (
    DEFAULT_FILL_VALUES,
    UNKNOWN_CUSTOMER,
    normalize_cell,
    select_fill_values,
    parse_orders,
    repair_orders,
    compute_repair_statistics,
)
from tallymill.schemas import ORDER_COLUMNS
from tallymill.workspace import materialize, stage_table


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute missing, padded and distinct counts, maximum length and mode for each column."""
    unpivoted = raw.unpivot([], list(ORDER_COLUMNS), "column_name", "cell")
    value_counts = (
        unpivoted.withColumn("value", normalize_cell("cell"))
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS frequency"), expr("count_if(cell <> value) AS padded"))
    )
    # Zero-frequency placeholders keep every column in the profile even when the input is empty.
    column_names = explode(lit(list(ORDER_COLUMNS)))
    placeholders = raw.sparkSession.range(1, numPartitions=1).select(
        column_names, *map(lit, ("", 0, 0))
    )
    non_empty_filter = "FILTER (WHERE value <> '')"
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(frequency) AS row_count"),
            expr("sum(if(value = '', frequency, 0)) AS missing_count"),
            expr("sum(if(value = '', 0, padded)) AS padded_count"),
            expr("count_if(value <> '') AS distinct_count"),
            expr(f"bigint(max(length(value)) {non_empty_filter}) AS max_length"),
            expr(
                f"min_by(value, struct(-frequency, value)) {non_empty_filter} AS top_value"
            ),
            expr("max(if(value = '', 0, frequency)) AS top_count"),
        )
    )


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the latest row for each order, unchanged, with its version count.

    Each row without an order ID is treated as a separate order.
    """
    keyed = raw.withColumn("_id", normalize_cell("order_id")).selectExpr(
        "*", "if(_id = '', row_no, NULL) AS _own_row"
    )
    version_count = count("*").alias("version_count")
    latest = get_latest_per_key(keyed, ["_id", "_own_row"], "row_no", version_count)
    return latest.select(*raw.columns, "version_count")


def audit_repairs(raw: DataFrame) -> DataFrame:
    """List every dropped row and imputed field with its raw value, reason and fill value."""
    audited_columns = ("order_date", "customer_id", *DEFAULT_FILL_VALUES)
    parsed = parse_orders(
        raw.withColumns({f"raw_{name}": col(name) for name in audited_columns})
    )
    with_fill_values = attach_statistics(
        parsed, select_fill_values(compute_repair_statistics(parsed))
    )
    unpivoted = with_fill_values.selectExpr(
        "row_no",
        "order_date IS NULL AS is_dropped",
        """stack(4,
            'order_date', true, raw_order_date, NULL, NULL,
            'customer_id', customer_id_invalid, raw_customer_id, NULL, NULL,
            'quantity', quantity_invalid, raw_quantity, quantity, quantity_fill_value,
            'unit_price', unit_price_invalid, raw_unit_price, unit_price, unit_price_fill_value
        ) AS (column_name, is_invalid, raw_value, number, fill_value)""",
    )
    reason = (
        when(normalize_cell("raw_value") == "", "missing")
        .when(isnotnull("number"), "out_of_range")
        .otherwise("unreadable")
    )
    return unpivoted.filter(
        "is_invalid AND is_dropped = (column_name = 'order_date')"
    ).select(
        "row_no",
        "column_name",
        expr("if(is_dropped, 'dropped', 'filled') AS action"),
        reason.alias("reason"),
        "raw_value",
        "fill_value",
    )


def impute_prices_by_product_median(raw: DataFrame) -> DataFrame:
    """Impute invalid prices with the product median, falling back to the overall median."""
    orders = stage_table(
        parse_orders(raw)
        .filter("order_date IS NOT NULL")
        .selectExpr(
            "row_no", "product", "if(unit_price_invalid, NULL, unit_price) AS price"
        )
    )
    # Also emit each price under a null product key to compute the overall median in the same pass.
    prices = orders.filter("price IS NOT NULL").selectExpr(
        "explode(array(product, NULL)) AS product", "price"
    )
    medians = materialize(
        exact_median(prices, "price", by=["product"]).drop("value_count")
    )
    overall_median = medians.filter("product IS NULL").selectExpr(
        f"coalesce(max(median), {DEFAULT_FILL_VALUES['unit_price']}) AS overall"
    )
    with_product_median = join_left(
        orders, medians.filter("product <> ''"), ["product"]
    )
    return attach_statistics(with_product_median, overall_median).selectExpr(
        "row_no",
        "product",
        "coalesce(price, median, overall) AS unit_price",
        "CASE WHEN price IS NOT NULL THEN 'given' WHEN median IS NOT NULL THEN 'product'"
        " ELSE 'overall' END AS price_source",
    )


def monthly_segment_sales(raw: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Aggregate repaired sales by month and segment, with the amount based on imputed values."""
    imputed_total = expr("if(quantity_invalid OR unit_price_invalid, line_total, NULL)")
    return (
        with_current_segment(repair_orders(raw), customer_master)
        .groupBy("order_month", "segment")
        .agg(
            count("*").alias("order_count"),
            expr(
                f"count(DISTINCT nullif(customer_id, '{UNKNOWN_CUSTOMER}')) unique_customers"
            ),
            sum_money(col("line_total")).alias("total_sales"),
            sum_money(imputed_total).alias("filled_sales"),
        )
    )
