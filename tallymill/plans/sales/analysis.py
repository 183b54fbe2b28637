"""Sales analysis: rankings, subtotals, trends and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit, trunc

from tallymill.functions.money import safe_divide
from tallymill.functions.times import format_month, parse_day
from tallymill.operators.aggregates import (
    aggregate_sales,
    sales_measures,
    sum_columns,
    with_subtotals,
    filter_not_null,
)
from tallymill.operators.cleaning import drop_invalid_time
from tallymill.operators.joins import join_inner, join_left
from tallymill.operators.quantiles import iqr_bounds, is_outlier, rank_values
from tallymill.operators.ranking import (
    ranking_order,
    get_top_per_group,
    with_running_totals,
)
from tallymill.workspace import materialize


def rank_products(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute their cumulative share of total revenue."""
    weights = {"products": lit(1), "sales": col("sales")}
    ranked = with_running_totals(
        aggregate_sales(lines, ["product"]),
        [],
        ranking_order("sales", "product"),
        weights,
    )
    return ranked.select(
        "product",
        col("products_before").alias("position"),
        col("sales").cast("double"),
        "quantity",
        safe_divide(expr("sales_before + sales"), col("sales_total")).alias(
            "cumulative_share"
        ),
    )


def month_category_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sales by month and category, with subtotals for each and a grand total."""
    month = format_month(parse_day(col("date"))).alias("month")
    product_totals = lines.groupBy(month, "category", "product").agg(*sales_measures())
    measures = [
        *sum_columns("line_count", "quantity", "sales"),
        count_distinct("product").alias("product_count"),
    ]
    totals = with_subtotals(
        product_totals, {"month": "month", "category": "category"}, measures
    )
    return totals.withColumn("sales", col("sales").cast("double"))


def daily_category_sales(lines: DataFrame) -> DataFrame:
    """Return exact ``sales`` per ``category`` and valid ``day``, parsing each date string once."""
    by_raw_date = aggregate_sales(lines, ["category", "date"])
    daily_totals = drop_invalid_time(by_raw_date, "day", parse_day(col("date")))
    return daily_totals.select("category", "day", "sales")


def compute_category_trend(lines: DataFrame) -> DataFrame:
    """Compute gap-filled daily category sales with a 7-day moving average and month-to-date total.

    Window partitions hold one row per calendar day, regardless of a category's line count.
    """
    category_window = "PARTITION BY category ORDER BY day"
    gap_filled = (
        daily_category_sales(lines)
        .selectExpr(
            "*", f"coalesce(lead(day) OVER ({category_window}) - 1, day) AS gap_end"
        )
        .selectExpr(
            "category",
            "sales",
            "posexplode(sequence(day, gap_end)) AS (days_after, day)",
        )
        .selectExpr("category", "day", "if(days_after = 0, sales, 0) AS sales")
    )
    rolling_window = f"OVER ({category_window} ROWS 6 PRECEDING)"
    month_window = "OVER (PARTITION BY category, trunc(day, 'month') ORDER BY day)"
    return gap_filled.selectExpr(
        "category",
        "day",
        "double(sales) AS sales",
        f"double(sum(sales) {rolling_window}) / count(*) {rolling_window} AS average_7_days",
        f"double(sum(sales) {month_window}) AS month_to_date",
    )


def rank_monthly_top_products(lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products per category and month, with their previous month's rank.

    To avoid sorting an entire category, the previous rank is computed by counting the products
    that ranked at or above each top product in that month.
    """
    valid_lines = drop_invalid_time(
        lines, "month", trunc(parse_day(col("date")), "month")
    )
    totals = materialize(aggregate_sales(valid_lines, ["month", "category", "product"]))
    group_keys = ["month", "category"]
    product_keys = ["month", "category", "product"]
    top_products = materialize(
        get_top_per_group(totals, group_keys, ranking_order("sales", "product"), top_n)
    )

    previous_totals = totals.selectExpr(
        "add_months(month, 1) AS month", "category", "product", "sales"
    )
    top_product_history = previous_totals.join(top_products, product_keys, "left_semi")
    peers = previous_totals.selectExpr(
        *group_keys, "product AS rival", "sales AS rival_sales"
    )
    ranks_at_or_above = (
        "rival_sales > sales OR (rival_sales = sales AND rival <= product)"
    )
    previous_ranks = (
        join_inner(peers, top_product_history, group_keys)
        .groupBy(*product_keys)
        .agg(expr(f"count_if({ranks_at_or_above}) AS previous_rank"))
    )
    return join_left(top_products, previous_ranks, product_keys).select(
        format_month(col("month")).alias("month"),
        "category",
        expr("position + 1 AS sales_rank"),
        "product",
        col("sales").cast("double"),
        "quantity",
        "previous_rank",
    )


def find_price_outliers(lines: DataFrame) -> DataFrame:
    """Find likely pricing errors using per-product interquartile range (IQR) bounds."""
    prices = rank_values(
        filter_not_null(lines, "product", "price"), "price", by=["product"]
    )
    with_bounds = join_inner(prices, iqr_bounds(prices, by=["product"]), ["product"])
    return with_bounds.filter(is_outlier(col("value"))).selectExpr(
        "product",
        "value AS price",
        "frequency AS line_count",
        "double(lower_bound) AS lower_bound",
        "double(upper_bound) AS upper_bound",
    )
