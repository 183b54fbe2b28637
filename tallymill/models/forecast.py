"""Forecast daily sales per category.

Daily sales for a single category are noisy, so the forecast is top-down: the recent level of total
sales, times the weekday seasonality, times the category's share of the total. Each component is
estimated from the full history, with exponentially decaying weights.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tallymill.operators.ranking import with_running_totals
from tallymill.plans.sales.analysis import daily_category_sales
from tallymill.workspace import materialize, materialize_and_measure

# Decay half-life, in weeks, for each forecast component.
LEVEL_HALF_LIFE = 1.5
SHARE_HALF_LIFE = 13
WEEKDAY_HALF_LIFE = 26


def forecast_sales(line_items: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual sales per category for ``days`` days from ``start``.

    Only line items before ``start`` are used for fitting. Categories without any are omitted.
    """
    is_past = col("day") < start
    daily_sales, metrics = materialize_and_measure(
        daily_category_sales(line_items), latest=F.max(when(is_past, unix_date("day")))
    )
    history = daily_sales.filter(is_past).selectExpr(
        "category",
        "day",
        "double(sales) AS sales",
        f"({metrics['latest'] or 0} - unix_date(day)) DIV 7 AS weeks_ago",
    )
    weighted_sales = F.sum(col("sales") * _decay_weight(SHARE_HALF_LIFE))
    category_totals = history.groupBy("category").agg(weighted_sales.alias("faded"))
    horizon = sequence(lit(start), lit(start + timedelta(days - 1)))
    grid = category_totals.select(
        "category",
        try_divide("faded", history.agg(weighted_sales).scalar()).alias("share"),
        explode(horizon).alias("day"),
    )
    return (
        grid.join(
            _forecast_total_by_weekday(history), expr("weekday(day) = weekday"), "left"
        )
        .join(daily_sales, ["category", "day"], "left")
        .selectExpr(
            "category",
            "day",
            "coalesce(share * shop_sales, 0) AS forecast_sales",
            "double(coalesce(sales, 0)) AS actual_sales",
        )
    )


def _forecast_total_by_weekday(history: DataFrame) -> DataFrame:
    """Forecast total sales per ``weekday``, scaled down for days the shop is often closed."""
    totals = materialize(
        history.groupBy("day", "weeks_ago", weekday("day").alias("weekday")).agg(
            F.sum("sales").alias("value")
        )
    )
    # Medians keep outliers such as a one-day clearance sale out of the seasonality and the level.
    medians = materialize(
        _compute_weighted_medians(totals, ["weekday"], WEEKDAY_HALF_LIFE)
    )
    ratios = totals.join(medians, "weekday").withColumn(
        "value", try_divide("value", "median")
    )
    level = (
        _compute_weighted_medians(ratios.dropna(), [], LEVEL_HALF_LIFE)
        .select("median")
        .scalar()
    )
    open_rate = try_divide("weight", medians.agg(F.max("weight")).scalar())
    return medians.select(
        "weekday", (col("median") * level * open_rate).alias("shop_sales")
    )


def _compute_weighted_medians(
    df: DataFrame, by: Sequence[str], half_life: float
) -> DataFrame:
    """Return the decay-weighted ``median`` of ``value`` and the total ``weight`` per group."""
    ranked = with_running_totals(
        df, by, ["value", "day"], {"faded": _decay_weight(half_life)}
    )
    return ranked.groupBy(*by).agg(
        expr("max(value) FILTER (WHERE 2 * faded_before <= faded_total) AS median"),
        F.max("faded_total").alias("weight"),
    )


def _decay_weight(half_life: float) -> Column:
    return F.pow(0.5, col("weeks_ago") / half_life)
