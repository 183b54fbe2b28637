"""Order analytics: payment mix, RFM scores, cohort retention and distinct customer counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    trunc,
    xxhash64,
)

from tallymill.functions.money import safe_divide
from tallymill.functions.times import format_month
from tallymill.operators.aggregates import sum_columns, with_subtotals
from tallymill.operators.quantiles import rank_values, value_at_rank
from tallymill.workspace import materialize_and_measure

# 2^14 registers give distinct counts a standard error of 0.8 percent, in at most 16 KiB.
SKETCH_BITS = 14

_SCORE_LEVELS = 5
_SCORE_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "spending_score": "total_sales",
}


def _order_month() -> Column:
    return trunc("order_date", "month").alias("month")


def compute_payment_mix(orders: DataFrame) -> DataFrame:
    """Compute revenue share and month-over-month growth by month, region and payment method."""
    totals = orders.groupBy(_order_month(), "region", "payment_method").agg(
        count("*").alias("order_count"), F.sum("order_amount").alias("sales")
    )
    window = "OVER (PARTITION BY region, payment_method ORDER BY month)"
    with_baselines = totals.selectExpr(
        "*",
        "sum(sales) OVER (PARTITION BY month, region) AS region_sales",
        f"if(lag(month) {window} = add_months(month, -1), lag(sales) {window}, NULL) AS previous",
    )
    return with_baselines.select(
        format_month(col("month")).alias("order_month"),
        "region",
        "payment_method",
        "order_count",
        col("sales").cast("double").alias("total_sales"),
        safe_divide(col("sales"), col("region_sales")).alias("revenue_share"),
        safe_divide(expr("sales - previous"), col("previous")).alias("growth"),
    )


def compute_customer_activity(orders: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``total_sales`` for each customer.

    Recency is relative to the latest order date in the dataset.
    """
    customers, metrics = materialize_and_measure(
        orders.groupBy("customer_id").agg(
            expr("unix_date(max(order_date)) AS last_day"),
            expr("count(*) AS order_count"),
            expr("sum(order_amount) AS total_sales"),
        ),
        latest=expr("coalesce(max(last_day), 0)"),
    )
    recency_expr = f"{metrics['latest']} - last_day AS recency_days"
    return customers.selectExpr(
        "customer_id", recency_expr, "order_count", "total_sales"
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for each full 20% of customers who rank strictly lower, so ties get
    the same score. This needs only four exact quintile cutoffs per metric, not a rank per customer.
    """
    customers = compute_customer_activity(orders)
    metrics = customers.selectExpr(*(f"{v} AS {k}" for k, v in _SCORE_METRICS.items()))
    unpivoted = metrics.unpivot([], list(_SCORE_METRICS), "score", "measure")
    cutoff_exprs = (
        value_at_rank(f"({quintile} * value_count - 1) DIV {_SCORE_LEVELS}")
        for quintile in range(1, _SCORE_LEVELS)
    )
    ranked = rank_values(unpivoted, "measure", by=["score"])
    cutoffs = dict(ranked.groupBy("score").agg(array(*cutoff_exprs)).collect())
    score_exprs = (
        " + ".join(
            ["1", *(f"int({metric} > {cutoff})" for cutoff in cutoffs.get(name, ()))]
        )
        + f" AS {name}"
        for name, metric in _SCORE_METRICS.items()
    )
    return customers.selectExpr(
        "customer_id",
        "recency_days",
        "order_count",
        "double(total_sales) AS total_sales",
        *score_exprs,
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute customer retention and sales by first-order month and months since that month."""
    active_months = orders.groupBy("customer_id", _order_month()).agg(
        F.sum("order_amount").alias("sales")
    )
    cohorts = (
        active_months.selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_id) AS cohort"
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), *sum_columns("sales"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size"
        )
    )
    return cohorts.select(
        format_month(col("cohort")).alias("cohort_month"),
        expr("int(months_between(month, cohort)) AS months_since"),
        "cohort_size",
        "active_customers",
        expr("active_customers / cohort_size AS retention"),
        expr("double(sales) AS total_sales"),
    )


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers for each month and segment."""
    # Hash the ID first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    sketches = orders.groupBy(
        _order_month(), col("customer_segment").alias("segment")
    ).agg(count("*").alias("order_count"), buyer_sketch.alias("buyers"))
    return sketches.withColumn("order_month", format_month(col("month"))).drop("month")


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge `buyer_sketches` to estimate distinct buyers by month, segment, both and overall."""
    estimate = expr("hll_sketch_estimate(hll_union_agg(buyers)) AS unique_customers")
    dimensions = {"order_month": "month", "segment": "segment"}
    return with_subtotals(sketches, dimensions, [*sum_columns("order_count"), estimate])
