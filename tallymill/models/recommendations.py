"""Product recommendations based on cohorts of customers with the same favourite product.

Each cohort (the ``circle`` column) scores a product by the fraction of its members who bought it,
shrunk towards the global purchase rate. Smaller cohorts are shrunk more. For a customer who has
bought ``n`` products, the five best new ones are within the top ``n + 5`` of the cohort or global
ranking. Cost therefore scales with the number of purchases rather than customers times products,
without losing any candidates.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallymill.functions.times import parse_day
from tallymill.operators.aggregates import filter_not_null
from tallymill.operators.joins import join_inner
from tallymill.operators.ranking import (
    ranking_order,
    get_top_per_group,
    with_running_totals,
)
from tallymill.workspace import materialize

# Weight of the global prior in each cohort, as an equivalent number of members.
PRIOR_MEMBERS = 10

_PURCHASE_KEYS = ["customer_id", "product"]
_RANK_KEYS = ["circle", "rank"]
_RANKS_PER_ROW = 1000


def recommend_products(
    order_lines: DataFrame, cut_off: date, count: int = 5
) -> DataFrame:
    """Return the top ``count`` unpurchased products per buyer, using orders before ``cut_off``.

    ``score`` estimates the fraction of the customer's cohort that buys the product.
    """
    purchases = materialize(
        filter_not_null(order_lines, *_PURCHASE_KEYS)
        .filter((col("quantity") > 0) & (parse_day(col("order_date")) < cut_off))
        .groupBy(_PURCHASE_KEYS)
        .agg(F.count("*").alias("times"))
    )
    members = materialize(_assign_cohorts(purchases))
    candidates = join_inner(
        _generate_candidate_ranks(members, count),
        _rank_cohort_products(purchases, members),
        _RANK_KEYS,
    )
    unpurchased_df = (
        candidates.join(purchases, _PURCHASE_KEYS, "left_anti")
        .groupBy(_PURCHASE_KEYS)
        .agg(expr("max(score * trust) AS score"))
    )
    top_df = get_top_per_group(
        unpurchased_df, ["customer_id"], ranking_order("score", "product"), count
    )
    return top_df.selectExpr(
        "customer_id", "int(position) AS position", "product", "score"
    )


def _assign_cohorts(purchases: DataFrame) -> DataFrame:
    """Assign customers to their favourite product's cohort and the global one (null ``circle``).

    ``trust`` weights the cohort's scores for that customer. A product with few other buyers is a
    weak signal, so it needs more repeat purchases to become the favourite.
    """
    buyer_counts = purchases.groupBy("product").agg(F.count("*").alias("buyers"))
    affinity = f"times * buyers / (buyers + {PRIOR_MEMBERS})"
    assignments = materialize(
        join_inner(purchases, buyer_counts, ["product"])
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS bought"),
            expr(f"max_by(product, ({affinity}, product)) AS circle"),
        )
    )
    global_weight = f"{PRIOR_MEMBERS} / (count + {PRIOR_MEMBERS})"
    return join_inner(
        assignments, assignments.groupBy("circle").count(), ["circle"]
    ).selectExpr(
        "customer_id",
        "bought",
        "count AS size",
        f"stack(2, circle, 1D, NULL, {global_weight}) AS (circle, trust)",
    )


def _rank_cohort_products(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Return each cohort's purchased products with a ``score`` and a zero-based ``rank``."""
    customer_count = members.filter("circle IS NULL").agg(F.count("*")).scalar()
    global_scores = purchases.groupBy("product").agg(
        (F.count("*") / customer_count).alias("score")
    )
    support = (
        join_inner(purchases, members.filter("circle IS NOT NULL"), ["customer_id"])
        .groupBy("circle", "size", "product")
        .count()
    )
    smoothed_score = (
        f"(count + {PRIOR_MEMBERS} * score) / (size + {PRIOR_MEMBERS}) AS score"
    )
    cohort_scores = join_inner(support, global_scores, ["product"]).selectExpr(
        "circle", "product", smoothed_score
    )
    scores = cohort_scores.unionByName(global_scores, allowMissingColumns=True)
    ranked_df = with_running_totals(
        scores, ["circle"], ranking_order("score", "product"), {"n": lit(1)}
    )
    return ranked_df.selectExpr("circle", "n_before AS rank", "product", "score")


def _generate_candidate_ranks(members: DataFrame, count: int) -> DataFrame:
    """Generate a row per member and rank, exploding in chunks to avoid catalogue-sized arrays."""
    max_rank = f"bought + {count - 1}"
    chunks = members.selectExpr(
        "*", f"explode(sequence(0, {max_rank}, {_RANKS_PER_ROW})) AS first"
    )
    ranks = f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {max_rank}))) AS rank"
    return chunks.selectExpr("customer_id", "circle", "trust", ranks)
