"""Cluster customers by recency, frequency and monetary value (RFM) instead of by fixed rules."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.operators.joins import attach_statistics
from tallymill.plans.orders.analysis import compute_customer_activity
from tallymill.workspace import materialize

_FEATURES = ("recency_days", "order_count", "total_sales")


def cluster_customers(
    orders: DataFrame,
    num_clusters: int = 5,
    max_unexplained: float = 0.35,
    max_attempts: int = 5,
) -> DataFrame:
    """Return each customer's activity and ``cluster_id`` from k-means on standardized log features.

    k-means can converge to a poor local optimum. While the within-cluster share of the variance
    exceeds ``max_unexplained``, it restarts with a new seed, for at most ``max_attempts`` runs.
    The lowest-cost model is used.
    """
    customers = compute_customer_activity(orders).withColumn(
        "total_sales", F.expr("double(total_sales)")
    )
    log_exprs = {name: f"log1p(greatest({name}, 0))" for name in _FEATURES}
    feature_stats = materialize(
        customers.selectExpr(
            "count(*) AS customer_count",
            *(f"avg({expr}) AS {name}_mean" for name, expr in log_exprs.items()),
            *(
                f"stddev_pop({expr}) AS {name}_spread"
                for name, expr in log_exprs.items()
            ),
            *(
                f"min({expr}) < max({expr}) AS {name}_varies"
                for name, expr in log_exprs.items()
            ),
        )
    )
    z_scores_sql = ", ".join(
        f"if({name}_varies, ({expr} - {name}_mean) / {name}_spread, 0)"
        for name, expr in log_exprs.items()
    )
    features = attach_statistics(customers, feature_stats).select(
        *customers.columns,
        array_to_vector(F.expr(f"array({z_scores_sql})")).alias("features"),
    )
    stats = feature_stats.first()
    total_variance = sum(
        stats.customer_count for name in log_exprs if stats[f"{name}_varies"]
    )
    if not total_variance:
        return customers.withColumn("cluster_id", lit(0))

    models = []
    for seed in range(max_attempts):
        k_means = KMeans(
            k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_id"
        )
        models.append(k_means.fit(features))
        if models[-1].summary.trainingCost <= max_unexplained * total_variance:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
