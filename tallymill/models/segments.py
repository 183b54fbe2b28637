"""A naive Bayes model that predicts customer segments from purchases.

The features are the products a customer buys and the quantities ordered. A customer's order lines
are highly correlated, so the evidence scales only with the square root of their count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tallymill.operators.aggregates import filter_not_null
from tallymill.operators.joins import LookupTable, attach_statistics, join_inner
from tallymill.plans.customers.master import get_current_customers
from tallymill.session import sized_for, estimate_task_count
from tallymill.workspace import materialize, materialize_and_measure, staged

# Weight of the global feature frequencies used to smooth each segment's frequencies.
_SMOOTHING = 1000


def predict_segments(
    order_lines: DataFrame, customer_master: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return a ``predicted_segment`` for every buyer, with the ``known_segment`` if available.

    ``row_kind`` is ``train``, ``unknown`` or ``held_out``. Held-out customers have a known segment
    but are excluded from training, so they can be used to measure accuracy.
    """
    spark = order_lines.sparkSession
    purchases = filter_not_null(order_lines, "customer_id")
    with sized_for(spark, purchases.count()), staged(
        _extract_features(purchases)
    ) as features:
        customers, metrics = materialize_and_measure(
            _label_customers(purchases, customer_master, hold_out_every),
            rows=count("*"),
        )
        train_labels = customers.filter("row_kind = 'train'").selectExpr(
            "customer_id", "known_segment segment"
        )
        segment_sizes = materialize(
            train_labels.groupBy("segment").agg(count("*").alias("size"))
        )
        num_partitions = estimate_task_count(
            spark, metrics["rows"] * segment_sizes.count()
        )
        scores = _score_segments(
            features,
            join_inner(features, train_labels, ["customer_id"]),
            segment_sizes,
            num_partitions,
        )
        best_segment = expr("min_by(segment, struct(-score, segment)) AS best")
        predictions = materialize(scores.groupBy("customer_id").agg(best_segment))
    majority_segment = segment_sizes.agg(
        expr("min_by(segment, struct(-size, segment)) AS commonest")
    )
    return attach_statistics(
        customers.join(predictions, "customer_id", "left"), majority_segment
    ).select(
        *customers.columns, coalesce("best", "commonest").alias("predicted_segment")
    )


def _label_customers(
    purchases: DataFrame, customer_master: DataFrame, hold_out_every: int
) -> DataFrame:
    row_kind = (
        "CASE WHEN segment IS NULL THEN 'unknown'"
        f" WHEN row_no % {hold_out_every} = 0 THEN 'held_out' ELSE 'train' END"
    )
    return (
        purchases.select("customer_id")
        .distinct()
        .join(get_current_customers(customer_master), "customer_id", "left")
        .selectExpr(
            "customer_id", f"{row_kind} AS row_kind", "segment AS known_segment"
        )
    )


def _extract_features(purchases: DataFrame) -> DataFrame:
    """Compute a ``weight`` per customer and feature (``clue``, a hashed product or quantity bin).

    Weights are log-scaled, so each repeat purchase adds less than the previous one.
    """
    hashes = (
        "array(xxhash64(product), xxhash64(floor(3 * log1p(abs(double(quantity))))))"
    )
    return (
        purchases.selectExpr("customer_id", f"explode({hashes}) AS clue")
        .groupBy("customer_id", "clue")
        .agg(expr("log2(1 + count(*)) AS weight"))
    )


def _score_segments(
    features: DataFrame,
    train_df: DataFrame,
    segment_sizes: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Compute each customer's ``score`` for every ``segment`` they share a feature with.

    The likelihood of a feature unseen in a segment varies only with that segment's volume.
    Evidence is therefore stored sparsely, for observed pairs only, which allows any number of
    segments.

    Each feature's evidence is shuffled as one array and exploded only after repartitioning by
    customer into ``num_partitions``. A join task sees just one or two features for each of many
    customers, so partial aggregation there would keep a separate sum for almost every term.
    """
    frequencies, metrics = materialize_and_measure(
        train_df.groupBy("clue", "segment").agg(F.sum("weight").alias("seen")),
        total=expr("coalesce(sum(seen), 1)"),
    )
    global_rates = frequencies.groupBy("clue").agg(
        (F.sum("seen") / metrics["total"]).alias("overall")
    )
    entry = f"struct(segment, log1p(seen / ({_SMOOTHING} * overall)) AS evidence)"
    evidence = (
        frequencies.join(global_rates, "clue")
        .groupBy("clue")
        .agg(expr(f"collect_list({entry}) AS entries"))
    )
    volumes = (
        frequencies.groupBy("segment")
        .agg(F.sum("seen").alias("volume"))
        .join(segment_sizes, "segment")
    )
    customer_evidence = (
        join_inner(features, evidence, ["clue"])
        .repartition(num_partitions, "customer_id")
        .selectExpr("customer_id", "weight", "inline(entries)")
        .groupBy("customer_id", "segment")
        .agg(expr("sum(weight * evidence) AS evidence"))
        .join(
            features.groupBy("customer_id").agg(F.sum("weight").alias("weight")),
            "customer_id",
        )
    )
    log_likelihood = f"evidence - weight * ln(volume + {_SMOOTHING})"
    return (
        LookupTable(volumes, ["segment"])
        .join(customer_evidence)
        .withColumn(
            "score", expr(f"round(ln(size) + 2 * ({log_likelihood}) / sqrt(weight), 9)")
        )
    )
