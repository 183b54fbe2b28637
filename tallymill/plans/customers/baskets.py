"""Market basket analysis: products that are frequently ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from tallymill.operators.aggregates import filter_not_null
from tallymill.operators.baskets import find_frequent_pairs
from tallymill.operators.joins import LookupTable, join_inner
from tallymill.operators.ranking import with_position
from tallymill.workspace import materialize


def find_product_pairs(lines_df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent products.
    """
    order_products_df = materialize(
        filter_not_null(lines_df, "order_id", "product")
        .select("order_id", "product")
        .distinct()
    )
    order_count = order_products_df.agg(count_distinct("order_id")).scalar()
    # Encode products as integer ids, assigned in name order, so that pairs are shuffled as ids.
    counts_df = (
        order_products_df.groupBy("product").count().filter(f"count >= {min_orders}")
    )
    frequent_df = with_position(counts_df, ["product"]).withColumnRenamed(
        "position", "item"
    )
    items_df = join_inner(order_products_df, frequent_df, ["product"]).selectExpr(
        "order_id AS basket", "item"
    )

    pairs_df = materialize(find_frequent_pairs(materialize(items_df), min_orders))
    product_lookup = LookupTable(frequent_df, ["item"])
    for side in "ab":
        decoded_df = product_lookup.join(
            pairs_df.withColumnRenamed(f"item_{side}", "item")
        ).drop("item")
        pairs_df = decoded_df.withColumnsRenamed(
            {"product": f"product_{side}", "count": f"orders_{side}"}
        )
    return pairs_df.withColumn("all_orders", order_count).selectExpr(
        "product_a",
        "product_b",
        "baskets AS pair_orders",
        "orders_a",
        "orders_b",
        "double(baskets) * all_orders / (double(orders_a) * orders_b) AS lift",
    )
