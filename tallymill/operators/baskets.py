"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Only baskets up to a size limit are exploded into pairs. Larger ones are counted by looking up
candidate pairs, which come from the small baskets and from prefix filtering (Chaudhuri, Ganti and
Kaushik, "A primitive operator for similarity joins in data cleaning", 2006): two items that share
``n`` large baskets also share one that is not among the ``n - 1`` largest of either.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallymill.operators.joins import LookupTable, join_in_tiles
from tallymill.operators.ranking import ranking_order, get_top_per_group
from tallymill.workspace import materialize, materialize_and_measure

MAX_SMALL_BASKET_SIZE = 200

_PAIR_KEYS = ["item_a", "item_b"]


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with a shared ``baskets`` count >= ``min_baskets``.

    ``items`` must contain distinct (``basket``, ``item``) rows, and is scanned several times.
    """
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, metrics = materialize_and_measure(
        sizes.filter(f"size > {size_threshold}"), n=count("*")
    )
    if not metrics["n"]:
        return _count_by_explode(items).filter(f"baskets >= {min_baskets}")

    large_lookup = LookupTable(large_baskets, ["basket"])
    small_counts = materialize(_count_by_explode(large_lookup.join(items, "left_anti")))
    large_items = materialize(large_lookup.join(items, "inner"))
    candidates = small_counts.select(_PAIR_KEYS).union(
        _find_candidate_pairs(large_items, min_baskets, size_threshold)
    )
    large_counts = _count_by_lookup(
        materialize(candidates.distinct()), large_items, size_threshold
    )
    totals = (
        small_counts.union(large_counts)
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("baskets").alias("baskets"))
    )
    return totals.filter(f"baskets >= {min_baskets}")


def _count_by_explode(small_items: DataFrame) -> DataFrame:
    return (
        small_items.groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (place, item_b)")
        .selectExpr("explode(slice(items, 1, place)) AS item_a", "item_b")
        .groupBy(_PAIR_KEYS)
        .agg(count("*").alias("baskets"))
    )


def _find_candidate_pairs(
    large_items: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Return the pairs that could reach ``min_baskets`` in large baskets alone."""
    largest_baskets = get_top_per_group(
        large_items, ["item"], ranking_order("size", "basket"), min_baskets - 1
    )
    prefixes = large_items.join(largest_baskets, ["basket", "item"], "left_anti")
    # Split each basket into blocks so that each pair of blocks has its own join key.
    blocked_df = prefixes.selectExpr(
        "basket",
        "item",
        f"pmod(xxhash64(item), size DIV {block_size}) AS own",
        f"explode(sequence(0, size DIV {block_size} - 1)) AS other",
    )
    left = blocked_df.toDF("basket", "item_a", "block_a", "block_b")
    right = blocked_df.toDF("basket", "item_b", "block_b", "block_a")
    pairs = left.hint("merge").join(right, ["basket", "block_a", "block_b"])
    return pairs.filter("item_a < item_b").select(_PAIR_KEYS)


def _count_by_lookup(
    pairs: DataFrame, large_items: DataFrame, block_size: int
) -> DataFrame:
    """Count each pair by probing the large baskets of its less frequent item for the other item."""
    item_counts = LookupTable(large_items.groupBy("item").count(), ["item"])
    with_count_a = item_counts.join(pairs.toDF("item", "item_b"), "inner").toDF(
        "item_a", "item", "count_a"
    )
    with_counts = item_counts.join(with_count_a, "inner").toDF(
        *_PAIR_KEYS, "count_a", "count_b"
    )
    probes = with_counts.selectExpr(
        "if(count_a <= count_b, item_a, item_b) AS item",
        "if(count_a <= count_b, item_b, item_a) AS sought",
    )
    return (
        join_in_tiles(
            materialize(probes),
            large_items.select("item", "basket"),
            "item",
            block_size,
        )
        .join(
            large_items.selectExpr("basket", "item AS sought"),
            ["basket", "sought"],
            "left_semi",
        )
        .selectExpr("least(item, sought) AS item_a", "greatest(item, sought) AS item_b")
        .groupBy(_PAIR_KEYS)
        .agg(count("*").alias("baskets"))
    )
