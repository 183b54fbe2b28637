"""Exact prefix-filtered search for cross-component edges that LSH buckets leave unresolved.

Texts that share a passage can collide in a bucket without being near-duplicates. With shingles
sorted by ascending frequency, two similar sets must share a prefix shingle (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). The common passage sorts last, so
such texts never become a candidate pair. Neither do texts already in the same component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallymill.llm.steps import Store

_TILE_SIZE = 256


def get_prefix_shingles(
    shingle_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return the prefix shingles of each set (``node``, ``component``, ``shingles``).

    A row's ``reach`` is the size of the largest set that could still meet the similarity threshold
    using only the shingles from that position onward.
    """
    postings = shingle_sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), spans_components().alias("spans"))
        .filter("spans")
    )
    sorted_sets = (
        postings.join(store(shared_shingles), "shingle")
        .groupBy("node", "component", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS shingles"
            )
        )
    )
    prefix_length_sql = (
        f"greatest(size(shingles) - (size * {percent} + 99) div 100 + 1, 0)"
    )
    return sorted_sets.selectExpr(
        "node",
        "component",
        "size",
        "bigint(size(shingles)) AS shared",
        f"posexplode(slice(shingles, 1, int({prefix_length_sql}))) AS (place, shingle)",
    ).selectExpr(
        "shingle",
        "node",
        "component",
        "size",
        f"(shared - place) * {100 + percent} div {percent} - size AS reach",
    )


def spans_components() -> Column:
    """Return an aggregate that checks whether a group spans more than one ``component``."""
    return F.min("component") != F.max("component")


def find_hub_pairs(prefixes: DataFrame, percent: int, store: Store) -> DataFrame:
    """Pair each prefix row with its shingle's hub, the set with the highest reach-to-size ratio."""
    entries = _build_index_entries(prefixes)
    hub_expr = expr("max_by(a, struct(a.reach / a.size, a.node)) AS b")
    hubs = store(entries.groupBy("shingle").agg(hub_expr))
    return _filter_candidate_pairs(entries.join(hubs, "shingle"), percent)


def find_cross_component_pairs(
    prefixes: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return all cross-component pairs that pass the size and prefix filters.

    Nodes in a shingle's largest component are never compared with each other. The remaining
    comparisons for that shingle are split into tiles of bounded size.
    """
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("holders"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            expr("max_by(component, struct(holders, component)) AS main"),
            expr("min(size) AS smallest"),
            expr(f"ceil((sum(holders) - max(holders)) / {_TILE_SIZE}) AS height"),
            expr(f"ceil(sum(holders) / {_TILE_SIZE}) AS width"),
        )
        .filter("height > 0")
    )
    entries = (
        _build_index_entries(prefixes)
        .join(store(shingle_stats), "shingle")
        .filter("a.reach >= smallest")
    )
    probe_entries = entries.filter("a.component <> main").selectExpr(
        "shingle",
        "pmod(xxhash64(a.node), height) AS y",
        "explode(sequence(0, width - 1)) AS x",
        "a",
    )
    index_entries = entries.selectExpr(
        "shingle",
        "explode(sequence(0, height - 1)) AS y",
        "pmod(xxhash64(a.node), width) AS x",
        "a AS b",
    )
    return _filter_candidate_pairs(
        probe_entries.join(index_entries, ["shingle", "y", "x"]), percent
    )


def _build_index_entries(prefixes: DataFrame) -> DataFrame:
    return prefixes.selectExpr("shingle", "struct(node, component, size, reach) AS a")


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    return (
        pairs.filter(
            "a.component <> b.component AND a.size <= b.reach AND b.size <= a.reach"
        )
        .filter(f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)")
        .selectExpr("greatest(a.node, b.node) AS a", "least(a.node, b.node) AS b")
        .distinct()
    )
