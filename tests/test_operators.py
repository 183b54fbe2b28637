"""Test operators against brute-force results on the small-input and large-input code paths."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tallymill.errors import DataError
from tallymill.operators import aggregates, cleaning, columns, joins, quantiles, ranking
from tallymill.operators.baskets import find_frequent_pairs
from tallymill.operators.components import connected_components
from tallymill.operators.differences import diff_by_key, diff_by_position
from tallymill.schemas import SALES
from tallymill.session import session_settings
from tallymill.workspace import materialize
from tests.frames import row_multiset, make_df, rows
from tests.plans import recorded_shuffles


def _generate_grouped_values() -> dict[str | None, list[float | None]]:
    rng = random.Random(3)
    groups = {"hot": [rng.choice([None, 5.0, rng.gauss(0, 9)]) for _ in range(600)]}
    for non_null_count in range(7):
        for nulls in range(5):
            values = [float(rng.randrange(-5, 20)) for _ in range(non_null_count)] + [
                None
            ] * nulls
            groups[f"{non_null_count}+{nulls}"] = values
    return {
        name: values for name, values in {**groups, None: [2.0, 1.0]}.items() if values
    }


def _get_max_partition_size(df) -> int:
    return max(row_multiset(df.select(spark_partition_id())).values())


def test_quantiles_match_numpy(spark, either_path):
    groups = _generate_grouped_values()
    df = make_df(
        spark, "g string, x double", [(g, x) for g, xs in groups.items() for x in xs]
    )
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "tail": 0.999, "most": 1}
    for group, count, *actual in rows(
        quantiles.exact_quantiles(df, "x", probabilities, ["g"])
    ):
        values = [value for value in groups.pop(group) if value is not None]
        assert count == len(values)
        assert actual == (
            pytest.approx(np.quantile(values, [*probabilities.values()]))
            if values
            else [None] * 5
        )
    assert not groups


def test_quantile_after_median_fill_matches_explicit_imputation(spark, either_path):
    groups = _generate_grouped_values()
    df = make_df(
        spark, "g string, x double", [(g, x) for g, xs in groups.items() for x in xs]
    )
    probabilities = [0.1, 0.25, 0.5, 0.75]
    ranked = quantiles.rank_values(df, "x", ["g"]).groupBy("g")
    for group, *actual in rows(
        ranked.agg(*map(quantiles.quantile_after_median_fill, probabilities))
    ):
        values = np.array(groups[group], dtype=float)
        if np.isnan(values).all():
            assert actual == [None] * 4
        else:
            imputed = np.nan_to_num(values, nan=np.nanmedian(values))
            assert actual == pytest.approx(np.quantile(imputed, probabilities))


def test_median_of_empty_input_is_null(spark):
    assert rows(quantiles.exact_median(make_df(spark, "x double", []), "x")) == [
        (0, None)
    ]


def test_iqr_bounds_preserve_decimal_precision(spark):
    prices = make_df(
        spark, "x decimal(18, 6)", [("999999999999.000001",), ("999999999999.000004",)]
    )
    bounds = rows(quantiles.iqr_bounds(quantiles.rank_values(prices, "x")))
    assert bounds == [
        (Decimal("999999999998.9999995"), Decimal("999999999999.0000055"))
    ]


def test_quantile_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="0..1"):
        quantiles.quantile(95)


def test_positions_are_contiguous_with_nulls_last(spark, either_path):
    names = [None, "🪁", "Ｚ", "a", "Z", ""] * 5 + [
        f"n{number}" for number in range(200)
    ]
    df = make_df(spark, "name string", zip(names)).repartition(5)
    expected = sorted(names, key=lambda name: (name is None, name))
    assert rows(ranking.with_position(df, ranking.ascending("name"))) == list(
        enumerate(expected)
    )


def test_sort_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    skewed = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    assert _get_max_partition_size(ranking.sort_rows(skewed, ["key"])) < 2000


def test_running_totals_match_python_reference(spark, either_path):
    groups = {"hot": list(range(1, 300)), None: [4, 7], "one": [9]}
    df = make_df(
        spark, "g string, x long", [(g, x) for g, xs in groups.items() for x in xs]
    )
    totals = ranking.with_running_totals(df, ["g"], [desc("x")], {"sum": col("x")})
    assert row_multiset(totals) == Counter(
        (group, x, preceding_sum, sum(xs))
        for group, xs in groups.items()
        for x, preceding_sum in zip(xs[::-1], accumulate(xs[::-1], initial=0))
    )


def test_top_n_respects_limit_on_ties(spark, either_path):
    values = [("a", "pen", 5), ("a", "ink", 5), ("a", "pad", 9), ("b", "cup", 1)]
    df = make_df(spark, "g string, name string, sales long", values).repartition(3)
    order = ranking.ranking_order("sales", "name")
    assert rows(ranking.get_top_rows(df, order, 2)) == [
        ("a", "pad", 9, 0),
        ("a", "ink", 5, 1),
    ]
    top_per_group = ranking.get_top_per_group(df, ["g"], order, 1)
    assert rows(top_per_group, "g") == [("a", "pad", 9, 0), ("b", "cup", 1, 0)]


def test_top_n_allows_limit_above_row_count(spark, either_path):
    df = make_df(spark, "x long", [(3,), (1,), (2,)])
    assert rows(ranking.get_top_rows(df, ["x"], 5), "x") == [(1, 0), (2, 1), (3, 2)]


def test_joins_are_null_safe_and_fan_out_on_duplicate_keys(spark, either_path):
    left = make_df(
        spark, "id string", zip(["hot"] * 50 + [None, "gone", "hot "])
    ).repartition(4)
    right_rows = [
        ("hot", "old", 1),
        ("hot", None, 2),
        (None, "blank", 3),
        ("idle", "x", 4),
    ]
    right = make_df(spark, "id string, segment string, seq long", right_rows)
    matched = {("hot", "old", 1): 50, ("hot", None, 2): 50, (None, "blank", 3): 1}
    unmatched = {("gone", None, None): 1, ("hot ", None, None): 1}

    assert row_multiset(joins.join_inner(left, right, ["id"])) == matched
    assert row_multiset(joins.join_left(left, right, ["id"])) == matched | unmatched
    assert row_multiset(joins.join_anti(left, right, ["id"])) == {
        ("gone",): 1,
        ("hot ",): 1,
    }
    latest = joins.join_lookup_latest(left, right, ["id"], "seq")
    assert (
        row_multiset(latest)
        == {("hot", None, 2): 50, (None, "blank", 3): 1} | unmatched
    )
    defaulted = joins.join_left_default(left, right, ["id"], {"segment": "Unknown"})
    assert row_multiset(defaulted.select("segment")) == {
        ("old",): 50,
        ("Unknown",): 52,
        ("blank",): 1,
    }


def test_anti_join_does_not_shuffle_matched_rows(spark, as_if_large):
    left = spark.range(40000, numPartitions=4).selectExpr(
        "string(id % 500) AS key", "id"
    )
    with recorded_shuffles() as shuffles:
        unmatched = joins.join_anti(left, left.filter("id < 490"), ["key"])
        assert materialize(unmatched).count() == 800
    assert max(row_count for row_count, _ in shuffles) < 4000


@pytest.mark.parametrize(
    "listed", [[], ["a", "a", ""], ["a", None], ["a", "A", "", None]]
)
def test_anti_join_keeps_duplicates_and_distinguishes_null_from_empty(
    spark, either_path, listed
):
    values = [("a", 1), ("A", 2), ("A", 2), ("", 3), (None, 4), (None, 4), (None, None)]
    left = make_df(spark, "id string, n long", values)
    right = make_df(spark, "id string", zip(listed))
    expected = Counter(row for row in values if row[0] not in listed)
    assert row_multiset(joins.join_anti(left, right, ["id"])) == expected
    assert not row_multiset(joins.join_anti(left.limit(0), right, ["id"]))


def test_anti_join_spreads_unmatched_hot_key_across_partitions(spark, as_if_large):
    left = spark.range(32000, numPartitions=32).selectExpr(
        "if(id % 4 > 0, -1, id) AS key", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        unmatched = joins.join_anti(left, spark.range(31000).toDF("key"), ["key"])
    assert unmatched.count() == 24250 and _get_max_partition_size(unmatched) < 12000


def test_left_join_spreads_hot_key_when_right_side_is_too_large_to_broadcast(
    spark, as_if_large
):
    left = spark.range(32000, numPartitions=32).selectExpr(
        "if(id % 4 > 0, 0, id % 500) AS key"
    )
    joined = joins.join_left(
        left, spark.range(500).selectExpr("id AS key", "id"), ["key"]
    )
    assert _get_max_partition_size(joined) < 12000


def test_left_join_spreads_duplicate_hot_key_rows_from_single_partition(
    spark, as_if_large
):
    left = (
        spark.range(40000)
        .selectExpr("if(id % 2 = 0, 0, id % 500) AS key")
        .repartition("key")
    )
    joined = joins.join_left(
        left, spark.range(500).selectExpr("id AS key", "id"), ["key"]
    )
    assert joined.filter("key = id").count() == 40000
    assert _get_max_partition_size(joined) < 10000


def test_tiled_join_spreads_many_to_many_hot_key_across_tasks(spark, as_if_large):
    pairs = spark.range(310).selectExpr("if(id < 300, 0, id) AS item", "id AS sought")
    baskets = spark.range(305).selectExpr("if(id < 300, 0, id) AS item", "id AS basket")
    joined = joins.join_in_tiles(pairs, baskets, "item", tile_side=30)
    assert row_multiset(joined) == row_multiset(pairs.join(baskets, "item"))
    assert _get_max_partition_size(joined) < 300 * 300 / 4


def test_attach_statistics_preserves_types(spark):
    df = make_df(spark, "x double", [(1.0,), (3.0,)])
    with_stats = joins.attach_statistics(
        df, df.selectExpr("avg(x) mean", "double(NULL) none")
    )
    assert rows(with_stats) == [(1.0, 2.0, None), (3.0, 2.0, None)]
    assert {dtype for _, dtype in with_stats.dtypes} == {"double"}


def test_aggregate_sales_drops_null_keys_and_defaults_null_sums_to_zero(spark):
    lines = make_df(spark, SALES, [("d", "pen", None, None, 2), ("d", None, "c", 3, 2)])
    assert rows(aggregates.aggregate_sales(lines, ["product"])) == [("pen", 1, 0, 0)]


def test_subtotals_exclude_null_keys_only_at_levels_grouped_by_them(spark):
    counts = make_df(
        spark,
        "a string, b string, n long",
        [("x", "y", 1), ("x", None, 2), (None, None, 4)],
    )

    def compute_subtotals(df):
        return aggregates.with_subtotals(
            df, {"a": "a", "b": "b"}, aggregates.sum_columns("n")
        )

    assert rows(compute_subtotals(counts), "level") == [
        ("a", "x", None, 3),
        ("a_b", "x", "y", 1),
        ("all", None, None, 7),
        ("b", None, "y", 1),
    ]
    assert rows(compute_subtotals(counts.limit(0))) == [("all", None, None, 0)]


def test_prepended_row_causes_diff_at_every_position_but_only_one_key(spark):
    schema = "position long, day string, sales long"
    short = make_df(spark, schema, [(0, "b", 1), (1, None, 2)])
    long = make_df(spark, schema, [(0, "a", 0), (1, "b", 1), (2, None, 2)])
    by_position = rows(diff_by_position({"short": short, "long": long}), "position")
    assert [position for position, *_ in by_position] == [0, 1, 2]
    assert by_position[2] == (2, None, {"day": None, "sales": 2})
    assert rows(diff_by_position({"one": long, "other": long})) == []
    by_key = diff_by_key(
        {"short": short, "long": long}, ["day"], {"n": "1", "sales": "sales"}
    )
    assert rows(by_key) == [("a", 0, 1, 0, 0)]


def test_flattens_renames_and_conforms_columns(spark):
    nested = spark.sql(
        "SELECT '2' AS quantity, struct(1 AS b, struct(array(3) AS d) AS c) AS a"
    )
    flat = columns.flatten_structs(nested)
    assert flat.first().asDict() == {"quantity": "2", "a.b": 1, "a.c.d": [3]}
    assert columns.project_rename(flat, {"a.b": "b"}).first().asDict() == {"b": 1}
    typed = columns.conform_types(columns.ensure_columns(flat, SALES), SALES)
    assert (typed.schema, rows(typed)) == (SALES, [(None, None, None, 2, None)])


def test_null_fails_validation_rules(spark):
    df = make_df(spark, "x long", [(None,), (-1,), (0,)])
    flagged = cleaning.flag_invalid(df, {"x": col("x") >= 0})
    assert rows(cleaning.fill_invalid(flagged, {"x": 7})) == [
        (7, True),
        (7, True),
        (0, False),
    ]
    with pytest.raises(DataError, match="no orders"):
        cleaning.require_rows(df.limit(0), "orders")


def test_nulls_and_values_on_iqr_bounds_are_not_outliers(spark):
    df = make_df(spark, "x double", zip([-1.5, 2, 3, 4, 7, None]))
    flagged = cleaning.flag_outliers(df, "x")
    assert rows(flagged.filter("is_outlier IS NOT FALSE")) == [(-1.5, -1, 7, True)]


def test_connected_components_on_chain_star_and_random_graphs(spark, either_path):
    rng = random.Random(5)
    chain = list(pairwise(rng.sample(range(1000, 1150), 150)))
    star = [(2100, leaf) for leaf in range(2000, 2060)]
    random_edges = [(rng.randrange(-50, 50), rng.randrange(-50, 50)) for _ in range(60)]
    edges = [*chain, *star, *random_edges, *star, (9999, 9999)]

    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    actual = connected_components(make_df(spark, "a long, b long", edges))
    assert row_multiset(actual) == Counter(
        (node, min(nodes)) for node, nodes in components.items()
    )


@pytest.mark.parametrize("small_basket", [3, 8, 1000])
def test_frequent_pairs_are_independent_of_basket_size_threshold(spark, small_basket):
    rng = random.Random(11)
    sizes = [rng.choice([1, 2, 3, 5, 12]) for _ in range(60)] + [40, 35, 30, 30]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    counts = defaultdict(int)
    for basket in baskets:
        for pair in combinations(basket, 2):
            counts[pair] += 1
    items = make_df(
        spark,
        "basket long, item long",
        [(n, i) for n, b in enumerate(baskets) for i in b],
    )
    expected = Counter((*pair, count) for pair, count in counts.items() if count >= 3)
    assert row_multiset(find_frequent_pairs(items, 3, small_basket)) == expected


def test_frequent_pairs_avoid_exploding_two_large_baskets(spark):
    large_baskets = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    items = large_baskets.union(
        make_df(spark, "basket long, item long", [(2, 5), (2, 6)])
    )
    assert rows(find_frequent_pairs(items, 3)) == [(5, 6, 3)]
