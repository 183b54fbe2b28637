"""Tests for exact top-k search against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from tallymill.errors import DataError
from tallymill.llm import neighbours, queries, sql
from tallymill.llm.recipe import load_corpus_table
from tests.frames import row_multiset, evaluate_column_function, make_df, rows
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def _brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> Counter:
    top_k = Counter()
    for query_id, query in query_rows:
        scores = (
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        )
        top_k.update(
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        )
    return top_k


def _search_top_k(
    spark, query_rows: list[tuple], candidates: list[tuple], k: int = 4, **options: int
) -> Counter:
    tables = (
        with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, table))
        for table in (query_rows, candidates)
    )
    return row_multiset(neighbours.top_inner_products(*tables, k, **options))


@pytest.mark.parametrize(
    ("width", "largest"), [(2, 4), (3, 1000), (40, 100), (2, 2**30)]
)
def test_ties_duplicate_vectors_and_varying_norms_match_brute_force(
    spark, width, largest
):
    points = np.random.default_rng(width).integers(-largest, largest + 1, (600, width))
    points[::3] = points[0]
    candidates = list(enumerate(points.tolist(), -50))
    actual = _search_top_k(
        spark, candidates[::7], candidates, pivots=24, tile_queries=8, tile_rows=100
    )
    assert actual == _brute_force_top_k(candidates[::7], candidates, 4)


def test_candidates_are_replicated_only_to_nearby_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    routing_counts = []
    original_tiles = neighbours._tiles
    points = 1000 * np.eye(10, dtype=int)[np.arange(1000) % 10] + rng.integers(
        -30, 30, (1000, 10)
    )
    candidates = list(enumerate(points.tolist()))

    def spy_on_tiles(query_df, routed_df, *sizes):
        routing_counts.extend(
            [routed_df.count(), routed_df.select("group").distinct().count()]
        )
        return original_tiles(query_df, routed_df, *sizes)

    monkeypatch.setattr(neighbours, "_tiles", spy_on_tiles)
    actual = _search_top_k(
        spark, candidates[:100], candidates, pivots=60, tile_queries=10
    )
    assert actual == _brute_force_top_k(candidates[:100], candidates, 4)
    assert routing_counts[0] <= 2 * len(candidates) and routing_counts[1] >= 10


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [5]), (3, []), (4, [-1, -1, 9])]
    edge_case_rows = [
        *valid_rows,
        valid_rows[0],
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
    ]
    assert _search_top_k(
        spark, edge_case_rows, edge_case_rows, k=9
    ) == _brute_force_top_k(valid_rows, valid_rows, 9)


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row = [(1, [1])]
    assert (
        _search_top_k(spark, [], single_row)
        == _search_top_k(spark, single_row, [])
        == _search_top_k(spark, single_row, single_row)
        == {}
    )


def test_rejects_vectors_whose_scores_could_overflow(spark):
    with pytest.raises(DataError, match="bigint"):
        _search_top_k(spark, [(1, [2**40])], [(2, [2**40])])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    actual = evaluate_column_function(
        spark, lambda vector: neighbours.quantize(vector, 256), "array<float>", vectors
    )
    assert actual == [[128, -1], [], None, None, None, None]


def test_query_matches_sql(spark, large_data_dir, by_sql):
    embeddings = load_corpus_table(spark, large_data_dir, "embeddings")
    actual = Counter(rows(queries.nearest_embeddings(spark, large_data_dir)))
    assert actual == by_sql(sql.NEAREST_EMBEDDINGS, embeddings=embeddings)
