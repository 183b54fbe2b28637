"""Tests for near-duplicate grouping against an all-pairs comparison, and for sketch properties."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm import queries, rare_shingles, sql
from tallymill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallymill.llm.recipe import load_corpus_table
from tallymill.llm.set_sketch import estimate_similarity, sketch_sets
from tallymill.llm.words import mix64
from tallymill.workspace import materialize
from tests.frames import row_multiset, make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.plans import find_plan_antipatterns, recorded_plans


def _compute_sketches(*sets: range) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return sketch_sets(
        set_indices,
        mix64(np.array([e for s in sets for e in s], np.uint64)),
        len(sets),
        288,
    )


def test_union_sketch_is_elementwise_maximum_of_sketches():
    singleton, small, large, union, empty = _compute_sketches(
        range(1), range(1, 9), range(5, 900), range(900), range(0)
    )
    assert (np.maximum.reduce([singleton, small, large, empty]) == union).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("other", "similarity"), [((0, 80), 0.8), ((50, 150), 1 / 3), ((0, 100), 1)]
)
def test_joint_estimate_is_unbiased_and_no_worse_than_counting_matches(
    other, similarity
):
    starts = range(0, 200_000, 1000)
    left = _compute_sketches(*(range(start, start + 100) for start in starts))
    right = _compute_sketches(
        *(range(start + other[0], start + other[1]) for start in starts)
    )
    estimates = estimate_similarity(
        left, right, np.full(200, 100), np.full(200, other[1] - other[0])
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= (left == right).mean(axis=1).std() + 1e-3


def _brute_force_clusters(texts: list[str], width: int) -> Counter:
    tokenized = [tuple(word.lower() for word in split_words(text)) for text in texts]
    shingles = [
        {w[n : n + width] for n in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    groups = [{n} for n in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return Counter(
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in enumerate(groups)
    )


def _apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(0, len(words), 12), num_edits):
        words[index] = rng.choice(["left", "right"])
    return " ".join(words)


def test_chains_large_clusters_and_shared_passages_match_brute_force(
    spark, either_path
):
    chain_words = [f"w{n}" for n in range(300)]
    base_text = generate_text("base", 200)
    texts = [
        *(" ".join(chain_words[start : start + 94]) for start in range(0, 200, 10)),
        *(_apply_random_edits(base_text, seed % 9, seed) for seed in range(150)),
        *(
            f"{generate_text('passage', 100)} {generate_text(n, n % 40)}"
            for n in range(80)
        ),
        *("Two Words", "two\twords", "two words too", "É", "é"),
    ]
    random.Random(1).shuffle(texts)
    with recorded_plans() as plans:
        assert row_multiset(
            find_near_duplicate_groups(documents(spark, texts))
        ) == _brute_force_clusters(texts, 5)
    assert not find_plan_antipatterns(plans)


def test_query_matches_sql(spark, data_dir, by_sql):
    expected = by_sql(
        sql.NEAR_DUPLICATES, documents=load_corpus_table(spark, data_dir, "documents")
    )
    assert row_multiset(queries.near_duplicates(spark, data_dir)) == expected


def test_common_passage_and_large_component_produce_no_candidate_pairs(spark):
    passage = [*range(-85, 0)]
    template = [*range(-200, -100)]
    passage_rows = [
        (n, n, passage + [*range(100 * n, 100 * n + 15)]) for n in range(1, 600)
    ]
    component_rows = [(n, 600, [*template, 100 * n]) for n in range(600, 1200)]
    near_duplicate = (0, 0, [*passage_rows[6][2][:-1], 5])
    shingles_df = make_df(
        spark,
        "node long, component long, shingles array<long>",
        [*passage_rows, *component_rows, near_duplicate],
    )
    prefix_df = rare_shingles.get_prefix_shingles(shingles_df, 80, materialize)
    assert rows(
        rare_shingles.find_cross_component_pairs(prefix_df, 80, materialize)
    ) == [(7, 0)]


def test_handles_edge_case_rows(spark):
    groups_df = find_near_duplicate_groups(make_edge_case_documents(spark)).filter(
        "n_shingles < 1000"
    )
    assert row_multiset(groups_df) == {
        (1, 76, 1, True): 2,
        (2, 76, 1, False): 1,
        (None, 56, None, False): 1,
        **{(wordless_id, 0, wordless_id, True): 1 for wordless_id in (4, 5, 6)},
        (-7, 1, -7, True): 1,
    }


def test_deduplication_keeps_one_complete_row_per_group(spark):
    edge_case_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert Counter(row[:4] for row in rows(deduplicated_df)) == Counter(
        [EDGE_CASE_DOCUMENTS[0], *EDGE_CASE_DOCUMENTS[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
