"""Tests for cross-entropy difference against two reference bigram models in pure Python."""

import math
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.cross_entropy import DISCOUNT, cross_entropy_difference
from tallymill.llm.recipe import load_corpus_table
from tests.frames import row_multiset, make_df, rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.plans import recorded_plans


def _fit_reference_bigram_model(
    texts: list[str], vocabulary: set[str]
) -> Callable[[str], float]:
    def extract_bigrams(text: str) -> list[tuple[str, str]]:
        tokens = [
            word if word in vocabulary else "?"
            for word in re.findall(r"\w+", text.lower())
        ]
        return list(zip(["^", *tokens], tokens))

    bigram_counts = Counter(pair for text in texts for pair in extract_bigrams(text))
    context_counts, token_counts = (
        Counter(pair[i] for pair in bigram_counts.elements()) for i in (0, 1)
    )
    distinct_successors = Counter(context for context, _ in bigram_counts)
    total = token_counts.total()

    def compute_probability(context: str, token: str) -> float:
        unigram_prob = (token_counts[token] + 1) / (total + len(vocabulary) + 1)
        smoothed_count = (
            max(bigram_counts[context, token] - DISCOUNT, 0)
            + DISCOUNT * distinct_successors[context] * unigram_prob
        )
        return (
            smoothed_count / context_counts[context]
            if context_counts[context]
            else unigram_prob
        )

    assert sum(
        compute_probability("?", token) for token in {"?", *vocabulary}
    ) == pytest.approx(1)
    return lambda text: np.mean(
        [-math.log2(compute_probability(*pair)) for pair in extract_bigrams(text)]
    )


@pytest.mark.parametrize("broadcast_bigrams", [0, 30, 10**6])
def test_losses_match_reference_for_any_bigram_broadcast_limit(
    spark, broadcast_bigrams
):
    target = [generate_text(f"target {n}", 100) for n in range(30)]
    texts = [
        generate_text(n, 100, "ka" if n < 10 else "ду").capitalize() for n in range(40)
    ]
    word_counts = Counter(re.findall(r"\w+", " ".join(target)))
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    models = [
        _fit_reference_bigram_model(corpus, vocabulary) for corpus in (target, texts)
    ]
    scored_df = cross_entropy_difference(
        documents(spark, texts),
        documents(spark, target),
        broadcast_bigrams=broadcast_bigrams,
    )
    for (_, *actual), text in zip(rows(scored_df, "doc_id"), texts, strict=True):
        target_loss, background_loss = (model(text) for model in models)
        assert actual == pytest.approx(
            [100, target_loss, background_loss, target_loss - background_loss], abs=1e-5
        )


def test_vocabulary_includes_every_repeated_word_of_large_target(spark):
    words = [f"w{n}" for n in range(110_000)]
    lines = [
        " ".join(words[start : start + 1000]) for start in range(0, len(words), 1000)
    ]
    target = [*lines, *lines, "once"]
    texts = [*lines[::2], *(" ".join(line.split()[::-1]) for line in lines[1::2])]
    texts.append(" once never ".join(words[::100]))
    models = [
        _fit_reference_bigram_model(corpus, set(words)) for corpus in (target, texts)
    ]
    scored_df = cross_entropy_difference(
        documents(spark, texts), documents(spark, target)
    )
    for (_, _, *actual, _), text in zip(rows(scored_df, "doc_id"), texts, strict=True):
        assert actual == pytest.approx([model(text) for model in models], abs=1e-5)


def test_scores_are_independent_of_word_broadcast_limit(spark, as_if_large):
    edge_case_df = make_edge_case_documents(spark)
    no_broadcast, partial_broadcast, full_broadcast = (
        row_multiset(
            cross_entropy_difference(
                edge_case_df, edge_case_df.filter("lang = 'ka'"), broadcast_words=limit
            )
        )
        for limit in (0, 5, 10**6)
    )
    assert no_broadcast == partial_broadcast == full_broadcast


def test_rare_bigrams_join_to_documents_without_extra_shuffle(spark):
    corpus = documents(spark, [generate_text(n, 50) for n in range(5)])
    with recorded_plans() as plans:
        cross_entropy_difference(corpus, corpus)
    aggregation_plans = [plan for plan in plans if "partial_sum(rare_target" in plan]
    assert aggregation_plans and not any(
        "hashpartitioning(bucket" in plan for plan in aggregation_plans
    )


def test_rows_with_null_or_duplicate_ids_are_scored_separately(spark, as_if_large):
    texts = ["a b a b a b c", "c a d", "c a d", "b b e a", "d", None, ""]
    ids = [None, 1, 1, 1, None, 2, None]
    corpus = make_df(spark, "doc_id long, text string", zip(ids, texts))
    target = texts[:3]
    models = [
        _fit_reference_bigram_model(train_texts, set("abcd"))
        for train_texts in (target, texts[:5])
    ]
    scored_df = cross_entropy_difference(
        corpus, documents(spark, target), broadcast_words=2
    )
    actual = rows(scored_df.drop("difference"), "n_tokens", "doc_id")
    assert actual[:2] == [(None, 0, None, None), (2, 0, None, None)]
    for row, index in zip(actual[2:], [4, 1, 2, 3, 0], strict=True):
        assert row[:2] == (ids[index], len(texts[index].split()))
        assert row[2:] == pytest.approx(
            [model(texts[index]) for model in models], abs=1e-5
        )


def test_handles_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    actual = rows(
        cross_entropy_difference(edge_case_df, edge_case_df.filter("lang = 'ka'")),
        "doc_id",
    )
    assert [row[1] for row in actual] == [60, 3, 80, 80, 80, 0, 0, 0, 100_000]
    assert actual[2] == actual[3] and actual[3][1:] == actual[4][1:]
    assert all(
        math.isfinite(row[4]) if row[1] else row[2:] == (None,) * 3 for row in actual
    )


def test_empty_tables(spark):
    corpus = documents(spark, ["a b a b"])
    empty_df = documents(spark, [])
    assert rows(cross_entropy_difference(corpus, empty_df)) == [(0, 4, 0, 0, 0)]
    assert rows(cross_entropy_difference(empty_df, corpus)) == []


def test_query_scores_unlabelled_documents_between_high_and_low_quality(
    spark, data_dir
):
    labels = load_corpus_table(spark, data_dir, "labels")
    scored_df = queries.target_likeness(spark, data_dir).join(labels, "doc_id", "left")
    medians = dict(rows(scored_df.groupBy("quality").agg({"difference": "median"})))
    assert medians[1] < medians[None] < medians[0]
