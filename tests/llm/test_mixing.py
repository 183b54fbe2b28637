"""Tests for curriculum mixing: hand-computed targets, and order against schedule integrals."""

from collections import Counter, defaultdict

import pytest

from tallymill.llm import mixing, queries, recipe
from tests.frames import make_df, rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    split_words,
)

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def _make_document_sizes(spark, **counts: int):
    sources = [source for source, count in counts.items() for _ in range(count)]
    corpus = [(n, "one two", None, source) for n, source in enumerate(sources)]
    return mixing.compute_document_sizes(make_df(spark, DOCUMENT_SCHEMA, corpus))


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = _make_document_sizes(spark, a=5, b=100, c=20, d=100, unlisted=25)
    weights = [
        ("a", [3, 3]),
        ("b", [0, 2]),
        ("c", [1, 1]),
        ("d", [0, 2, 0]),
        ("absent", [9, 9]),
    ]
    targets = mixing.compute_source_targets(
        sizes, make_df(spark, SCHEDULE_SCHEMA, weights), volume=0.8, max_epochs=2
    )
    expected = {"a": 20, "b": 150, "c": 80, "d": 150, "unlisted": 0}
    assert dict(rows(targets.select("source", "target"))) == pytest.approx(expected)


def test_every_prefix_matches_integrated_weights(spark, either_path):
    sizes = _make_document_sizes(spark, early=1000, late=500)
    schedules = make_df(
        spark, SCHEDULE_SCHEMA, [("early", [1, 0]), ("late", [0, 0.5, 1])]
    )
    targets = mixing.compute_source_targets(sizes, schedules, max_epochs=2)
    order = rows(mixing.build_training_order(sizes, targets), "position")
    assert [row[0] for row in order] == [*range(1500)]
    for end in range(0, 1501, 100):
        late_count = sum(row[2] == "late" for row in order[:end])
        assert late_count == pytest.approx(750 * (end / 1500) ** 2, abs=1)
    late_ids = [row[1] for row in order if row[2] == "late"]
    assert len(set(late_ids[:500])) == 500 and late_ids[500:] != late_ids[:250]


def test_source_is_not_sampled_while_its_weight_is_zero(spark):
    sizes = _make_document_sizes(spark, paused=50)
    targets = mixing.compute_source_targets(
        sizes, make_df(spark, SCHEDULE_SCHEMA, [("paused", [1, 0, 0, 1])])
    )
    times = [
        time
        for (time,) in rows(mixing.build_training_order(sizes, targets).select("time"))
    ]
    assert len(times) == 50 and not any(1 / 3 < time < 2 / 3 for time in times)


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="not negative"):
        mixing.compute_source_targets(
            _make_document_sizes(spark, a=1),
            make_df(spark, SCHEDULE_SCHEMA, [("a", [1, -1])]),
        )


def _compute_expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if weight * rate > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_query_is_within_half_a_document_of_each_target(spark, data_dir):
    corpus = recipe.load_corpus_table(spark, data_dir, "documents")
    actual = (
        queries.curriculum_mix(spark, data_dir)
        .join(corpus, "doc_id")
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == corpus.count()
    by_source = defaultdict(list)
    for row in actual:
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in _compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def _mix_corpus(corpus):
    sizes = mixing.compute_document_sizes(corpus)
    order = mixing.build_training_order(sizes, recipe.compute_curriculum_targets(sizes))
    return mixing.apply_training_order(corpus, order), order


def test_edge_case_rows_keep_all_columns_and_follow_training_order(spark):
    edge_case_df = make_edge_case_documents(spark)
    mixed_df, order = _mix_corpus(edge_case_df)
    assert mixed_df.columns == edge_case_df.columns
    ids = [row[0] for row in rows(mixed_df)]
    assert Counter(ids) == {1: 4, 2: 2, None: 2, -7: 2, 2**63 - 1: 1}
    assert ids == [
        row[1] for row in rows(order, "position") for _ in range(1 + (row[1] == 1))
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_no_rows(spark, texts):
    assert rows(_mix_corpus(documents(spark, texts))[0]) == []
