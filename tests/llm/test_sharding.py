"""Tests that shuffling into shards is lossless, balanced, random and reproducible."""

from collections import Counter

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.recipe import load_corpus_table
from tallymill.llm.sharding import shuffle_into_shards, write_shards
from tests.frames import row_multiset, make_df, rows, read_rows_in_file_order
from tests.llm.corpora import documents, make_edge_case_documents
from tests.plans import find_plan_antipatterns, get_physical_plan


def _assert_shards_balanced_and_contiguous(shuffled_df, num_shards: int) -> None:
    positions = sorted(rows(shuffled_df.select("shard", "slot")))
    counts = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert np.ptp([counts[shard] for shard in range(num_shards)]) <= 1


def test_order_is_random_and_depends_only_on_rows_and_seed(spark, either_path):
    corpus = documents(spark, ["same"] * 3001)

    def get_shuffled_ids(df, seed: int) -> list[int]:
        shuffled_df = shuffle_into_shards(
            df, 7, seed=seed, bucket_bytes=40_000, max_tasks=4
        )
        _assert_shards_balanced_and_contiguous(shuffled_df, 7)
        return [row[0] for row in rows(shuffled_df, "shard", "slot")]

    baseline_ids = get_shuffled_ids(corpus, 0)
    assert sorted(baseline_ids) == [*range(3001)]
    assert get_shuffled_ids(corpus.repartition(5), 0) == baseline_ids
    assert (
        np.abs(
            np.corrcoef([baseline_ids, get_shuffled_ids(corpus, 1), range(3001)])
            - np.eye(3)
        ).max()
        < 0.07
    )


def test_heavily_duplicated_row_does_not_skew_buckets_or_shards(spark, either_path):
    values = [(n if n % 3 else None, "same") for n in range(3000)]
    corpus = make_df(spark, "doc_id long, text string", values)
    shuffled_df = shuffle_into_shards(corpus, 5, bucket_bytes=40_000)
    shuffled_rows = rows(shuffled_df.selectExpr("*", "spark_partition_id()"))
    assert Counter(row[:2] for row in shuffled_rows) == Counter(values)
    assert max(Counter(row[-1] for row in shuffled_rows).values()) < 400
    assert (
        max(Counter(row[2] for row in shuffled_rows if row[0] is None).values()) < 250
    )
    reshuffled_df = shuffle_into_shards(corpus.repartition(5), 5, bucket_bytes=40_000)
    assert row_multiset(reshuffled_df) == Counter(row[:-1] for row in shuffled_rows)


def test_rows_are_shuffled_once_without_python_udfs(spark):
    plan = get_physical_plan(
        shuffle_into_shards(documents(spark, ["a", "b"]), 2, bucket_bytes=50)
    )
    assert (
        not find_plan_antipatterns([plan])
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert "hashpartitioning(bucket" not in plan


def test_edge_case_rows_round_trip_through_files_in_slot_order(spark, tmp_path):
    edge_case_df = make_edge_case_documents(spark)
    stored_df = write_shards(edge_case_df, f"{tmp_path}/shards", 2)
    _assert_shards_balanced_and_contiguous(stored_df, 2)
    assert row_multiset(stored_df.drop("shard", "slot")) == row_multiset(
        edge_case_df.drop("shard", "slot")
    )
    assert [
        row["slot"] for row in read_rows_in_file_order(tmp_path / "shards/shard=0")
    ] == [*range(5)]


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    stored_df = write_shards(documents(spark, [None] * count), f"{tmp_path}/shards", 16)
    assert stored_df.count() == count
    _assert_shards_balanced_and_contiguous(stored_df, 16)


def test_query_reports_size_and_checksum_of_stored_texts(spark, data_dir):
    result_df = queries.shuffled_shards(spark, data_dir)
    _assert_shards_balanced_and_contiguous(result_df, 16)
    corpus = load_corpus_table(spark, data_dir, "documents")
    expected_df = corpus.selectExpr("doc_id", "octet_length(text) + 1", "crc32(text)")
    assert row_multiset(
        result_df.select("doc_id", "size", "text_crc32")
    ) == row_multiset(expected_df)
