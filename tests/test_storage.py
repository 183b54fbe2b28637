"""Tests for dataset writes, incremental tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from tallymill import storage, workspace
from tallymill.operators.aggregates import merge_partial_sums, sum_columns
from tallymill.session import get_broadcast_threshold, session_settings
from tallymill.sinks.batches import MergeOnReadTable
from tallymill.sinks.datasets import write_dataset, write_and_read_partitioned
from tallymill.sinks.divided import PartitionedTable
from tests.faults import stop_during_write
from tests.frames import make_df, rows, write


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_dataset_round_trips_and_is_overwritten_on_rerun(spark, tmp_path, file_format):
    for values in ([("old", 1.0)], [("", 0.1), (None, None)]):
        df = make_df(spark, "name string, x double", values)
        written_df = write_dataset(df, str(tmp_path), file_format=file_format)
        assert set(rows(written_df)) == set(values)


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.csv"])
def test_dataset_write_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    for target in (write(tmp_path / name, "keep me"), str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_dataset(spark.range(1), target)
        with pytest.raises(FileExistsError):
            write_and_read_partitioned(spark.sql("SELECT 1 AS a, 2 AS b"), target, "a")
    assert (tmp_path / name).read_text() == "keep me"


def test_merge_on_read_table_applies_batches_exactly_once_across_compactions(
    spark, tmp_path
):
    def merge_sums(existing_df, changes_df):
        return existing_df.union(changes_df).groupBy("key").agg(*sum_columns("n"))

    table = MergeOnReadTable(
        spark, str(tmp_path), "key string, n long", merge_sums, rewrite_every=3
    )
    assert (table.last_batch(), rows(table.read())) == (None, [])
    for batch_id in range(7):
        changes_df = make_df(spark, "key string, n long", [("k", 10**batch_id)])
        with stop_during_write(1):
            table.apply(batch_id, changes_df)
        table.apply(batch_id, changes_df)
        table.apply(batch_id, changes_df)
    assert rows(table.read()) == [("k", 1111111)]
    assert rows(table.read(before=5)) == [("k", 11111)]
    assert sorted(path.name for path in (tmp_path / "full").iterdir()) == [
        "batch=2",
        "batch=5",
    ]


def test_partitioned_table_applies_batches_exactly_once_and_compacts_only_fragmented_partitions(
    spark, tmp_path
):
    schema = "key long, n long"
    table = PartitionedTable(
        spark,
        str(tmp_path),
        schema,
        "key",
        lambda df: merge_partial_sums(["key"], df),
        rewrite_every=3,
    )
    table.add(0, make_df(spark, schema, [(1, 1), (2, 7)]))
    untouched_files = table.read(["2"]).inputFiles()
    for batch_id in range(1, 5):
        changes_df = make_df(spark, schema, [(1, 10**batch_id)])
        with stop_during_write(2 if batch_id == 2 else 1):
            table.add(batch_id, changes_df)
        table.add(batch_id, changes_df)
    assert rows(table.read(), "key") == [(1, 11111), (2, 7)]
    assert rows(table.read(["1", "9"], before=3)) == [(1, 111)]
    assert (
        len(table.read(["1"]).inputFiles()) == 2
        and table.read(["2"]).inputFiles() == untouched_files
    )


def test_interrupted_text_write_preserves_existing_file_and_leaves_no_temp_files(
    spark, tmp_path
):
    def yield_then_fail():
        yield from "x" * 200_000
        raise InterruptedError

    path = tmp_path / "report.json"
    for text in ("first", "old"):
        storage.write_text(spark, str(path), [text])
    with pytest.raises(InterruptedError):
        storage.write_text(spark, str(path), yield_then_fail())
    assert storage.read_text(spark, str(path)) == "old"
    assert [file for file in tmp_path.iterdir() if file.suffix != ".crc"] == [path]


def _mock_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = _mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(_mock_cluster_session({}))


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("2048b", 2048), ("3MB", 3 * 2**20)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, size):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size
