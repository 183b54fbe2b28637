"""Helpers for inspecting the physical plans of a job's intermediate and final results."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

# Plan patterns that work on sample data but do not scale to cluster-sized datasets.
_PLAN_ANTIPATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python for each row": r"BatchEvalPython",
    "a window without partitions": r"Window \[[^\[\]]*\]$|Window \[[^\[\]]*\], \[[^\[\]]* NULLS ",
    "JSON parsed again in a filter": r"Filter .*from_json",
}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_plan_antipatterns(plans: list[str]) -> set[str]:
    text = "\n".join(plans)
    return {
        name
        for name, pattern in _PLAN_ANTIPATTERNS.items()
        if re.search(pattern, text, re.MULTILINE)
    }


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written inside the block."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint
    original_writer_init = DataFrameWriter.__init__

    def record_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def record_write(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_writer_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", record_checkpoint)
        patch.setattr(DataFrameWriter, "__init__", record_write)
        yield plans


@contextmanager
def recorded_shuffles() -> Iterator[list[tuple[int, int]]]:
    """Capture row and partition counts for every shuffle upstream of a checkpoint in the block."""
    shuffles = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        shuffles.extend(_iter_shuffle_metrics(df._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", record_checkpoint)
        yield shuffles


def _iter_shuffle_metrics(node) -> Iterator[tuple[int, int]]:
    name, children = node.nodeName(), node.children()
    if name == "Exchange":
        yield node.metrics().apply(
            "shuffleRecordsWritten"
        ).value(), node.numPartitions()
    elif name == "AdaptiveSparkPlan":
        yield from _iter_shuffle_metrics(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffle_metrics(node.plan())
    for index in range(children.size()):
        yield from _iter_shuffle_metrics(children.apply(index))


@contextmanager
def touched_folders(table: Path) -> Iterator[set[str]]:
    """Capture the names of a table's leaf directories whose files the block reads or writes."""
    accessed_dirs = set()
    original_read = DataFrameReader.parquet
    files_before = set(table.rglob("part-*"))

    def record_read(reader: DataFrameReader, *paths: str) -> DataFrame:
        df = original_read(reader, *paths)
        accessed_dirs.update(
            Path(file).parent.name for file in df.inputFiles() if str(table) in file
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", record_read)
        yield accessed_dirs
    accessed_dirs.update(
        file.parent.name for file in set(table.rglob("part-*")) ^ files_before
    )
