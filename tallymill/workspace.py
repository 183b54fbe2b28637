"""Helpers that persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymill.storage import TemporaryFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "tallymill").path
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder in the shared folder. It is removed when the application ends."""
    return TemporaryFolder(spark, get_shared_folder(spark), prefix).path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir or create_scratch_folder(spark, "output")


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving partitioning and ordering."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_measure(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute global aggregates in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(frame.observe(observation, *metric_columns)), observation.get


def stage_table(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame as temporary Parquet, for large tables that benefit from column pruning."""
    return _round_trip_parquet(
        frame, create_scratch_folder(frame.sparkSession, "staged")
    )


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `stage_table`, but as a context manager that deletes the staged files on exit."""
    folder = TemporaryFolder(
        frame.sparkSession, get_shared_folder(frame.sparkSession), "staged"
    )
    try:
        yield _round_trip_parquet(frame, folder.path)
    finally:
        folder.remove()


def _round_trip_parquet(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors and unpersist on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
