"""Incremental Parquet tables written in numbered batches with exactly-once semantics.

Each batch is a directory that is committed when Spark writes its ``_SUCCESS`` marker. A failed
write leaves the table unchanged, and replaying a committed batch is a no-op.
"""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.operators.columns import empty_frame
from tallymill.sinks.datasets import write_dataset, write_partitioned

COMPACTION_INTERVAL = 16


class BatchTable:
    """An append-only table with one ``batch=<id>`` directory per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        divided_by: str | None = None,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._divided_by = divided_by
        self._rebalance = rebalance

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = storage.glob_paths(self._spark, self._path, "batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not storage.is_file(self._spark, f"{self._path}/batch={batch_id}/_SUCCESS"):
            self.write(batch_id, df)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        typed_df = df.to(self._schema)
        batch_dir = f"{self._path}/batch={batch_id}"
        if self._divided_by:
            write_partitioned(
                typed_df, batch_dir, self._divided_by, rebalance=self._rebalance
            )
        else:
            write_dataset(typed_df, batch_dir)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        return self._read([f"batch={batch_id}" for batch_id in selected_ids])

    def divisions(self, batch_id: int) -> list[str]:
        """List the partition values present in a batch."""
        dirs = storage.glob_paths(
            self._spark, self._path, f"batch={batch_id}/{self._divided_by}=*"
        )
        return [directory.rsplit("=", 1)[-1] for directory in dirs]

    def read_divisions(
        self, partitions: Sequence[tuple[int, str]], *metadata_columns: str
    ) -> DataFrame:
        """Read the given (batch ID, partition value) pairs with optional file metadata columns."""
        dirs = [
            f"batch={batch_id}/{self._divided_by}={value}"
            for batch_id, value in partitions
        ]
        return self._read(dirs, *metadata_columns)

    def _read(self, dirs: Sequence[str], *metadata_columns: str) -> DataFrame:
        if not dirs:
            null_columns = (lit(None).alias(name) for name in metadata_columns)
            return empty_frame(self._spark, self._schema).select("*", *null_columns)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        df = reader.parquet(*(f"{self._path}/{directory}" for directory in dirs))
        return df.select(
            *self._schema.names, *(f"_metadata.{name}" for name in metadata_columns)
        )

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read only the latest committed batch, for small tables where each is a full snapshot."""
        return self.read(
            [batch_id for batch_id in self.batches() if batch_id < before][-1:]
        )


class MergeOnReadTable:
    """An updatable table stored as a snapshot plus subsequent deltas, merged on read.

    ``merge(snapshot_df, changes_df)`` must apply the changes from any number of batches. Most
    batches write only a delta, so their cost is independent of table size; every
    ``rewrite_every``-th batch compacts the table into a new snapshot. Superseded directories are
    no longer read, and their cleanup is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        rewrite_every: int = COMPACTION_INTERVAL,
    ):
        self._copies = BatchTable(spark, f"{path}/full", schema)
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._merge = merge
        self._rewrite_every = rewrite_every

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None for a new table."""
        snapshot_ids, delta_ids = self._parts()
        return max(snapshot_ids + delta_ids, default=None)

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply a batch of changes unless it or a later batch is already committed."""
        snapshot_ids, delta_ids = self._parts()
        if any(committed_id >= batch_id for committed_id in snapshot_ids + delta_ids):
            return
        if len(delta_ids) + 1 < self._rewrite_every:
            self._changes.add(batch_id, changes_df)
        else:
            pending_df = (
                self._changes.read(delta_ids).unionByName(changes_df)
                if delta_ids
                else changes_df
            )
            self._copies.add(
                batch_id, self._merge(self._copies.read(snapshot_ids), pending_df)
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or the table as it was ``before`` a given batch."""
        snapshot_ids, delta_ids = self._parts(before)
        snapshot_df = self._copies.read(snapshot_ids)
        return (
            self._merge(snapshot_df, self._changes.read(delta_ids))
            if delta_ids
            else snapshot_df
        )

    def _parts(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the deltas after it."""
        snapshot_ids = [
            batch_id for batch_id in self._copies.batches() if batch_id < before
        ][-1:]
        start = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if start < batch_id < before
        ]
