"""Partitioned Parquet tables where each batch touches only the partitions it affects.

Committed directories are immutable. A small JSON state file, written last and atomically, lists
the directories that make up each partition. A failure at any point therefore leaves either the old
or the new table version. Unreferenced directories are no longer read, and their cleanup is left to
the storage retention policy.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.operators.columns import union_all
from tallymill.sinks.batches import COMPACTION_INTERVAL, BatchTable
from tallymill.workspace import materialize_and_measure

Transform = Callable[[DataFrame], DataFrame]

# Partition value (as in its directory name) -> (store name, batch ID) pairs that hold its rows.
State = dict[str, list[tuple[str, int]]]

_NUM_ID_BLOCKS = 4096


def id_block(id_column: str, ids_per_block: int) -> Column:
    """Bucket ranges of increasing IDs into a ``block`` partition column with 4096 values."""
    return expr(f"pmod({id_column} DIV {ids_per_block}, {_NUM_ID_BLOCKS}) AS block")


class PartitionedTable:
    """A partitioned table that ingests numbered batches of rows or changes exactly once.

    ``reduce`` merges the stored rows of a set of partitions into their current contents, for
    example by keeping the latest record per key. A partition is compacted once it accumulates
    ``rewrite_every`` directories. The partition column ``divided_by`` must hold numbers or dates,
    with cardinality low enough to list its values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        divided_by: str,
        reduce: Transform = lambda df: df,
        rewrite_every: float = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._path = path
        self._by = divided_by
        self._reduce = reduce
        self._rewrite_every = rewrite_every
        self._stores = {
            "added": BatchTable(spark, path, schema, divided_by),
            "merged": BatchTable(
                spark, f"{path}/_merged", schema, divided_by, rebalance=False
            ),
        }

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None for a new table."""
        return max((batch_id for batch_id, _ in self._versions()), default=None)

    def locate(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize a DataFrame and collect its partition values in the same pass."""
        partition_values = collect_set(col(self._by).cast("string"))
        materialized_df, metrics = materialize_and_measure(
            df, divisions=partition_values
        )
        return materialized_df, list(metrics["divisions"])

    def read(
        self,
        partitions: Iterable[str] | None = None,
        before: float = math.inf,
        only: Transform = lambda df: df,
    ) -> DataFrame:
        """Read all or selected partitions, optionally as they were ``before`` a given batch.

        ``only`` filters the rows to a subset of keys before they are reduced.
        """
        return self._reduce(only(self._stored(self._state(before)[1], partitions)))

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it or a later batch is already committed."""
        (last_batch_id, _), state = self._state()
        if batch_id <= last_batch_id:
            return
        self._stores["added"].write(batch_id, df)
        for partition in self._stores["added"].divisions(batch_id):
            state.setdefault(partition, []).append(("added", batch_id))
        self._commit((batch_id, 0), state)
        if to_compact := [
            p for p, entries in state.items() if len(entries) >= self._rewrite_every
        ]:
            self._rewrite(
                to_compact, lambda merged_df: merged_df.hint("rebalance", self._by)
            )

    def files(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per partition."""
        stored_df = self._stored(self._state()[1], None, "file_path", "file_size")
        files_df = stored_df.select(self._by, "file_path", "file_size").distinct()
        return files_df.groupBy(self._by).agg(
            expr("count(*) AS files"), expr("sum(file_size) AS bytes")
        )

    def compact(self, file_counts: Mapping[str, int]) -> None:
        """Compact each specified partition into at most the given number of files."""
        if not file_counts:
            return
        *offsets, total_files = accumulate(file_counts.values(), initial=0)
        plan = pa.table(
            {
                "_name": [*file_counts],
                "_first": offsets,
                "_files": [*file_counts.values()],
            }
        )

        def repartition_by_file(df: DataFrame) -> DataFrame:
            file_id = col("_first") + pmod(xxhash64(*df.columns), "_files")
            join_condition = col(self._by).cast("string") == col("_name")
            joined_df = df.join(
                broadcast(self._spark.createDataFrame(plan)), join_condition
            )
            return joined_df.repartitionById(total_files, file_id.cast("int"))

        self._rewrite(list(file_counts), repartition_by_file)

    def _rewrite(self, partitions: list[str], repartition: Transform) -> None:
        (batch_id, revision), state = self._state()
        merged_store = self._stores["merged"]
        merge_id = max(merged_store.batches(), default=-1) + 1
        merged_store.write(
            merge_id, repartition(self._reduce(self._stored(state, partitions)))
        )
        for partition in partitions:
            del state[partition]
        compacted_state = {
            p: [("merged", merge_id)] for p in merged_store.divisions(merge_id)
        }
        self._commit((batch_id, revision + 1), state | compacted_state)

    def _stored(
        self, state: State, partitions: Iterable[str] | None, *metadata_columns: str
    ) -> DataFrame:
        selected = (
            state.keys() if partitions is None else state.keys() & set(partitions)
        )
        return union_all(
            store.read_divisions(
                [
                    (batch_id, p)
                    for p in selected
                    for name, batch_id in state[p]
                    if name == store_name
                ],
                *metadata_columns,
            )
            for store_name, store in self._stores.items()
        )

    def _versions(self) -> list[tuple[int, int]]:
        paths = storage.glob_paths(self._spark, self._path, "_state/*-*.json")
        return [
            tuple(map(int, re.search(r"(\d+)-(\d+)\.json$", path).groups()))
            for path in paths
        ]

    def _state(self, before: float = math.inf) -> tuple[tuple[int, int], State]:
        version = max(
            (version for version in self._versions() if version[0] < before),
            default=None,
        )
        if version is None:
            return (-1, 0), {}
        return version, json.loads(
            storage.read_text(self._spark, self._state_file(version))
        )

    def _commit(self, version: tuple[int, int], state: State) -> None:
        storage.write_text(self._spark, self._state_file(version), [json.dumps(state)])

    def _state_file(self, version: tuple[int, int]) -> str:
        return f"{self._path}/_state/{version[0]}-{version[1]}.json"
