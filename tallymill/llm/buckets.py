"""Shuffle 64-bit keys as one list per hash bucket, which is much cheaper than one row per key."""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.llm.words import lengths_to_offsets, mix64

_KEYS_PER_BUCKET = 1 << 20
# Buckets are hash-partitioned, so use several per partition to avoid skew.
_BUCKETS_PER_PARTITION = 4


def get_num_buckets(spark: SparkSession, estimated_keys: int) -> int:
    """Return a bucket count large enough for each bucket to fit in a task's memory."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        _BUCKETS_PER_PARTITION * num_partitions, estimated_keys // _KEYS_PER_BUCKET + 1
    )


def partition_into_buckets(
    num_buckets: int, key: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty hash ``bucket``, with its keys and extra columns as lists."""
    bucket_ids = (mix64(key.view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    sort_indices = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_ids = np.flatnonzero(bucket_sizes)
    list_columns = {
        name: pa.ListArray.from_arrays(
            lengths_to_offsets(bucket_sizes[nonempty_ids]), values[sort_indices]
        )
        for name, values in {"key": key, **extra_columns}.items()
    }
    return pa.record_batch({"bucket": nonempty_ids, **list_columns})


def flatten_list_column(table: pa.Table, column_name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[column_name]).to_numpy()


def count_keys(
    dfs: Mapping[str, DataFrame],
    extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    num_buckets: int,
) -> DataFrame:
    """Return each ``key`` with its ``bucket`` and one count column per name in ``dfs``.

    Each key array is pre-aggregated before the shuffle, so a hot key is sent only once per array.
    """
    names = list(dfs)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys in extract_keys(batches):
            unique_keys, counts = np.unique(keys, return_counts=True)
            yield partition_into_buckets(
                num_buckets, unique_keys, uses=counts.astype(np.int32)
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            flatten_list_column(bucket, "key"), return_inverse=True
        )
        df_indices = (
            bucket["side"]
            .to_numpy()
            .repeat(pc.list_value_length(bucket["key"]).to_numpy())
        )
        totals = np.zeros(len(names) * len(keys), np.int64)
        np.add.at(
            totals,
            df_indices * np.int64(len(keys)) + key_indices,
            flatten_list_column(bucket, "uses").astype(int),
        )
        bucket_ids = np.full(len(keys), bucket["bucket"][0].as_py())
        return pa.table(
            [bucket_ids, keys, *totals.reshape(len(names), -1)],
            ["bucket", "key", *names],
        )

    partial_schema = "bucket long, key array<long>, uses array<int>"
    partial_dfs = (
        df.mapInArrow(compute_partial_counts, partial_schema).withColumn(
            "side", lit(df_index)
        )
        for df_index, df in enumerate(dfs.values())
    )
    output_schema = ", ".join(f"{name} long" for name in ("bucket", "key", *names))
    return (
        reduce(DataFrame.union, partial_dfs)
        .groupBy("bucket")
        .applyInArrow(merge_counts, output_schema)
    )
