"""Skew-resistant joins between a large table and a lookup table.

Lookup joins are null-safe: a null key matches a null key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallymill.operators.aggregates import get_latest_per_key
from tallymill.operators.columns import quoted
from tallymill.session import (
    get_broadcast_threshold,
    session_settings,
    get_shuffle_partitions,
)
from tallymill.workspace import materialize, materialize_and_measure

# A hot key is split into salt buckets this many times smaller than the average task input.
SALT_BUCKETS_PER_TASK = 4
HOT_KEY_SAMPLE_FRACTION = 0.05

# Gives a false positive rate of about 1%. Spark caps the filter size, by default at 8 MB.
BLOOM_FILTER_BITS_PER_KEY = 10


class LookupTable:
    """A lookup table that is materialized and measured once, then reused across joins.

    It is broadcast if its measured size is within the session's broadcast threshold. Otherwise
    the join shuffles and hot keys are salted: their rows are spread over many tasks, and the
    matching lookup rows are replicated to each. Detecting hot keys takes an extra scan of the key
    columns, so materialize expensive inputs or pass precomputed key counts to `expect`.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self._keys = {key: f"_key_{index}" for index, key in enumerate(keys)}
        self._table, self._is_small = _materialize_and_check_size(
            lookup_df.withColumnsRenamed(self._keys)
        )
        self._hot: tuple[DataFrame, bool] | None = None

    def expect(self, key_counts_df: DataFrame, total_rows: int) -> None:
        """Set the hot keys for all later joins from key counts that cover ``total_rows`` rows.

        ``key_counts_df`` has the key columns, ``rows`` (row count per key) and ``together`` (how
        many of those are in a single partition). The counts only affect salting, never results.
        """
        if not self._is_small:
            key_hash = xxhash64(*map(quoted, self._keys)).alias("_hot")
            self._hot = _find_hot_keys(
                key_counts_df.select(key_hash, "rows", "together"), total_rows
            )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table: ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be a {how} join.")
        conditions = [
            f"{quoted(left_key)} <=> {right_key}"
            for left_key, right_key in self._keys.items()
        ]
        if self._is_small:
            lookup_df = broadcast(self._table)
        else:
            df, lookup_df = self._salted(df)
            conditions.append("_salt = _table_salt")
        joined_df = df.join(lookup_df, expr(" AND ".join(conditions)), how)
        return joined_df.drop(*self._keys.values(), "_salt", "_table_salt")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table, like a ``left_anti`` `join`.

        If the table is too large to broadcast, one scan of the key columns finds the missing keys
        and a second scan selects their rows. This avoids shuffling most of the matched rows.
        """
        if self._is_small:
            return self.join(df, "left_anti")
        left_keys = [*map(quoted, self._keys)]
        right_keys = [*self._keys.values()]
        lookup_keys_df = self._table.select(*right_keys, lit(1).alias("_listed"))
        is_missing = col("_listed") == 0
        keys_df, metrics = materialize_and_measure(
            lookup_keys_df.union(df.select(*left_keys, lit(0)))
            .groupBy(right_keys)
            .agg(F.max("_listed").alias("_listed")),
            absent=count_if(is_missing),
        )
        condition = expr(
            " AND ".join(
                f"{left} <=> {right}" for left, right in zip(left_keys, right_keys)
            )
        )
        with session_settings(
            df.sparkSession, _get_bloom_filter_settings(metrics["absent"])
        ):
            return materialize(
                df.join(keys_df.filter(is_missing), condition, "left_semi")
            )

    def _salted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        left_hash = xxhash64(*map(quoted, self._keys))
        right_hash = xxhash64(*self._keys.values())
        hot_keys_df, needs_repartition = self._hot or _find_hot_keys(
            *_sample_key_counts(df.select(left_hash.alias("_hot")))
        )
        if needs_repartition:
            df = df.repartition(
                SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
            )

        def with_salt(
            side_df: DataFrame, key_hash: Column, salt_template: str
        ) -> DataFrame:
            tagged_df = side_df.join(
                broadcast(hot_keys_df), key_hash == col("_hot"), "left"
            )
            return tagged_df.selectExpr(
                "* EXCEPT (_hot, _shares)", salt_template.format("coalesce(_shares, 1)")
            )

        # Salt by partition id: unlike a random salt it is stable across task retries, and unlike
        # a row hash it also spreads duplicate rows.
        return (
            with_salt(df, left_hash, "spark_partition_id() % {} AS _salt"),
            with_salt(
                self._table, right_hash, "explode(sequence(0, {} - 1)) AS _table_salt"
            ),
        )


def _get_bloom_filter_settings(num_keys: int) -> dict[str, str]:
    """Return Spark settings for a semi join to ``num_keys`` keys filtered from a stored table.

    A runtime Bloom filter drops non-matching rows before the shuffle, and AQE splits skewed keys.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    expected_items = max(num_keys, 1)
    return {
        f"{prefix}.applicationSideScanSizeThreshold": "0",
        f"{prefix}.creationSideThreshold": "1p",
        f"{prefix}.expectedNumItems": str(expected_items),
        f"{prefix}.numBits": str(expected_items * BLOOM_FILTER_BITS_PER_KEY),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "0",
    }


def _sample_key_counts(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Return per-key row counts from a sample, and the sample size.

    Sampling only determines which keys are salted; all rows are still joined.
    """
    sample_df = keys_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).withColumn(
        "part", spark_partition_id()
    )
    key_counts_df, metrics = materialize_and_measure(
        sample_df.groupBy("_hot", "part")
        .count()
        .groupBy("_hot")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("together")),
        rows=expr("coalesce(sum(rows), 1)"),
    )
    return key_counts_df, metrics["rows"]


def _find_hot_keys(key_counts_df: DataFrame, total_rows: int) -> tuple[DataFrame, bool]:
    """Return the hot keys with their salt bucket counts (``_shares``), and whether to repartition.

    Repartitioning is needed when a hot key is concentrated in a few partitions. The number of hot
    keys is bounded by the total number of buckets.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
        key_counts_df.sparkSession
    )
    bucket_size = max(total_rows / num_buckets, 1)
    hot_keys_df, metrics = materialize_and_measure(
        key_counts_df.filter(f"rows > {bucket_size}"),
        crowded=expr(f"count_if(together > {SALT_BUCKETS_PER_TASK * bucket_size})"),
    )
    return (
        hot_keys_df.selectExpr(
            "_hot", f"ceil(rows / double({bucket_size})) AS _shares"
        ),
        metrics["crowded"] > 0,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the size threshold.

    Use this when the join key is unique in the large table, so no salting is needed.
    """
    materialized_df, is_small = _materialize_and_check_size(df)
    return broadcast(materialized_df) if is_small else materialized_df


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    materialized_df, metrics = materialize_and_measure(df, size=_size_in_bytes(df))
    return materialized_df, metrics["size"] <= get_broadcast_threshold(df.sparkSession)


def _size_in_bytes(df: DataFrame) -> Column:
    size_exprs = [f"{16 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(2 * octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def join_inner(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df``, producing one row per match."""
    return LookupTable(lookup_df, keys).join(df, "inner")


def join_left(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, keeping unmatched rows with null lookup columns."""
    return LookupTable(lookup_df, keys).join(df, "left")


def join_left_default(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Apply `join_left`, then fill nulls from ``defaults`` in both matched and unmatched rows."""
    return join_left(df, lookup_df, keys).fillna(dict(defaults))


def join_anti(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``."""
    return LookupTable(lookup_df.select(*keys).distinct(), keys).unmatched(df)


def join_lookup_latest(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Left-join ``df`` to the latest ``lookup_df`` row per key, by highest ``sequence_col``."""
    return join_left(df, get_latest_per_key(lookup_df, keys, sequence_col), keys)


def join_in_tiles(
    left_df: DataFrame, right_df: DataFrame, key: str, tile_side: int
) -> DataFrame:
    """Inner-join distinct rows on a non-null key that may be heavily skewed on both sides.

    Each side's rows for a key are hashed into buckets of about ``tile_side`` rows, and each pair
    of buckets becomes a separate join key. Both inputs are scanned several times.
    """
    bucket_counts = (
        side_df.groupBy(key).agg(ceil(count("*") / tile_side).alias(name))
        for side_df, name in ((left_df, "_rows"), (right_df, "_columns"))
    )
    grid_lookup = LookupTable(next(bucket_counts).join(next(bucket_counts), key), [key])

    def assign_tiles(
        side_df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return grid_lookup.join(side_df, "inner").select(
            *map(quoted, side_df.columns),
            pmod(xxhash64(*map(quoted, side_df.columns)), col(bucket_col)).alias(
                bucket_col
            ),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        )

    left_tiled_df = assign_tiles(left_df, "_rows", "_columns")
    right_tiled_df = assign_tiles(right_df, "_columns", "_rows")
    return (
        left_tiled_df.hint("merge")
        .join(right_tiled_df, [key, "_rows", "_columns"])
        .drop("_rows", "_columns")
    )


def attach_statistics(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join per-group statistics onto each row, or add global ones as literals if ``by`` is empty."""
    if by:
        return join_left(df, stats_df, by)
    stats_row = stats_df.first()
    return df.withColumns(
        {f.name: lit(stats_row[f.name]).cast(f.dataType) for f in stats_df.schema}
    )
