"""Seeded two-pass shuffle of a table into equal-sized shards, without Python UDFs.

The first pass hash-partitions the rows into buckets that fit in a task's memory. The second
permutes each bucket with Spark's ``shuffle`` function, a Fisher-Yates shuffle. The concatenated
buckets form a random permutation of the table, which is then split evenly into shards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shuffle, struct, when, xxhash64

from tallymill.operators.joins import LookupTable
from tallymill.operators.ranking import (
    with_position,
    with_position_in_group,
    with_running_totals,
)
from tallymill.workspace import materialize_and_measure

BUCKET_BYTES = 32 << 20
# Above this many buckets, tasks process several each: a wider shuffle has too many tiny blocks.
MAX_TASKS = 50_000

_ROW_OVERHEAD_BYTES = 128
# Duplicates of a row become a hot key, and are salted, once they exceed this fraction of a bucket.
_HOT_KEY_FRACTION = 1 / 256


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    max_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. The order depends only on the rows and the seed, not on
    the partitioning. Large sources, identical texts and heavily duplicated rows cannot skew a
    bucket.

    Null ids, null or empty texts and duplicate rows are treated like any other row. A text larger
    than a bucket is not split. Existing ``shard`` and ``slot`` columns are replaced. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = documents.drop("shard", "slot").select(
        struct("*").alias("row"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        expr(f"coalesce(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L AS bytes"),
    )
    hot_keys, metrics = materialize_and_measure(
        _measure_hot_key_bytes(hashed, bucket_bytes * _HOT_KEY_FRACTION),
        bytes=expr("coalesce(sum(bytes), 0)"),
        crowds=count("draw"),
    )
    if metrics["crowds"]:
        hashed = _salt_hot_keys(hashed, hot_keys)
    num_buckets = metrics["bytes"] // bucket_bytes + 1
    bucketed = hashed.selectExpr(
        "row", "draw", f"int(pmod(draw, {num_buckets})) AS bucket"
    )

    bucket_counts = bucketed.groupBy("bucket").count()
    num_partitions = min(num_buckets, max_tasks)
    # Spark seeds one RNG per partition, so each bucket needs a fixed partition and position in it.
    permutations = (
        with_running_totals(bucket_counts, [], ["bucket"], {"rows": col("count")})
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .withColumn("places", shuffle(expr("sequence(0, int(count) - 1)"), seed))
    )
    ranked = with_position_in_group(
        bucketed.repartitionById(num_partitions, "bucket"), ["bucket"], ["draw"]
    )
    return (
        ranked.join(permutations.hint("shuffle_hash"), "bucket")
        .selectExpr("row", "rows_total", "rows_before + places[int(position)] AS place")
        .withColumn("shard", expr(f"int(place * {num_shards} div rows_total)"))
        .selectExpr(
            "row.*",
            "shard",
            f"place - (shard * rows_total + {num_shards - 1}) div {num_shards} AS slot",
        )
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, *, seed: int = 0
) -> DataFrame:
    """Shuffle the documents, write them as Parquet partitioned by shard, and read them back.

    Reading a shard's files in name order yields its rows in slot order. Fails if ``path`` exists.
    """
    shuffled = shuffle_into_shards(documents, num_shards, seed=seed)
    shuffled.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def _measure_hot_key_bytes(df: DataFrame, threshold_bytes: float) -> DataFrame:
    """Sum ``bytes`` for each hot ``draw`` key, grouping all other keys under null."""
    key_stats = df.groupBy("draw").agg(
        count("*").alias("repeats"), F.sum("bytes").alias("bytes")
    )
    hot_key = when((col("repeats") > 1) & (col("bytes") > threshold_bytes), col("draw"))
    return key_stats.groupBy(hot_key.alias("draw")).agg(F.sum("bytes").alias("bytes"))


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Rehash hot-key rows with their row number as salt, since duplicates share the same hash."""
    lookup = LookupTable(hot_keys.select("draw"), ["draw"])
    numbered = with_position(lookup.join(df, "left_semi"), ["draw"])
    salted = numbered.withColumn("draw", xxhash64("draw", "position")).drop("position")
    return lookup.join(df, "left_anti").unionByName(salted)
