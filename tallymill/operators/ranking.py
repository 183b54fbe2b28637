"""Distributed sorting, row numbering and running totals for large tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallymill.session import get_rows_per_task
from tallymill.workspace import materialize, materialize_and_measure

SortOrder = Sequence[Column | str]

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def ascending(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort order, as used for dates, times and ids."""
    return [asc_nulls_last(column) for column in columns]


def ranking_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Return the sort order for rankings: ``measure`` descending, then tiebreakers ascending."""
    return [desc(measure), *ascending(*tiebreakers)]


def sort_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally, keeping range partitions balanced even when many rows share a sort key.

    Ties are broken by source partition id, which is stable across task retries.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.sort(*order, "_origin").drop("_origin")


def with_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort a table of any size and add a zero-based global row number as ``position``.

    Each partition numbers its own rows, and the driver collects only one count per partition to
    compute the partition offsets. Output partitions and rows are ordered by position.
    """
    numbered_df = materialize(
        sort_rows(df, order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        numbered_df.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, row_count, first_row_id in partition_stats:
        offsets[partition_id] = rows_before - first_row_id
        rows_before += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return numbered_df.selectExpr(
        f"_serial + {offset_sql} AS position", "* EXCEPT (_slice, _serial)"
    )


def with_position_in_group(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a zero-based ``position`` per group. Only for small groups, such as a report's days."""
    return df.withColumn("position", _row_index(by, order))


def get_top_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top N."""
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn("position", monotonically_increasing_id())


def get_top_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their ``position`` in the group.

    Spark applies the limit in each task before the shuffle, so this is safe for very large groups.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn("position", rank).filter(f"position <= {n}")
    return top_df.withColumn("position", F.expr("position - 1L"))


def _row_index(by: Sequence[str], order: SortOrder) -> Column:
    return (row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1).cast("long")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, weights: Mapping[str, Column]
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each weight. Weights must be non-null.

    These are the sums over the group's preceding rows and over the whole group. The sort key must
    be unique within a group. Small tables, by measured row count, use a plain window. Larger ones
    are range-partitioned evenly so that a large group does not end up in a single task: each
    partition computes a local running total and adds the totals of the preceding partitions.
    """
    if not by:
        single_group_df = df.withColumn("_group", lit(0))
        return with_running_totals(single_group_df, ["_group"], order, weights).drop(
            "_group"
        )

    df, metrics = materialize_and_measure(df, rows=count("*"))
    if metrics["rows"] <= get_rows_per_task(df.sparkSession):
        return df.withColumns({**_before(weights, by, order), **_total(weights, by)})

    partition_cols = [*by, "_slice"]
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    subtotals = {name: col(name) for name in weights}
    offset_exprs = {**_before(subtotals, by, ["_slice"]), **_total(subtotals, by)}
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            struct(*partition_cols).alias("_part"),
            *(expr.alias(n) for n, expr in offset_exprs.items()),
        )
    )
    local_sums = _before(weights, ["_part"], order)
    return (
        partitioned_df.withColumn("_part", struct(*partition_cols))
        .join(offsets_df, "_part")
        .withColumns(
            {name: col(name) + local_sum for name, local_sum in local_sums.items()}
        )
        .drop("_part", "_slice")
    )


def _before(
    weights: Mapping[str, Column], by: Sequence[str], order: SortOrder
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {f"{name}_before": F.sum(w).over(window) - w for name, w in weights.items()}


def _total(weights: Mapping[str, Column], by: Sequence[str]) -> dict[str, Column]:
    window = Window.partitionBy(*by)
    return {
        f"{name}_total": F.sum(weight).over(window) for name, weight in weights.items()
    }
