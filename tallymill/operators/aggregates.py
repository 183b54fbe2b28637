"""Aggregations shared by the reports. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallymill.operators.columns import quoted, union_all


def sales_measures(price_col: str = "price") -> list[Column]:
    """Return ``line_count``, ``quantity`` and exact ``sales`` aggregates, defaulting to 0."""
    return [
        expr("count(*) AS line_count"),
        expr("coalesce(sum(quantity), 0) AS quantity"),
        expr(f"coalesce(sum(quantity * {quoted(price_col)}), 0) AS sales"),
    ]


def aggregate_sales(
    lines: DataFrame, keys: Sequence[str], price_col: str = "price"
) -> DataFrame:
    """Compute `sales_measures` grouped by ``keys``, excluding lines with a null key."""
    return filter_not_null(lines, *keys).groupBy(*keys).agg(*sales_measures(price_col))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and defaulting to 0."""
    return [
        expr(f"coalesce(sum({quoted(name)}), 0) AS {quoted(name)}") for name in columns
    ]


def merge_partial_sums(keys: list[str], *partial_dfs: DataFrame) -> DataFrame:
    """Union DataFrames of partial sums and total every non-key column by ``keys``."""
    union_df = union_all(partial_dfs, fill_lacking=True)
    return union_df.groupBy(keys).agg(
        *sum_columns(*(c for c in union_df.columns if c not in keys))
    )


def aggregate_by_section(
    df: DataFrame, labels: Mapping[str, Column], measures: Sequence[Column]
) -> DataFrame:
    """Compute several groupings in one scan and shuffle, as ``section``, ``label`` and measures.

    ``labels`` maps each section name to the string expression to group by. Null labels are kept.
    """
    labelled_df = df.withColumns(dict(labels))
    unpivoted_df = labelled_df.unpivot(df.columns, list(labels), "section", "label")
    return unpivoted_df.groupBy("section", "label").agg(*measures)


def with_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate over a cube of the dimensions, with a ``level`` column naming each grouping set.

    ``dimensions`` maps each column to its name in ``level``; the grand total is ``all``. A row
    with a null dimension is excluded only from levels that group by it. The measures must ignore
    an all-null row, which is added so that empty input still produces a grand total.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    level_parts = (
        f"if(grouping({column}) = 0, '{name}', NULL)"
        for column, name in dimensions.items()
    )
    not_null_checks = (
        f"(grouping({column}) = 1 OR {column} IS NOT NULL)" for column in dimensions
    )
    cube = (
        df.unionByName(null_row, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            *measures,
            expr(f"concat_ws('_', {', '.join(level_parts)}) AS _level"),
            expr(f"{' AND '.join(not_null_checks)} AS _is_complete"),
        )
    )
    return cube.filter("_is_complete").selectExpr(
        "if(_level = '', 'all', _level) AS level", "* EXCEPT (_level, _is_complete)"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the highest ``sequence_col`` per key, plus any ``extra_aggs``."""
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest = expr(f"max_by(struct({value_cols}), {quoted(sequence_col)}) AS _latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .selectExpr("* EXCEPT (_latest)", "_latest.*")
    )
