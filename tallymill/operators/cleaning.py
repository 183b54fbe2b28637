"""Data cleaning operators: drop undated rows, flag and fill invalid values, and flag outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallymill.errors import DataError
from tallymill.operators.columns import filter_computed_not_null
from tallymill.operators.joins import attach_statistics
from tallymill.operators.quantiles import (
    IQR_FACTOR,
    iqr_bounds,
    is_outlier,
    rank_values,
)


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise `DataError` if empty, as an all-zero report would hide the issue."""
    if df.isEmpty():
        raise DataError(f"There are no {description} to report on.")
    return df


def drop_invalid_time(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add a parsed date or timestamp as column ``name`` and drop rows where it is null."""
    return filter_computed_not_null(df.withColumn(name, parsed), name)


def flag_invalid(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``<column>_invalid`` flag per rule, set when the rule evaluates to false or null."""
    return df.withColumns(
        {
            f"{name}_invalid": ~is_valid.eqNullSafe(True)
            for name, is_valid in rules.items()
        }
    )


def fill_invalid(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace the values flagged by `flag_invalid` with a constant or with another column."""
    return df.withColumns(
        {
            name: when(col(f"{name}_invalid"), fill_value).otherwise(col(name))
            for name, fill_value in fill_values.items()
        }
    )


def flag_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), factor: float = IQR_FACTOR
) -> DataFrame:
    """Add per-group IQR bounds and an ``is_outlier`` flag, without dropping any rows."""
    bounds = iqr_bounds(rank_values(df, column, by), by, factor)
    return attach_statistics(df, bounds, by).withColumn(
        "is_outlier", is_outlier(col(column))
    )
