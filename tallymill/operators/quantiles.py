"""Exact quantiles that scale to high-cardinality columns and groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in a single task's memory. This
module counts each value, derives ranks from a distributed running total of the counts, and
selects the values at the target ranks with a regular aggregation::

    rank_values(requests_df, "latency", by=["endpoint"]).groupBy("endpoint").agg(quantile(0.95))
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallymill.operators.ranking import with_running_totals

# Distance from the quartiles to the outlier bounds, in interquartile ranges (Tukey's fences).
IQR_FACTOR = 1.5

_MILLION = 1_000_000


def rank_values(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group and distinct ``value`` (including null), as input for `quantile`.

    ``frequency`` is the number of rows with the value and ``first_rank`` the number with a
    smaller one. ``value_count`` counts the group's non-null values, ``row_count`` all its rows.
    ``extra_aggs`` adds per-value aggregates, avoiding a second scan of the input.
    """
    agg_exprs = (agg.alias(name) for name, agg in (extra_aggs or {}).items())
    counts_df = df.groupBy(*by, col(column).alias("value")).agg(
        expr("count(*) AS frequency"), *agg_exprs
    )
    weights = {
        "values": expr("if(value IS NULL, 0, frequency)"),
        "rows": col("frequency"),
    }
    return with_running_totals(counts_df, by, ["value"], weights).selectExpr(
        "* EXCEPT (values_before, values_total, rows_before, rows_total)",
        "values_before AS first_rank",
        "values_total AS value_count",
        "rows_total AS row_count",
    )


def value_at_rank(rank: str) -> Column:
    """Aggregate `rank_values` output to the value at the zero-based ``rank``, a SQL expression."""
    return expr(_value_at_rank_sql(rank))


def quantile(share: float) -> Column:
    """Aggregate `rank_values` output to a quantile, linearly interpolated at ``(n - 1) * share``.

    The result is null if the group has no values. Decimals are interpolated with exact arithmetic.
    """
    return expr(_interpolate_sql(share, "value_count", _value_at_rank_sql))


def quantile_after_median_fill(share: float) -> Column:
    """Compute `quantile` as if the group's nulls had been imputed with its median.

    Imputed values would sort right after the lower half, so they only shift the higher ranks.
    This allows the median and these quantiles to be computed in a single pass.
    """
    median = _interpolate_sql(0.5, "value_count", _value_at_rank_sql)
    lower_half = "(value_count + 1) DIV 2"
    null_count = "(row_count - value_count)"

    def value_at(rank: str) -> str:
        original_rank = (
            f"CASE WHEN {rank} < {lower_half} THEN {rank}"
            f" WHEN {rank} >= {lower_half} + {null_count} THEN {rank} - {null_count} END"
        )
        return f"coalesce({_value_at_rank_sql(original_rank)}, {median})"

    return expr(_interpolate_sql(share, "row_count", value_at))


def _value_at_rank_sql(rank: str) -> str:
    return f"max(if({rank} >= first_rank AND {rank} < first_rank + frequency, value, NULL))"


def _interpolate_sql(
    share: float, count_col: str, value_at: Callable[[str], str]
) -> str:
    millionths = Decimal(str(share)) * _MILLION
    if not 0 <= share <= 1 or millionths % 1:
        raise ValueError(
            f"A quantile lies in 0..1 and has at most six decimals, unlike {share}."
        )
    scaled_rank = f"({count_col} - 1) * {int(millionths)}"
    low = value_at(f"({scaled_rank}) DIV {_MILLION}")
    high = value_at(f"({scaled_rank} + {_MILLION - 1}) DIV {_MILLION}")
    fraction = f"(CAST(max({scaled_rank}) % {_MILLION} AS DECIMAL(6, 0)) * 0.000001)"
    # Use the exact mean at the midpoint; the general formula can differ by floating-point error.
    midpoint = f"{low} * 0.5 + {high} * 0.5"
    return f"if({fraction} = 0.5, {midpoint}, {low} + ({high} - {low}) * {fraction})"


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile for each group, ignoring nulls."""
    return (
        rank_values(df, column, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(max(value_count), 0) AS value_count"),
            *(quantile(share).alias(name) for name, share in probabilities.items()),
        )
    )


def exact_median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``value_count`` and ``median`` per group, averaging the middle two for even counts."""
    return exact_quantiles(df, column, {"median": 0.5}, by)


def with_iqr_bounds(quartiles_df: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` to a DataFrame with ``q1`` and ``q3`` columns."""
    margin = f"{factor} * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {margin} AS lower_bound", f"q3 + {margin} AS upper_bound"
    )


def iqr_bounds(
    ranked_df: DataFrame, by: Sequence[str] = (), factor: float = IQR_FACTOR
) -> DataFrame:
    """Return each group's outlier ``lower_bound`` and ``upper_bound`` from `rank_values` output."""
    quartiles_df = ranked_df.groupBy(*by).agg(
        quantile(0.25).alias("q1"), quantile(0.75).alias("q3")
    )
    return with_iqr_bounds(quartiles_df, factor).drop("q1", "q3")


def is_outlier(value: Column) -> Column:
    """Check whether a value is strictly outside the row's bounds. False for null value or bounds."""
    return coalesce(~value.between(col("lower_bound"), col("upper_bound")), lit(False))
