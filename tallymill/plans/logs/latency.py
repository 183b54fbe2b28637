"""API-wide latency quantiles and IQR outlier bounds."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, count_if, expr

from tallymill.operators.joins import attach_statistics
from tallymill.operators.quantiles import (
    exact_quantiles,
    iqr_bounds,
    is_outlier,
    rank_values,
    with_iqr_bounds,
)
from tallymill.workspace import stage_table

PERMILLES = (250, 500, 750, 950, 990, 999)

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

_HISTORY_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "value_count": pa.int64(),
        "lower_bound": pa.float64(),
        "upper_bound": pa.float64(),
        "removed_count": pa.int64(),
    }
)


def compute_latency_quantiles(
    requests: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Return one row per permille with the exact ``latency_ms`` quantile and the latency count."""
    probabilities = {f"at_{permille}": permille / 1000 for permille in permilles}
    structs = (
        f"struct({p} AS permille, value_count, at_{p} AS latency_ms)" for p in permilles
    )
    quantiles = exact_quantiles(requests, "response_time_ms", probabilities)
    return quantiles.selectExpr(f"inline(array({', '.join(structs)}))")


def estimate_iqr_bounds(requests: DataFrame) -> DataFrame:
    """Estimate the fill value and IQR bounds for log cleaning from sketches, and count outliers.

    Nothing is sorted or shuffled by value. The outlier count is exact for the returned bounds.
    """
    latencies = stage_table(requests.selectExpr("response_time_ms AS latency"))
    median = latencies.selectExpr(
        f"percentile_approx(latency, 0.5, {SKETCH_ACCURACY}) AS fill_ms"
    )
    with_median = attach_statistics(latencies, median)
    sketch = f"percentile_approx(coalesce(latency, fill_ms), array(0.25, 0.75), {SKETCH_ACCURACY})"
    bounds = with_iqr_bounds(
        with_median.selectExpr(f"{sketch}[0] AS q1", f"{sketch}[1] AS q3")
    )
    return attach_statistics(with_median, bounds).agg(
        expr("count(*) AS total_records"),
        expr("count_if(latency IS NULL) AS filled_count"),
        expr("max(fill_ms) AS fill_ms"),
        expr("max(q1) AS q1_ms"),
        expr("max(q3) AS q3_ms"),
        expr("max(lower_bound) AS lower_bound"),
        expr("max(upper_bound) AS upper_bound"),
        count_if(is_outlier(coalesce("latency", "fill_ms"))).alias("outlier_count"),
    )


def iterate_iqr_bounds(requests: DataFrame) -> DataFrame:
    """Remove outliers and recompute IQR bounds until convergence; return one row per iteration.

    Outages inflate the initial bounds, so iterating finds the normal operating range. The remaining
    values are always a contiguous slice of the sorted latencies, so they are ranked and staged only
    once. Each iteration reads only the rows near its quartiles and outside its bounds.
    """
    ranked = stage_table(
        rank_values(requests, "response_time_ms")
        .filter("value IS NOT NULL")
        .selectExpr(
            "value", "frequency", "first_rank", "first_rank + frequency AS end_rank"
        )
    )
    start = 0
    remaining = ranked.selectExpr("coalesce(max(end_rank), 0)").first()[0]
    history = []
    while remaining:
        rank_slice = ranked.filter(
            f"first_rank >= {start} AND end_rank <= {start + remaining}"
        )
        lower, upper = _compute_slice_iqr_bounds(rank_slice, start, remaining)
        is_low = col("value") < lower
        is_high = col("value") > upper
        removed = dict(
            rank_slice.filter(is_low | is_high)
            .groupBy(is_low)
            .sum("frequency")
            .collect()
        )
        low_count = removed.get(True, 0)
        high_count = removed.get(False, 0)
        history.append(
            (len(history) + 1, remaining, lower, upper, low_count + high_count)
        )
        if not low_count + high_count:
            break
        start = start + low_count
        remaining = remaining - low_count - high_count
    columns = [[row[i] for row in history] for i in range(len(_HISTORY_SCHEMA))]
    return requests.sparkSession.createDataFrame(
        pa.table(columns, schema=_HISTORY_SCHEMA)
    )


def _compute_slice_iqr_bounds(rank_slice: DataFrame, start: int, count: int) -> Row:
    quartile_ranks = (start + (count - 1) * quartile // 4 for quartile in (1, 3))
    predicate = " OR ".join(
        f"(first_rank <= {r + 1} AND end_rank > {r})" for r in quartile_ranks
    )
    renumbered = rank_slice.filter(predicate).selectExpr(
        "value",
        "frequency",
        f"first_rank - {start} AS first_rank",
        f"{count}L AS value_count",
    )
    return iqr_bounds(renumbered).first()
