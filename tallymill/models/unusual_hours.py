"""Hourly anomaly detection per endpoint, even where no individual request violates a rule.

Baselines for each route's traffic, error rate and latency are fitted by hour of day and weekday.
Each hour gets a z-score against them. A single outage would skew the baseline for the same hour
on all other days, so the baselines are refitted without the worst hours.
The window functions process one row per hour, regardless of a route's request volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.operators.aggregates import merge_partial_sums
from tallymill.operators.calendars import build_date_spine, flag_outlier_dates
from tallymill.operators.columns import filter_computed_not_null
from tallymill.operators.joins import join_inner
from tallymill.operators.ranking import ranking_order, with_position
from tallymill.plans.logs.requests import IS_SERVER_ERROR, normalize_endpoint
from tallymill.workspace import materialize, materialize_and_measure

# Even a high-traffic route drifts by about this fraction from hour to hour.
_DRIFT_TOLERANCE = 0.15

_HOURS_PER_YEAR = 365 * 24

_SIGNALS = {
    "errors": "errors",
    "slow": "latency",
    "fast": "-latency",
    "traffic_surge": "traffic",
    "traffic_drop": "-traffic",
}

_ROUTE_WINDOW = "OVER (PARTITION BY endpoint)"
_HOUR_OF_DAY_WINDOW = "OVER (PARTITION BY endpoint, pmod(hour, 24))"
_WEEKDAY_WINDOW = "OVER (PARTITION BY endpoint, pmod(floor(hour / 24), 7))"


def detect_anomalous_hours(requests: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Return the hours that score at least ``min_score``, ranked most anomalous first.

    ``signals`` lists any of ``errors``, ``slow``/``fast`` and ``traffic_surge``/``traffic_drop``.
    Empty hours in a year without logs are also scored, but are excluded from the baselines.
    """
    hourly_df = _aggregate_hourly(requests)
    is_logged = "(in_lost_year = 0 OR request_count > 0)"
    first_pass_df = _with_z_scores(hourly_df.withColumn("is_normal", F.expr(is_logged)))
    is_normal = (
        f"{is_logged} AND greatest(errors, latency, traffic) < {min_score} AS is_normal"
    )
    scored_df = _with_z_scores(
        materialize(first_pass_df.selectExpr(*hourly_df.columns, is_normal))
    )
    signals = ", ".join(
        f"if({z} >= {min_score}, '{name}', NULL)" for name, z in _SIGNALS.items()
    )
    max_scores = scored_df.withColumn(
        "score", F.expr(f"greatest({', '.join(_SIGNALS.values())})")
    )
    above_threshold_df = filter_computed_not_null(max_scores, "score").filter(
        f"score >= {min_score}"
    )
    anomalies = above_threshold_df.selectExpr(
        "endpoint",
        "timestamp_seconds(hour * 3600) AS hour_start",
        f"concat_ws(',', {signals}) AS signals",
        "score",
        "request_count",
        "usual_requests",
        "server_errors",
        "usual_errors",
        "expm1(try_divide(log_sum, timed)) AS typical_ms",
        "expm1(usual_log) AS usual_ms",
    )
    return with_position(
        materialize(anomalies), ranking_order("score", "endpoint", "hour_start")
    )


def _aggregate_hourly(requests: DataFrame) -> DataFrame:
    """Aggregate by route and hour, zero-filling `_build_hour_spine` hours without requests."""
    log_latency = "if(response_time_ms >= 0, log1p(response_time_ms), NULL)"
    aggregates = {
        "request_count": "count(*)",
        "server_errors": f"count_if({IS_SERVER_ERROR})",
        "timed": f"count({log_latency})",
        "log_sum": f"coalesce(sum({log_latency}), 0)",
        "log_squares": f"coalesce(sum(pow({log_latency}, 2)), 0)",
    }
    hourly_df = materialize(
        requests.groupBy(
            normalize_endpoint(col("endpoint")).alias("endpoint"),
            F.expr("floor(unix_seconds(logged_at) / 3600) AS hour"),
        ).agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
    )
    return merge_partial_sums(
        ["endpoint", "hour"], hourly_df, _build_hour_spine(hourly_df)
    )


def _build_hour_spine(hourly_df: DataFrame) -> DataFrame:
    """Generate every hour from a route's first request to the end of the logs, one day at a time.

    Requests with outlier dates still count in their own hours, but do not extend the spine.
    """
    dated_df = hourly_df.withColumn(
        "day", F.expr("date_from_unix_date(floor(hour / 24))")
    )
    days = flag_outlier_dates(
        dated_df.groupBy("day").agg(F.sum("request_count").alias("count"))
    )
    inliers = join_inner(dated_df, days.filter("NOT is_stray").select("day"), ["day"])
    route_bounds, metrics = materialize_and_measure(
        inliers.groupBy("endpoint").agg(
            F.min("hour").alias("first"), F.max("hour").alias("last")
        ),
        end=F.expr("coalesce(max(last), 0)"),
    )
    year_template = f"floor({{}} / {_HOURS_PER_YEAR})"
    years = f"explode(sequence({year_template.format('first')}, {year_template.format(metrics['end'])})) AS year"
    day_starts = build_date_spine(days).selectExpr(
        "unix_date(day) * 24L AS midnight", "in_lost_year"
    )
    calendar = day_starts.selectExpr("*", f"{year_template.format('midnight')} AS year")
    return (
        join_inner(
            route_bounds.selectExpr("endpoint", "first", years), calendar, ["year"]
        )
        .withColumn("hour", F.expr("explode(sequence(midnight, midnight + 23))"))
        .filter(f"hour BETWEEN first AND {metrics['end']}")
        .selectExpr("endpoint", "hour", "int(in_lost_year) AS in_lost_year")
    )


def _with_z_scores(hourly_df: DataFrame) -> DataFrame:
    """Add ``errors``, ``latency`` and ``traffic`` z-scores relative to the baselines."""
    return _with_baselines(hourly_df).selectExpr(
        "*",
        f"{_count_score('request_count', 'usual_requests')} AS traffic",
        f"{_count_score('server_errors', 'usual_errors')} AS errors",
        "(try_divide(log_sum, timed) - usual_log)"
        f" / sqrt(try_divide(log_variance, timed) + {_DRIFT_TOLERANCE**2}) AS latency",
    )


def _with_baselines(hourly_df: DataFrame) -> DataFrame:
    """Add each hour's expected values, estimated from the hours flagged ``is_normal``."""

    def sum_normal_hours(expr: str, window: str = _ROUTE_WINDOW) -> str:
        return f"sum(if(is_normal, double({expr}), 0)) {window}"

    def smoothed_mean(
        total: str, count: str, prior_mean: str, prior_weight: int, window: str
    ) -> str:
        numerator = f"{sum_normal_hours(total, window)} + {prior_weight} * {prior_mean}"
        return f"(({numerator}) / ({sum_normal_hours(count, window)} + {prior_weight}))"

    def seasonal_means(*args: str | int) -> list[str]:
        return [
            smoothed_mean(*args, window)
            for window in (_HOUR_OF_DAY_WINDOW, _WEEKDAY_WINDOW)
        ]

    traffic = " * ".join(seasonal_means("request_count", "1", "rate", 2))
    errors = " * ".join(
        seasonal_means("server_errors", "request_count", "error_rate", 1000)
    )
    latency = " + ".join(seasonal_means("log_sum", "timed", "log_mean", 2))
    return hourly_df.selectExpr(
        "*",
        f"({sum_normal_hours('request_count')} + 1) / ({sum_normal_hours('1')} + 1) AS rate",
        f"({sum_normal_hours('server_errors')} + 0.5) / ({sum_normal_hours('request_count')} + 1) AS error_rate",
        f"try_divide({sum_normal_hours('log_sum')}, {sum_normal_hours('timed')}) AS log_mean",
        f"try_divide({sum_normal_hours('log_squares')}, {sum_normal_hours('timed')}) AS log_square_mean",
    ).selectExpr(
        "*",
        "greatest(log_square_mean - log_mean * log_mean, 0) AS log_variance",
        f"{traffic} / rate AS usual_requests",
        f"{errors} / error_rate * request_count AS usual_errors",
        f"{latency} - log_mean AS usual_log",
    )


def _count_score(observed: str, expected: str) -> str:
    # Anscombe transform (1948): sqrt(x + 3/8) of a Poisson count has a standard deviation of ~1/2.
    scale = f"sqrt(1 + {_DRIFT_TOLERANCE**2} * {expected})"
    return f"2 * (sqrt({observed} + 0.375) - sqrt({expected} + 0.375)) / {scale}"
