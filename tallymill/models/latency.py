"""A request latency model that imputes missing values more accurately than a global median.

Latency factors are multiplicative, so log latency is modelled as a sum of effects. The effects are
fitted sequentially, each as the mean residual of the previous ones. An effect supported by few
requests is shrunk towards zero, and one not seen in training is zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, upper

from tallymill.functions.text import trim_whitespace
from tallymill.operators.joins import LookupTable
from tallymill.plans.logs.requests import (
    IS_SERVER_ERROR,
    normalize_endpoint,
    get_valid_requests,
)
from tallymill.workspace import materialize, materialize_and_measure

# Each effect's features and prior weight (the request count at which it is shrunk by half).
_EFFECTS = (
    (("route",), 1),
    (("verb", "hour_of_day", "is_server_error"), 5),
    (("route", "week"), 10),
    (("route", "hour"), 5),
)
_FEATURES = sorted({feature for features, _ in _EFFECTS for feature in features})


class LatencyModel:
    """A latency model fitted on `get_valid_requests` rows, which must all have a latency >= 0."""

    def __init__(self, train_df: DataFrame):
        grouped_df, metrics = materialize_and_measure(
            _with_features(train_df)
            .groupBy(_FEATURES)
            .agg(
                expr("count(*) AS n"), expr("avg(log1p(response_time_ms)) AS observed")
            ),
            mean=expr("sum(n * observed) / sum(n)"),
        )
        self._base = lit(metrics["mean"]).cast("double")
        self._effects: list[LookupTable] = []
        grouped_df = grouped_df.withColumn("_fit", self._base)
        for features, prior_weight in _EFFECTS:
            if self._effects:
                grouped_df = materialize(_with_effect(grouped_df, self._effects[-1]))
            effect = expr(
                f"sum(n * (observed - _fit)) / (sum(n) + {prior_weight}) AS _effect"
            )
            self._effects.append(
                LookupTable(grouped_df.groupBy(*features).agg(effect), features)
            )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_ms`` to `get_valid_requests` rows; null only without training data."""
        df = _with_features(requests).withColumn("_fit", self._base)
        for effect in self._effects:
            df = _with_effect(df, effect)
        # Clamp to avoid overflow: e^709 is close to the largest double.
        clamped = "CASE WHEN _fit < 0 THEN 0 WHEN _fit > 709 THEN 709 ELSE _fit END"
        return df.select(*requests.columns, expr(f"expm1({clamped}) AS predicted_ms"))


def predict_unknown_latencies(logs: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict missing latencies, plus a holdout set of known ones to measure model error."""
    row_kind = (
        "CASE WHEN (response_time_ms >= 0) IS NOT TRUE THEN 'missing'"
        f" WHEN log_id % {hold_out_every} = 0 THEN 'held_out' ELSE 'train' END"
    )
    columns = (
        "log_id",
        "logged_at",
        "endpoint",
        "method",
        "status",
        "response_time_ms",
    )
    deduplicated_df = get_valid_requests(logs.distinct())
    requests = materialize(
        deduplicated_df.selectExpr(*columns, f"{row_kind} AS row_kind")
    )
    model = LatencyModel(requests.filter("row_kind = 'train'"))
    return model.predict(requests.filter("row_kind <> 'train'")).selectExpr(
        "log_id",
        "row_kind",
        "if(row_kind = 'held_out', response_time_ms, NULL) AS actual_ms",
        "predicted_ms",
    )


def _with_features(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "route": normalize_endpoint(col("endpoint")),
            "verb": upper(trim_whitespace(col("method"))),
            "is_server_error": expr(IS_SERVER_ERROR),
            "hour": expr("unix_seconds(logged_at) DIV 3600"),
            "hour_of_day": expr("pmod(unix_seconds(logged_at) DIV 3600, 24)"),
            "week": expr("unix_seconds(logged_at) DIV (7 * 86400)"),
        }
    )


def _with_effect(df: DataFrame, effect: LookupTable) -> DataFrame:
    return effect.join(df).selectExpr(
        "* EXCEPT (_fit, _effect)", "_fit + coalesce(_effect, 0) AS _fit"
    )
