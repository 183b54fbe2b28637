"""Streaming jobs on API logs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tallymill.functions.numbers import truncate_int
from tallymill.functions.times import utc_day, utc_hour
from tallymill.operators.aggregates import merge_partial_sums, sum_columns
from tallymill.operators.columns import ensure_columns, filter_computed_not_null
from tallymill.operators.joins import LookupTable, broadcast_if_small
from tallymill.operators.quantiles import iqr_bounds, rank_values
from tallymill.operators.ranking import PRECEDING_ROWS_FRAME
from tallymill.plans.logs.requests import (
    IS_SERVER_ERROR,
    is_anomaly,
    validate_log_lines,
    get_requests_with_latency,
    get_valid_requests,
)
from tallymill.schemas import API_LOGS, LOG_FIELDS, LOG_LINES
from tallymill.sinks.batches import BatchTable, MergeOnReadTable
from tallymill.sinks.divided import PartitionedTable
from tallymill.sources.json_lines import parse_json_lines
from tallymill.sources.tables import ensure_min_partitions
from tallymill.streaming.job import StreamingJob
from tallymill.workspace import cached, materialize

TARGET_FILE_BYTES = 128 << 20

# Bit width of a timestamp expressed in units of 2^37 microseconds (about 38 hours).
_PERIOD_BITS = 27


class LogIngest(StreamingJob):
    """Parses JSON log lines into a table partitioned by day; invalid lines go to ``quarantine``.

    Only record-level rules apply, so there is no median imputation. ``line_id`` is null for
    lines read from plain text files.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        request_schema = (
            "line_id long, logged_at timestamp, day date, endpoint string, method string,"
            " status long, response_time_ms double, is_anomaly boolean"
        )
        quarantine_schema = "line_id long, file_name string, reason string, line string"
        self._requests = PartitionedTable(
            spark, f"{path}/requests", request_schema, "day", rewrite_every=math.inf
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", quarantine_schema, divided_by="reason"
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "day": utc_day(col("logged_at")),
            "is_anomaly": is_anomaly(),
            "status": truncate_int(col("status")),
            "line": expr("if(reason IS NULL, NULL, line)"),
        }
        lines = ensure_min_partitions(ensure_columns(batch_df, LOG_LINES))
        with cached(
            validate_log_lines(lines).withColumns(derived_columns)
        ) as validated_df:
            self._requests.add(batch_id, validated_df.filter("reason IS NULL"))
            self.quarantine.add(batch_id, validated_df.filter("reason IS NOT NULL"))

    def result(self) -> DataFrame:
        return self._requests.read()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact day partitions that have more files than their size needs. Rows are unchanged.

        Returns each day's control totals, with its ``files_before`` and ``files_after``.
        """
        stats_before = materialize(self._requests.files())
        target_counts = stats_before.selectExpr(
            "string(day)", f"ceil(bytes / {target_bytes}) AS needed", "files"
        )
        self._requests.compact(
            dict(target_counts.filter("files > needed").drop("files").collect())
        )
        totals = (
            self.result()
            .groupBy("day")
            .agg(
                count("*").alias("request_count"),
                count_if("is_anomaly").alias("anomaly_count"),
                F.min("line_id").alias("first_line_id"),
                F.max("line_id").alias("last_line_id"),
            )
        )
        stats_after = self._requests.files().selectExpr("day", "files AS files_after")
        file_counts = stats_before.selectExpr("day", "files AS files_before").join(
            stats_after, "day"
        )
        return totals.join(file_counts, "day")


class LogDeduplication(StreamingJob):
    """Deduplicates by ``log_id``, keeping the first delivery however late a duplicate arrives.

    An index maps each block of ids to the batches that contain them. Because ids increase over
    time, a new batch is compared with only a few stored batches, reading only their id column.
    """

    def __init__(self, spark: SparkSession, path: str, ids_per_block: int = 100_000):
        super().__init__(spark, path)
        self._block = f"log_id DIV {ids_per_block} AS block"
        self._logs = BatchTable(spark, f"{path}/logs", API_LOGS)
        self._index = MergeOnReadTable(
            spark, f"{path}/index", "block long, stored_in long", DataFrame.unionByName
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks = batch_df.selectExpr(self._block).distinct()
        candidate_batches = (
            self._index.read(before=batch_id).join(blocks, "block").select("stored_in")
        )
        existing_df = self._logs.read(
            [stored_id for (stored_id,) in candidate_batches.distinct().collect()]
        )
        self._logs.add(batch_id, _deduplicate_new_records(batch_df, existing_df))
        index_entries = self._logs.read([batch_id]).selectExpr(
            self._block, f"{batch_id}L AS stored_in"
        )
        self._index.apply(batch_id, index_entries.distinct())

    def result(self) -> DataFrame:
        return self._logs.read()


def _deduplicate_new_records(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct rows with a new ``log_id``. Duplicates are dropped before any shuffle."""
    # Use an outer join because the optimizer could push an anti join below the distinct.
    existing_ids = existing_df.selectExpr("log_id", "true AS is_stored")
    return (
        batch_df.distinct()
        .join(existing_ids, "log_id", "left")
        .filter("is_stored IS NULL")
    )


class EndpointHours(StreamingJob):
    """Aggregates traffic, server errors and latency by endpoint and event-time hour in UTC.

    Latencies are summed as decimals so that the mean does not depend on arrival order;
    ``excess_ms`` holds the residual that the decimal type cannot represent.
    """

    _SUMS = ("request_count", "server_errors", "latency_count", "total_ms", "excess_ms")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "endpoint string, hour_start timestamp, request_count long, server_errors long,"
            " latency_count long, total_ms decimal(38,6), excess_ms double, max_ms double"
        )
        self._hours = MergeOnReadTable(
            spark,
            f"{path}/hours",
            schema,
            lambda old, new: self._add_up(old.unionByName(new)),
        )

    def _add_up(self, metrics: DataFrame) -> DataFrame:
        grouped = metrics.groupBy("endpoint", "hour_start")
        return grouped.agg(*sum_columns(*self._SUMS), F.max("max_ms").alias("max_ms"))

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = get_valid_requests(batch_df).withColumn(
            "hour_start", utc_hour(col("logged_at"))
        )
        metrics = requests.selectExpr(
            "endpoint",
            "hour_start",
            "1 AS request_count",
            f"int({IS_SERVER_ERROR}) AS server_errors",
            "int(response_time_ms IS NOT NULL) AS latency_count",
            "try_cast(response_time_ms AS decimal(18,6)) AS total_ms",
            "response_time_ms - coalesce(total_ms, 0) AS excess_ms",
            "response_time_ms AS max_ms",
        )
        self._hours.apply(batch_id, self._add_up(metrics))

    def result(self) -> DataFrame:
        return self._hours.read().selectExpr(
            "* EXCEPT (total_ms, excess_ms, max_ms)",
            "try_divide(total_ms + excess_ms, latency_count) AS mean_ms",
            "max_ms",
        )


class LatencyAlerts(StreamingJob):
    """Stores an alert for each request whose latency exceeds its endpoint's upper IQR bound.

    Bounds are computed from the static ``baseline`` logs. Unseen endpoints use the overall bound.
    """

    def __init__(self, spark: SparkSession, path: str, baseline: DataFrame):
        super().__init__(spark, path)
        # Also emit each latency under a null endpoint to compute the overall bound.
        latencies = get_requests_with_latency(baseline).selectExpr(
            "explode(array(endpoint, NULL)) AS endpoint", "response_time_ms"
        )
        ranked_df = rank_values(latencies, "response_time_ms", ["endpoint"])
        bounds = materialize(iqr_bounds(ranked_df, ["endpoint"]).drop("lower_bound"))
        self._overall = (
            bounds.filter("endpoint IS NULL").agg(F.max("upper_bound")).first()[0]
        )
        self._fences = LookupTable(bounds, ["endpoint"])
        schema = (
            "line_id long, logged_at timestamp, endpoint string, response_time_ms double,"
            " upper_bound double, baseline string"
        )
        self._alerts = BatchTable(spark, f"{path}/alerts", schema)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = get_requests_with_latency(
            parse_json_lines(
                ensure_min_partitions(batch_df), LOG_FIELDS, skip_malformed=True
            )
        )
        bound_columns = {
            "baseline": expr("if(upper_bound IS NULL, 'overall', 'endpoint')"),
            "upper_bound": coalesce("upper_bound", lit(self._overall)),
        }
        requests_with_bounds = self._fences.join(requests).withColumns(bound_columns)
        self._alerts.add(
            batch_id, requests_with_bounds.filter("response_time_ms > upper_bound")
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class ErrorBursts(StreamingJob):
    """Sessionizes each endpoint's server errors into runs, split on gaps over ``gap_seconds``.

    Runs of any length are stored, because a late error may extend one or merge two. The timeline
    is recursively halved into periods, and each run is partitioned by the smallest period that
    fully contains it. A batch therefore reads only the partitions near its own errors, and writes
    only the runs that it inserts or retracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 300,
        min_errors: int = 3,
    ):
        super().__init__(spark, path)
        self._gap = gap_seconds * 1_000_000
        self._min_errors = min_errors
        schema = (
            "endpoint string, first_error_at timestamp, last_error_at timestamp, error_count long,"
            " period long, change long"
        )
        self._runs = PartitionedTable(
            spark, f"{path}/runs", schema, "period", _aggregate_net_changes
        )

    def _joined(self, runs: DataFrame) -> DataFrame:
        """Merge an endpoint's runs that overlap or are within the gap of each other."""
        window_spec = "PARTITION BY endpoint ORDER BY first_error_at"
        over_preceding = f"OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
        gap_micros = f"unix_micros(first_error_at) - unix_micros(max(last_error_at) {over_preceding})"
        is_start = f"if({gap_micros} <= {self._gap}, 0, 1)"
        # Runs that start in the same gap-sized time bucket always merge. Pre-aggregating them
        # limits the window input to one row per bucket, however many errors an endpoint has.
        time_bucket = f"unix_micros(first_error_at) - pmod(unix_micros(first_error_at), {self._gap})"
        bucketed_runs = _build_run_spans(runs.selectExpr("*", f"{time_bucket} AS part"))
        flagged_runs = bucketed_runs.selectExpr("*", f"{is_start} AS is_start")
        return _build_run_spans(
            flagged_runs.selectExpr("*", f"sum(is_start) OVER ({window_spec}) AS part")
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        errors = filter_computed_not_null(
            get_valid_requests(batch_df), "status"
        ).filter(IS_SERVER_ERROR)
        single_error_runs = errors.selectExpr(
            "endpoint",
            "logged_at first_error_at",
            "logged_at last_error_at",
            "1L error_count",
        )
        new_runs = materialize(self._joined(single_error_runs))
        endpoints = broadcast_if_small(new_runs.select("endpoint").distinct())
        _, periods = self._runs.locate(self._periods_around(new_runs))
        existing_runs = self._runs.read(
            periods, batch_id, lambda df: df.join(endpoints, "endpoint", "semi")
        )
        merged_runs = self._joined(
            existing_runs.select(new_runs.columns).union(new_runs)
        )
        first_unit = _time_unit_sql("first_error_at")
        last_unit = _time_unit_sql("last_error_at")
        level = f"if({first_unit} = {last_unit}, 0, length(bin({first_unit} ^ {last_unit})))"
        inserts = merged_runs.selectExpr(
            "*", f"{_period_id_sql(first_unit, level)} AS period", "1L AS change"
        )
        self._runs.add(
            batch_id,
            _aggregate_net_changes(
                inserts.union(existing_runs.withColumn("change", lit(-1)))
            ),
        )

    def _periods_around(self, runs: DataFrame) -> DataFrame:
        """Return every ``period``, at any level, that overlaps a run padded by the gap."""
        first_unit = _time_unit_sql("first_error_at", -self._gap)
        last_unit = _time_unit_sql("last_error_at", self._gap)
        return (
            runs.selectExpr(f"explode(sequence({first_unit}, {last_unit})) AS unit")
            .distinct()
            .selectExpr("unit", f"explode(sequence(0, {_PERIOD_BITS})) AS level")
            .selectExpr(f"{_period_id_sql('unit', 'level')} AS period")
        )

    def result(self) -> DataFrame:
        has_min_errors = f"error_count >= {self._min_errors}"
        return self._runs.read(only=lambda runs: runs.filter(has_min_errors)).drop(
            "period", "change"
        )


def _time_unit_sql(timestamp_col: str, offset_micros: int = 0) -> str:
    return f"shiftrightunsigned(unix_micros({timestamp_col}) + {offset_micros}, {64 - _PERIOD_BITS})"


def _period_id_sql(unit: str, level: str) -> str:
    """Return SQL for the binary heap index of the period of 2^level units containing ``unit``."""
    return f"shiftright({unit} + {1 << _PERIOD_BITS}, {level})"


def _aggregate_net_changes(runs: DataFrame) -> DataFrame:
    """Sum ``change`` per run (1 inserts, -1 retracts) and drop the runs that net to zero."""
    return merge_partial_sums(
        [name for name in runs.columns if name != "change"], runs
    ).filter("change <> 0")


def _build_run_spans(runs: DataFrame) -> DataFrame:
    spans = runs.groupBy("endpoint", "part").agg(
        expr("min(first_error_at) AS first_error_at"),
        expr("max(last_error_at) AS last_error_at"),
        expr("sum(error_count) AS error_count"),
    )
    return spans.drop("part")
