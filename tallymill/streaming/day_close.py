"""Daily request metrics as of each day's cutoff, with late arrivals reported separately."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from tallymill.functions.times import utc_day
from tallymill.operators.aggregates import merge_partial_sums
from tallymill.operators.joins import broadcast_if_small
from tallymill.plans.logs.arrivals import day_end, get_valid_receipts
from tallymill.plans.logs.requests import IS_SERVER_ERROR, get_valid_requests
from tallymill.sinks.batches import BatchTable
from tallymill.sinks.divided import PartitionedTable, id_block
from tallymill.streaming.job import StreamingJob

GRACE_PERIOD = timedelta(hours=6)

_FACT_COLUMNS = ("logged_at", "is_error", "response_time_ms", "arrival")


def union_requests_and_receipts(
    logs_df: DataFrame, receipts_df: DataFrame
) -> DataFrame:
    """Union valid requests and receipts into one stream of partial facts keyed by ``log_id``."""
    requests_df = get_valid_requests(logs_df).selectExpr(
        "log_id", "logged_at", f"{IS_SERVER_ERROR} AS is_error", "response_time_ms"
    )
    return requests_df.unionByName(
        get_valid_receipts(receipts_df), allowMissingColumns=True
    )


class DayClose(StreamingJob):
    """Maintain daily request metrics by state: ``on_time``, ``late`` or ``unconfirmed``.

    Consumes the stream from `union_requests_and_receipts`. Facts for every ID are persisted and
    partitioned by ID block, so requests match their receipts however far apart they arrive. Each
    micro-batch looks up only its own IDs, retracts their previous contribution to the metrics and
    adds the updated one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_period: timedelta = GRACE_PERIOD,
        ids_per_block: int = 1_000_000,
    ):
        super().__init__(spark, path)
        self._grace = grace_period // timedelta(microseconds=1)
        self._block = id_block("log_id", ids_per_block)
        facts_schema = (
            "log_id long, logged_at timestamp, is_error boolean, response_time_ms double,"
            " arrival timestamp, block long"
        )
        daily_metrics_schema = (
            "day date, state string, request_count long, server_errors long, latency_count long,"
            " total_ms decimal(38,12), excess_ms double"
        )
        self._facts = PartitionedTable(
            spark, f"{path}/facts", facts_schema, "block", _merge_facts_by_log_id
        )
        self._days = BatchTable(spark, f"{path}/days", daily_metrics_schema)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df, blocks = self._facts.locate(
            _merge_facts_by_log_id(batch_df.select("*", self._block))
        )
        ids_df = broadcast_if_small(updates_df.select("log_id"))
        existing_df = self._facts.read(
            blocks, batch_id, lambda stored_df: stored_df.join(ids_df, "log_id", "semi")
        )
        self._facts.add(batch_id, updates_df)
        daily_metrics_df = merge_partial_sums(
            ["day", "state"],
            self._days.read_last(before=batch_id),
            self._figures(existing_df, -1),
            self._figures(
                _merge_facts_by_log_id(existing_df.unionByName(updates_df)), +1
            ),
        )
        self._days.add(batch_id, daily_metrics_df.filter("request_count > 0"))

    def _figures(self, facts: DataFrame, sign: int) -> DataFrame:
        """Return signed metric deltas, using decimal latencies so that retractions are exact."""
        day = utc_day(col("logged_at"))
        is_on_time = unix_micros("arrival") < day_end(day) + self._grace
        state = (
            when(is_on_time, "on_time")
            .when(~is_on_time, "late")
            .otherwise("unconfirmed")
        )
        decimal_latency = "try_cast(response_time_ms AS decimal(24,12))"
        return (
            facts.filter("logged_at IS NOT NULL")
            .withColumns({"day": day, "state": state})
            .selectExpr(
                "day",
                "state",
                f"{sign} AS request_count",
                f"{sign} * int(is_error) AS server_errors",
                f"{sign} * int(response_time_ms IS NOT NULL) AS latency_count",
                f"{sign} * {decimal_latency} AS total_ms",
                f"{sign} * (response_time_ms - coalesce({decimal_latency}, 0)) AS excess_ms",
            )
        )

    def result(self) -> DataFrame:
        return self._days.read_last().selectExpr(
            "* EXCEPT (latency_count, total_ms, excess_ms)",
            "try_divide(total_ms + excess_ms, latency_count) AS mean_ms",
        )


def _merge_facts_by_log_id(facts: DataFrame) -> DataFrame:
    """Merge facts into one row per ``log_id``, keeping the earliest receipt.

    Redelivered requests are identical, so taking the minimum also deduplicates them.
    """
    return facts.groupBy("log_id", "block").agg(
        *(F.min(name).alias(name) for name in _FACT_COLUMNS)
    )
