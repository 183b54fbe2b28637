"""Log arrival delays at the collector, and when each day's metrics can be considered final."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tallymill.functions.text import is_blank
from tallymill.functions.times import (
    SECONDS_PER_DAY,
    parse_time_with_format,
    parse_timestamp_utc,
    utc_day,
)
from tallymill.operators.cleaning import drop_invalid_time
from tallymill.operators.columns import with_computed
from tallymill.operators.quantiles import quantile, rank_values, value_at_rank

# Non-ISO timestamp formats used by the gateways, as Spark datetime patterns.
GATEWAY_FORMATS = {
    "access_log": "dd/MMM/yyyy:HH:mm:ss xx",
    "slashed": "yyyy/MM/dd HH:mm:ss",
    "twelve_hour": "MM/dd/yyyy hh:mm:ss a",
}


def parse_receipt_times(receipts: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Parse ``received_at`` into ``received_utc`` and add the detected ``time_format``.

    The format is ``iso``, a key of ``formats``, ``missing`` if blank, or ``unreadable`` otherwise.
    """
    text = col("received_at")
    parsers = {"iso": parse_timestamp_utc(text)}
    parsers |= {
        name: parse_time_with_format(text, pattern) for name, pattern in formats.items()
    }
    failure_reason = when(is_blank(text), "missing").otherwise("unreadable")
    parsed = receipts.withColumns(
        {"time_format": failure_reason, "received_utc": lit(None)}
    )
    for name, parser in parsers.items():
        attempt = with_computed(
            parsed, _found=when(col("time_format") == "unreadable", parser)
        )
        format_name = when(isnotnull("_found"), name).otherwise(col("time_format"))
        updates = {
            "time_format": format_name,
            "received_utc": coalesce("received_utc", "_found"),
        }
        parsed = attempt.withColumns(updates).drop("_found")
    return parsed


def get_valid_receipts(
    receipts: DataFrame, formats: Mapping[str, str] = GATEWAY_FORMATS
) -> DataFrame:
    """Return ``log_id`` and ``arrival`` for receipts with a log ID and a parseable timestamp."""
    arrival = parse_timestamp_utc(col("received_at"), list(formats.values()))
    receipts_with_id = receipts.filter("log_id IS NOT NULL")
    return drop_invalid_time(receipts_with_id, "arrival", arrival).select(
        "log_id", "arrival"
    )


def day_end(day: Column) -> Column:
    """Return the UTC midnight that ends ``day``, in epoch microseconds."""
    return (unix_date(day).cast("long") + 1) * (SECONDS_PER_DAY * 1_000_000)


def compute_arrival_delays(
    requests: DataFrame, receipts: DataFrame, final_share: float = 0.99
) -> DataFrame:
    """Compute exact arrival delay quantiles and completion times per request day.

    Requests are deduplicated and matched to their earliest receipt from `get_valid_receipts`.
    ``final_at`` is the time by which ``final_share`` of the requests with a receipt had arrived,
    or the end of the day if that is later.
    """
    arrivals = receipts.groupBy("log_id").agg(
        unix_micros(F.min("arrival")).alias("arrival")
    )
    joined = (
        requests.select("log_id", "logged_at")
        .distinct()
        .join(arrivals, "log_id", "left")
    )
    measures = joined.select(
        utc_day(col("logged_at")).alias("day"),
        "arrival",
        expr("arrival - unix_micros(logged_at) AS delay"),
    ).unpivot("day", ["arrival", "delay"], "measure", "micros")

    numerator, denominator = Fraction(str(final_share)).as_integer_ratio()
    end_of_day = day_end(col("day"))
    metrics = struct(
        F.max("row_count").alias("requests"),
        F.max("value_count").alias("timed"),
        quantile(0.5).alias("median"),
        quantile(0.99).alias("p99"),
        F.max("value").alias("last"),
        F.sum(when(col("value") >= end_of_day, col("frequency")).otherwise(0)).alias(
            "late"
        ),
        value_at_rank(f"(value_count * {numerator} - 1) DIV {denominator}").alias(
            "enough"
        ),
    )
    daily_metrics = (
        rank_values(measures, "micros", ["day", "measure"])
        .groupBy("day", "measure")
        .agg(metrics.alias("figures"))
        .groupBy("day")
        .pivot("measure", ["arrival", "delay"])
        .agg(first("figures"))
    )
    final_micros = when(
        col("arrival.timed") > 0, greatest("arrival.enough", end_of_day)
    )
    return daily_metrics.withColumn("final", final_micros).selectExpr(
        "day",
        "delay.requests AS request_count",
        "delay.timed AS timed_count",
        "double(delay.median) / 1e6 AS median_delay_s",
        "double(delay.p99) / 1e6 AS p99_delay_s",
        "delay.last / 1e6 AS max_delay_s",
        "arrival.late AS late_count",
        "timestamp_micros(final) AS final_at",
        "timestamp_micros(arrival.last) AS complete_at",
    )
