"""Row-level log parsing and validation. The rules are stateless, so streaming jobs use them too."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lower, regexp_replace

from tallymill.functions.numbers import parse_number
from tallymill.functions.text import is_blank, trim_whitespace
from tallymill.functions.times import parse_timestamp_utc
from tallymill.operators.cleaning import drop_invalid_time, fill_invalid, flag_invalid
from tallymill.operators.columns import filter_computed_not_null, with_computed
from tallymill.schemas import LOG_FIELDS
from tallymill.sources.json_lines import classify_json_lines

# Default values for missing fields.
DEFAULTS = {"status": 0, "endpoint": "/unknown", "method": "UNKNOWN"}

# SQL predicates on the parsed status, which may be fractional: 599.5 is not a server error.
IS_CLIENT_ERROR = "status BETWEEN 400 AND 499"
IS_SERVER_ERROR = "status BETWEEN 500 AND 599"
IS_IMPOSSIBLE_STATUS = "status <> 0 AND status NOT BETWEEN 100 AND 599"


def parse_log_records(records: DataFrame) -> DataFrame:
    """Parse string fields without filtering or filling. Rename ``timestamp`` to ``logged_at``."""
    parsed = records.withColumn("timestamp", parse_timestamp_utc(col("timestamp")))
    return _parse_numeric_fields(parsed).withColumnRenamed("timestamp", "logged_at")


def get_valid_requests(
    records: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return typed records with a valid timestamp and defaults for status, endpoint and method.

    Each of those three fields gets a ``<field>_invalid`` flag. Missing latencies stay null.
    ``time_formats`` lists Spark datetime patterns to accept in addition to ISO.
    """
    logged_at = parse_timestamp_utc(col("timestamp"), time_formats)
    return _with_defaults(
        drop_invalid_time(records, "logged_at", logged_at).drop("timestamp")
    )


def get_requests_with_latency(records: DataFrame) -> DataFrame:
    """Return the rows from `get_valid_requests` with a non-null latency."""
    return filter_computed_not_null(get_valid_requests(records), "response_time_ms")


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` like `get_valid_requests`, but keep and label invalid lines.

    ``reason`` is ``malformed_json``, ``not_an_object``, ``bad_timestamp``, or null if valid.
    """
    non_blank = classify_json_lines(lines, LOG_FIELDS).filter("line_kind <> 'blank'")
    parsed = with_computed(non_blank, logged_at=parse_timestamp_utc(col("timestamp")))
    reason = "if(line_kind <> 'record', line_kind, if(logged_at IS NULL, 'bad_timestamp', NULL))"
    return _with_defaults(
        parsed.selectExpr("* EXCEPT (timestamp, line_kind)", f"{reason} reason")
    )


def is_anomaly() -> Column:
    """Return a predicate matching requests with a negative latency or an out-of-range status."""
    return expr(f"coalesce(response_time_ms < 0, false) OR ({IS_IMPOSSIBLE_STATUS})")


def normalize_endpoint(endpoint: Column) -> Column:
    """Trim, lowercase and replace numeric IDs, e.g. `` /Parcel/21`` becomes ``/parcel/:id``."""
    return regexp_replace(lower(trim_whitespace(endpoint)), r"/\d+(?=/|\z)", "/:id")


def _parse_numeric_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {c: parse_number(col(c)) for c in ("status", "response_time_ms")}
    )


def _with_defaults(records: DataFrame) -> DataFrame:
    rules = {
        "status": isnotnull("status"),
        "endpoint": ~is_blank(col("endpoint")),
        "method": ~is_blank(col("method")),
    }
    return fill_invalid(flag_invalid(_parse_numeric_fields(records), rules), DEFAULTS)
