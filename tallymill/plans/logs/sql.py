"""DuckDB reference queries for the log jobs, run against views named after the source tables."""

from tallymill.functions.sql import (
    iqr_bounds,
    is_blank,
    round_money,
    number,
    quantile,
    time,
    trim_whitespace,
)
from tallymill.plans.logs.latency import PERMILLES
from tallymill.plans.logs.queries import FLATTENED_PATHS
from tallymill.schemas import LOG_FIELDS


def _json_text_sql(path: str) -> str:
    value = f"if(json_type(doc, '$.{path}') = 'OBJECT', NULL, doc ->> '$.{path}')"
    return f"{value} AS {path.replace('.', '_')}"


_DOCUMENTS = f"""(
    SELECT *, if(json_valid({trim_whitespace("line")}), {trim_whitespace("line")}, NULL)::JSON AS doc
    FROM api_log_lines
)"""
_RECORDS = f"""(
    SELECT line_id, doc, {", ".join(map(_json_text_sql, LOG_FIELDS))}
    FROM {_DOCUMENTS} WHERE json_type(doc) = 'OBJECT'
)"""


def _requests(relation: str, key_column: str) -> str:
    return f"""
    SELECT {key_column}, {time("timestamp")} AS logged_at, logged_at::DATE AS day,
        {is_blank("endpoint")} AS no_endpoint, {is_blank("method")} AS no_method,
        {number("status")} IS NULL AS no_status,
        if(no_endpoint, '/unknown', endpoint) AS endpoint, if(no_method, 'UNKNOWN', method) method,
        coalesce({number("status")}, 0) AS status, {number("response_time_ms")} AS latency
    FROM {relation} WHERE logged_at IS NOT NULL"""


REQUESTS_IN_LINES = _requests(_RECORDS, "line_id")
COLLECTED_REQUESTS = _requests("api_logs", "log_id")


def _flagged_requests_sql(requests_sql: str, group_expr: str) -> str:
    return f"""
    WITH requests AS (SELECT *, {group_expr} AS run FROM ({requests_sql})), filled AS (
        SELECT *, coalesce(latency, median_ms) AS ms FROM requests
        JOIN (SELECT run, {quantile("latency", 0.5)} AS median_ms FROM requests GROUP BY run)
        USING (run)
    )
    SELECT *, (ms < 0) IS TRUE OR (status <> 0 AND (status < 100 OR status > 599)) AS is_anomaly,
        (ms < lower_bound OR ms > upper_bound) IS TRUE AS is_outlier
    FROM filled JOIN (SELECT run, {iqr_bounds("ms")} FROM filled GROUP BY run) USING (run)"""


_COUNTS = """count(*) AS total_records, count(*) - count(latency) AS filled_response_time_count,
    count(*) FILTER (no_status) AS filled_status_count,
    count(*) FILTER (no_endpoint) AS filled_endpoint_count,
    count(*) FILTER (no_method) AS filled_method_count,
    count(*) FILTER (is_anomaly) AS anomaly_count, count(*) FILTER (is_outlier) AS outlier_count"""

READ_API_LOG_LINES = f"""
SELECT line_id, {time("timestamp")} AS logged_at, endpoint, method, {number("status")} AS status,
    {number("response_time_ms")} AS response_time_ms
FROM {_RECORDS}
"""

FLATTEN_LOG_RECORDS = f"""
SELECT line_id, {", ".join(map(_json_text_sql, FLATTENED_PATHS))} FROM {_RECORDS}
"""

LOG_SCHEMA_DRIFT = f"""
WITH RECURSIVE nodes AS (
    SELECT line_id, {time("timestamp")}::DATE AS day, NULL::VARCHAR AS key_path, doc FROM {_RECORDS}
    UNION ALL
    SELECT line_id, day, concat_ws('.', key_path, key), doc -> ('$."' || key || '"')
    FROM (SELECT *, unnest(json_keys(doc)) AS key FROM nodes WHERE json_type(doc) = 'OBJECT')
)
SELECT key_path,
    CASE WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(replace(json_type(doc), 'VARCHAR', 'string')) END AS value_type,
    count(DISTINCT line_id) AS record_count, min(day) AS first_day, max(day) AS last_day
FROM nodes WHERE key_path IS NOT NULL GROUP BY ALL
"""

CLEANED_LOGS = f"""
SELECT strftime(logged_at, '%Y-%m-%dT%H:%M:%SZ') AS timestamp, endpoint, method,
    trunc(status)::BIGINT AS status, {round_money("ms")} AS response_time_ms, is_anomaly, is_outlier
FROM ({_flagged_requests_sql(REQUESTS_IN_LINES, "0")})
"""

API_LOG_QUALITY_SUMMARY = f"""
SELECT {_COUNTS}, {round_money("max(lower_bound)")} lower_bound, {round_money("max(upper_bound)")} upper_bound
FROM ({_flagged_requests_sql(REQUESTS_IN_LINES, "0")})
"""

API_LOG_FLAGGED_REQUESTS = f"""
WITH cleaned AS ({CLEANED_LOGS})
SELECT 'anomalies' AS section, * FROM cleaned WHERE is_anomaly
UNION ALL SELECT 'outliers', * FROM cleaned WHERE is_outlier
"""

API_LOG_QUARANTINE = f"""
SELECT line_id, file_name,
    CASE WHEN doc IS NULL THEN 'malformed_json' WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
        ELSE 'bad_timestamp' END AS reason,
    line
FROM {_DOCUMENTS} ANTI JOIN ({REQUESTS_IN_LINES}) USING (line_id) WHERE NOT {is_blank("line")}
"""

DAILY_LOG_QUALITY = f"""
SELECT day, {_COUNTS}, median_ms, lower_bound, upper_bound
FROM ({_flagged_requests_sql(COLLECTED_REQUESTS, "day")}) GROUP BY ALL
"""

LATENCY_EXACT_QUANTILES = f"""
SELECT unnest({list(PERMILLES)}) AS permille, count(latency) AS value_count,
    unnest([{", ".join(quantile("latency", p / 1000) for p in PERMILLES)}]) AS latency_ms
FROM ({COLLECTED_REQUESTS})
"""

LATENCY_FENCES_UNTIL_STABLE = f"""
WITH RECURSIVE remaining(round_no, latency) AS (
    SELECT 1, latency FROM ({COLLECTED_REQUESTS}) WHERE latency IS NOT NULL
    UNION ALL
    SELECT round_no + 1, unnest([x FOR x IN latencies IF x BETWEEN lower_bound AND upper_bound])
    FROM (SELECT round_no, list(latency) latencies, {iqr_bounds("latency")} FROM remaining GROUP BY 1)
    WHERE list_min(latencies) < lower_bound OR list_max(latencies) > upper_bound
)
SELECT round_no, value_count, lower_bound, upper_bound,
    value_count - lead(value_count, 1, value_count) OVER (ORDER BY round_no) AS removed_count
FROM (SELECT round_no, count(*) AS value_count, {iqr_bounds("latency")} FROM remaining GROUP BY 1)
"""

ENDPOINT_HEALTH = f"""
SELECT endpoint, method, count(*) AS request_count,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    server_errors / request_count AS error_rate, count(latency) AS latency_count,
    {quantile("latency", 0.5)} AS median_ms, {quantile("latency", 0.95)} AS p95_ms,
    {quantile("latency", 0.99)} AS p99_ms
FROM ({COLLECTED_REQUESTS}) GROUP BY endpoint, method
"""

ENDPOINT_LATENCY_OUTLIERS = f"""
WITH requests AS ({COLLECTED_REQUESTS})
SELECT log_id, endpoint, latency AS response_time_ms, lower_bound, upper_bound FROM requests
JOIN (SELECT endpoint, {iqr_bounds("latency")} FROM requests GROUP BY endpoint) USING (endpoint)
WHERE latency < lower_bound OR latency > upper_bound
"""

ENDPOINT_WEEKLY_LATENCY_CHANGE = f"""
WITH weeks AS (
    SELECT endpoint, date_trunc('week', day)::DATE AS week_start, count(*) AS latency_count,
        median(latency) AS median_ms
    FROM ({COLLECTED_REQUESTS}) WHERE latency IS NOT NULL GROUP BY ALL
)
SELECT weeks.*, earlier.median_ms AS previous_median_ms,
    if(earlier.median_ms > 0, weeks.median_ms / earlier.median_ms, NULL) AS change_ratio
FROM weeks LEFT JOIN weeks earlier
    ON earlier.endpoint = weeks.endpoint AND earlier.week_start + 7 = weeks.week_start
"""

_REVENUE = "SELECT coalesce(sum(order_amount), 0)::DOUBLE FROM sales_orders"

DAILY_ERRORS_AND_REVENUE = f"""
SELECT *, server_errors / request_count AS error_rate,
    (SELECT count(*) FROM sales_orders WHERE order_date = day) AS order_count,
    ({_REVENUE} WHERE order_date = day) AS revenue,
    ({_REVENUE} WHERE order_date = day - 7) AS revenue_week_before
FROM (
    SELECT day, count(*) AS request_count,
        count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
    FROM ({COLLECTED_REQUESTS}) GROUP BY day
)
"""


def _parse_timestamp_sql(regex_template: str, time_format: str) -> str:
    local_time_sql = (
        f"try_strptime(regexp_replace(text, ' [+-][0-9]{{4}}$', ''), '{time_format}')"
    )
    return f"if(regexp_full_match(text, '{regex_template.replace('0', '[0-9]')}'), {local_time_sql}, NULL)"


_RECEIPTS = f"""(
    SELECT *, {time("received_at")} AS iso,
        {_parse_timestamp_sql("00/[A-Za-z]{3}/0000:00:00:00 [+-]0000", "%d/%b/%Y:%H:%M:%S")}
            - to_minutes(try_cast(text[-5:-3] AS INT) * 60 + try_cast(text[-5] || text[-2:] AS INT))
            AS access_log,
        {_parse_timestamp_sql("0000/00/00 00:00:00", "%Y/%m/%d %H:%M:%S")} AS slashed,
        {_parse_timestamp_sql("00/00/0000 00:00:00 [AaPp][Mm]", "%m/%d/%Y %I:%M:%S %p")} AS twelve_hour,
        coalesce(iso, access_log, slashed, twelve_hour) AS received_utc
    FROM (SELECT *, {trim_whitespace("received_at")} AS text FROM api_log_receipts)
)"""

READ_LOG_TIME_FORMATS = f"""
SELECT receipt_id, gateway,
    CASE WHEN iso IS NOT NULL THEN 'iso' WHEN access_log IS NOT NULL THEN 'access_log'
        WHEN slashed IS NOT NULL THEN 'slashed' WHEN twelve_hour IS NOT NULL THEN 'twelve_hour'
        WHEN text <> '' THEN 'unreadable' ELSE 'missing' END AS time_format,
    received_utc
FROM {_RECEIPTS}
"""

REQUEST_ARRIVALS = f"""
SELECT *, (day + 1)::TIMESTAMP AS day_end FROM (SELECT DISTINCT * FROM ({COLLECTED_REQUESTS}))
LEFT JOIN (SELECT log_id, min(received_utc) AS arrival FROM {_RECEIPTS} GROUP BY log_id)
USING (log_id)
"""

LOG_ARRIVAL_DELAYS = f"""
SELECT day, count(*) AS request_count, count(arrival) AS timed_count,
    {quantile("delay", 0.5)} / 1e6 AS median_delay_s,
    {quantile("delay", 0.99)} / 1e6 AS p99_delay_s,
    max(delay) / 1e6 AS max_delay_s, count(*) FILTER (arrival >= day_end) AS late_count,
    list_sort(list(greatest(arrival, day_end)) FILTER (arrival IS NOT NULL))[
        (99 * count(arrival) + 99) // 100
    ] AS final_at,
    max(arrival) AS complete_at
FROM (
    SELECT *, (epoch_us(arrival) - epoch_us(logged_at))::DOUBLE AS delay FROM ({REQUEST_ARRIVALS})
)
GROUP BY day
"""
