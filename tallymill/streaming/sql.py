"""DuckDB reference SQL for the streaming jobs' final results, over views named after the tables."""

from tallymill.functions.sql import iqr_bounds
from tallymill.plans.customers.sql import JOINED_LINES
from tallymill.plans.logs.sql import (
    COLLECTED_REQUESTS,
    REQUEST_ARRIVALS,
    REQUESTS_IN_LINES,
)
from tallymill.plans.orders.sql import ORDER_TABLE_UPSERT

STREAM_API_LOG_INGEST = f"""
SELECT line_id, logged_at, day, endpoint, method, trunc(status)::BIGINT AS status,
    latency AS response_time_ms,
    (latency < 0) IS TRUE OR (status <> 0 AND (status < 100 OR status > 599)) AS is_anomaly
FROM ({REQUESTS_IN_LINES})
"""

STREAM_LOG_DEDUP = "SELECT DISTINCT * FROM api_logs"

STREAM_ENDPOINT_WINDOWS = f"""
SELECT endpoint, date_trunc('hour', logged_at) AS hour_start, count(*) AS request_count,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, count(latency) AS latency_count,
    (sum(exact)::DOUBLE + sum(latency - exact)) / count(latency) AS mean_ms, max(latency) AS max_ms
FROM (SELECT *, coalesce(try_cast(latency AS DECIMAL(18, 6)), 0) exact FROM ({COLLECTED_REQUESTS}))
GROUP BY ALL
"""

STREAM_LATENCY_ALERTS = f"""
WITH stored AS (SELECT * FROM ({COLLECTED_REQUESTS}) WHERE latency IS NOT NULL),
own AS (SELECT endpoint, {iqr_bounds("latency")} FROM stored GROUP BY endpoint),
overall AS (SELECT {iqr_bounds("latency")} FROM stored)
SELECT * FROM (
    SELECT line_id, logged_at, endpoint, latency AS response_time_ms,
        coalesce(own.upper_bound, (SELECT upper_bound FROM overall)) AS upper_bound,
        if(own.upper_bound IS NULL, 'overall', 'endpoint') AS baseline
    FROM ({REQUESTS_IN_LINES}) LEFT JOIN own USING (endpoint)
)
WHERE response_time_ms > upper_bound
"""

STREAM_ERROR_BURSTS = f"""
WITH errors AS (
    SELECT endpoint, logged_at,
        logged_at > lag(logged_at) OVER (PARTITION BY endpoint ORDER BY logged_at)
            + INTERVAL 300 SECONDS AS is_start
    FROM ({COLLECTED_REQUESTS}) WHERE status BETWEEN 500 AND 599
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY endpoint ORDER BY logged_at) AS burst
    FROM errors
)
SELECT endpoint, min(logged_at) AS first_error_at, max(logged_at) AS last_error_at,
    count(*) AS error_count
FROM numbered GROUP BY endpoint, burst HAVING count(*) >= 3
"""

STREAM_DAILY_SALES = """
SELECT date, category, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(quantity * price::DECIMAL(38, 6)), 0)::DOUBLE AS sales
FROM sales_records WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY date, category
"""

STREAM_SEGMENT_SALES = f"""
SELECT coalesce(segment, 'Unknown') AS segment,
    coalesce(sum(quantity * unit_price::DECIMAL(38, 6)), 0)::DOUBLE AS total_sales,
    count(order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (customer_name IS NULL) AS orphan_count
FROM ({JOINED_LINES}) GROUP BY 1
"""

STREAM_ORDER_UPSERT = f"""
SELECT order_date, count(*) AS order_count, sum(order_amount)::DOUBLE AS sales,
    count(*) FILTER (order_amount >= 500) AS high_value_order_count
FROM ({ORDER_TABLE_UPSERT}) GROUP BY order_date
"""

STREAM_LOG_DAY_CLOSE = f"""
SELECT day,
    CASE WHEN arrival IS NULL THEN 'unconfirmed'
        WHEN arrival < day_end + INTERVAL 6 HOUR THEN 'on_time' ELSE 'late' END AS state,
    count(*) AS request_count, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    fsum(latency) / count(latency) AS mean_ms
FROM ({REQUEST_ARRIVALS}) GROUP BY ALL
"""
