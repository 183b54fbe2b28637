"""DuckDB reference queries for the order jobs, run against views named after the source tables."""

from tallymill.functions.sql import round_money
from tallymill.schemas import SALES_ORDERS


def _ranked_section_sql(section: str, column: str) -> str:
    return f"""
    SELECT '{section}', {column}, row_number() OVER (ORDER BY sum(order_amount) DESC, {column}) - 1,
        sum(order_amount)::DOUBLE, count(*), {round_money("sum(order_amount)::DOUBLE / count(*)")}
    FROM sales_orders GROUP BY {column}"""


ORDER_SECTIONS = f"""
SELECT 'daily_sales' AS section, order_date::VARCHAR AS label,
    row_number() OVER (ORDER BY order_date) - 1 AS position,
    sum(order_amount)::DOUBLE AS total_sales, NULL AS order_count, NULL AS avg_order_amount
FROM sales_orders GROUP BY order_date
UNION ALL {_ranked_section_sql("segment_sales", "customer_segment")}
UNION ALL {_ranked_section_sql("payment_method_sales", "payment_method")}
"""

DATABASE_ORDER_SUMMARY = """
SELECT count(*) AS total_rows, min(order_date)::VARCHAR AS date_range_start,
    max(order_date)::VARCHAR AS date_range_end, sum(order_amount)::DOUBLE AS total_revenue,
    count(*) FILTER (order_amount >= 500) AS high_value_order_count
FROM sales_orders
"""

HIGH_VALUE_ORDERS = """
SELECT order_id, row_number() OVER (ORDER BY order_amount DESC, order_id) - 1 AS position,
    order_date::VARCHAR AS order_date, customer_segment AS segment, payment_method,
    order_amount::DOUBLE AS order_amount
FROM sales_orders WHERE order_amount >= 500
"""

MONTHLY_CONTROL_TOTALS = """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS order_count,
    min(order_id) AS first_order_id, max(order_id) AS last_order_id,
    sum(order_amount)::DECIMAL(20, 2) AS total_amount
FROM sales_orders GROUP BY ALL
"""

LATEST_VALID_ORDERS = """
SELECT DISTINCT ON (order_id) * EXCLUDE (feed_seq, order_amount),
    order_amount::DECIMAL(10, 2) AS order_amount, feed_seq
FROM sales_order_feed WHERE COLUMNS(*) IS NOT NULL AND abs(order_amount) < 100000000
ORDER BY feed_seq DESC
"""

ORDER_TABLE_UPSERT = f"""
WITH newest AS ({LATEST_VALID_ORDERS})
SELECT * FROM newest UNION ALL SELECT *, NULL FROM sales_orders ANTI JOIN newest USING (order_id)
"""

DAILY_SALES_RESTATEMENT = f"""
WITH final AS ({ORDER_TABLE_UPSERT}), sides AS (
    SELECT order_date, old.order_amount AS was, new.order_amount AS now,
        order_id IN (SELECT order_id FROM sales_orders) AS existed
    FROM sales_orders old FULL JOIN final new USING (order_id, order_date)
), days AS (
    SELECT order_date, sum(was) AS sales_before, sum(now) FILTER (NOT existed) AS new_sales,
        sum(now - was) AS corrected_sales,
        sum(now) FILTER (existed AND was IS NULL) AS moved_in_sales,
        sum(was) FILTER (now IS NULL) AS moved_out_sales, sum(now) AS sales_after,
        count(*) FILTER (was IS DISTINCT FROM now) AS changed_orders
    FROM sides GROUP BY order_date
)
SELECT order_date, coalesce(COLUMNS('sales'), 0)::DECIMAL(20, 2), changed_orders FROM days
"""

ORDER_FEED_REJECTS = """
WITH cells AS (SELECT COLUMNS(*)::VARCHAR, order_id AS id FROM sales_order_feed)
SELECT feed_seq::BIGINT AS feed_seq, column_name, 'null' AS reason, id AS order_id
FROM cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (feed_seq, id))))
WHERE cell IS NULL
UNION
SELECT feed_seq, 'order_amount', 'out_of_range', order_id
FROM sales_order_feed WHERE abs(order_amount) >= 100000000
"""

_CHANGED_COLUMNS = ", ".join(
    f"if({c} <> lag({c}) OVER history, '{c}', NULL)" for c in SALES_ORDERS.names
)

ORDER_CHANGE_HISTORY = f"""
WITH versions AS (
    SELECT * FROM sales_order_feed WHERE COLUMNS(*) IS NOT NULL AND abs(order_amount) < 100000000
    UNION SELECT NULL, * FROM sales_orders
)
SELECT feed_seq, order_id, count(feed_seq) OVER history AS version,
    if(row_number() OVER history = 1, NULL, concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns,
    (order_amount - lag(order_amount, 1, 0) OVER history)::DOUBLE AS amount_change,
    lead(feed_seq) OVER history IS NULL AS is_current
FROM versions WINDOW history AS (PARTITION BY order_id ORDER BY feed_seq NULLS FIRST)
QUALIFY feed_seq IS NOT NULL
"""

PAYMENT_MIX_GROWTH = """
WITH totals AS (
    SELECT date_trunc('month', order_date) AS start, region, payment_method,
        count(*) AS order_count, sum(order_amount) AS sales
    FROM sales_orders GROUP BY ALL
), earlier AS (
    SELECT start + INTERVAL 1 MONTH AS start, region, payment_method, sales AS previous FROM totals
)
SELECT strftime(start, '%Y-%m') AS order_month, region, payment_method, order_count,
    sales::DOUBLE AS total_sales,
    sales / nullif(sum(sales) OVER (PARTITION BY start, region), 0) AS revenue_share,
    (sales - previous) / nullif(previous, 0) AS growth
FROM totals LEFT JOIN earlier USING (start, region, payment_method)
"""

CUSTOMER_ACTIVITY = """
SELECT customer_id,
    ((SELECT max(order_date) FROM sales_orders) - max(order_date))::INT AS recency_days,
    count(*) AS order_count, sum(order_amount)::DOUBLE AS total_sales
FROM sales_orders GROUP BY customer_id
"""


def _quintile_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_VALUE_SCORES = f"""
SELECT *, {_quintile_score_sql("recency_days DESC")} AS recency_score,
    {_quintile_score_sql("order_count")} AS frequency_score, {_quintile_score_sql("total_sales")} AS spending_score
FROM ({CUSTOMER_ACTIVITY})
"""

CUSTOMER_COHORT_RETENTION = """
WITH members AS (
    SELECT customer_id, date_trunc('month', min(order_date)) AS cohort
    FROM sales_orders GROUP BY customer_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(order_amount)::DOUBLE AS total_sales
FROM sales_orders JOIN members USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
"""

EXACT_UNIQUE_CUSTOMERS = """
SELECT ['month_segment', 'month', 'segment', 'all'][grouping(order_month, segment) + 1] AS level,
    order_month, segment, count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT strftime(order_date, '%Y-%m') AS order_month, customer_segment AS segment, customer_id
    FROM sales_orders
)
GROUP BY CUBE (order_month, segment)
"""
