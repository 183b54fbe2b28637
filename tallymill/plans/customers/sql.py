"""DuckDB SQL equivalents of the customer jobs, run against views named after the tables."""

import string

from tallymill.functions.sql import WHITESPACE_PATTERN, round_money, trim_whitespace

_AMOUNT = "quantity * unit_price::DECIMAL(38, 6)"
_SALES = f"coalesce(sum({_AMOUNT}), 0)"
_CUSTOMER_JOIN_CONDITION = "line.customer_id IS NOT DISTINCT FROM listed.customer_id"

JOINED_LINES = f"""
SELECT line.*, listed.* EXCLUDE (customer_id)
FROM order_lines line LEFT JOIN customer_master listed ON {_CUSTOMER_JOIN_CONDITION}
"""

CURRENT_CUSTOMERS = """
SELECT * FROM customer_master QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
"""

SEGMENT_SALES = f"""
WITH joined AS ({JOINED_LINES}), kinds AS (
    SELECT 'inner' AS join_kind, * FROM joined WHERE segment IS NOT NULL
    UNION ALL SELECT 'left', * REPLACE (coalesce(segment, 'Unknown') AS segment) FROM joined
)
SELECT join_kind, segment,
    row_number() OVER (PARTITION BY join_kind ORDER BY {_SALES} DESC, segment) - 1 AS position,
    {round_money(_SALES)} AS total_sales, count(order_id) AS order_count,
    {round_money(f"sum({_AMOUNT})::DOUBLE / count({_AMOUNT})")} AS avg_order_amount,
    count(DISTINCT customer_id) AS unique_customers
FROM kinds GROUP BY join_kind, segment
"""

CUSTOMER_JOIN_AUDIT = f"""
SELECT (SELECT count(*) FROM customer_master) AS customers_count,
    (SELECT count(*) FROM order_lines) AS orders_count, count(row_no) AS inner_join_rows,
    count(*) AS left_join_rows, count(*) FILTER (customer_name IS NULL) AS orphan_order_count
FROM ({JOINED_LINES})
"""

ORPHAN_ORDERS = f"""
SELECT order_id, order_date, customer_id, product, {round_money(_AMOUNT)} AS line_total
FROM ({JOINED_LINES}) WHERE customer_name IS NULL
"""

_SEGMENT_PRODUCTS = f"""(
    SELECT segment, product, {_SALES} AS sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM ({JOINED_LINES}) WHERE segment IS NOT NULL AND product IS NOT NULL GROUP BY ALL
)"""

SEGMENT_PRODUCT_SALES = f"""
SELECT segment, product, sales::DOUBLE AS total_sales, total_quantity FROM {_SEGMENT_PRODUCTS}
"""

TOP_PRODUCT_PER_SEGMENT = f"""
SELECT segment, row_number() OVER (ORDER BY sales DESC, segment) - 1 AS position, product,
    {round_money("sales")} AS total_sales, total_quantity
FROM (SELECT DISTINCT ON (segment) * FROM {_SEGMENT_PRODUCTS} ORDER BY sales DESC, product)
"""

ORDERS_WITHOUT_CUSTOMER = f"""
SELECT * FROM order_lines line ANTI JOIN customer_master listed ON {_CUSTOMER_JOIN_CONDITION}
"""

ORDERS_WITH_LATEST_CUSTOMER = f"""
SELECT order_id, order_date, line.customer_id, product, ({_AMOUNT})::DOUBLE AS line_total,
    row_no IS NOT NULL AS is_matched, customer_name, coalesce(segment, 'Unknown') AS segment, region
FROM order_lines line LEFT JOIN ({CURRENT_CUSTOMERS}) listed ON {_CUSTOMER_JOIN_CONDITION}
"""

_LOWER = repr(string.ascii_lowercase)
_UPPER = repr(string.ascii_uppercase)
_NORMALIZED_CUSTOMER_ID = (
    f"translate({trim_whitespace('customer_id')}, {_LOWER}, {_UPPER})"
)

UNMATCHED_CUSTOMER_IDS = f"""
WITH unknown AS (
    SELECT customer_id, count(*) AS line_count, {_SALES}::DOUBLE AS total_sales, {_NORMALIZED_CUSTOMER_ID} AS key
    FROM ({ORDERS_WITHOUT_CUSTOMER}) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * EXCLUDE (key),
    (SELECT min(customer_id) FROM customer_master WHERE {_NORMALIZED_CUSTOMER_ID} = key AND key <> '') suggested_id
FROM unknown
"""

CUSTOMER_MASTER_CONFLICTS = f"""
WITH listed AS (
    SELECT customer_id, count(*) AS master_rows, count(DISTINCT customer_name) AS name_count,
        count(DISTINCT segment) AS segment_count
    FROM customer_master GROUP BY customer_id HAVING master_rows > 1
)
SELECT listed.*, count(present) AS line_count, count(present) * (master_rows - 1) extra_join_rows,
    ((master_rows - 1) * {_SALES})::DOUBLE AS overstated_sales
FROM listed LEFT JOIN (SELECT *, true AS present FROM order_lines) line ON {_CUSTOMER_JOIN_CONDITION}
GROUP BY listed.customer_id, master_rows, name_count, segment_count
"""

ORDER_SEGMENT_MISMATCHES = f"""
SELECT order_id, customer_id, customer_segment, segment AS master_segment,
    if(row_no IS NULL, 'unlisted', if(segment IS NULL, 'no_segment', 'different')) AS finding,
    order_amount
FROM sales_orders LEFT JOIN ({CURRENT_CUSTOMERS}) USING (customer_id)
WHERE segment IS DISTINCT FROM customer_segment
"""

CUSTOMERS_WITHOUT_ORDERS = f"""
SELECT customer_id, customer_name, segment, region FROM ({CURRENT_CUSTOMERS})
ANTI JOIN order_lines USING (customer_id) ANTI JOIN sales_orders USING (customer_id)
WHERE customer_id IS NOT NULL
"""

CUSTOMER_DUPLICATE_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT row_no, customer_id, nullif(translate(
        regexp_replace({trim_whitespace("customer_name")}, '{WHITESPACE_PATTERN}+', ' ', 'g'), {_UPPER}, {_LOWER}
    ), '') AS name
    FROM customer_master
), links AS (
    SELECT a.row_no AS here, b.row_no AS there FROM named a JOIN named b USING (customer_id)
    UNION SELECT a.row_no, b.row_no FROM named a JOIN named b USING (name)
), reached(row_no, other) AS (
    SELECT row_no, row_no FROM named
    UNION SELECT row_no, there FROM reached JOIN links ON here = other
)
SELECT row_no, customer_id, group_row_no, count(*) OVER firm AS group_rows,
    count(DISTINCT customer_id) OVER firm AS group_ids
FROM named JOIN (SELECT row_no, min(other) AS group_row_no FROM reached GROUP BY ALL) USING (row_no)
WINDOW firm AS (PARTITION BY group_row_no)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT order_id, product, count(*) OVER (PARTITION BY product) AS orders FROM order_lines
    WHERE order_id IS NOT NULL AND product IS NOT NULL GROUP BY order_id, product
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3
"""

ORDER_LINES_SORTED_EXPORT = f"""
SELECT row_number() OVER (
        ORDER BY order_date, order_id, customer_id, product, quantity, unit_price
    ) - 1 AS position, *, ({_AMOUNT})::DOUBLE AS line_total
FROM order_lines
"""

APPROX_HEAVY_KEYS = """
SELECT column_name, key_value, count(*) AS line_count,
    (SELECT count(*) FROM order_lines) AS total_lines
FROM (UNPIVOT order_lines ON customer_id, product INTO NAME column_name VALUE key_value)
GROUP BY column_name, key_value HAVING 200 * count(*) >= (SELECT count(*) FROM order_lines)
"""

REPEATED_ORDER_LINES = f"""
SELECT *, count(*) AS copies, coalesce(sum({_AMOUNT}) - max({_AMOUNT}), 0)::DOUBLE overstated_sales
FROM order_lines WHERE order_id IS NOT NULL GROUP BY ALL HAVING copies > 1
"""
