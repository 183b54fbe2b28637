"""DuckDB SQL equivalents of the repair jobs, run against views named after the source tables."""

from tallymill.functions.sql import (
    is_blank,
    is_missing_marker,
    round_money,
    number,
    quantile,
    time,
    trim_whitespace,
)
from tallymill.plans.customers.sql import CURRENT_CUSTOMERS
from tallymill.schemas import ORDER_COLUMNS


def _text(column: str) -> str:
    return f"if({column} IS NULL OR {is_missing_marker(column)}, '', {trim_whitespace(column)})"


_PARSED = f"""
WITH parsed AS (
    SELECT *,
        if(
            regexp_full_match({trim_whitespace("order_date")}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'),
            try_strptime({trim_whitespace("order_date")}, '%Y/%m/%d'),
            {time("order_date")}
        )::DATE AS day,
        if({number("quantity")} > 0, {number("quantity")}, NULL) AS units,
        if({number("unit_price")} >= 0, {number("unit_price")}, NULL) AS price
    FROM raw_orders
), fills AS (
    SELECT coalesce({quantile("units", 0.5)}, 1) AS units_fill,
        coalesce({quantile("price", 0.5)}, 0) AS price_fill
    FROM parsed WHERE day IS NOT NULL
), kept AS (
    SELECT *, (SELECT units_fill FROM fills) AS units_fill,
        (SELECT price_fill FROM fills) AS price_fill
    FROM parsed WHERE day IS NOT NULL
), cleaned AS (
    SELECT {_text("order_id")} AS order_id, day::VARCHAR AS order_date,
        coalesce(nullif({_text("customer_id")}, ''), 'UNKNOWN_CUSTOMER') AS customer_id,
        {_text("product")} AS product,
        round_even(coalesce(units, units_fill), 0)::BIGINT AS quantity,
        coalesce(price, price_fill) AS unit_price, strftime(day, '%Y-%m') AS order_month,
        round_even(
            round_even(coalesce(units, units_fill), 0) * coalesce(price, price_fill) * 100, 0
        ) / 100 AS line_total,
        row_no, units IS NULL OR price IS NULL AS is_filled
    FROM kept
)"""

CLEANED_ORDERS = f"{_PARSED} SELECT * EXCLUDE (row_no, is_filled) FROM cleaned"

ORDERS_ETL_SUMMARY = f"""{_PARSED}
SELECT count(*) AS input_records, count(*) - count(day) AS dropped_invalid_order_date_count,
    count(day) AS transformed_records,
    count(day) FILTER ({_text("customer_id")} = '') AS filled_customer_id_count,
    count(day) FILTER (units IS NULL) AS filled_quantity_count,
    count(day) FILTER (price IS NULL) AS filled_unit_price_count,
    (SELECT {round_money("units_fill")} FROM fills) AS quantity_fill_value,
    (SELECT {round_money("price_fill")} FROM fills) AS unit_price_fill_value,
    count(day) AS loaded_records,
    (SELECT coalesce(sum(line_total::DECIMAL(38, 2)), 0)::DOUBLE FROM cleaned) AS total_sales
FROM parsed
"""

ORDERS_ETL_PREVIEW = f"""{_PARSED}
SELECT row_number() OVER (ORDER BY order_date, order_id, row_no) - 1 AS position,
    * EXCLUDE (row_no, is_filled) REPLACE ({round_money("unit_price")} AS unit_price)
FROM cleaned QUALIFY position < 3
"""

ORDER_REPAIR_AUDIT = f"""{_PARSED}, faults AS (
    SELECT row_no, 'order_date' AS column_name, order_date AS raw_value, NULL AS fill_value
    FROM parsed WHERE day IS NULL
    UNION ALL
    SELECT row_no, 'customer_id', customer_id, NULL FROM kept WHERE {_text("customer_id")} = ''
    UNION ALL SELECT row_no, 'quantity', quantity, units_fill FROM kept WHERE units IS NULL
    UNION ALL SELECT row_no, 'unit_price', unit_price, price_fill FROM kept WHERE price IS NULL
)
SELECT row_no, column_name, if(column_name = 'order_date', 'dropped', 'filled') AS action,
    CASE WHEN {is_blank("raw_value")} OR {is_missing_marker("raw_value")} THEN 'missing'
        WHEN fill_value IS NOT NULL AND {number("raw_value")} IS NOT NULL THEN 'out_of_range'
        ELSE 'unreadable' END AS reason,
    raw_value, fill_value
FROM faults
"""


def _column_profile_sql(column: str) -> str:
    return f"""(
    WITH cells AS (SELECT {column} AS cell, nullif({_text(column)}, '') AS value FROM raw_orders),
    top AS (
        SELECT value, count(*) AS n FROM cells WHERE value IS NOT NULL
        GROUP BY value ORDER BY n DESC, value LIMIT 1
    )
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count(value) missing_count,
        count(*) FILTER (cell <> value) AS padded_count, count(DISTINCT value) AS distinct_count,
        max(length(value)) AS max_length, (SELECT value FROM top) AS top_value,
        coalesce((SELECT n FROM top), 0) AS top_count
    FROM cells)"""


RAW_ORDERS_PROFILE = " UNION ALL ".join(map(_column_profile_sql, ORDER_COLUMNS))

ORDERS_LATEST_VERSION = f"""
SELECT * EXCLUDE (id), count(*) OVER versions AS version_count
FROM (SELECT *, {_text("order_id")} AS id FROM raw_orders)
WINDOW versions AS (PARTITION BY id, if(id = '', row_no, 0))
QUALIFY row_no = max(row_no) OVER versions
"""

ORDERS_FILL_BY_PRODUCT_MEDIAN = f"""{_PARSED}, named AS (
    SELECT row_no, {_text("product")} AS product, price, price_fill FROM kept
), medians AS (
    SELECT product, {quantile("price", 0.5)} AS own FROM named WHERE product <> '' GROUP BY product
)
SELECT row_no, product, coalesce(price, own, price_fill) AS unit_price,
    if(price IS NOT NULL, 'given', if(own IS NOT NULL, 'product', 'overall')) AS price_source
FROM named LEFT JOIN medians USING (product)
"""

CLEANED_ORDERS_SEGMENT_SALES = f"""{_PARSED}
SELECT order_month, coalesce(segment, 'Unknown') AS segment, count(*) AS order_count,
    count(DISTINCT customer_id) FILTER (customer_id <> 'UNKNOWN_CUSTOMER') AS unique_customers,
    sum(line_total::DECIMAL(38, 2))::DOUBLE AS total_sales,
    sum(if(is_filled, line_total, 0)::DECIMAL(38, 2))::DOUBLE AS filled_sales
FROM cleaned LEFT JOIN ({CURRENT_CUSTOMERS}) USING (customer_id) GROUP BY 1, 2
"""
