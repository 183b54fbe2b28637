"""DuckDB SQL equivalents of the sales jobs, run against views named after the input tables."""

from tallymill.functions.sql import (
    WHITESPACE_PATTERN,
    day,
    round_money,
    number,
    trim_whitespace,
)

_SALES = "coalesce(sum(quantity * price::DECIMAL(38, 6)), 0)"
_QUANTITY = "coalesce(sum(quantity), 0)::BIGINT"
_MONTH = f"strftime({day('date')}, '%Y-%m')"


def _lossless_cast_sql(expr: str, sql_type: str) -> str:
    value = f"if({number(expr)} IS NULL, NULL, try_cast({expr} AS DECIMAL(38, 18)))"
    return f"if({value} = try_cast({value} AS {sql_type}), try_cast({value} AS {sql_type}), NULL)"


JSON_SALES = f"""
WITH arrays AS (
    SELECT file_id, json_extract(if(json_valid(body), body, 'null'), '$[*]') AS items
    FROM sales_json_files
), items AS (
    SELECT file_id, unnest(items) AS item FROM arrays
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
)
SELECT file_id, item ->> 'date' AS date, item ->> 'product' AS product,
    item ->> 'category' AS category,
    {_lossless_cast_sql("(item ->> 'quantity')", "BIGINT")} AS quantity,
    {_lossless_cast_sql("(item ->> 'price')", "DECIMAL(18, 6)")} AS price
FROM items
"""


def _report_sections_sql(source: str) -> str:
    return f"""
    SELECT section, position, label, {round_money("sales")} AS sales, quantity FROM (
        SELECT 'daily_sales' AS section, date AS label, {_SALES} AS sales, NULL AS quantity,
            row_number() OVER (ORDER BY date) - 1 AS position
        FROM {source} WHERE date IS NOT NULL GROUP BY date
        UNION ALL
        SELECT 'category_sales', category, {_SALES}, NULL,
            row_number() OVER (ORDER BY {_SALES} DESC, category) - 1
        FROM {source} WHERE category IS NOT NULL GROUP BY category
        UNION ALL
        SELECT 'top_products', product, {_SALES}, {_QUANTITY},
            row_number() OVER (ORDER BY {_SALES} DESC, product) - 1 AS position
        FROM {source} WHERE product IS NOT NULL GROUP BY product QUALIFY position < 3
    )"""


SALES_SECTIONS = _report_sections_sql("sales_records")

SALES_KPIS = f"""
SELECT (SELECT count(*) FROM sales_records) AS total_orders,
    sum(sales::DECIMAL(38, 2))::DOUBLE AS total_revenue,
    {round_money("total_revenue / (SELECT count(*) FROM sales_records)")} AS average_order_value,
    first(label ORDER BY sales DESC, label) AS best_sales_day,
    max(sales) AS best_sales_amount
FROM ({SALES_SECTIONS}) WHERE section = 'daily_sales'
"""

SALES_INSIGHTS = f"""
WITH kinds(section, place, kind, opening) AS (
    VALUES ('daily_sales', 0, 'best_day', 'The best day was '),
        ('category_sales', 1, 'top_category', 'The leading category is '),
        ('top_products', 2, 'top_product', 'The leading product is ')
)
SELECT place::BIGINT AS position, kind, label AS subject, sales AS amount,
    rtrim(rtrim(printf('%.2f', sales), '0'), '.') AS amount_text,
    opening || label || ', with sales of ' || amount_text || '.' AS sentence
FROM ({SALES_SECTIONS}) entry JOIN kinds USING (section)
QUALIFY row_number() OVER (PARTITION BY section ORDER BY sales DESC, entry.position) = 1
"""

SALES_CHART_SERIES = f"""
SELECT section AS chart, position, label, sales AS value,
    sales / greatest(1, max(sales) OVER (PARTITION BY section)) AS scaled
FROM ({SALES_SECTIONS})
"""

FORMAT_DIFFERENCES_BY_POSITION = f"""
WITH json_copy AS ({JSON_SALES}), j AS ({_report_sections_sql("json_copy")}), p AS ({SALES_SECTIONS})
SELECT section, position, j.label AS json_label, j.sales AS json_sales, j.quantity AS json_quantity,
    p.label AS parquet_label, p.sales AS parquet_sales, p.quantity AS parquet_quantity
FROM j FULL JOIN p USING (section, position)
WHERE (j.label, j.sales, j.quantity) IS DISTINCT FROM (p.label, p.sales, p.quantity)
"""

EQUIVALENCE_SUMMARY = f"""
SELECT (SELECT count(*) FROM ({JSON_SALES})) AS json_record_count,
    (SELECT count(*) FROM sales_records) AS parquet_record_count,
    count(*) FILTER (section = 'daily_sales') AS daily_differences,
    count(*) FILTER (section = 'category_sales') AS category_differences,
    count(*) FILTER (section = 'top_products') AS product_differences,
    count(*) = 0 AS is_equivalent
FROM ({FORMAT_DIFFERENCES_BY_POSITION})
"""

_JSON_PARQUET_UNION = f"""(
    SELECT true AS is_json, * EXCLUDE (file_id) FROM ({JSON_SALES})
    UNION ALL SELECT false, * FROM sales_records
)"""

FORMAT_DIFFERENCES_BY_KEY = f"""
WITH sides AS (
    SELECT is_json, date, product, count(*) AS lines, {_QUANTITY} AS units, {_SALES} AS sales
    FROM {_JSON_PARQUET_UNION} GROUP BY ALL
)
SELECT date, product,
    sum(if(is_json, lines, 0))::BIGINT AS json_lines,
    sum(if(is_json, 0, lines))::BIGINT AS parquet_lines,
    sum(if(is_json, units, 0))::BIGINT AS json_quantity,
    sum(if(is_json, 0, units))::BIGINT AS parquet_quantity,
    sum(if(is_json, sales, 0))::DOUBLE AS json_sales,
    sum(if(is_json, 0, sales))::DOUBLE AS parquet_sales
FROM sides GROUP BY ALL HAVING count(*) = 1 OR count(DISTINCT (lines, units, sales)) = 2
"""

FORMAT_RECORD_DIFFERENCES = f"""
SELECT date, product, category, quantity, price,
    count(*) FILTER (is_json) AS json_count, count(*) FILTER (NOT is_json) AS parquet_count
FROM {_JSON_PARQUET_UNION} GROUP BY ALL HAVING json_count <> parquet_count
"""

SALES_MONTH_BACKFILL = f"""
SELECT coalesce({_MONTH}, 'undated') AS month, if(is_json, 'json', 'parquet') AS origin,
    count(*) AS line_count, {_QUANTITY} AS quantity, {_SALES}::DOUBLE AS sales
FROM {_JSON_PARQUET_UNION} WHERE is_json = (month BETWEEN '2025-07' AND '2026-01') GROUP BY ALL
"""

PRODUCT_SALES_RANKING = f"""
WITH totals AS (
    SELECT product, {_SALES} AS exact, {_QUANTITY} AS quantity
    FROM sales_records WHERE product IS NOT NULL GROUP BY product
)
SELECT product, row_number() OVER ranking - 1 AS position, exact::DOUBLE AS sales, quantity,
    sum(exact) OVER ranking / nullif(sum(exact) OVER (), 0) AS cumulative_share
FROM totals WINDOW ranking AS (ORDER BY exact DESC, product)
"""

_SUBTOTALS = f"""count(*) AS line_count, {_QUANTITY} AS quantity, {_SALES}::DOUBLE AS sales,
    count(DISTINCT product) AS product_count FROM lines"""

SALES_MONTH_CATEGORY_TOTALS = f"""
WITH lines AS (SELECT *, {_MONTH} AS month FROM sales_records)
SELECT 'month_category' AS level, month, category, {_SUBTOTALS}
WHERE month IS NOT NULL AND category IS NOT NULL GROUP BY month, category
UNION ALL SELECT 'month', month, NULL, {_SUBTOTALS} WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT 'category', NULL, category, {_SUBTOTALS} WHERE category NOTNULL GROUP BY category
UNION ALL SELECT 'all', NULL, NULL, {_SUBTOTALS}
"""

DAILY_CATEGORY_SALES = f"""
SELECT category, {day("date")} AS day, {_SALES} AS sales
FROM sales_records WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""

CATEGORY_SALES_TREND = f"""
WITH daily AS ({DAILY_CATEGORY_SALES}), calendar AS (
    SELECT category, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY category
), series AS (
    SELECT category, day, coalesce(sales, 0) AS exact
    FROM calendar LEFT JOIN daily USING (category, day)
)
SELECT category, day, exact::DOUBLE AS sales,
    sum(exact) OVER week::DOUBLE / count(*) OVER week AS average_7_days,
    sum(exact) OVER (PARTITION BY category, last_day(day) ORDER BY day)::DOUBLE AS month_to_date
FROM series WINDOW week AS (PARTITION BY category ORDER BY day ROWS 6 PRECEDING)
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH totals AS (
    SELECT date_trunc('month', {day("date")}) AS start, category, product,
        {_SALES} AS sales, {_QUANTITY} AS quantity
    FROM sales_records WHERE start NOTNULL AND category NOTNULL AND product NOTNULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start, category ORDER BY sales DESC, product) AS place
    FROM totals
)
SELECT strftime(now.start, '%Y-%m') AS month, now.category, now.place AS sales_rank, now.product,
    now.sales::DOUBLE AS sales, now.quantity, earlier.place AS previous_rank
FROM ranked now LEFT JOIN ranked earlier ON earlier.start + INTERVAL 1 MONTH = now.start
    AND earlier.category = now.category AND earlier.product = now.product
WHERE now.place <= 3
"""

# Scale prices by 8,000,000 so that the quartiles and IQR bounds are exact integers.
PRODUCT_PRICE_OUTLIERS = """
WITH prices AS (
    SELECT product, price, (price::DECIMAL(38, 6) * 8000000)::HUGEINT AS units
    FROM sales_records WHERE product IS NOT NULL AND price IS NOT NULL
), bounds AS (
    SELECT product, quantile_cont(units::DOUBLE, 0.25) AS q1, quantile_cont(units::DOUBLE, 0.75) q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM prices GROUP BY product
)
SELECT product, price, count(*) AS line_count,
    low / 8000000 AS lower_bound, high / 8000000 AS upper_bound
FROM prices JOIN bounds USING (product) WHERE units NOT BETWEEN low AND high GROUP BY ALL
"""

PRODUCT_NAME_VARIANTS = f"""
WITH products AS (
    SELECT product, count(*) AS line_count, {_SALES}::DOUBLE AS sales,
        nfc_normalize(lower(regexp_replace({trim_whitespace("product")}, '{WHITESPACE_PATTERN}+', ' ', 'g'))) AS key
    FROM sales_records WHERE key <> '' GROUP BY product
)
SELECT product, first(product) OVER (PARTITION BY key ORDER BY line_count DESC, product) usual_name,
    line_count, sales
FROM products QUALIFY product <> usual_name
"""

SALES_SUSPECT_DAYS = f"""
WITH counted AS (
    SELECT {day("date")} AS day, count(*) AS n FROM sales_records WHERE day IS NOT NULL GROUP BY ALL
), regular AS (
    SELECT * FROM counted own WHERE n = (SELECT max(n) FROM counted)
        OR EXISTS (FROM counted near WHERE abs(near.day - own.day) BETWEEN 1 AND 28)
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM regular
), days AS (
    SELECT day, coalesce(n, 0) AS line_count,
        year(day) NOT IN (SELECT year(day) FROM regular) AS in_lost_year
    FROM calendar LEFT JOIN regular USING (day)
    WHERE day NOT IN (SELECT day FROM counted EXCEPT SELECT day FROM regular)
), compared AS (
    SELECT day, line_count, median(if(in_lost_year, NULL, line_count)) OVER weekday AS overall,
        coalesce(median(nullif(line_count, 0)) OVER nearby, overall) AS usual_lines
    FROM days WINDOW weekday AS (PARTITION BY isodow(day)),
        nearby AS (PARTITION BY isodow(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
)
SELECT * EXCLUDE (overall),
    if(line_count = 0, 'missing', if(line_count < usual_lines, 'thin', 'swollen')) AS finding
FROM compared
WHERE line_count + overall > 0 AND (line_count <= usual_lines / 2 OR line_count >= usual_lines * 2)
UNION ALL SELECT day, n, 0, 'stray' FROM counted ANTI JOIN regular USING (day)
"""

SALES_JSON_INVENTORY = f"""
SELECT file_id, file_name,
    CASE WHEN count(present) > 0 THEN 'complete'
        WHEN regexp_full_match(any_value(body), '\\s*\\[\\s*\\]\\s*') THEN 'empty'
        ELSE 'malformed' END AS state,
    count(present) AS record_count, min({day("date")}) AS first_day, max({day("date")}) AS last_day
FROM sales_json_files LEFT JOIN (SELECT *, true AS present FROM ({JSON_SALES})) USING (file_id)
GROUP BY file_id, file_name
"""
