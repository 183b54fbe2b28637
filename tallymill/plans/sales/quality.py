"""Data quality checks for name variants and incomplete days that silently distort sales reports."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8

from tallymill.functions.text import name_key
from tallymill.functions.times import parse_day
from tallymill.operators.aggregates import aggregate_sales
from tallymill.operators.calendars import build_date_spine, flag_outlier_dates
from tallymill.operators.cleaning import drop_invalid_time
from tallymill.workspace import materialize


def find_name_variants(lines: DataFrame) -> DataFrame:
    """Find product names differing from a more frequent one only in case, spacing or Unicode form.

    Reports group by the raw name, so a variant's ``sales`` are missing from its ``usual_name``.
    Apart from whitespace, normalization is limited to lowercasing and Unicode NFC.
    """

    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        lowercased = pc.utf8_lower(names).to_pylist()
        return pa.array(
            [name and unicodedata.normalize("NFC", name) for name in lowercased],
            pa.string(),
        )

    key = normalize_names(name_key(make_valid_utf8("product")))
    products = materialize(aggregate_sales(lines, ["product"]).withColumn("key", key))
    canonical_names = products.groupBy("key").agg(
        expr("min_by(product, struct(-line_count, product)) AS usual_name")
    )
    return (
        products.join(canonical_names, "key")
        .filter("product <> usual_name")
        .selectExpr("product", "usual_name", "line_count", "double(sales) AS sales")
    )


def find_volume_anomalies(lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find days with zero (``missing``), low (``thin``) or high (``swollen``) line counts.

    The baseline is the median nonzero count for the same weekday within four weeks on either side,
    falling back to that weekday's overall median inside long gaps. A day is flagged if it deviates
    by at least ``factor``, but weekdays that usually have no sales are never flagged as missing.
    Outlier dates are reported separately as ``stray`` and do not extend the date spine. A year with
    no data is reported as missing day by day and is excluded from the weekday medians. Window
    partitions hold one row per calendar day.
    """
    daily_counts = drop_invalid_time(
        lines.groupBy("date").count(), "day", parse_day(col("date"))
    )
    days = flag_outlier_dates(materialize(daily_counts))
    weekday_window = "PARTITION BY weekday(day)"
    rolling_window = (
        f"{weekday_window} ORDER BY day ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING"
    )
    median_expr = (
        "(get(counts, (size(counts) - 1) DIV 2) + get(counts, size(counts) DIV 2)) / 2"
    )
    finding_expr = f"""CASE
        WHEN line_count = 0 THEN if(overall > 0, 'missing', NULL)
        WHEN line_count * {factor} <= usual_lines THEN 'thin'
        WHEN line_count >= usual_lines * {factor} THEN 'swollen' END AS finding"""
    classified = (
        build_date_spine(days)
        .join(
            days.filter("NOT is_stray").selectExpr("day", "count AS line_count"),
            "day",
            "left",
        )
        .join(days.filter("is_stray"), "day", "left_anti")
        .fillna({"line_count": 0})
        .selectExpr(
            "*",
            f"sort_array(collect_list(nullif(line_count, 0)) OVER ({rolling_window})) AS counts",
            f"median(if(in_lost_year, NULL, line_count)) OVER ({weekday_window}) AS overall",
        )
        .selectExpr(
            "day",
            "line_count",
            f"coalesce({median_expr}, overall) AS usual_lines",
            finding_expr,
        )
    )
    outlier_dates = days.filter("is_stray").selectExpr("day", "count", "0D", "'stray'")
    return classified.filter("finding IS NOT NULL").union(outlier_dates)
