"""Operators that infer a table's expected dates from the dates present in its data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from tallymill.workspace import materialize

_MAX_GAP_DAYS = 28


def flag_outlier_dates(daily_counts: DataFrame) -> DataFrame:
    """Flag outlier dates, such as those with a mistyped year, as ``is_stray``.

    Expects one row per ``day`` with a ``count``. A date is an outlier if no other date is within
    four weeks of it, unless it has the highest count.
    """
    expanded_df = daily_counts.selectExpr(
        f"explode(sequence(day - {_MAX_GAP_DAYS}, day + {_MAX_GAP_DAYS})) AS day"
    )
    nearby_counts = expanded_df.groupBy("day").agg(count("*").alias("near"))
    is_outlier = (col("near") == 1) & (
        col("count") < daily_counts.agg(F.max("count")).scalar()
    )
    return materialize(
        daily_counts.join(nearby_counts, "day")
        .withColumn("is_stray", is_outlier)
        .drop("near")
    )


def build_date_spine(flagged_df: DataFrame) -> DataFrame:
    """Generate every ``day`` from the first to the last non-outlier date, one year at a time.

    ``in_lost_year`` flags years with no non-outlier dates, which should not inform baselines.
    """
    inliers = flagged_df.filter("NOT is_stray")
    start_date, end_date = (
        inliers.agg(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    observed_years = inliers.groupBy(trunc("day", "year").alias("year")).count()
    return (
        observed_years.selectExpr(
            "sequence(min(year), max(year), INTERVAL 1 YEAR) AS years"
        )
        .selectExpr("explode(years) AS year")
        .repartition("year")
        .join(observed_years, "year", "left")
        .selectExpr(
            "explode(sequence(year, add_months(year, 12) - 1)) AS day",
            "count IS NULL AS in_lost_year",
        )
        .filter(col("day").between(start_date, end_date))
    )
