"""Convert JSON sales exports to Parquet and backfill monthly partitions from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.functions.times import format_month, parse_day
from tallymill.operators.aggregates import sales_measures
from tallymill.schemas import SALES
from tallymill.sinks.datasets import write_dataset, write_and_read_partitioned
from tallymill.sources.json_arrays import split_json_arrays, split_json_files
from tallymill.workspace import staged

UNDATED_PARTITION = "undated"


def convert_sales_json(
    spark: SparkSession, json_path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Convert a directory of JSON array exports and return the typed rows and skipped files.

    Rows are written to the Parquet table ``sales`` with their source ``file_name``. Files that are
    not a complete array of objects are skipped and listed in ``skipped_files`` (JSON Lines).
    """
    with staged(split_json_files(spark, json_path, SALES)) as parsed:
        valid_rows = parsed.filter("NOT is_malformed").drop("is_malformed")
        skipped_files = (
            parsed.filter("is_malformed").select("file_name").hint("rebalance")
        )
        return (
            write_dataset(valid_rows, f"{output_dir}/sales"),
            write_dataset(
                skipped_files, f"{output_dir}/skipped_files", file_format="json"
            ),
        )


def build_export_inventory(files: DataFrame) -> DataFrame:
    """Return the state, record count and date range of each JSON file.

    The state is ``complete``, ``empty`` or ``malformed``. Use this to identify which files need
    re-exporting when a day's JSON data is incorrect.
    """
    records = split_json_arrays(
        files.select("file_id", "body"), StructType([SALES["date"]])
    )
    file_stats = (
        records.withColumn("day", parse_day(col("date")))
        .groupBy("file_id")
        .agg(
            expr("bool_or(is_malformed) AS is_malformed"),
            expr("count_if(NOT is_malformed) AS record_count"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        )
    )
    return files.join(file_stats, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        "CASE is_malformed WHEN true THEN 'malformed' WHEN false THEN 'complete' ELSE 'empty' END"
        " AS state",
        "coalesce(record_count, 0) AS record_count",
        "first_day",
        "last_day",
    )


def write_monthly_partitions(lines: DataFrame, table_path: str) -> DataFrame:
    """Write sales partitioned by month. Rows without a valid date go to ``undated``."""
    return write_and_read_partitioned(_with_month(lines), table_path, "month")


def is_stored(spark: SparkSession, table_path: str) -> bool:
    """Return whether `write_monthly_partitions` has completed at this path."""
    return storage.is_file(spark, f"{table_path}/_SUCCESS")


def backfill_months(
    lines: DataFrame, table_path: str, first_month: str, last_month: str
) -> DataFrame:
    """Overwrite a range of monthly partitions with the given rows and return the table.

    Rows outside the range are ignored and other partitions are left untouched. The backfill is
    idempotent: it never appends, so a rerun cannot duplicate rows, even after an interruption.
    """
    in_range = col("month").between(first_month, last_month)
    with staged(_with_month(lines).filter(in_range)) as incoming:
        incoming_months = {
            row.month for row in incoming.select("month").distinct().collect()
        }
        # Spark only overwrites partitions with incoming rows, so explicitly empty the rest in range.
        for partition_path in storage.glob_paths(
            lines.sparkSession, table_path, "month=*"
        ):
            month = partition_path.rsplit("=", 1)[-1]
            if first_month <= month <= last_month and month not in incoming_months:
                write_dataset(incoming.drop("month").limit(0), partition_path)
        return write_and_read_partitioned(
            incoming, table_path, "month", keep_other_folders=True
        )


def compute_monthly_totals(
    table: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute monthly control totals for a backfilled table, with each month's ``origin``."""
    origin = when(col("month").between(first_month, last_month), "json").otherwise(
        "parquet"
    )
    totals = table.groupBy("month").agg(*sales_measures())
    return totals.select(
        "month",
        origin.alias("origin"),
        "line_count",
        "quantity",
        col("sales").cast("double"),
    )


def _with_month(lines: DataFrame) -> DataFrame:
    month = coalesce(format_month(parse_day(col("date"))), lit(UNDATED_PARTITION))
    return lines.select(*SALES.names, month.alias("month"))
