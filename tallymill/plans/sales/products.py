"""Product sales from order CSVs, supporting fractional quantities and prices of any precision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallymill.functions.money import round_money
from tallymill.functions.numbers import truncate_int
from tallymill.operators.aggregates import aggregate_sales
from tallymill.operators.ranking import ranking_order, with_position
from tallymill.schemas import PRICE, TEXT
from tallymill.sinks.datasets import write_dataset
from tallymill.sources.csv_files import scan_csv_files
from tallymill.sources.exact_numbers import compute_with_exact_types
from tallymill.workspace import materialize

_LINES_SCHEMA = (
    StructType().add("product", TEXT).add("quantity", PRICE).add("unit_price", PRICE)
)


def run_product_report(
    spark: SparkSession,
    orders_csv: str,
    output_path: str,
    *,
    lenient: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Rank products in order CSVs by exact sales, then write and return the ranking.

    Each file is read using its own header, and input values are not rounded or imputed. Extra
    fields and non-numeric quantities or prices fail the job. With ``lenient``, extra fields are
    dropped and non-numeric values become null. Numbers that would lose precision always fail.
    """
    raw = scan_csv_files(spark, orders_csv, _LINES_SCHEMA.names, drop_surplus=lenient)
    totals = compute_with_exact_types(
        raw,
        _LINES_SCHEMA,
        lambda lines: materialize(aggregate_sales(lines, ["product"], "unit_price")),
        lenient=lenient,
    )
    ranked = with_position(totals, ranking_order("sales", "product")).select(
        "product",
        "position",
        round_money("sales").alias("sales"),
        col("quantity").cast("double").alias("exact_quantity"),
        truncate_int(col("quantity")).alias("quantity"),
    )
    return write_dataset(ranked, output_path, file_format=file_format)
