"""Order repair ETL: convert raw CSV to cleaned Parquet, with row count reconciliation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallymill.functions.money import round_money, sum_money
from tallymill.operators.joins import attach_statistics
from tallymill.operators.ranking import ascending, get_top_rows
from tallymill.plans.repair.rules import (
    CLEANED_COLUMNS,
    fill_orders,
    select_fill_values,
    parse_orders,
    compute_repair_statistics,
)
from tallymill.schemas import ORDER_COLUMNS
from tallymill.sinks.datasets import write_uncompressed_parquet
from tallymill.sinks.reports import sink_report_json
from tallymill.sources.csv_files import scan_csv_raw
from tallymill.workspace import materialize, staged


@dataclass(frozen=True)
class EtlResult:
    """The ``orders`` written to ``output_path``, a one-row ``summary`` and a ``preview``."""

    orders: DataFrame
    summary: DataFrame
    preview: DataFrame
    output_path: str

    def content(self) -> dict[str, Any]:
        """Build the job report, with counts grouped by ETL stage."""
        counts = self.summary.first().asDict()
        extract = {"input_records": counts.pop("input_records")}
        load = {
            "output_path": self.output_path,
            "loaded_records": counts.pop("loaded_records"),
        }
        total = counts.pop("total_sales")
        transform = {"transformed_records": counts.pop("transformed_records"), **counts}
        summary = {
            "extract": extract,
            "transform": transform,
            "load": load,
            "total_sales": total,
        }
        return {"summary": summary, "sample_cleaned_rows": self.preview}


def preview_orders(cleaned: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first orders by date, ID and ``row_no``, with prices rounded for display."""
    top_rows = get_top_rows(
        cleaned, ascending("order_date", "order_id", "row_no"), limit
    )
    rounded = top_rows.withColumn("unit_price", round_money("unit_price"))
    return rounded.select("position", *CLEANED_COLUMNS)


def build_etl_summary(statistics: DataFrame, loaded_orders: DataFrame) -> DataFrame:
    """Combine the repair statistics with the row count and total sales of the written output."""
    load_stats = loaded_orders.agg(
        count("*").alias("loaded_records"),
        sum_money(col("line_total")).alias("total_sales"),
    )
    rounded_fill_values = {
        name: round_money(name) for name in select_fill_values(statistics).columns
    }
    summary = attach_statistics(load_stats, statistics).withColumns(rounded_fill_values)
    return summary.select(*statistics.columns, *load_stats.columns)


def load_repaired(
    raw: DataFrame, output_path: str, date_formats: Sequence[str] = ()
) -> EtlResult:
    """Repair raw orders and write them sorted by date and ID, overwriting any existing output.

    The input is parsed once and staged for reuse by the medians, the sort and the preview.
    """
    with staged(parse_orders(raw, date_formats)) as parsed:
        statistics = materialize(compute_repair_statistics(parsed))
        cleaned = fill_orders(attach_statistics(parsed, select_fill_values(statistics)))
        sort_keys = ascending("order_date", "order_id", "row_no")
        loaded_orders = write_uncompressed_parquet(
            cleaned.sort(*sort_keys).select(*CLEANED_COLUMNS), output_path
        )
        preview = materialize(preview_orders(cleaned))
    return EtlResult(
        loaded_orders,
        build_etl_summary(statistics, loaded_orders),
        preview,
        output_path,
    )


def run_orders_etl(
    spark: SparkSession,
    input_csv: str,
    output_parquet: str,
    report_path: str | None = None,
    *,
    date_formats: Sequence[str] = (),
    multiline: bool = True,
) -> EtlResult:
    """Repair an orders CSV and write it to Parquet, along with a JSON report.

    The report is written next to the output unless ``report_path`` is given. ``date_formats`` are
    Spark date patterns to accept in addition to ISO and ``YYYY/MM/DD``.
    """
    raw = scan_csv_raw(
        spark, input_csv, ORDER_COLUMNS, multiline=multiline, place_column="row_no"
    )
    result = load_repaired(raw, output_parquet, date_formats)
    default_report_path = f"{output_parquet.rstrip('/')}.report.json"
    sink_report_json(spark, report_path or default_report_path, result.content())
    return result
