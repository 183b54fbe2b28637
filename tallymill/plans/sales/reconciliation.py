"""Reconcile the JSON and Parquet sales datasets at the report, key and record levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.differences import diff_by_key, diff_by_position
from tallymill.plans.sales.report import ENTRY_NAMES, SalesReport, build_sales_report
from tallymill.schemas import SALES
from tallymill.sinks.reports import sink_report_json
from tallymill.sources.json_arrays import scan_json_array
from tallymill.sources.tables import scan_parquet
from tallymill.workspace import materialize


def diff_reports(json_report: SalesReport, parquet_report: SalesReport) -> DataFrame:
    """Compare two reports by section and position and return the entries that differ.

    The ``json`` and ``parquet`` structs hold each report's entry. One extra day shifts all
    subsequent positions; use `differences_by_key` to find the root cause.
    """
    sources = {"json": json_report.sections, "parquet": parquet_report.sections}
    return diff_by_position(sources, by=["section"])


def summarize_equivalence(
    json_report: SalesReport, parquet_report: SalesReport, differences: DataFrame
) -> DataFrame:
    """Return a one-row reconciliation summary. Record counts do not affect ``is_equivalent``."""
    return differences.selectExpr(
        f"{json_report.line_count}L AS json_record_count",
        f"{parquet_report.line_count}L AS parquet_record_count",
        "count_if(section = 'daily_sales') AS daily_differences",
        "count_if(section = 'category_sales') AS category_differences",
        "count_if(section = 'top_products') AS product_differences",
        "count(*) = 0 AS is_equivalent",
    )


def differences_by_key(json_lines: DataFrame, parquet_lines: DataFrame) -> DataFrame:
    """Return the (date, product) keys whose line count, quantity or exact sales differ."""
    measures = {"lines": "1", "quantity": "quantity", "sales": "quantity * price"}
    sources = {"json": json_lines, "parquet": parquet_lines}
    return diff_by_key(sources, ["date", "product"], measures).withColumns(
        {f"{source}_sales": col(f"{source}_sales").cast("double") for source in sources}
    )


def diff_records(json_lines: DataFrame, parquet_lines: DataFrame) -> DataFrame:
    """Find missing, duplicated or changed records by comparing their counts in each dataset."""
    return diff_by_key(
        {"json": json_lines, "parquet": parquet_lines}, SALES.names, {"count": "1"}
    )


def run_reconciliation(
    spark: SparkSession,
    json_path: str,
    parquet_path: str,
    report_path: str,
    *,
    skip_malformed: bool = False,
) -> DataFrame:
    """Write the JSON and Parquet sales reports with their differences and return the summary."""
    json_lines = scan_json_array(spark, json_path, SALES, skip_malformed=skip_malformed)
    json_report = build_sales_report(json_lines)
    parquet_report = build_sales_report(scan_parquet(spark, parquet_path, SALES))
    differences = materialize(diff_reports(json_report, parquet_report))
    summary = summarize_equivalence(json_report, parquet_report, differences)
    report_summary = summary.select(
        "json_record_count", "parquet_record_count", "is_equivalent"
    )
    content = {
        "summary": report_summary.first(),
        "json_aggregations": json_report.content(),
        "parquet_aggregations": parquet_report.content(),
        "differences": {
            section: _select_section_differences(differences, section)
            for section in ENTRY_NAMES
        },
    }
    sink_report_json(spark, report_path, content)
    return summary


def _select_section_differences(differences: DataFrame, section: str) -> DataFrame:
    def build_entry_expr(source: str) -> str:
        fields = ", ".join(
            f"{source}.{old} AS {new}" for old, new in ENTRY_NAMES[section].items()
        )
        return f"if({source} IS NULL, NULL, struct({fields})) AS {source}_value"

    return differences.filter(f"section = '{section}'").selectExpr(
        "position",
        "position AS index",
        build_entry_expr("json"),
        build_entry_expr("parquet"),
    )
