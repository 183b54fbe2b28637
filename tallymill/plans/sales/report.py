"""Sales report: revenue by day, by category and for the top products."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallymill.functions.money import round_money
from tallymill.functions.numbers import truncate_int
from tallymill.operators.aggregates import sales_measures, aggregate_by_section
from tallymill.operators.columns import project_rename
from tallymill.operators.ranking import (
    ranking_order,
    get_top_rows,
    with_position_in_group,
)
from tallymill.schemas import SALES
from tallymill.sinks.reports import sink_report_json
from tallymill.sources.csv_files import scan_csv_raw
from tallymill.sources.exact_numbers import compute_with_exact_types
from tallymill.workspace import materialize, materialize_and_measure

TOP_PRODUCTS = 3

# Per-section mapping from `SalesReport.sections` columns to output field names.
ENTRY_NAMES = {
    "daily_sales": {"label": "date", "sales": "sales"},
    "category_sales": {"label": "category", "sales": "sales"},
    "top_products": {"label": "product", "sales": "sales", "quantity": "quantity"},
}


@dataclass(frozen=True)
class SalesReport:
    """A computed sales report.

    ``sections`` has the columns ``section``, ``position``, ``label``, rounded ``sales`` and, for
    products, ``quantity``. ``line_count`` counts all input rows, including those with nulls.
    """

    sections: DataFrame
    line_count: int

    def content(self) -> dict[str, DataFrame]:
        """Return the three report sections with their output field names."""
        return {
            section: project_rename(
                self.sections.filter(f"section = '{section}'"),
                {"position": "position", **names},
            )
            for section, names in ENTRY_NAMES.items()
        }


def build_sales_report(
    lines: DataFrame, top_products: int = TOP_PRODUCTS
) -> SalesReport:
    """Compute all report sections in a single scan of the sales lines.

    Dates are sorted as strings without parsing. Categories and products are ranked by exact sales,
    then by name. A row with a null label is excluded from that section only.
    """
    labels = {section: col(names["label"]) for section, names in ENTRY_NAMES.items()}
    totals, metrics = materialize_and_measure(
        aggregate_by_section(lines, labels, sales_measures()),
        line_count=expr("coalesce(sum(if(section = 'daily_sales', line_count, 0)), 0)"),
    )
    labelled = totals.filter("label IS NOT NULL")
    days_and_categories = with_position_in_group(
        labelled.filter("section <> 'top_products'"),
        ["section"],
        [expr("if(section = 'daily_sales', 0, sales)").desc(), "label"],
    )
    products = get_top_rows(
        labelled.filter("section = 'top_products'"),
        ranking_order("sales", "label"),
        top_products,
    )
    sections = days_and_categories.unionByName(products).select(
        "section",
        "position",
        "label",
        round_money("sales").alias("sales"),
        truncate_int(expr("if(section = 'top_products', quantity, NULL)")).alias(
            "quantity"
        ),
    )
    return SalesReport(materialize(sections), metrics["line_count"])


def build_report_from_csv(
    spark: SparkSession, sales_csv: str, multiline: bool = True
) -> SalesReport:
    """Run `build_sales_report` on a CSV whose quantities and prices may have any decimal scale."""
    raw = scan_csv_raw(spark, sales_csv, SALES.names, multiline=multiline)
    return compute_with_exact_types(raw, SALES, build_sales_report)


def publish_sales_report(lines: DataFrame, report_path: str) -> SalesReport:
    """Compute the report and write it as a single JSON document."""
    report = build_sales_report(lines)
    sink_report_json(lines.sparkSession, report_path, report.content())
    return report


def run_sales_report(
    spark: SparkSession, sales_csv: str, report_path: str, *, multiline: bool = True
) -> SalesReport:
    """Write the JSON report for a sales CSV. Fails on missing columns or invalid numbers."""
    report = build_report_from_csv(spark, sales_csv, multiline)
    sink_report_json(spark, report_path, report.content())
    return report
