"""Executive sales report: KPIs, insights and chart data."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from tallymill.functions.money import format_money, round_money, sum_money
from tallymill.operators.cleaning import require_rows
from tallymill.operators.ranking import ranking_order, get_top_rows
from tallymill.plans.sales.report import SalesReport, build_report_from_csv
from tallymill.sinks.datasets import write_and_read_partitioned
from tallymill.sinks.reports import sink_report_json
from tallymill.workspace import materialize

ENGLISH_INSIGHTS = {
    "best_day": "The best day was {subject}, with sales of {amount}.",
    "top_category": "The leading category is {subject}, with sales of {amount}.",
    "top_product": "The leading product is {subject}, with sales of {amount}.",
}

# These templates match the wording that readers of the Japanese report expect.
JAPANESE_INSIGHTS = {
    "best_day": "売上最大日は {subject} で、日次売上は {amount} です。",
    "top_category": "カテゴリ別では {subject} が最大で、売上は {amount} です。",
    "top_product": "商品別では {subject} が最大で、売上は {amount} です。",
}

_INSIGHT_BY_SECTION = {
    "daily_sales": "best_day",
    "category_sales": "top_category",
    "top_products": "top_product",
}
_CHART_FOLDER = "chart_series"


def best_sales_day(report: SalesReport) -> DataFrame:
    """Return the daily row with the highest rounded sales, breaking ties by earliest date."""
    return get_top_rows(_days(report), ranking_order("sales", "label"), 1)


def sales_kpis(report: SalesReport) -> DataFrame:
    """Return a single row of sales KPIs. Fails if no sales line has a date.

    Revenue is the sum of the rounded daily totals, so it matches the daily figures in the report.
    """
    daily_sales = require_rows(_days(report), "dated sales lines")
    totals = daily_sales.agg(
        sum_money(col("sales")).alias("total_revenue"),
        F.expr("min_by(struct(label, sales), struct(-sales, label)) AS best"),
    )
    return totals.select(
        lit(report.line_count).cast("long").alias("total_orders"),
        "total_revenue",
        round_money(col("total_revenue") / report.line_count).alias(
            "average_order_value"
        ),
        col("best.label").alias("best_sales_day"),
        col("best.sales").alias("best_sales_amount"),
    )


def insights(
    report: SalesReport, templates: Mapping[str, str] = ENGLISH_INSIGHTS
) -> DataFrame:
    """Return the top day, category and product, in that order, with amounts and summary sentences.

    ``templates`` maps each insight kind to a sentence with ``{subject}`` and ``{amount}`` fields.
    """
    top_rows = report.sections.filter("section <> 'daily_sales' AND position = 0")
    insight_values = top_rows.unionByName(best_sales_day(report)).select(
        "section",
        col("label").alias("subject"),
        col("sales").alias("amount"),
        format_money(col("sales")).alias("amount_text"),
    )
    insight_exprs = (
        when(
            col("section") == section,
            struct(
                F.expr(f"{position}L AS position"),
                lit(kind).alias("kind"),
                _render_insight(templates[kind]).alias("sentence"),
            ),
        )
        for position, (section, kind) in enumerate(_INSIGHT_BY_SECTION.items())
    )
    rendered = insight_values.withColumn("insight", coalesce(*insight_exprs)).select(
        "insight.position",
        "insight.kind",
        "subject",
        "amount",
        "amount_text",
        "insight.sentence",
    )
    return rendered.orderBy("position").limit(len(_INSIGHT_BY_SECTION))


def chart_series(report: SalesReport) -> DataFrame:
    """Return data points for the three charts, with ``scaled`` normalized to an axis maximum of 1."""
    return report.sections.selectExpr(
        "section AS chart",
        "position",
        "label",
        "sales AS value",
        "sales / greatest(max(sales) OVER (PARTITION BY section), 1) AS scaled",
    )


def run_kpi_report(
    spark: SparkSession,
    sales_csv: str,
    output_dir: str,
    *,
    templates: Mapping[str, str] = ENGLISH_INSIGHTS,
    multiline: bool = True,
) -> DataFrame:
    """Compute KPIs, three insights and data for three charts from a sales CSV.

    Writes ``report.json`` and ``chart_series`` to ``output_dir`` and returns the KPIs.
    """
    report = build_report_from_csv(spark, sales_csv, multiline)
    kpis = materialize(sales_kpis(report))
    write_and_read_partitioned(
        chart_series(report), f"{output_dir}/{_CHART_FOLDER}", "chart"
    )
    content = {
        "summary": kpis.first(),
        **report.content(),
        "insights": [row.sentence for row in insights(report, templates).collect()],
        "artifacts": {"chart_series": _CHART_FOLDER},
    }
    sink_report_json(spark, f"{output_dir}/report.json", content)
    return kpis


def _days(report: SalesReport) -> DataFrame:
    return report.sections.filter("section = 'daily_sales'")


def _render_insight(template: str) -> Column:
    fields = {"subject": col("subject"), "amount": col("amount_text"), None: lit("")}
    parts = string.Formatter().parse(template)
    return concat(
        *(expr for text, name, *_ in parts for expr in (lit(text), fields[name]))
    )
