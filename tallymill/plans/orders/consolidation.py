"""Consolidate orders from four sources into one table with date, customer, segment and amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallymill.functions.money import line_total
from tallymill.functions.text import is_blank
from tallymill.functions.times import parse_day
from tallymill.operators.columns import union_all
from tallymill.plans.customers.master import with_current_segment
from tallymill.plans.repair.branch_files import parse_files, repair_by_file
from tallymill.plans.repair.rules import UNKNOWN_CUSTOMER, repair_orders
from tallymill.sinks.datasets import write_dataset
from tallymill.sinks.reports import sink_report_json
from tallymill.workspace import staged

_SORT_COLUMNS = ("source", "order_id", "order_date", "customer_id")


def consolidate_orders(
    lines: DataFrame,
    hand_kept: DataFrame,
    branch_files: DataFrame,
    database: DataFrame,
    master: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write and return the ``orders`` table, and write per-source row counts to ``report.json``.

    Manually entered orders and branch files are repaired with the same rules as in their own jobs,
    and order lines without a valid date are dropped. Each retained row is counted once, even if
    the customer master has duplicate keys. A rerun overwrites both outputs.
    """
    with staged(parse_files(branch_files.select("file_id", "body"))) as records:
        order_date = parse_day(col("order_date"))
        rounded_total = col("line_total").cast("decimal(30,2)")
        sources = {
            "lines": (lines, order_date, line_total()),
            "hand_kept": (repair_orders(hand_kept), order_date, rounded_total),
            "branches": (
                repair_by_file(records, ["file_id"])[0],
                order_date,
                rounded_total,
            ),
            "database": (database, col("order_date"), col("order_amount")),
        }
        combined = union_all(
            _to_common_schema(name, *source) for name, source in sources.items()
        )
        totals = combined.groupBy(*_SORT_COLUMNS).agg(
            expr("count(*) AS line_count"),
            expr("double(coalesce(sum(amount), 0)) AS order_amount"),
        )
        with staged(totals) as orders:
            segmented = with_current_segment(
                orders, master.filter("customer_id IS NOT NULL")
            )
            table = write_dataset(
                segmented.select(
                    *_SORT_COLUMNS, "segment", "line_count", "order_amount"
                ),
                f"{output_dir}/orders",
            )
        input_counts = [
            df.count()
            for df in (lines, hand_kept, records.filter("is_record"), database)
        ]

    used_counts = dict.fromkeys(sources, 0) | dict(
        table.groupBy("source").sum("line_count").collect()
    )
    report = {
        name: {
            "read": count,
            "left_out": count - used_counts[name],
            "used": used_counts[name],
        }
        for name, count in zip(sources, input_counts)
    }
    sink_report_json(lines.sparkSession, f"{output_dir}/report.json", report)
    return table


def _to_common_schema(
    source: str, df: DataFrame, order_date: Column, amount: Column
) -> DataFrame:
    order_id = col("order_id")
    customer_id = col("customer_id")
    return df.select(
        lit(source).alias("source"),
        when(~is_blank(order_id), order_id).alias("order_id"),
        order_date.alias("order_date"),
        when(
            ~is_blank(customer_id) & (customer_id != UNKNOWN_CUSTOMER), customer_id
        ).alias("customer_id"),
        amount.cast("decimal(38,6)").alias("amount"),
    ).filter("order_date IS NOT NULL")
