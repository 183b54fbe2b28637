"""Order cleaning rules: parse raw values, compute fill values, then impute invalid values.

Rows without a valid date are dropped before fill values are computed. Quantities must be positive
numbers and prices non-negative numbers; other values are replaced with the median of valid values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.money import round_line_total
from tallymill.functions.numbers import parse_number, round_quantity
from tallymill.functions.text import missing_to_null, strip_text
from tallymill.functions.times import format_day, format_month, parse_date
from tallymill.operators.cleaning import fill_invalid, flag_invalid
from tallymill.operators.columns import with_computed
from tallymill.operators.joins import attach_statistics
from tallymill.operators.quantiles import quantile, rank_values
from tallymill.schemas import ORDER_COLUMNS

UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"

# Fallbacks for columns with no valid values to compute a median from.
DEFAULT_FILL_VALUES = {"quantity": 1.0, "unit_price": 0.0}

CLEANED_COLUMNS = (*ORDER_COLUMNS, "order_month", "line_total")


def normalize_cell(name: str) -> Column:
    """Trim a string column, mapping nulls and missing-value markers to an empty string."""
    return strip_text(missing_to_null(col(name)))


def parse_orders(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the six order columns and flag invalid customer IDs, quantities and prices."""
    typed = with_computed(
        raw,
        order_date=parse_date(col("order_date"), date_formats),
        quantity=parse_number(col("quantity")),
        unit_price=parse_number(col("unit_price")),
    ).withColumns(
        {name: normalize_cell(name) for name in ("order_id", "customer_id", "product")}
    )
    rules = {
        "customer_id": F.expr("customer_id <> ''"),
        "quantity": F.expr("quantity > 0"),
        "unit_price": F.expr("unit_price >= 0"),
    }
    return flag_invalid(typed, rules)


def compute_repair_statistics(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact median fill values and counts of dropped and imputed rows in one scan."""
    unpivoted = parsed.selectExpr(
        *by,
        "order_date IS NOT NULL AS is_kept",
        "customer_id_invalid",
        *(
            f"if(order_date IS NULL OR {c}_invalid, NULL, {c}) AS {c}"
            for c in DEFAULT_FILL_VALUES
        ),
    ).unpivot(
        [*by, "is_kept", "customer_id_invalid"],
        list(DEFAULT_FILL_VALUES),
        "measure",
        "number",
    )
    count_exprs = {
        "kept": F.expr("count_if(is_kept)"),
        "anonymous": F.expr("count_if(is_kept AND customer_id_invalid)"),
    }
    per_measure = (
        rank_values(unpivoted, "number", [*by, "measure"], count_exprs)
        .groupBy(*by, "measure")
        .agg(
            quantile(0.5).alias("median"),
            F.expr("max(row_count) AS row_count"),
            F.expr("sum(kept) AS kept"),
            F.expr("sum(anonymous) AS anonymous"),
            F.expr("sum(kept) - max(value_count) AS filled"),
        )
    )

    def pivot_stat(measure: str, expr: str, alias: str, default: float = 0) -> Column:
        return F.expr(
            f"coalesce(max(if(measure = '{measure}', {expr}, NULL)), {default}) {alias}"
        )

    return per_measure.groupBy(*by).agg(
        pivot_stat("quantity", "row_count", "input_records"),
        pivot_stat("quantity", "row_count - kept", "dropped_invalid_order_date_count"),
        pivot_stat("quantity", "kept", "transformed_records"),
        pivot_stat("quantity", "anonymous", "filled_customer_id_count"),
        *(
            pivot_stat(measure, "filled", f"filled_{measure}_count")
            for measure in DEFAULT_FILL_VALUES
        ),
        *(
            pivot_stat(m, "median", f"{m}_fill_value", fallback)
            for m, fallback in DEFAULT_FILL_VALUES.items()
        ),
    )


def select_fill_values(statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the `compute_repair_statistics` columns required by `fill_orders`."""
    return statistics.select(
        *by, *(f"{measure}_fill_value" for measure in DEFAULT_FILL_VALUES)
    )


def fill_orders(parsed: DataFrame) -> DataFrame:
    """Clean parsed rows using their attached fill values, preserving flags and other columns."""
    fill_values = {
        measure: col(f"{measure}_fill_value") for measure in DEFAULT_FILL_VALUES
    }
    dated_orders = parsed.filter("order_date IS NOT NULL")
    return fill_invalid(
        dated_orders, {"customer_id": UNKNOWN_CUSTOMER, **fill_values}
    ).withColumns(
        {
            "order_date": format_day(col("order_date")),
            "quantity": round_quantity(col("quantity")),
            "order_month": format_month(col("order_date")),
            "line_total": round_line_total(F.expr("rint(quantity) * unit_price")),
        }
    )


def repair_orders(raw: DataFrame) -> DataFrame:
    """Clean raw orders using global medians. Scans the input twice without persisting it."""
    parsed = parse_orders(raw)
    return fill_orders(
        attach_statistics(parsed, select_fill_values(compute_repair_statistics(parsed)))
    )
