"""Validation and exactly-once loading of branch order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallymill.functions.money import sum_money
from tallymill.functions.numbers import parse_number
from tallymill.operators.joins import broadcast_if_small, join_inner
from tallymill.plans.repair.rules import (
    fill_orders,
    select_fill_values,
    parse_orders,
    compute_repair_statistics,
)
from tallymill.schemas import ORDER_COLUMNS
from tallymill.sinks.batches import BatchTable
from tallymill.sources.csv_files import split_csv_files
from tallymill.sources.tables import ensure_min_partitions
from tallymill.workspace import materialize, materialize_and_measure, staged

_ORDERS_SCHEMA = (
    "order_id string, order_date string, customer_id string, product string, quantity bigint,"
    " unit_price double, order_month string, line_total double"
)
_OUTCOMES_SCHEMA = (
    "outcome string, input_records bigint, loaded_records bigint, quantity_fill_value double,"
    " unit_price_fill_value double, total_sales double"
)


def validate_files(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Count validation errors per file and flag whether a strictly typed read would accept it.

    Empty fields and records with too few fields are allowed. Dates are not validated.
    """
    records = split_csv_files(files.select(key, "body"), ORDER_COLUMNS).withColumns(
        {
            "units": parse_number(col("quantity")),
            "price": parse_number(col("unit_price")),
        }
    )
    counts = records.groupBy(key).agg(
        expr("count_if(is_record) AS record_count"),
        expr("max(lacking_columns) AS lacking_columns"),
        expr("count_if(surplus_cells > 0) AS long_records"),
        expr("count_if(surplus_cells < 0) AS short_records"),
        expr("count(quantity) - count_if(units = rint(units)) AS bad_quantities"),
        expr("count(unit_price) - count(price) AS bad_prices"),
    )
    error_count_expr = "lacking_columns + long_records + bad_quantities + bad_prices"
    return counts.selectExpr("*", f"{error_count_expr} = 0 AS is_valid")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into typed records with invalid values flagged for repair."""
    return parse_orders(split_csv_files(files, ORDER_COLUMNS))


def repair_by_file(records: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Repair the output of `parse_files` and return the rows and the per-file fill values.

    Files with missing columns are excluded.
    """
    accepted = records.filter("lacking_columns = 0")
    fill_values = materialize(
        select_fill_values(compute_repair_statistics(accepted, key), key)
    )
    return fill_orders(join_inner(accepted, fill_values, key)), fill_values


class OrderFileLoader:
    """Incrementally load files into one cleaned table, imputing values with per-file medians.

    ``orders`` is the cleaned table and ``outcomes`` has one row per processed file. A run writes
    its orders first and is committed only once its outcomes are written. If it fails in between,
    the next run overwrites its output. ``key`` is the column that identifies a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "file_id",
        key_type: str = "bigint",
    ):
        self._key = key
        self._orders = BatchTable(
            spark, f"{path}/orders", f"{key} {key_type}, {_ORDERS_SCHEMA}"
        )
        self._outcomes = BatchTable(
            spark, f"{path}/files", f"{key} {key_type}, {_OUTCOMES_SCHEMA}"
        )

    def orders(self) -> DataFrame:
        """Return the cleaned rows from all committed runs."""
        return self._orders.read(self._outcomes.batches())

    def outcomes(self) -> DataFrame:
        """Return each file's status (loaded or rejected), record counts, fill values and sales."""
        return self._outcomes.read()

    def load(self, files: DataFrame) -> None:
        """Load unprocessed files, rejecting any with missing columns.

        New keys are identified first and their range is pushed down to the scan, so the bodies of
        processed files outside that range can be skipped.
        """
        committed_runs = self._outcomes.batches()
        new_keys, key_range = materialize_and_measure(
            files.select(self._key).join(
                self._outcomes.read(committed_runs), self._key, "left_anti"
            ),
            first=F.min(self._key),
            last=F.max(self._key),
        )
        if key_range.get("first") is None:
            return
        is_in_range = col(self._key).between(key_range["first"], key_range["last"])
        candidate_files = ensure_min_partitions(
            files.select(self._key, "body").filter(is_in_range)
        )
        new_files = candidate_files.join(
            broadcast_if_small(new_keys), self._key, "left_semi"
        )
        with staged(parse_files(new_files)) as records:
            self._store(records, run=max(committed_runs, default=-1) + 1)

    def _store(self, records: DataFrame, run: int) -> None:
        key = [self._key]
        repaired, fill_values = repair_by_file(records, key)
        self._orders.write(run, repaired)

        input_stats = records.groupBy(key).agg(
            expr("if(max(lacking_columns) = 0, 'loaded', 'rejected') AS outcome"),
            expr("count_if(is_record) AS input_records"),
        )
        load_stats = (
            self._orders.read([run])
            .groupBy(key)
            .agg(
                count("*").alias("loaded_records"),
                sum_money(col("line_total")).alias("total_sales"),
            )
        )
        outcomes = input_stats.join(load_stats, key, "left").join(
            fill_values, key, "left"
        )
        self._outcomes.add(
            run, outcomes.fillna({"loaded_records": 0, "total_sales": 0})
        )
