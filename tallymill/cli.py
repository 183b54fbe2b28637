"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallymill.catalog import QUERIES
from tallymill.errors import DataError
from tallymill.plans.customers.segments import run_customer_report
from tallymill.plans.logs.cleaning import run_log_cleaning
from tallymill.plans.orders.report import run_order_report
from tallymill.plans.orders.table import export_order_table, reload_order_table
from tallymill.plans.repair.etl import run_orders_etl
from tallymill.plans.sales.exports import backfill_months, convert_sales_json
from tallymill.plans.sales.kpis import JAPANESE_INSIGHTS, run_kpi_report
from tallymill.plans.sales.products import run_product_report
from tallymill.plans.sales.reconciliation import run_reconciliation
from tallymill.plans.sales.report import run_sales_report
from tallymill.schemas import SALES
from tallymill.session import build_session
from tallymill.sinks.datasets import write_dataset
from tallymill.sources.database import Database
from tallymill.sources.json_arrays import scan_json_array
from tallymill.sources.json_lines import stream_lines
from tallymill.streaming.logs import TARGET_FILE_BYTES, LogIngest
from tallymill.streaming.sales import OrderFileIngest

# Read credentials from the environment to keep them out of process lists and shell history.
_CREDENTIAL_ENV_VARS = {
    "user": "TALLYMILL_DB_USER",
    "password": "TALLYMILL_DB_PASSWORD",
}


def _reload_orders(
    spark: SparkSession, orders_parquet: str, database: Database
) -> None:
    """Overwrite the database's order table with the rows of a Parquet table."""
    reload_order_table(spark.read.parquet(orders_parquet), database)


def _backfill(
    spark: SparkSession,
    json_path: str,
    table_path: str,
    first_month: str,
    last_month: str,
    skip_malformed: bool = False,
) -> None:
    """Overwrite a range of months (YYYY-MM) in a sales table from JSON exports."""
    sales = scan_json_array(spark, json_path, SALES, skip_malformed=skip_malformed)
    backfill_months(sales, table_path, first_month, last_month)


def _load_order_files(spark: SparkSession, inbox: str, output_dir: str) -> None:
    """Repair and load the order CSV files added to a directory since the last run."""
    OrderFileIngest(spark, output_dir).load_folder(inbox)


def _ingest_logs(spark: SparkSession, inbox: str, output_dir: str) -> None:
    """Incrementally ingest new JSON Lines logs into a table partitioned by day."""
    LogIngest(spark, output_dir).catch_up(stream_lines(spark, inbox))


def _compact_logs(
    spark: SparkSession, output_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files in each daily partition written by ingest-logs."""
    LogIngest(spark, output_dir).compact(target_bytes)


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    result_path: str | None = None,
    output_dir: str | None = None,
) -> None:
    """Run a query on a directory of Parquet tables and write the result or show its first rows."""
    query = QUERIES[name]
    if output_dir and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} writes no files of its own; use --result-path.")
    result_df = query(
        spark, data_dir, **({"output_dir": output_dir} if output_dir else {})
    )
    if result_path:
        write_dataset(result_df, result_path)
    else:
        result_df.show(truncate=40)


def _parse_database(url: str) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(url, credentials)


_COMMANDS: dict[str, Callable] = {
    "sales-report": run_sales_report,
    "kpi-report": run_kpi_report,
    "product-report": run_product_report,
    "customer-report": run_customer_report,
    "order-report": run_order_report,
    "reconcile": run_reconciliation,
    "clean-logs": run_log_cleaning,
    "ingest-logs": _ingest_logs,
    "compact-logs": _compact_logs,
    "repair-orders": run_orders_etl,
    "load-order-files": _load_order_files,
    "convert-json": convert_sales_json,
    "backfill": _backfill,
    "reload-orders": _reload_orders,
    "export-orders": export_order_table,
    "query": _run_query,
}

# argparse options for arguments that are not plain strings.
_ARGUMENTS = {
    "database": {"type": _parse_database, "help": "a JDBC address"},
    "date_formats": {"nargs": "+", "help": "further date patterns, such as dd.MM.yyyy"},
    "file_format": {
        "choices": ["parquet", "json"],
        "help": "how lists of rows are written",
    },
    "lenient": {
        "action": "store_true",
        "help": "read past surplus cells and bad numbers",
    },
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "cells may hold line breaks",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "skip_malformed": {
        "action": "store_true",
        "help": "pass over broken JSON instead of stopping",
    },
    "target_bytes": {"type": int, "help": "the size that files should have"},
    "time_formats": {
        "nargs": "+",
        "help": "further time patterns, such as 'yyyy/MM/dd HH:mm:ss'",
    },
    "threshold": {
        "type": Decimal,
        "help": "the amount from which an order is of high value",
    },
}


def _get_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("`", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_summary(job),
            description=_get_summary(job),
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    subparsers.add_parser("queries", help="List the queries and what they return.")
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if name == "templates":
        parser.add_argument(
            "--japanese", dest=name, action="store_const", const=JAPANESE_INSIGHTS
        )
    else:
        flag = (
            name
            if parameter.default is parameter.empty
            else f"--{name.replace('_', '-')}"
        )
        parser.add_argument(flag, **_ARGUMENTS.get(name, {}))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a message and a non-zero status on invalid data."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name}: {_get_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return
    try:
        _COMMANDS[command](
            SparkSession.getActiveSession() or build_session(), **arguments
        )
    except (DataError, FileExistsError) as error:
        raise SystemExit(f"{command} stopped: {error}") from error
    except PySparkException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "USER_RAISED_EXCEPTION"):
            raise
        raise SystemExit(f"{command} stopped: {error}") from error
