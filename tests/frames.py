"""Helpers for building small test DataFrames and collecting results as plain Python values."""

import json
from collections import Counter
from collections.abc import Callable, Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema: StructType | str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples. Decimals may be given as numbers, and dates as strings."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    columns = list(zip(*records)) or [()] * len(arrow_schema)
    return pa.table(
        [
            _make_arrow_array(values, field.type)
            for values, field in zip(columns, arrow_schema)
        ],
        schema=arrow_schema,
    )


def _make_arrow_array(values: tuple, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_decimal(data_type):
        return pa.array(
            [None if value is None else Decimal(str(value)) for value in values],
            data_type,
        )
    if pa.types.is_date(data_type):
        return pa.array([value and str(value) for value in values], pa.string()).cast(
            data_type
        )
    return pa.array(values, data_type)


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, optionally sorted by the given columns. Timestamps are in UTC."""
    table = (df.orderBy(*order_by) if order_by else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(df: DataFrame) -> Counter:
    return Counter(rows(df))


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], data_type: str, inputs
) -> list:
    """Evaluate a column function on each input using generated code, avoiding constant folding."""
    indexed_df = make_df(
        spark, f"n long, input {data_type}", enumerate(inputs)
    ).repartition(2)
    return [
        value for _, value in rows(indexed_df.select("n", function(col("input"))), "n")
    ]


def read_rows_in_file_order(folder: Path) -> list[dict]:
    return [
        row
        for part in sorted(folder.glob("part-*"))
        for row in pq.read_table(part).to_pylist()
    ]


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))
