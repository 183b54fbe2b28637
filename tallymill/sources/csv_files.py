"""Readers for CSV files with headers. Columns are always resolved by name.

The dialect is RFC 4180: a quoted cell may contain commas, line breaks and doubled quotes, and a
backslash is not an escape character. Empty cells and missing-value markers are read as null.

`scan_csv_raw` and `scan_csv` read files of any size that share a header. `split_csv_files` and
`scan_csv_files` read many files with differing headers, which Spark's reader does not support.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions.numbers import parse_as
from tallymill.functions.text import MISSING_MARKERS, missing_to_null
from tallymill.operators.columns import quoted, with_computed
from tallymill.sources.csv_records import (
    split_cells,
    read_header,
    split_records,
    scan_records,
    unquoted,
)
from tallymill.sources.tables import require_columns, scan_whole_files


def scan_csv_raw(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    multiline: bool = True,
    markers: Sequence[str] = MISSING_MARKERS,
    place_column: str | None = None,
) -> DataFrame:
    """Read the named columns as strings, preserving invalid values for later cleaning.

    Fails on missing columns, mismatched headers and records with extra cells. Short records are
    padded with nulls. ``place_column`` adds a sort key that orders rows by file name, then by
    position within the file. For ``multiline``, see `scan_records`.
    """
    raw_df = scan_records(spark, path, multiline=multiline)
    header = read_header(raw_df, path)
    require_columns(header, columns, path)

    records_df = with_computed(raw_df, cells=split_cells(col("record")))
    header_names = array(*(unquoted(get("cells", i)) for i in range(len(header))))
    header_mismatch = col("is_header") & ~header_names.eqNullSafe(lit(header))
    is_data = (
        when(header_mismatch, _raise_error(f"A header in {path} differs: ", "record"))
        .when(
            size("cells") > len(header),
            _raise_error(f"A record of {path} has surplus cells: ", "record"),
        )
        .otherwise(~col("is_header"))
    )
    sort_columns = [col("place").alias(place_column)] if place_column else []
    data_columns = (get("cells", header.index(name)).alias(name) for name in columns)
    return _decode_cells(
        records_df.filter(is_data).select(*sort_columns, *data_columns),
        columns,
        markers,
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool = True,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Like `scan_csv_raw`, but cast to ``schema`` and fail on any value that cannot be cast."""
    raw_df = scan_csv_raw(
        spark, path, schema.names, multiline=multiline, markers=markers
    )
    casts = {
        f.name: _cast_or_raise(f, path) for f in schema if f.dataType != StringType()
    }
    return (
        with_computed(raw_df, **casts).select(*map(quoted, schema.names))
        if casts
        else raw_df
    )


def _cast_or_raise(field: StructField, path: str) -> Column:
    cell = col(quoted(field.name))
    data_type = field.dataType
    error = _raise_error(
        f"A {field.name} in {path} is no {data_type.simpleString()}: ", cell
    )
    return when(cell.isNotNull(), coalesce(parse_as(cell, data_type), error))


def split_csv_files(
    files_df: DataFrame,
    columns: Sequence[str],
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Parse each file's ``body`` into records using that file's header.

    Returns one row per record with the file's other columns, the requested columns as strings,
    the count missing from the header (``lacking_columns``) and the record's extra cell count
    (``surplus_cells``, negative for short records). A file with no records produces a single row
    with ``is_record`` set to false.
    """
    passthrough_columns = [quoted(name) for name in files_df.columns if name != "body"]
    header = transform(split_cells(expr("coalesce(get(_lines, 0), '')")), unquoted)
    positions = array(*(array_position("_header", name) for name in columns))
    with_header_df = (
        files_df.select(
            *passthrough_columns, split_records(col("body")).alias("_lines")
        )
        .withColumn("_header", header)
        .withColumns(
            {"_places": positions.cast("array<int>"), "_width": array_size("_header")}
        )
    )
    records_df = with_header_df.selectExpr(
        *passthrough_columns,
        "_places",
        "_width",
        f"{len(columns)}L - array_size(array_remove(_places, 0)) AS lacking_columns",
        "explode_outer(slice(_lines, 2, size(_lines))) AS _record",
    )
    selected_df = with_computed(
        records_df, _cells=split_cells(col("_record"))
    ).selectExpr(
        *passthrough_columns,
        "lacking_columns",
        "_record IS NOT NULL AS is_record",
        "array_size(_cells) - _width AS surplus_cells",
        *(
            f"get(_cells, _places[{i}] - 1) AS {quoted(name)}"
            for i, name in enumerate(columns)
        ),
    )
    return _decode_cells(selected_df, columns, markers)


def _decode_cells(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str]
) -> DataFrame:
    cells = {name: col(quoted(name)) for name in columns}
    unquoted_df = with_computed(
        df, **{name: unquoted(cell) for name, cell in cells.items()}
    )
    return unquoted_df.withColumns(
        {name: missing_to_null(cell, markers) for name, cell in cells.items()}
    )


def scan_csv_files(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    drop_surplus: bool = False,
) -> DataFrame:
    """Read ``file_name`` and the named string columns from CSV files with differing headers.

    Columns missing from a header are null. Unless ``drop_surplus`` is set, a record with extra
    cells fails the read, since its values may be misaligned.
    """
    files_df = scan_whole_files(spark, path)
    records_df = split_csv_files(files_df, columns).filter("is_record")
    if not drop_surplus:
        error = _raise_error("A record has surplus cells in ", "file_name")
        records_df = records_df.filter(
            when(col("surplus_cells") > 0, error).otherwise(True)
        )
    return records_df.select("file_name", *map(quoted, columns))


def _raise_error(message: str, detail: Column | str) -> Column:
    return raise_error(concat(lit(message), detail))
