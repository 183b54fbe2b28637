"""Read files that each contain a single JSON array of objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallymill.functions.numbers import parse_as
from tallymill.operators.columns import quoted, with_computed
from tallymill.operators.joins import join_anti
from tallymill.session import get_conf_bytes
from tallymill.sources.json_chunks import smaller_arrays
from tallymill.sources.strict_json import (
    quote_high_precision_numbers,
    with_json_object_array,
)
from tallymill.sources.tables import scan_empty_files, scan_whole_files
from tallymill.workspace import stage_table

# Parsing an array takes many times its size in memory, so cap it at a fraction of a task's input.
_ARRAYS_PER_TASK = 16


def split_json_arrays(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode each file's ``body`` into typed records, preserving the other columns.

    A body that is not exactly one complete array of objects yields a single row with
    ``is_malformed`` set and no partial records. Numbers may be quoted and keep their exact decimal
    value. A number that cannot be cast losslessly to its column's type becomes null.
    """
    passthrough_columns = [quoted(name) for name in files_df.columns if name != "body"]
    arrays_df = with_json_object_array(
        files_df, "_objects", quote_high_precision_numbers(col("body")), schema.names
    )
    records_df = (
        arrays_df.selectExpr(
            *passthrough_columns, "_objects", "_objects IS NULL AS is_malformed"
        )
        .selectExpr(
            *passthrough_columns,
            "is_malformed",
            "inline(coalesce(_objects, array(NULL)))",
        )
        .select(*passthrough_columns, "is_malformed", *map(quoted, schema.names))
    )
    typed_columns = {
        field.name: parse_as(col(quoted(field.name)), field.dataType)
        for field in schema
    }
    return with_computed(records_df, is_malformed=col("is_malformed"), **typed_columns)


def split_json_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files of any size with `split_json_arrays`, including each record's ``file_name``.

    Large files are first split at element boundaries into smaller arrays, which are parsed in
    parallel like small files. A file's records are kept only if all of its chunks are valid.
    """
    max_bytes = (
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes") // _ARRAYS_PER_TASK
    )
    small_files_df = scan_whole_files(spark, path, max_bytes).union(
        scan_empty_files(spark, path)
    )
    records_df = split_json_arrays(small_files_df, schema)
    large_files_df = spark.read.text(path, lineSep="}").filter(
        f"_metadata.file_size > {max_bytes}"
    )
    if large_files_df.isEmpty():
        return records_df
    with smaller_arrays(large_files_df) as chunks_df:
        parsed_df = stage_table(split_json_arrays(chunks_df, schema))
    malformed_df = parsed_df.filter("is_malformed").distinct()
    return records_df.union(join_anti(parsed_df, malformed_df, ["file_name"])).union(
        malformed_df
    )


def parse_json_arrays(
    files_df: DataFrame, schema: StructType, *, skip_malformed: bool = False
) -> DataFrame:
    """Parse with `split_json_arrays`, failing on malformed files unless ``skip_malformed``."""
    return _get_valid_records(split_json_arrays(files_df, schema), skip_malformed)


def scan_json_array(
    spark: SparkSession, path: str, schema: StructType, *, skip_malformed: bool = False
) -> DataFrame:
    """Read a JSON array file, or a directory of them, into a DataFrame with the given schema."""
    return _get_valid_records(
        split_json_files(spark, path, schema), skip_malformed
    ).drop("file_name")


def _get_valid_records(records_df: DataFrame, skip_malformed: bool) -> DataFrame:
    error_expr = (
        "raise_error(concat(file_name, ' is no complete JSON array of objects'))"
    )
    predicate = (
        "NOT is_malformed"
        if skip_malformed
        else f"if(is_malformed, {error_expr}, true)"
    )
    return records_df.filter(predicate).drop("is_malformed")
