"""Read JSON Lines with inconsistent keys and mixed value types.

A record is a line that, after trimming, is exactly one standard JSON object. For duplicate keys,
the last value is used. Values are read as strings: a JSON string yields its content, and a number,
boolean or array yields its JSON text, so ``200`` and ``"200"`` are equal. Missing keys, nulls and
objects yield null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, isnotnull, isnull, when

from tallymill.functions.text import trim_whitespace
from tallymill.operators.columns import filter_computed_not_null, quoted, with_computed
from tallymill.sources.strict_json import (
    is_object_member,
    string_struct_ddl,
    unwrap_numbers,
    with_json_value,
    with_json_object,
    wrap_numbers,
)
from tallymill.sources.tables import build_stream_reader


def classify_json_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the top-level ``fields`` of each ``line`` and classify it in ``line_kind``.

    The kinds are ``record``, ``blank``, ``not_an_object`` (any other JSON value) and
    ``malformed_json``.
    """
    text = col("_text")
    line_kind = (
        when(isnotnull("_members"), "record")
        .when(expr("coalesce(_text, '') = ''"), "blank")
        .when(expr("_other IS NOT NULL OR _text = 'null'"), "not_an_object")
        .otherwise("malformed_json")
    )
    members = {field: col(f"_members.{quoted(field)}") for field in fields}
    values = {
        field: when(~is_object_member(text, field, member), member)
        for field, member in members.items()
    }
    non_record_text = when(isnull("_members"), text)
    parsed_df = with_json_value(
        _with_members(lines_df, fields), "_other", non_record_text
    )
    return with_computed(parsed_df, line_kind=line_kind, **values).drop(
        "_text", "_members", "_other"
    )


def parse_json_lines(
    lines_df: DataFrame, fields: Sequence[str], *, skip_malformed: bool = False
) -> DataFrame:
    """Replace ``line`` with its parsed ``fields``, one row per record. Blank lines are skipped.

    Any other line that is not a JSON object fails the job, unless ``skip_malformed`` is set.
    """
    predicate = "line_kind = 'record'"
    if not skip_malformed:
        error_expr = "raise_error(concat('A log line is no JSON object: ', line))"
        predicate = f"if(line_kind IN ('record', 'blank'), {predicate}, {error_expr})"
    return (
        classify_json_lines(lines_df, fields)
        .filter(predicate)
        .drop("line", "line_kind")
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files from a directory as rows of ``file_name`` and ``line``."""
    lines_df = build_stream_reader(spark).text(path, lineSep="\n")
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def scan_jsonl(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    *,
    skip_malformed: bool = False,
) -> DataFrame:
    """Read JSON Lines files into one string column per field; see `parse_json_lines`."""
    lines_df = spark.read.text(path, lineSep="\n").toDF("line")
    return parse_json_lines(lines_df, fields, skip_malformed=skip_malformed)


def flatten_json_lines(
    lines_df: DataFrame, paths: Sequence[str], separator: str = "_"
) -> DataFrame:
    """Replace ``line`` with one string column per dotted key path, one row per record.

    Each column name is the path's keys joined with ``separator``. The value is null if the path is
    missing, traverses a non-object, or resolves to null or an object. Numbers keep their original
    text, including inside arrays.
    """
    key_paths = [tuple(path.split(".")) for path in paths]
    nodes = {
        key_path[:depth]
        for key_path in key_paths
        for depth in range(1, len(key_path) + 1)
    }
    column_names = {node: f"_node_{index}" for index, node in enumerate(sorted(nodes))}

    def get_child_keys(parent: tuple[str, ...]) -> list[str]:
        return [node[-1] for node in column_names if node[:-1] == parent]

    # Parse one level at a time. Each node gets a struct of its members, or null for a non-object.
    wrapped_df = with_computed(lines_df, line=wrap_numbers(col("line")))
    records_df = filter_computed_not_null(
        _with_members(wrapped_df, get_child_keys(())), "_members"
    )
    texts = {(): col("_text")}
    members = {(): col("_members")}
    for depth in range(1, max(map(len, key_paths)) + 1):
        level_columns = {}
        for node in (node for node in column_names if len(node) == depth):
            parent, name = node[:-1], column_names[node]
            texts[node] = members[parent][node[-1]]
            # Use a placeholder field for leaf nodes so objects can still be told from non-objects.
            parsed_struct = from_json(
                texts[node], string_struct_ddl(get_child_keys(node) or ["any"])
            )
            level_columns[name] = when(
                is_object_member(texts[parent], node[-1], texts[node]), parsed_struct
            )
            members[node] = col(name)
        records_df = with_computed(records_df, **level_columns)
    leaves = {
        key_path: when(members[key_path].isNull(), unwrap_numbers(texts[key_path]))
        for key_path in key_paths
    }
    return records_df.select(
        *(quoted(name) for name in lines_df.columns if name != "line"),
        *(leaf.alias(separator.join(key_path)) for key_path, leaf in leaves.items()),
    )


def _with_members(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the trimmed line as ``_text`` and its struct as ``_members`` (null for non-records)."""
    trimmed_df = lines_df.withColumn("_text", trim_whitespace(col("line")))
    return with_json_object(trimmed_df, "_members", col("_text"), keys)
