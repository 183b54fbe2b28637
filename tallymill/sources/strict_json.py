"""Strict JSON parsing, with all members read as strings.

By default, ``from_json`` accepts single quotes and NaN, ignores content after the first value, and
does not distinguish an object from an array of objects. This module therefore parses the input as
the first element of a pair whose second element holds a sentinel: the hash of the input. The parser
finds the sentinel in second position only if the input is exactly one standard JSON value of the
expected type.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    forall,
    from_json,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
    xxhash64,
)

from tallymill.operators.columns import quoted

_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Patterns for JSON tokens and for the text between the previous match and a member's numeric value.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NUMBER_PREFIX_PATTERN = rf'\G(?:{_STRING_PATTERN}|[^":]++|:(?!\s*+-?+\d))*+:\s*+'
_HIGH_PRECISION_NUMBER_PATTERN = r":\s*+-?+\d(?:[\d.]{15}|[\d.]*+[eE])"

# Randomly generated per process to prevent accidental or deliberate collisions with the input.
_NUMBER_MARKER = uuid.uuid4().hex


def string_struct_ddl(keys: Iterable[str]) -> str:
    """Return the DDL for a struct with one string field per key."""
    return "struct<" + ", ".join(f"{quoted(key)}: string" for key in keys) + ">"


def with_json_object(
    df: DataFrame, output_column: str, text: Column, keys: Iterable[str]
) -> DataFrame:
    """Add a struct column of the given keys; null unless ``text`` is exactly one JSON object."""
    return _with_parsed_json(
        df,
        output_column,
        text,
        string_struct_ddl([*keys, "_seal"]),
        '{"_seal":#}',
        "#._seal",
    )


def with_json_object_array(
    df: DataFrame, output_column: str, text: Column, keys: Iterable[str]
) -> DataFrame:
    """Add an array-of-structs column; null unless ``text`` is exactly one JSON array of objects."""
    type_ddl = f"array<{string_struct_ddl([*keys, '_seal'])}>"
    arrays_df = _with_parsed_json(
        df, output_column, text, type_ddl, '[{"_seal":#}]', "get(#, 0)._seal"
    )
    return arrays_df.withColumn(
        output_column, when(forall(output_column, isnotnull), col(output_column))
    )


def with_json_value(df: DataFrame, output_column: str, text: Column) -> DataFrame:
    """Add the parsed value as a string; null unless ``text`` is exactly one non-null JSON value."""
    return _with_parsed_json(df, output_column, text, "string", "#", "#")


def _with_parsed_json(
    df: DataFrame,
    output_column: str,
    text: Column,
    type_ddl: str,
    json_template: str,
    sql_template: str,
) -> DataFrame:
    """Parse ``text`` as ``type_ddl``, using a trailing sentinel to validate it.

    ``json_template`` is JSON of that type, with ``#`` in place of the sentinel. ``sql_template``
    extracts the sentinel again, with ``#`` in place of the parsed element that contains it.
    """
    prefix, suffix = json_template.split("#")
    pair_json = concat(
        lit('{"pair":['), text, lit(f',{prefix}"'), "_seal", lit(f'"{suffix}]}}')
    )
    parsed_sentinel = sql_template.replace("#", "get(_parsed.pair, 1)")
    is_valid = f"_parsed.fault IS NULL AND size(_parsed.pair) = 2 AND {parsed_sentinel} = _seal"
    return (
        df.withColumn("_seal", xxhash64(text).cast("string"))
        .withColumn(
            "_parsed",
            from_json(
                pair_json, f"pair array<{type_ddl}>, fault string", _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn(output_column, expr(f"if({is_valid}, _parsed.pair[0], NULL)"))
        .drop("_seal", "_parsed")
    )


def is_object_member(parent: Column, key: str, member_text: Column) -> Column:
    """Check whether a member of the JSON object ``parent``, already read as a string, is an object.

    A serialized object looks the same as a string that starts with a brace. The parent is reparsed
    to determine the type only in that case.
    """
    member_type = schema_of_variant(from_json(parent, f"{quoted(key)} variant")[key])
    return when(
        member_text.startswith("{"), ~member_type.eqNullSafe("STRING")
    ).otherwise(False)


def quote_high_precision_numbers(text: Column) -> Column:
    """Quote all numeric members in the JSON text if any could lose precision as a double."""
    quoted_text = regexp_replace(
        text, f"({_NUMBER_PREFIX_PATTERN})({_NUMBER_PATTERN})", '$1"$2"'
    )
    return when(text.rlike(_HIGH_PRECISION_NUMBER_PATTERN), quoted_text).otherwise(text)


def wrap_numbers(text: Column) -> Column:
    """Wrap each JSON number in a marker-prefixed string so that parsing preserves it verbatim."""
    pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?!\s*+:)'
    return regexp_replace(text, pattern, f'$1"#{_NUMBER_MARKER}$2"')


def unwrap_numbers(member: Column) -> Column:
    """Restore the original number literals in a member parsed from `wrap_numbers` output."""
    pattern = rf'"#{_NUMBER_MARKER}([^"]*)"|\A#{_NUMBER_MARKER}'
    unwrapped_text = regexp_replace(member, pattern, "$1")
    return when(member.contains(_NUMBER_MARKER), unwrapped_text).otherwise(member)
