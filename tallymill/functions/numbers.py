"""Lenient number parsing: invalid values become null regardless of ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    rtrim,
    when,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType

from tallymill.functions.text import matches_trimmed, trim_whitespace

# An ASCII decimal with optional sign and exponent. A plain cast would also accept NaN, inf and 1d.
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def parse_number(text: Column) -> Column:
    """Parse text as a finite double, ignoring surrounding whitespace; return null if invalid."""
    value = _extract_number(text).try_cast("double")
    finite_value = when(F.abs(value) <= sys.float_info.max, value)
    return when(_is_simple_number(text, decimals=30), text.cast("double")).otherwise(
        finite_value
    )


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse text as a decimal; return null if it is invalid, overflows or would be rounded."""
    # Cap the exponent: casting 1e-999999999 would hang, and 1e-9999 is equally unrepresentable.
    capped_text = regexp_replace(
        _extract_number(text), r"(?<=[eE])([+-]?)0*+\d{5,}", "$19999"
    )
    value = capped_text.try_cast(decimal_type)
    exact_value = when(_significant_digits(text) == _significant_digits(value), value)
    return when(
        _is_simple_number(text, decimal_type.scale), text.try_cast(decimal_type)
    ).otherwise(exact_value)


def decimals_needed(text: Column) -> Column:
    """Return the minimum scale that represents a number exactly, as a double; null if invalid."""
    number = _extract_number(text)
    integer_part, fractional_part, exponent = (
        regexp_extract(number, r"\A[+-]?(\d*)\.?(\d*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fractional_part), lit("0"))
    scale = (
        length(digits)
        - length(integer_part)
        - coalesce(exponent.try_cast("double"), lit(0))
    )
    return when(
        number.isNotNull(), when((digits != "") & (scale > 0), scale).otherwise(0)
    )


def parse_whole(text: Column) -> Column:
    """Parse an integer value such as ``3``, ``3.0`` or ``3e2`` as a bigint, or return null."""
    return parse_decimal(text, DecimalType(19, 0)).try_cast("long")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type`` with the matching parser or a cast; return null if invalid."""
    if isinstance(data_type, LongType):
        return parse_whole(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    return (
        parse_number(text)
        if isinstance(data_type, DoubleType)
        else text.try_cast(data_type)
    )


def _is_simple_number(text: Column, decimals: int) -> Column:
    """Check whether text is a plain decimal that can be cast without further validation."""
    return text.rlike(rf"\A-?+\d{{1,30}}+(?:\.\d{{0,{decimals}}}+)?+\z")


def _extract_number(text: Column) -> Column:
    return when(matches_trimmed(text, NUMBER_PATTERN), trim_whitespace(text))


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number.cast("string"), r"[eE].*|\D", ""), lit("0"))


def round_quantity(quantity: Column) -> Column:
    """Round to the nearest integer, half to even; return null on bigint overflow."""
    return rint(quantity).try_cast("long")


def truncate_int(number: Column) -> Column:
    """Truncate a number to its integer part; return null on bigint overflow."""
    return number.try_cast("long")
