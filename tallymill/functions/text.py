"""Whitespace trimming, blank checks and missing-value normalization."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    split,
    translate,
    when,
)

# The characters with the Unicode White_Space property, as a string and as a regex class.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Markers that spreadsheets and dataframe libraries write to CSV for missing values.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    return btrim(text, lit(WHITESPACE_CHARS))


def strip_text(text: Column) -> Column:
    """Trim whitespace and replace null with an empty string."""
    return coalesce(trim_whitespace(text), lit(""))


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Check whether text fully matches a regex, ignoring surrounding whitespace."""
    return text.rlike(rf"\A{WHITESPACE_PATTERN}*+(?:{pattern}){WHITESPACE_PATTERN}*+\z")


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace. Never returns null."""
    return text.isNull() | text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def missing_to_null(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace empty strings and missing-value markers with null (exact match, no trimming)."""
    # A single literal split by the optimizer is much faster to build than one literal per marker.
    null_values = split(lit("\n".join(("", *markers))), "\n")
    return when(~array_contains(null_values, cell), cell)


def identifier_key(identifier: Column) -> Column:
    """Normalize an ID by trimming it and uppercasing ASCII letters; return null if blank."""
    normalized = translate(
        trim_whitespace(identifier), string.ascii_lowercase, string.ascii_uppercase
    )
    return nullif(normalized, lit(""))


def name_key(name: Column) -> Column:
    """Trim a name, collapse whitespace and lowercase ASCII letters; return null if blank."""
    collapsed = regexp_replace(trim_whitespace(name), f"{WHITESPACE_PATTERN}+", " ")
    return nullif(
        translate(collapsed, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )
