"""Strict date and timestamp parsing. Always uses UTC, regardless of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    pmod,
    replace,
    substring_index,
    timestamp_seconds,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tallymill.functions.text import (
    WHITESPACE_PATTERN,
    matches_trimmed,
    trim_whitespace,
)

# ISO 8601 timestamp components. Spark's casts alone would also accept "2024" or "2024-1-2 junk".
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
SLASH_DATE_PATTERN = r"\d{4}/\d\d/\d\d"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_day(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date; return null if malformed or not a calendar date."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp_utc(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp from an ISO date or datetime, falling back to ``formats``.

    Ignores surrounding whitespace, assumes UTC if no time zone is given and returns null for
    invalid input.
    """
    missing_suffix = (
        when(matches_trimmed(text, DATE_PATTERN + TIME_PATTERN + TIMEZONE_PATTERN), "")
        .when(matches_trimmed(text, DATE_PATTERN + TIME_PATTERN), "Z")
        .when(matches_trimmed(text, DATE_PATTERN), "T00:00:00Z")
    )
    is_complete = text.rlike(rf"\A{DATE_PATTERN}{TIME_PATTERN}{TIMEZONE_PATTERN}\z")
    iso_text = when(is_complete, text).otherwise(
        concat(trim_whitespace(text), missing_suffix)
    )
    fallbacks = (parse_time_with_format(text, pattern) for pattern in formats)
    return coalesce(iso_text.try_cast("timestamp_ltz"), *fallbacks)


def parse_time_with_format(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern, assuming UTC if it has no time zone.

    Returns null unless the text fully matches the pattern.
    """
    unquoted_pattern = re.sub(r"'[^']*'", "", pattern)
    zone_suffix, zone_pattern = (
        ("", "") if re.search("[OVXZxz]", unquoted_pattern) else (" Z", " X")
    )
    timestamp = try_to_timestamp(
        concat(trim_whitespace(text), lit(zone_suffix)), lit(pattern + zone_pattern)
    )
    # Pre-check the separators with a regex, because Spark's parser is slow on invalid input and
    # accepts signed years.
    separators = re.findall(r"[^A-Za-z]", re.sub(r"\[.*\]", "", unquoted_pattern))
    separator_regex = "".join(
        f"[^{re.escape(sep)}]*+{re.escape(sep)}" for sep in separators
    )
    return when(
        text.rlike(rf"\A{WHITESPACE_PATTERN}*+(?![+-]){separator_regex}"), timestamp
    )


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a UTC date from an ISO date or datetime, ``YYYY/MM/DD`` or one of ``formats``."""
    is_date = matches_trimmed(text, f"{DATE_PATTERN}|{SLASH_DATE_PATTERN}")
    iso_text = replace(trim_whitespace(text), lit("/"), lit("-"))
    parsed_date = when(is_date, iso_text.try_cast("date")).otherwise(
        utc_day(parse_timestamp_utc(text))
    )
    fallbacks = (try_to_date(trim_whitespace(text), pattern) for pattern in formats)
    return coalesce(parse_day(text), parsed_date, *fallbacks)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def format_day(date: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return date.cast("string")


def format_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_text = (epoch + make_dt_interval(secs=unix_seconds(timestamp))).cast("string")
    return concat(replace(utc_text, lit(" "), lit("T")), lit("Z"))
