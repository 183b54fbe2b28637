"""DuckDB SQL versions of the column functions, for the ``sql`` modules that cross-check the jobs.

Each takes and returns a SQL expression. They share no logic with their Spark counterparts.
"""

from tallymill.functions.text import MISSING_MARKERS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET_PATTERN = "([+-])([0-9]{2}):([0-9]{2})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_blank(text: str) -> str:
    """Check whether text is null, empty or only whitespace."""
    return f"(coalesce({trim_whitespace(text)}, '') = '')"


def is_missing_marker(cell: str) -> str:
    """Check whether a cell is a missing-value marker."""
    return f"({cell} IN {MISSING_MARKERS!r})"


def number(text: str) -> str:
    """Parse text as a finite double; return null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    is_number = f"regexp_full_match({trim_whitespace(text)}, '{pattern}')"
    return f"if({is_number} AND isfinite({value}), {value}, NULL)"


def day(text: str) -> str:
    """Parse a strict ``YYYY-MM-DD`` date; return null if invalid."""
    return f"if(regexp_full_match({text}, '{_DATE_PATTERN}'), try_cast({text} AS DATE), NULL)"


def time(text: str) -> str:
    """Parse an ISO date or datetime as a UTC timestamp; return null if invalid."""
    trimmed = trim_whitespace(text)
    local_timestamp = f"try_cast(regexp_extract({trimmed}, '^{_DATE_PATTERN}({_TIME_PATTERN})?') AS TIMESTAMP)"
    sign, hours, minutes = (
        f"regexp_extract({trimmed}, '{_OFFSET_PATTERN}$', {i})" for i in (1, 2, 3)
    )
    offset_minutes = " * 60 + ".join(
        f"({sign} || '0' || {part})::INT" for part in (hours, minutes)
    )
    is_iso_format = f"regexp_full_match({trimmed}, '{_DATE_PATTERN}({_TIME_PATTERN}(Z|{_OFFSET_PATTERN})?)?')"
    return (
        f"if({is_iso_format}, {local_timestamp} - to_minutes({offset_minutes}), NULL)"
    )


def round_money(amount: str) -> str:
    """Cast an amount to double and round the exact binary value to two decimal places."""
    return f"printf('%.2f', ({amount})::DOUBLE)::DOUBLE"


def quantile(value: str, probability: float) -> str:
    """Aggregate doubles into a quantile, interpolating linearly at ``(n - 1) * probability``."""
    sorted_values = f"list_sort(list({value}) FILTER ({value} IS NOT NULL))"
    position = f"((count({value}) - 1) * {probability})"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    interpolated = f"{lower} + ({upper} - {lower}) * ({position} % 1)::DOUBLE"
    return f"if({position} % 1 = 0.5, ({lower} + {upper}) / 2, {interpolated})"


def iqr_bounds(value: str) -> str:
    """Aggregate doubles into ``q1``, ``q3`` and the IQR ``lower_bound`` and ``upper_bound``."""
    return (
        f"{quantile(value, 0.25)} AS q1, {quantile(value, 0.75)} AS q3,"
        " q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"
    )
