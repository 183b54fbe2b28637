"""Monetary arithmetic. Sums are exact and rounded last, so totals don't depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    rint,
    signum,
    try_divide,
    when,
)


def line_total(quantity_col: str = "quantity", price_col: str = "unit_price") -> Column:
    """Return quantity times price, exact for decimal prices, or null if either is null."""
    return col(quantity_col) * col(price_col)


def sum_money(amount: Column) -> Column:
    """Compute the exact sum of doubles already rounded to cents and return it as a double."""
    cents = rint(amount * 100)
    # Try bigint first: casting a double to decimal goes through a string, which is slow.
    exact_cents = coalesce(cents.try_cast("long"), cents.try_cast("decimal(38,0)"))
    return coalesce(F.sum(exact_cents), lit(0)).cast("double") / 100


def round_money(amount: Column | str) -> Column:
    """Cast to double and round the exact binary value to two decimal places, half to even.

    2.675 rounds to 2.67 because that double is just below 2.675. This matches Python's ``round``
    and C's ``%.2f``; Spark's ``round`` and ``bround`` use the decimal representation instead.
    """
    value = (col(amount) if isinstance(amount, str) else amount).cast("double")
    cents = value * 100
    # The multiplication may have rounded to exactly a half cent. Since 100 = 128 - 32 + 4, these
    # steps recover the error exactly, and its sign shows which side the true product is on.
    rounding_error = value * 128 - cents - value * 32 + value * 4
    tie_adjustment = when(
        F.abs(cents - rint(cents)) == 0.5, signum(rounding_error) / 2
    ).otherwise(0)
    has_cent_precision = F.abs(cents) < 2.0**53
    return when(
        has_cent_precision, _normalize_negative_zero(rint(cents + tie_adjustment) / 100)
    ).otherwise(value)


def round_line_total(amount: Column) -> Column:
    """Round a double to cents as NumPy does: scale by 100, round half to even and scale back.

    This can differ from `round_money` when scaling yields a half cent: 2.675 rounds to 2.68.
    """
    return _normalize_negative_zero(rint(amount * 100) / 100)


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0


def format_money(amount: Column) -> Column:
    """Format a rounded amount without trailing zeros or an exponent, e.g. ``25`` or ``37.5``."""
    return regexp_replace(amount.cast("decimal(38,2)").cast("string"), r"\.00$|0$", "")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division has limited scale. A zero divisor yields null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
