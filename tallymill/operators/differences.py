"""Operators for reconciling two tables that should contain the same data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import quoted, union_all


def diff_by_position(
    sides: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return the positions at which two ordered results differ.

    Both named sides must have the ``by`` columns, a ``position`` and the same value columns. The
    values are returned as one struct per side, which is null where that side has no such position.
    """
    keys = [*by, "position"]
    left, right = (
        df.selectExpr(*keys, f"struct(* EXCEPT ({', '.join(keys)})) AS {quoted(name)}")
        for name, df in sides.items()
    )
    return left.join(right, keys, "full").filter(
        f"NOT ({' <=> '.join(map(quoted, sides))})"
    )


def diff_by_key(
    sides: Mapping[str, DataFrame], keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return the keys for which the sum of any measure differs between two named tables.

    ``measures`` maps names to SQL expressions. Sums are returned as ``<side>_<name>``, with 0
    where a side has no values. Null keys are compared like any other. Uses one shuffle and no join.
    """
    union_df = union_all(
        df.selectExpr(
            *keys,
            *(
                f"{expr if side == current_side else 'NULL'} AS {side}_{name}"
                for name, expr in measures.items()
                for side in sides
            ),
        )
        for current_side, df in sides.items()
    )
    sums = (
        F.expr(f"coalesce(sum({side}_{name}), 0) AS {side}_{name}")
        for name in measures
        for side in sides
    )
    mismatch_conditions = (
        " <> ".join(f"{side}_{name}" for side in sides) for name in measures
    )
    return union_df.groupBy(*keys).agg(*sums).filter(" OR ".join(mismatch_conditions))
