"""Run an operator as a series of steps whose results are staged to survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import session_settings
from tallymill.workspace import staged

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a step is staged, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The staged tables are deleted on exit, so the final result must be materialized inside the
    block. Stage an aggregate before joining it back to its source rows: Spark only optimizes a
    skewed join when both sides come directly from a shuffle.
    """
    with session_settings(spark, _STEP_SETTINGS), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))
