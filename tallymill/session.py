"""SparkSession creation and helpers for the configuration settings the library uses."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tallymill.rowsPerTask"

# Approximate size of a narrow row in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 16

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("tallymill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return how many narrow rows a task may sort or link before an operator splits the work."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed for ``rows`` narrow rows, at least the shuffle partition count."""
    return max(
        get_shuffle_partitions(spark), math.ceil(rows / get_rows_per_task(spark))
    )


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily tune scan and shuffle parallelism for the given number of narrow rows.

    Small partitions are coalesced only up to the per-task row limit, since a join may widen rows.
    """
    num_tasks = estimate_task_count(spark, rows)
    task_bytes = get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
    }
    with session_settings(spark, settings):
        yield


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, name: str, default: str | None = None) -> int:
    """Parse a size setting such as ``10MB`` into bytes. Library settings require a default."""
    setting = (
        (spark.conf.get(name, default) if default else spark.conf.get(name))
        .strip()
        .lower()
    )
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
