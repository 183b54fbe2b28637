"""Mix data sources using weights that vary over the course of training.

A source's schedule lists its weight at evenly spaced times from 0 to 1, linearly interpolated in
between. The area under the schedule determines the source's target word count, and the area up to
a given time determines how many of those words should be consumed by then. Inverting this
cumulative function assigns each document a time, and a range sort by time gives the training
order. Sources remain DataFrame rows throughout, so there may be any number of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from tallymill.llm.words import WORD_PATTERN
from tallymill.operators.joins import LookupTable
from tallymill.operators.ranking import (
    ascending,
    sort_rows,
    with_position,
    with_running_totals,
)
from tallymill.workspace import materialize


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count (0 for null or empty text).

    Rows with the same id and source are treated as one document, and their sizes are summed.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    return materialize(
        documents.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, in code point order with nulls last."""
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    sources = with_position(sizes.select("source").distinct(), ascending("source"))
    schedule_index = (col("position") % len(schedules)).cast("int")
    return sources.select("source", schedule_array[schedule_index].alias("schedule"))


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, *, volume: float = 1.0, max_epochs: int = 1
) -> DataFrame:
    """Allocate a budget of ``volume`` times the total word count across the sources.

    Returns ``source_size`` and ``target`` for each source. A target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed to the others by weight. Null is
    treated as a regular source. A source with a missing or all-zero ``schedule`` gets a target of 0.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    is_valid = (
        "size(schedule) > 1 AND forall(schedule, w -> w >= 0 AND w < double('inf'))"
    )
    error_message = "A schedule needs two or more weights, all finite and not negative."
    validated_schedules = schedules.selectExpr(
        "source AS listed",
        f"if({is_valid}, cast(schedule AS array<double>), raise_error('{error_message}')) AS schedule",
    )
    sources = materialize(
        source_sizes.join(validated_schedules, expr("source <=> listed"), "left")
        .selectExpr(
            "source", "source_size", "coalesce(schedule, array(0D, 0D)) AS schedule"
        )
        .withColumn("areas", expr(_CUMULATIVE_AREAS_EXPR))
        .selectExpr(
            "*",
            "element_at(areas, -1) AS weight",
            f"source_size * {max_epochs} AS supply",
        )
    )
    # Sources are exhausted in order of supply / weight. Assuming each prefix is exhausted gives a
    # candidate rate of words per unit weight for the rest, and the true rate is the maximum.
    cumulative = with_running_totals(
        sources.filter("weight > 0"),
        [],
        [expr("supply / weight"), "source"],
        {"supply": col("supply"), "weight": col("weight")},
    )
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    candidate_rates = try_divide(
        budget - col("supply_before"), expr("weight_total - weight_before")
    )
    rate = cumulative.agg(F.max(candidate_rates)).first()[0] or 0.0
    target = least(col("supply").cast("double"), col("weight") * rate)
    return sources.select(
        "source", "source_size", "schedule", "areas", target.alias("target")
    )


# The area under a schedule from time 0 up to each of its points.
_CUMULATIVE_AREAS_EXPR = """aggregate(sequence(1, size(schedule) - 1), array(0D), (areas, n) -> array_append(
    areas, areas[n - 1] + (schedule[n - 1] + schedule[n]) / 2 / (size(schedule) - 1)))"""


def build_training_order(
    sizes: DataFrame, targets: DataFrame, *, seed: int = 0
) -> DataFrame:
    """Return ``position``, id, source, size, ``epoch`` and ``time`` for each document occurrence.

    Each source uses all its documents before repeating any, in a new seeded order every epoch.
    Documents are never split, so a source misses its target by at most half a document. Documents
    without words are excluded. Ties in time are broken by source and id. Empty input produces an
    empty result.
    """
    lookup = LookupTable(targets.filter("target > 0"), ["source"])
    occurrences = lookup.join(sizes.filter("size > 0"), "inner").selectExpr(
        "doc_id",
        "source",
        "size",
        "explode(sequence(0, ceil(target / source_size) - 1)) AS epoch",
    )
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", "doc_id"), "doc_id"]
    cumulative = with_running_totals(
        occurrences, ["source"], sort_keys, {"words": col("size")}
    )
    # Within a schedule segment the weight is w + slope * t, so the area is quadratic in t.
    scheduled = (
        lookup.join(cumulative, "inner")
        .filter("words_before + size / 2 < target")
        .withColumn(
            "due", expr("(words_before + size / 2) / target * element_at(areas, -1)")
        )
        .withColumn("n", expr("size(filter(areas, area -> area < due)) - 1"))
        .selectExpr(
            "*",
            "(due - areas[n]) * (size(schedule) - 1) AS rest",
            "schedule[n] AS w",
            "schedule[n + 1] - schedule[n] AS slope",
        )
        .withColumn(
            "t", expr("2 * rest / (w + sqrt(greatest(w * w + 2 * slope * rest, 0)))")
        )
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "epoch",
            "(n + t) / (size(schedule) - 1) AS time",
        )
    )
    return with_position(scheduled, ascending("time", "source", "doc_id", "epoch"))


def apply_training_order(documents: DataFrame, order: DataFrame) -> DataFrame:
    """Return the original document rows, once per occurrence and range-sorted by position."""
    join_key = struct("doc_id", "source").alias("key")
    keyed = documents.select(join_key, struct("*").alias("row"))
    joined = keyed.join(order.select(join_key, "position"), "key")
    return sort_rows(joined, ["position"]).select("row.*")
