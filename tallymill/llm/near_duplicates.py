"""Near-duplicate detection using LSH over SetSketch registers, with exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. Nodes that match on a band of
registers share a bucket, where each is compared only with the bucket's first node, so the cost is
linear in the size of a near-duplicate group. A bucket whose nodes end up in one connected component
needs no further comparisons. Nodes in all other buckets go through the exact similarity join in
`rare_shingles`.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tallymill.llm import rare_shingles
from tallymill.llm.set_sketch import REGISTER, estimate_similarity, sketch_sets
from tallymill.llm.steps import Store, stored_steps
from tallymill.llm.words import (
    to_list_array,
    map_slices,
    distinct_per_row,
    hash_words,
    utf8_bytes,
    hash_word_windows,
)
from tallymill.operators.components import connected_components
from tallymill.sources.tables import ensure_min_partitions
from tallymill.workspace import materialize

# Prune pairs whose estimated similarity is more than this many standard errors below the threshold.
_MARGIN = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. ``percent`` is the Jaccard similarity threshold on word shingles.

    A pair at the threshold shares no band with probability (1 - (percent / 100) ** band_registers)
    ** bands. That is 5e-7 with the defaults; a lower threshold needs shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_registers: int = 6

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_registers) < 1:
            raise ValueError("Shingles and bands cannot be empty.")
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Groups are the connected components of the near-duplicate graph. Each is identified by its
    smallest ``doc_id``, and that document is kept. ASCII letters are lowercased, and shingles are
    compared by 64-bit hashes.

    A text shorter than a shingle yields one shingle; long texts are never truncated. Texts that are
    null or have no words match nothing. Duplicate rows get the same result. A row with a null id
    has no component and is not kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select("doc_id", "text")
    with stored_steps(documents.sparkSession) as store:
        sketched = ensure_min_partitions(texts).select(
            "doc_id", _compute_sketch(config).alias("sketch")
        )
        sketches = store(sketched.select("doc_id", "sketch.*"))
        nodes = store(
            sketches.filter("size > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "size", "registers")
            .agg(F.min("doc_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_components(texts, nodes, config, store)
        node_components = _with_component(
            nodes.select("node", "digest", "first_id"), components
        )
        component_ids = store(
            node_components.groupBy("component").agg(F.min("first_id").alias("name"))
        )
        digest_components = node_components.join(component_ids, "component").select(
            "digest", "name"
        )
        return materialize(
            sketches.join(digest_components, "digest", "left")
            .selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(doc_id IS NULL, NULL, coalesce(name, doc_id)) AS component_id",
            )
            .selectExpr("*", "coalesce(doc_id = component_id, false) AS kept")
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's kept document with all its columns, deduplicated by ``doc_id``."""
    kept_ids = (
        find_near_duplicate_groups(documents, config).filter("kept").select("doc_id")
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    return (
        documents.select("doc_id", struct("*").alias("row"))
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(kept_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Find connected components in three passes, each checking only pairs not yet connected."""
    bucket_members = store(_assign_lsh_buckets(nodes, config, store))
    candidates = store(_find_candidate_pairs(bucket_members, nodes, config))
    shingle_sets = store(
        _build_shingle_sets(
            texts, nodes.join(bucket_members, "node", "left_semi"), config
        )
    )

    best_pairs = candidates.groupBy("a").agg(
        expr("max_by(b, struct(estimate, b)) AS b")
    )
    edges = store(_verify_pairs(best_pairs, shingle_sets, config))
    components = store(connected_components(edges))

    def add_verified_edges(pairs: DataFrame) -> None:
        nonlocal edges, components
        if (pairs := store(pairs)).isEmpty():
            return
        if not (
            new_edges := store(_verify_pairs(pairs, shingle_sets, config))
        ).isEmpty():
            edges = edges.union(new_edges)
            components = store(connected_components(edges))

    other_members = _with_component(
        bucket_members.filter("node <> first_node"), components
    )
    bucket_spans = other_members.groupBy("bucket").agg(
        rare_shingles.spans_components().alias("spans")
    )
    unresolved_nodes = other_members.join(
        store(bucket_spans.filter("spans")), "bucket"
    ).select("node", "component")
    unresolved_sets = store(shingle_sets.join(unresolved_nodes.distinct(), "node"))
    prefixes = store(
        rare_shingles.get_prefix_shingles(unresolved_sets, config.percent, store)
    )
    hub_pairs = rare_shingles.find_hub_pairs(prefixes, config.percent, store)
    add_verified_edges(
        _filter_cross_component_pairs(candidates, components).union(hub_pairs)
    )

    prefixes = store(_with_component(prefixes.drop("component"), components))
    add_verified_edges(
        rare_shingles.find_cross_component_pairs(prefixes, config.percent, store)
    )
    return components


def _assign_lsh_buckets(
    nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``first_node``, excluding singleton buckets."""
    band_bytes = config.band_registers * REGISTER.itemsize
    band_hashes = (
        f"xxhash64({band}, substr(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(config.bands)
    )
    banded = nodes.selectExpr(
        "node", "first_id", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(min_by("node", "first_id").alias("first_node"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return banded.join(store(shared_buckets), "bucket").select(
        "bucket", "node", "first_node"
    )


def _find_candidate_pairs(
    bucket_members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each node ``a`` with its buckets' first nodes ``b``, pruning by estimated similarity."""
    num_registers = config.registers
    threshold = config.percent / 100

    @arrow_udf("double")
    def similarity_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        buffers = (utf8_bytes(side.field("registers"))[0] for side in (a, b))
        sketches = (
            buffer.view(REGISTER).reshape(-1, num_registers) for buffer in buffers
        )
        sizes = (side.field("size").to_numpy() for side in (a, b))
        return pa.array(estimate_similarity(*sketches, *sizes))

    pairs = (
        bucket_members.selectExpr("node AS a", "first_node AS b")
        .filter("a <> b")
        .distinct()
    )
    pair_sketches = _join_pair_values(
        pairs, nodes.select("node", struct("size", "registers"))
    )
    min_estimate = threshold - _MARGIN * math.sqrt(
        threshold * (1 - threshold) / num_registers
    )
    scored_pairs = pair_sketches.select(
        "a", "b", similarity_udf.asNondeterministic()("of_a", "of_b").alias("estimate")
    )
    return scored_pairs.filter(col("estimate") >= min_estimate)


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    overlap = "bigint(size(array_intersect(of_a, of_b)))"
    total_size = "(bigint(size(of_a)) + size(of_b))"
    meets_threshold = (
        f"{100 + config.percent} * {overlap} >= {config.percent} * {total_size}"
    )
    return (
        _join_pair_values(pairs, shingle_sets).filter(meets_threshold).select("a", "b")
    )


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    return pairs.join(values.toDF("a", "of_a"), "a", how).join(
        values.toDF("b", "of_b"), "b", how
    )


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    pair_components = _join_pair_values(pairs, components, "left")
    return pair_components.filter("coalesce(of_a, a) <> coalesce(of_b, b)").select(
        "a", "b"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``shingles``. The digest disambiguates texts that share an id."""
    shingle_words = config.shingle_words

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = to_list_array(
            *_extract_shingles(batch, shingle_words), len(batch)
        )
        return pa.StructArray.from_arrays(
            [_compute_digests(shingle_sets), shingle_sets], ["digest", "shingles"]
        )

    @arrow_udf("digest binary, shingles array<long>")
    def shingle_udf(text: pa.Array) -> pa.Array:
        return map_slices(shingle_batch, text)

    node_texts = texts.join(
        nodes.selectExpr("first_id AS doc_id", "node", "digest"), "doc_id"
    )
    shingle_sets = node_texts.select(
        "node", "digest", shingle_udf.asNondeterministic()("text").alias("own")
    )
    matching = shingle_sets.filter("own.digest = digest").select("node", "own.shingles")
    return matching.dropDuplicates(["node"])


def _compute_sketch(config: SimilarityConfig) -> Column:
    shingle_words = config.shingle_words
    num_registers = config.registers

    def sketch_batch(batch: pa.Array) -> pa.Array:
        row_indices, shingles = _extract_shingles(batch, shingle_words)
        shingle_sets = to_list_array(row_indices, shingles, len(batch))
        sketches = sketch_sets(
            row_indices, shingles.view(np.uint64), len(batch), num_registers
        )
        registers = pa.array([sketch.tobytes() for sketch in sketches], pa.binary())
        fields = [
            _compute_digests(shingle_sets),
            shingle_sets.value_lengths().cast(pa.int64()),
            registers,
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "registers"])

    @arrow_udf("digest binary, size long, registers binary")
    def sketch_udf(text: pa.Array) -> pa.Array:
        return map_slices(sketch_batch, text)

    return sketch_udf("text")


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    row_indices, word_hashes = hash_words(pc.ascii_lower(texts))
    window_hashes, is_full_window = hash_word_windows(
        row_indices, word_hashes, shingle_words
    )
    is_shingle = is_full_window | (np.diff(row_indices, prepend=-1) > 0)
    return distinct_per_row(
        row_indices[is_shingle], window_hashes[is_shingle].view(np.int64)
    )


def _compute_digests(shingle_sets: pa.ListArray) -> pa.Array:
    arrays = np.split(
        shingle_sets.values.to_numpy(), shingle_sets.offsets.to_numpy()[1:]
    )[:-1]
    return pa.array(
        [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in arrays],
        pa.binary(),
    )
