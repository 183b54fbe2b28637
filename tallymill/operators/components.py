"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its own edge partition, and each node is
mapped to the best candidate representative across all tasks. The resulting self-loops are dropped.
The best node is the one with the lowest hash, reseeded each iteration, so even a single long chain
shrinks by a constant factor each time (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Edges are partitioned by both endpoints, so nodes may have any degree.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from tallymill.operators.joins import LookupTable, join_inner, join_left
from tallymill.session import get_rows_per_task
from tallymill.workspace import materialize, materialize_and_measure


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``, the smallest node ID in its connected component.

    ``raw_edges`` has two columns of bigint node IDs. Nodes with only self-loops are excluded.
    """
    edges, edge_count = _distinct_edges(raw_edges.toDF("a", "b"))
    mappings = []
    for seed in count():
        num_partitions = edge_count // get_rows_per_task(raw_edges.sparkSession) + 1
        mappings.append(
            materialize(_select_representatives(edges, num_partitions, seed))
        )
        if num_partitions == 1:
            break
        edges, edge_count = _distinct_edges(_contract_edges(edges, mappings[-1]))

    roots = mappings.pop()
    while mappings:
        root_lookup = roots.selectExpr(
            "node AS representative", "representative AS home"
        )
        roots = join_left(mappings.pop(), root_lookup, ["representative"]).selectExpr(
            "node", "coalesce(home, representative) AS representative"
        )
    component_ids = roots.groupBy("representative").agg(
        F.min("node").alias("component")
    )
    return join_inner(roots, component_ids, ["representative"]).select(
        "node", "component"
    )


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_df = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    deduplicated_df, metrics = materialize_and_measure(
        canonical_df.distinct(), edges=F.count("*")
    )
    return deduplicated_df, metrics["edges"]


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookup = LookupTable(mapping, ["node"])
    src_mapped_df = lookup.join(edges.toDF("node", "b")).selectExpr(
        "representative AS a", "b AS node"
    )
    return lookup.join(src_mapped_df).selectExpr("a", "representative AS b")


def _select_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    # The final iteration needs all remaining edges in one task, so it uses no partition key.
    partitioned_df = (
        edges.coalesce(1)
        if num_partitions == 1
        else edges.repartition(num_partitions, "a", "b")
    )
    hashed_df = partitioned_df.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_hash", f"xxhash64(b, {seed}) AS b_hash"
    )
    candidates = hashed_df.mapInArrow(
        _make_component_finder(), "node long, offer long, offer_hash long"
    )
    return candidates.groupBy("node").agg(
        min_by("offer", "offer_hash").alias("representative")
    )


def _make_component_finder() -> Callable:
    """Build the partition function. A closure is pickled by value, so executors need only NumPy."""

    def find_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = list(batches)
        if not partition:
            return
        a, b, a_hash, b_hash = (
            column.to_numpy() for column in pa.Table.from_batches(partition)
        )
        # Hashing a single bigint is collision-free, so sorted hashes index the nodes by priority.
        hashes, first_idx, endpoints = np.unique(np.r_[a_hash, b_hash], True, True)
        nodes = np.r_[a, b][first_idx]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(hashes))
        while ((roots := parent[endpoints])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pa.record_batch(
            {"node": nodes, "offer": nodes[parent], "offer_hash": hashes[parent]}
        )

    return find_representatives
