"""Exact top-k inner product search using a Voronoi-partitioned join.

Based on Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using MapReduce",
2012. Queries and data vectors are assigned to the cell of their nearest pivot. A few candidates
from each cell give every query a lower bound on its k-th best score. Together with a cell's radius,
this bounds how far a vector can be from the cell and still make the top k of one of its queries.
Vectors are replicated only to the cell groups that need them, and each group is processed in tiles
of bounded size. When the bounds prune nothing, as with uniformly distributed high-dimensional
vectors, all tiles are computed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tallymill.errors import DataError
from tallymill.llm.steps import stored_steps
from tallymill.llm.words import to_list_array, positions_in_runs
from tallymill.operators.ranking import get_top_per_group
from tallymill.workspace import materialize

PIVOTS = 256
TILE_QUERIES = 2048
TILE_ROWS = 4096

_MATCH = "query_id long, vec_id long, score long"
_RESULT = "query_id long, rank int, vec_id long, score long"
# Bounds are computed in doubles, so widen them by this fraction of the largest squared norm.
_TOLERANCE = 1e-6
_TAKEN = np.iinfo(np.int64).min


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    pivots: int = PIVOTS,
    tile_queries: int = TILE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Rows with a null id, vector or element
    are dropped, duplicates are removed, and short vectors are zero-padded. If either input is
    empty, so is the result. Raises `DataError` if the norms are so large that a score could
    overflow 64 bits.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for.")
    with stored_steps(vectors.sparkSession) as store:
        queries, vectors = store(_filter_valid_vectors(queries)), store(
            _filter_valid_vectors(vectors)
        )
        if queries.isEmpty() or vectors.isEmpty():
            return vectors.sparkSession.createDataFrame([], _RESULT)
        sq_norm_sql = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"
        stats = queries.union(vectors).selectExpr(
            "max(size(vector))", f"max({sq_norm_sql})"
        )
        dim, max_sq_norm = stats.first()
        if max_sq_norm >= 2**63:
            raise DataError(
                "The vectors are so long that their inner products may not fit a bigint."
            )

        pivot_sample = (
            queries.orderBy(xxhash64("vec_id", "vector")).limit(pivots).toArrow()
        )
        centres = np.unique(_to_matrix(pivot_sample["vector"], dim), axis=0)
        assigned_queries = store(
            _assign_queries_to_cells(
                queries, centres, _select_pivot_candidates(vectors, centres, k), k
            )
        )
        cells = _collect_cell_summaries(assigned_queries)
        cell_to_group = np.zeros(len(centres), np.int32)
        cell_to_group[cells["cell"]] = _group_cells(
            centres[cells["cell"]], cells["queries"], tile_queries
        )

        routed_vectors = store(
            _route_vectors(
                vectors, centres, cells, cell_to_group, _TOLERANCE * (max_sq_norm + 1)
            )
        )
        tiles = _tiles(
            assigned_queries.select(
                "vec_id", "vector", lit(cell_to_group)[col("cell")].alias("group")
            ),
            routed_vectors.select("vec_id", "vector", explode("groups").alias("group")),
            tile_queries,
            tile_rows,
        )
        # Doubles multiply much faster and are exact for integers below 2^53.
        kind = np.float64 if max_sq_norm < 2**53 else np.int64
        matches = tiles.applyInArrow(
            lambda a, b: _top_k_in_tile(a, b, k, dim, kind), _MATCH
        )
        top_matches = get_top_per_group(
            matches, ["query_id"], [desc("score"), "vec_id"], k
        )
        return materialize(
            top_matches.selectExpr(
                "query_id", "int(position + 1) AS rank", "vec_id", "score"
            )
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, kind: type = np.float64
) -> np.ndarray:
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), dim), kind)
    matrix[np.repeat(np.arange(len(lists)), lengths), positions_in_runs(lengths)] = (
        lists.flatten()
    )
    return matrix


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_norm_sums = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return (sq_norm_sums - 2 * points @ centres.T).clip(0)


def _select_pivot_candidates(
    vectors: DataFrame, centres: np.ndarray, k: int
) -> pa.Table:
    """Return the k + 1 vectors in each cell with the highest inner product with its pivot."""

    @arrow_udf("cell long, score double")
    def nearest_cell_udf(vector: pa.Array) -> pa.Array:
        points = _to_matrix(vector, centres.shape[1])
        cells = _squared_distances(points, centres).argmin(axis=1)
        scores = (points * centres[cells]).sum(axis=1)
        return pa.StructArray.from_arrays([cells, scores], ["cell", "score"])

    assigned_vectors = vectors.withColumn("home", nearest_cell_udf("vector")).select(
        "vec_id", "vector", "home.*"
    )
    return get_top_per_group(
        assigned_vectors, ["cell"], [desc("score"), "vec_id"], k + 1
    ).toArrow()


def _assign_queries_to_cells(
    queries: DataFrame, centres: np.ndarray, candidates: pa.Table, k: int
) -> DataFrame:
    """Add each query's ``cell``, ``distance`` to its pivot, and pruning bounds.

    ``sure`` is a lower bound on the query's k-th best score. A vector x reaches that score only if
    its squared distance to the query is at most |x|^2 plus ``slack``.
    """
    candidate_arrays = candidates["vec_id"].to_numpy(), _to_matrix(
        candidates["vector"], centres.shape[1]
    )
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(candidate_arrays)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, candidate_matrix = broadcast_candidates.value
        for batch in (
            sub_batch
            for input_batch in batches
            for sub_batch in pa.table(input_batch).to_batches(1024)
        ):
            points = _to_matrix(batch["vector"], centres.shape[1])
            scores = np.where(
                batch["vec_id"].to_numpy()[:, None] == ids,
                -np.inf,
                points @ candidate_matrix.T,
            )
            lower_bounds = (
                np.sort(scores)[:, -k]
                if len(ids) >= k
                else np.full(len(batch), -np.inf)
            )
            distances = np.sqrt(_squared_distances(points, centres))
            slack = (points**2).sum(axis=1) - 2 * lower_bounds
            yield pa.record_batch(
                [
                    *batch.columns,
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                    lower_bounds,
                    slack,
                ],
                [*batch.schema.names, "cell", "distance", "sure", "slack"],
            )

    added_fields = "cell long, distance double, sure double, slack double"
    return queries.mapInArrow(
        assign_cells, f"vec_id long, vector array<long>, {added_fields}"
    )


def _collect_cell_summaries(assigned_queries: DataFrame) -> dict[str, np.ndarray]:
    summaries = assigned_queries.groupBy("cell").agg(
        count("*").alias("queries"),
        F.max("distance").alias("radius"),
        F.min("sure").alias("sure"),
        F.max("slack").alias("slack"),
    )
    table = summaries.toArrow().sort_by("cell")
    return {name: table[name].to_numpy() for name in table.column_names}


def _group_cells(
    centres: np.ndarray, queries: np.ndarray, tile_queries: int
) -> np.ndarray:
    """Group cells in greedy nearest-neighbour order, starting a new group on tile overflow."""
    sq_distances = _squared_distances(centres, centres)
    groups = np.zeros(len(centres), np.int32)
    cell = group = query_count = 0
    for _ in centres:
        if query_count and query_count + queries[cell] > tile_queries:
            group, query_count = group + 1, 0
        groups[cell], query_count = group, query_count + queries[cell]
        sq_distances[:, cell] = np.inf
        cell = sq_distances[cell].argmin()
    return groups


def _route_vectors(
    vectors: DataFrame,
    centres: np.ndarray,
    cells: dict[str, np.ndarray],
    cell_to_group: np.ndarray,
    tolerance: float,
) -> DataFrame:
    """Add the ``groups`` in which each vector could be a top-k match for some query."""
    query_cells = cells["cell"]
    pivot_distances = np.sqrt(
        _squared_distances(centres, centres[query_cells]) + tolerance
    )
    membership = np.eye(cell_to_group.max() + 1, dtype=np.float32)[
        cell_to_group[query_cells]
    ]

    @arrow_udf("array<int>")
    def groups_udf(vector: pa.Array) -> pa.Array:
        points = _to_matrix(vector, centres.shape[1])
        sq_norms = (points**2).sum(axis=1, keepdims=True)
        sq_distances = _squared_distances(points, centres)
        # A cell's queries lie within its radius and beyond the hyperplane separating it from the
        # vector's cell. Each gives a lower bound on the distance.
        excess_sq_distance = (
            sq_distances[:, query_cells]
            - sq_distances.min(axis=1, keepdims=True)
            - tolerance
        )
        plane_distance = excess_sq_distance / (
            2 * pivot_distances[sq_distances.argmin(axis=1)]
        )
        min_distance = np.maximum(
            np.sqrt(sq_distances[:, query_cells]) - cells["radius"], plane_distance
        ).clip(0)
        max_score = (
            points @ centres[query_cells].T + np.sqrt(sq_norms) * cells["radius"]
        )
        is_candidate = (min_distance**2 <= sq_norms + cells["slack"] + tolerance) & (
            max_score + tolerance >= cells["sure"]
        )
        rows, group_ids = np.nonzero(is_candidate.astype(np.float32) @ membership)
        return to_list_array(rows, group_ids.astype(np.int32), len(points))

    return vectors.withColumn("groups", groups_udf("vector"))


def _top_k_in_tile(
    query_block: pa.Table, vector_block: pa.Table, k: int, dim: int, kind: type
) -> pa.Table:
    vector_block = vector_block.sort_by("vec_id")
    query_ids = query_block["vec_id"].to_numpy()
    vector_ids = vector_block["vec_id"].to_numpy()
    scores = (
        _to_matrix(query_block["vector"], dim, kind)
        @ _to_matrix(vector_block["vector"], dim, kind).T
    )
    scores[query_ids[:, None] == vector_ids] = _TAKEN
    query_indices = np.arange(len(query_block))
    matches_by_rank = [np.zeros((3, 0), np.int64)]
    for _ in range(min(k, len(vector_ids))):
        best_indices = scores.argmax(axis=1)
        matches_by_rank.append(
            np.stack(
                [
                    query_ids,
                    vector_ids[best_indices],
                    scores[query_indices, best_indices].astype(np.int64),
                ]
            )
        )
        scores[query_indices, best_indices] = _TAKEN
    matches = np.concatenate(matches_by_rank, axis=1)
    return pa.table(
        [row[matches[2] > _TAKEN] for row in matches], ["query_id", "vec_id", "score"]
    )


def _tiles(
    queries: DataFrame, rows: DataFrame, tile_queries: int, tile_rows: int
) -> PandasCogroupedOps:
    """Cogroup query and vector blocks within each group. Hashing the id spreads equal vectors."""
    heights = queries.groupBy("group").agg(
        ceil(count("*") / tile_queries).alias("height")
    )
    widths = rows.groupBy("group").agg(ceil(count("*") / tile_rows).alias("width"))
    # Safe to broadcast: there are no more groups than pivots.
    grid = broadcast(materialize(heights.join(widths, "group")))
    hash_block = "pmod(xxhash64(vec_id, vector), {})"
    all_blocks = "explode(sequence(0, {} - 1))"
    left = queries.join(grid, "group").selectExpr(
        "group",
        "vec_id",
        "vector",
        f"{hash_block.format('height')} AS y",
        f"{all_blocks.format('width')} AS x",
    )
    right = rows.join(grid, "group").selectExpr(
        "group",
        "vec_id",
        "vector",
        f"{all_blocks.format('height')} AS y",
        f"{hash_block.format('width')} AS x",
    )
    return left.groupBy("group", "y", "x").cogroup(right.groupBy("group", "y", "x"))
