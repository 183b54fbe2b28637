"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Chunks are packed in pools of bounded size, using only their lengths.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.llm.tokens import TOKEN, TextEncoder
from tallymill.llm.words import (
    lengths_to_offsets,
    positions_in_runs,
    iter_sliced_batches,
)
from tallymill.operators.ranking import with_position
from tallymill.session import session_settings
from tallymill.sources.tables import ensure_min_partitions
from tallymill.workspace import stage_table

CHUNKS_PER_POOL = 50_000

_CHUNK_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_ENCODE_BATCH_SIZE = 4 << 20


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into full windows and a remainder.

    Instead of ``text``, each chunk has ``start``, ``length``, ``doc_tokens`` and its ``ids`` as
    little-endian 32-bit integers; these replace input columns of the same names. A null or empty
    text yields only the end id. Duplicate rows and rows with a null id are chunked like any other.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(broadcast_tokenizer.value)
        for batch in iter_sliced_batches(batches, _ENCODE_BATCH_SIZE):
            ids, offsets = encoder.encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, offsets[1:], end_id).astype(TOKEN),
                np.diff(offsets) + 1,
            )
            chunk_counts = (token_counts + window - 1) // window
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = positions_in_runs(chunk_counts) * window
            lengths = np.minimum(token_counts[row_indices] - starts, window)
            chunk_bytes = [
                ids[start:end].tobytes()
                for start, end in pairwise(lengths_to_offsets(lengths))
            ]
            fields = [
                starts,
                lengths,
                token_counts[row_indices],
                pa.array(chunk_bytes, pa.binary()),
            ]
            yield pa.record_batch(
                [batch["others"].take(row_indices), *fields],
                ["others", *chunk_schema.names],
            )

    chunk_schema = StructType.fromDDL(_CHUNK_SCHEMA)
    texts = documents.drop(*chunk_schema.names).selectExpr(
        "struct(* EXCEPT (text)) AS others", "make_valid_utf8(text) AS text"
    )
    chunks = ensure_min_partitions(texts).mapInArrow(
        chunk_batches, StructType([texts.schema["others"], *chunk_schema])
    )
    return chunks.select("others.*", *chunk_schema.names)


def pack_chunks(
    chunks: DataFrame,
    window: int,
    *,
    order: Sequence[Column] = (),
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``, preserving all other columns.

    Chunks are sorted by ``order`` (pseudorandom by default) and split into evenly sized pools of at
    most ``pool_pieces``. Sequence ids increase across pools, with gaps, so curriculum order is
    preserved at pool granularity. Chunks of equal length are packed in sort order. Empty input
    gives empty output.
    """
    unassigned_chunks = chunks.drop("sequence_id", "offset")
    keys = [*order, xxhash64("doc_id"), *map(col, ("doc_id", "start", "length"))]
    sort_key = struct(*(key.alias(f"key_{index}") for index, key in enumerate(keys)))
    row_id = monotonically_increasing_id().alias("serial")
    # Half the bytes of token ids are zeros, which the default codec compresses poorly.
    with session_settings(
        chunks.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        staged = stage_table(
            unassigned_chunks.select(
                row_id, sort_key.alias("turn"), "length", struct("*").alias("piece")
            )
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("position", "ascending")])
        sequences, offsets = pack_best_fit(pool["length"].to_pylist(), window)
        first_id = pool["position"].to_numpy().min()
        return pa.table(
            {
                "serial": pool["serial"],
                "sequence_id": first_id + sequences,
                "offset": offsets,
            }
        )

    num_chunks = max(staged.count(), 1)
    pool_size = math.ceil(num_chunks / math.ceil(num_chunks / pool_pieces))
    assignments = (
        with_position(staged.drop("piece"), ["turn", "serial"])
        .selectExpr("serial", "length", "position", f"position div {pool_size} AS pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, "serial long, sequence_id long, offset long")
    )
    return staged.join(assignments, "serial").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, chunk ``offsets``, ``length`` and ``ids``.

    The ids are padded to ``window`` tokens unless the length is a power of two.
    """
    pad_hex = np.array(pad_id, TOKEN).tobytes().hex()
    pad_count_sql = f"if(bit_count(length) = 1, 0, {window} - length)"
    concat_ids_sql = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("length"),
        )
        .selectExpr(
            "sequence_id",
            "pieces.offset AS offsets",
            "length",
            f"concat({concat_ids_sql}, unhex(repeat('{pad_hex}', int({pad_count_sql})))) AS ids",
        )
    )


def pack_best_fit(lengths: Sequence[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk in order to the fullest sequence it fits; return sequence ids and offsets."""
    if not all(0 < length <= window for length in lengths):
        raise ValueError(f"Pieces must have from 1 to {window} tokens.")
    open_sequences = _CapacitySegmentTree(window)
    num_sequences = 0
    assignments = []
    for length in lengths:
        best_fit = open_sequences.take_tightest(length)
        sequence, capacity = best_fit or (num_sequences, window)
        num_sequences += best_fit is None
        assignments.append((sequence, window - capacity))
        if capacity > length:
            open_sequences.put(sequence, capacity - length)
    return tuple(np.array(assignments, np.int64).reshape(-1, 2).T)


class _CapacitySegmentTree:
    """Segment tree indexed by remaining capacity. Each node counts the sequences in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(self._leaves)]

    def put(self, sequence: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` with its capacity, or return None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._with_room[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node //= 2
