"""Split large JSON arrays of objects into smaller arrays in parallel.

An element ends where a closing brace outside a string returns the nesting depth to zero. A task
reading from the middle of a file knows neither the depth nor whether it starts inside a string.
It therefore computes statistics for each segment under both assumptions, and running sums over
those statistics determine the split points.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from tallymill.operators.ranking import PRECEDING_ROWS_FRAME
from tallymill.workspace import staged

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# If no element ends within this many bytes, assume a quote or brace is missing.
MAX_ELEMENT_BYTES = 256 << 20

# In the array columns, index 0 assumes the segment starts outside a string and index 1 inside.
_SEGMENT_SCHEMA = (
    "file_name string, file_size long, block long, text binary, size long, quotes long,"
    " rise array<long>, dip array<long>, dip_end array<long>"
)


@contextmanager
def smaller_arrays(pieces: DataFrame) -> Iterator[DataFrame]:
    """Yield array chunks (``file_name``, ``body``) from text read with ``}`` as line separator.

    A file is a valid array if and only if all of its chunks are. Together, the chunks contain all
    of its elements.
    """
    lines_df = pieces.selectExpr(
        "input_file_name() AS file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "binary(value) AS text",
    )
    segments_df = lines_df.mapInArrow(_assemble_segments, _SEGMENT_SCHEMA)
    with staged(
        segments_df.withColumn("serial", monotonically_increasing_id())
    ) as staged_df:
        ranges_df = staged_df.select("serial", "block", "text").join(
            _assign_chunk_ranges(staged_df), "serial"
        )
        fragment_expr = "if(is_sound, (block, serial, string(substr(text, start + 1, size)) AS text), NULL)"
        chunks_df = ranges_df.groupBy("file_name", "chunk", "is_last").agg(
            expr(
                f"array_join(sort_array(collect_list({fragment_expr})).text, '') AS text"
            )
        )
        # Chunks after the first follow an element, so expect a comma and another object, or "]".
        text = col("text")
        continuation_pattern = r"\A[ \t\r\n]*+(?:,(?=[ \t\r\n]*+\{)|(?=\]))"
        continuation_text = when(
            text.rlike(continuation_pattern),
            regexp_replace(text, continuation_pattern, "["),
        ).otherwise("")
        array_text = when(col("chunk") == 0, text).otherwise(continuation_text)
        yield chunks_df.select(
            "file_name", concat(array_text, expr("if(is_last, '', ']')")).alias("body")
        )


def _assign_chunk_ranges(segments_df: DataFrame) -> DataFrame:
    """Divide each segment at its split point, if any, into a ``start`` and ``size`` per chunk."""
    partition_clause = "PARTITION BY file_name"
    preceding_window = (
        f"OVER ({partition_clause} ORDER BY block, serial {PRECEDING_ROWS_FRAME})"
    )
    return (
        segments_df.drop("text")
        .selectExpr("*", f"int(coalesce(sum(quotes) {preceding_window}, 0) % 2) AS way")
        .selectExpr("*", f"coalesce(sum(rise[way]) {preceding_window}, 0) AS depth")
        .selectExpr("*", "if(depth + dip[way] = 0, dip_end[way], NULL) AS cut")
        .selectExpr(
            "*",
            f"count(cut) {preceding_window} AS before",
            f"count(cut) OVER ({partition_clause}) AS cuts",
            f"sum(size) OVER ({partition_clause}) = file_size AS is_complete",
        )
        .selectExpr(
            "* EXCEPT (size)",
            "stack(2, before, 0L, coalesce(cut, size), before + 1, cut, size - cut)"
            " AS (chunk, start, size)",
        )
        .filter("start IS NOT NULL")
        .selectExpr(
            *(
                "file_name",
                "serial",
                "chunk",
                "start",
                "size",
                "chunk = cuts AS is_last",
            ),
            f"is_complete AND sum(size) OVER ({partition_clause}, chunk) <= {MAX_ELEMENT_BYTES} AS is_sound",
        )
    )


def _assemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into one segment per batch and file block, and compute its statistics."""
    previous_block_info = None
    for batch in filter(len, batches):
        change_masks = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file_name", "block")
        )
        boundaries = pc.indices_nonzero(pc.or_(*change_masks)).to_numpy() + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            block_info = {
                name: batch[name][start].as_py()
                for name in ("file_name", "file_size", "block")
            }
            is_file_start = (
                block_info["block"] == 0 and block_info != previous_block_info
            )
            previous_block_info = block_info
            text = b"}".join(
                [b""] * (not is_file_start) + batch["text"][start:end].to_pylist()
            )
            yield pa.record_batch(
                {
                    **{name: [value] for name, value in block_info.items()},
                    **_compute_segment_stats(text),
                }
            )


def _compute_segment_stats(text: bytes) -> dict:
    masked_bytes = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    quote_offsets = np.flatnonzero(masked_bytes == ord('"'))
    brace_offsets = np.flatnonzero(
        (masked_bytes == ord("{")) | (masked_bytes == ord("}"))
    )
    depth_stats = []
    for quote_parity in (0, 1):
        structural_offsets = brace_offsets[
            np.searchsorted(quote_offsets, brace_offsets) % 2 == quote_parity
        ]
        is_closing = masked_bytes[structural_offsets] == ord("}")
        depths = np.where(is_closing, -1, 1).cumsum()[is_closing]
        last_min_index = (
            len(depths) - 1 - depths[::-1].argmin() if len(depths) else None
        )
        min_depth_and_end = (
            (None, None)
            if last_min_index is None
            else (
                depths[last_min_index],
                structural_offsets[is_closing][last_min_index] + 1,
            )
        )
        depth_stats.append(
            (len(structural_offsets) - 2 * is_closing.sum(), *min_depth_and_end)
        )
    depth_arrays = (
        pa.array([pair], pa.list_(pa.int64())) for pair in zip(*depth_stats)
    )
    base_columns = {"text": [text], "size": [len(text)], "quotes": [len(quote_offsets)]}
    return {**base_columns, **dict(zip(("rise", "dip", "dip_end"), depth_arrays))}
