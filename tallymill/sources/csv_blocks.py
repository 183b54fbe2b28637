"""Executor-side assembly of CSV records from the lines of a single file block."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A record, or the fragment of it within one block. The text is null if it exceeds the size limit.
FRAGMENT_SCHEMA = (
    "file string, block long, starts_open boolean, number long, text binary,"
    " is_begun boolean, is_ended boolean"
)

# Whether a block starts inside a quoted cell, and the number of the first record starting in it.
BlockStart = tuple[bool, int]


def iter_record_fragments(
    batches: Iterable[pa.RecordBatch],
    get_start_states: Callable[[str, int], list[BlockStart]],
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's record fragments, once per candidate start state.

    ``opens`` marks lines that end inside a quoted cell when starting outside one, and ``stays``
    marks those that do so when starting inside. Multiline records are limited to ``max_bytes``.
    """
    for block_key, chunks in groupby(
        _runs(batches), key=lambda chunk: (chunk["file"][0], chunk["block"][0])
    ):
        start_states = get_start_states(*(value.as_py() for value in block_key))
        readers = [
            _BlockReader(block_key, start_state, max_bytes)
            for start_state in start_states
        ]
        for chunk in chunks:
            yield from (reader.take(chunk) for reader in readers)
        yield from (reader.rest() for reader in readers if reader.is_open)


def iter_boundary_fragments(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's first record and boundary fragments for both initial quote states."""
    for fragments in iter_record_fragments(
        batches, lambda *_: [(False, 0), (True, 0)], max_bytes
    ):
        is_complete = pc.and_(fragments["is_begun"], fragments["is_ended"])
        yield fragments.filter(
            pc.or_(pc.invert(is_complete), pc.equal(fragments["number"], 0))
        )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "block")
        )
        offsets = pc.indices_nonzero(pc.or_(*changes)).to_numpy() + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *offsets.tolist(), len(batch)])
        )


class _BlockReader:
    def __init__(
        self,
        block_key: tuple[pa.Scalar, pa.Scalar],
        start_state: BlockStart,
        max_bytes: int,
    ):
        self.is_open, self._number = start_state
        self._constants = (*block_key, pa.scalar(self.is_open))
        self._continues = self.is_open
        self._limit = max_bytes
        self._waiting = pa.array([], pa.binary())

    def take(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Consume a chunk of lines and return the fragments it completes."""
        ends_in_quotes = self._ends_open(
            *(np.asarray(chunk[name]) for name in ("opens", "stays"))
        )
        lines = pa.concat_arrays([self._waiting, chunk["line"].cast(pa.binary())])
        offsets = np.append(0, np.flatnonzero(~ends_in_quotes) + len(self._waiting) + 1)
        self.is_open, self._waiting = bool(ends_in_quotes[-1]), lines[offsets[-1] :]
        buffered_bytes = pc.sum(pc.binary_length(self._waiting), min_count=0).as_py()
        if buffered_bytes + len(self._waiting) - 1 > self._limit:
            self._waiting = pa.array([None], pa.binary())
        return self._parts(lines, offsets, is_ended=True)

    def rest(self) -> pa.RecordBatch:
        """Return the incomplete fragment buffered at the end of the block."""
        return self._parts(
            self._waiting, np.array([0, len(self._waiting)]), is_ended=False
        )

    def _ends_open(self, opens: np.ndarray, stays: np.ndarray) -> np.ndarray:
        """Return the quote state after each line. A line preserves, toggles or overwrites it."""
        toggled = np.logical_xor.accumulate(opens & ~stays)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays, np.arange(len(opens)), -1)
        )
        return (
            np.where(last_reset < 0, self.is_open, (opens ^ toggled)[last_reset])
            ^ toggled
        )

    def _parts(
        self, lines: pa.Array, offsets: np.ndarray, is_ended: bool
    ) -> pa.RecordBatch:
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        lengths = np.asarray(pc.binary_length(texts).fill_null(0))
        texts = pc.if_else(
            (np.diff(offsets) > 1) & (lengths > self._limit), None, texts
        )
        starts_record = np.arange(len(texts)) >= self._continues
        is_empty_line = starts_record & np.asarray(
            pc.is_in(texts, pa.array([b"", b"\r"]))
        )
        texts, starts_record = (
            texts.filter(~is_empty_line),
            starts_record[~is_empty_line],
        )
        record_numbers = self._number + starts_record.cumsum() - 1
        self._number += int(starts_record.sum())
        self._continues &= not len(texts)
        return pa.record_batch(
            [
                *(pa.repeat(value, len(texts)) for value in self._constants),
                *(
                    record_numbers,
                    texts,
                    starts_record,
                    pa.repeat(is_ended, len(texts)),
                ),
            ],
            [field.split()[0] for field in FRAGMENT_SCHEMA.split(",")],
        )
