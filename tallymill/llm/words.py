"""Words and word windows of a batch of texts as 64-bit hashes, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start if laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of the runs of the given lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def to_list_array(rows: np.ndarray, values: np.ndarray, row_count: int) -> pa.ListArray:
    """One list per row, from values that are sorted by their row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), values
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the bounds between them. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_into_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Runs of whole texts of about the given size, which bound a task's working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // slice_bytes)) + 1
    return [slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(texts)])]


def map_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a function that gives one value per text, a slice at a time."""
    return pa.concat_arrays(
        [function(texts[part]) for part in split_into_slices(texts)]
    )


def iter_sliced_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's batches, cut by the size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[part] for part in split_into_slices(batch["text"], slice_bytes)
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A hash of each string, from all its bytes, taken eight at a time."""
    content, bounds = utf8_bytes(strings)
    steps = np.maximum((np.diff(bounds) + 7) // 8, 1)
    at = np.repeat(bounds[:-1], steps) + 8 * positions_in_runs(steps)
    remaining = np.repeat(bounds[1:], steps) - at
    eights = np.ndarray(len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=(1,))
    chunks = eights[at] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    placed = mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(placed, lengths_to_offsets(steps)[:-1])


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Valid UTF-8 texts in lower case, with spaces in place of punctuation and symbols."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    return pc.replace_substring_regex(lowered, r"[^\p{L}\p{M}\p{N} ]+ ?", " ")


def lookup_indices(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value among the sorted known ones, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word, in reading order."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        pc.list_parent_indices(split).to_numpy()[is_word],
        hash_strings(words)[is_word],
    )


def hash_stems(
    texts: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in turn, the row and the hashed beginning of every word that long."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    rows = pc.list_parent_indices(split).to_numpy()
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    letters = pc.utf8_length(coded.dictionary).to_numpy()[codes]
    for length in lengths:
        stems = mix64(
            hash_strings(pc.utf8_slice_codeunits(coded.dictionary, 0, length))
        )
        yield rows[letters >= length], stems[codes[letters >= length]]


def hash_word_windows(
    rows: np.ndarray, words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the window that starts at each word: its hash, and whether it fits inside the text."""
    hashes = words.copy()
    fits = np.ones(len(words), bool)
    for step in range(1, width):
        fits[-step:] = False
        fits[:-step] = rows[:-step] == rows[step:]
        np.copyto(
            hashes[:-step], mix64(hashes[:-step]) + words[step:], where=fits[:-step]
        )
    return hashes, fits


def distinct_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values once and in ascending order. The rows must be sorted."""
    values = values.copy()
    is_first = np.diff(rows, prepend=-1) > 0
    for start, end in pairwise([*np.flatnonzero(is_first).tolist(), len(rows)]):
        values[start:end].sort()
    is_first[1:] |= values[1:] != values[:-1]
    return rows[is_first], values[is_first]
