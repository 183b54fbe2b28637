"""Tests for word and n-gram hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import words
from tests.llm.corpora import split_words

texts = st.lists(st.none() | st.text("ab\0é \t\n\xa0\x1c", max_size=30), max_size=8)


@given(texts)
@settings(database=None, deadline=None)
def test_word_and_window_hashes_match_iff_values_match(values):
    row_indices, hashes = words.hash_words(
        pa.array(["cut off", *values], pa.string())[1:]
    )
    tokenized = [split_words(text) for text in values]
    assert row_indices.tolist() == [
        row for row, tokens in enumerate(tokenized) for _ in tokens
    ]
    for width in (1, 3):
        window_hashes, is_complete = words.hash_word_windows(row_indices, hashes, width)
        expected = [
            tuple(tokens[n : n + width])
            for tokens in tokenized
            for n in range(len(tokens))
        ]
        assert is_complete.tolist() == [len(window) == width for window in expected]
        assert (
            len(set(expected))
            == len(set(window_hashes))
            == len(set(zip(expected, window_hashes)))
        )


@given(texts)
@settings(database=None, deadline=None)
def test_stem_hashes_match_iff_character_prefixes_match(values):
    column = pa.array(["cut off", *values], pa.string())[1:]
    lengths = range(1, 4)
    actual = [
        pair for batch in words.hash_stems(column, lengths) for pair in zip(*batch)
    ]
    tokens = [
        (row, word.decode())
        for row, text in enumerate(values)
        for word in split_words(text)
    ]
    expected = [
        (row, word[:n]) for n in lengths for row, word in tokens if len(word) >= n
    ]
    assert [row for row, _ in actual] == [row for row, _ in expected]
    hashes, stems = ([value for _, value in pairs] for pairs in (actual, expected))
    assert len(set(stems)) == len(set(hashes)) == len(set(zip(stems, hashes)))


def test_long_word_hash_depends_on_chunk_order():
    chunks = ["aaaaaaaa", "bbbbbbbb"]
    assert (
        len(set(words.hash_strings(pa.array(["".join(chunks), "".join(chunks[::-1])]))))
        == 2
    )


def test_slices_cover_all_rows_within_size_limit():
    column = pa.array([None] * 5000 + ["x" * 2**20] + ["y"] * 10)
    slices = words.split_into_slices(column)
    covered = np.concatenate(
        [np.arange(len(column))[row_slice] for row_slice in slices]
    )
    assert covered.tolist() == [*range(5011)]
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 1024
