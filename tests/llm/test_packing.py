"""Tests for sequence packing: exact token ID round trips, and best fit against a linear search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallymill.llm import packing, queries, recipe
from tallymill.llm.tokens import TOKEN, TextEncoder
from tests.frames import row_multiset, make_df, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, make_edge_case_documents


def _tokenizer(name: str = recipe.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _compute_expected_windows(corpus: list[tuple], window: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(_tokenizer())
    chunks = []
    for doc_id, text, *_ in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], TOKEN
        )
        starts = range(0, len(ids), window)
        chunks += [
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for start in starts
        ]
    return chunks


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = random.Random(1)
    tokenizer_json = Path(_tokenizer(name)).read_text(encoding="utf-8")
    fragments = [
        "Th",
        "'s",
        "<|endoftext|>",
        "  ",
        *"aé×я日🪁 \n\t\xa0　\x85\x1ć'.!|1",
    ]
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for count in (3000, 0, 3000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_tree_matches_linear_search(window):
    rng, free_space = random.Random(window), []
    lengths = [rng.randint(1, window) for _ in range(500)]
    for length, sequence, offset in zip(
        lengths, *packing.pack_best_fit(lengths, window)
    ):
        best_fit = min(
            (space for space in free_space if space >= length), default=window
        )
        free_space += [window] * (best_fit == window)
        assert free_space[sequence] == best_fit == window - offset
        free_space[sequence] -= length


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    chunks_df = packing.tokenize_and_chunk(
        make_edge_case_documents(spark), _tokenizer(), 1000, end_id=1
    )
    packed_df = packing.pack_chunks(chunks_df, 1000, pool_pieces=50)
    sequences = {
        row[0]: row[1:]
        for row in rows(packing.assemble_sequences(packed_df, 1000, pad_id=9))
    }
    actual = Counter()
    for row in packed_df.toArrow().to_pylist():
        offsets, _, ids = sequences[row["sequence_id"]]
        assert row["offset"] in offsets and row["a.b"] == "own"
        chunk_bytes = ids[4 * row["offset"] : 4 * (row["offset"] + row["length"])]
        actual[row["doc_id"], row["start"], row["doc_tokens"], chunk_bytes] += 1
    assert actual == Counter(_compute_expected_windows(EDGE_CASE_DOCUMENTS, 1000))


def test_pads_only_sequences_with_non_power_of_two_length(spark):
    packed_rows = [(n, 0, n, np.full(n, 5, TOKEN).tobytes()) for n in (3, 4)]
    packed_df = make_df(
        spark, "sequence_id long, offset long, length long, ids binary", packed_rows
    )
    actual = rows(packing.assemble_sequences(packed_df, 6, pad_id=9), "length")
    assert [np.frombuffer(row[3], TOKEN).tolist() for row in actual] == [
        [5, 5, 5, 9, 9, 9],
        [5] * 4,
    ]


def test_pools_preserve_requested_order_regardless_of_partitioning(spark):
    chunks_df = make_df(
        spark, "doc_id long, start long, length long", [(n, 0, 5) for n in range(40)]
    )
    packed_df, repacked_df = (
        packing.pack_chunks(df, 10, order=[df.doc_id], pool_pieces=4)
        for df in (chunks_df, chunks_df.repartition(7))
    )
    assert row_multiset(packed_df) == row_multiset(repacked_df)
    assert [row[0] for row in rows(packed_df, "sequence_id", "offset")] == [*range(40)]


def test_query_packs_every_token_once_with_little_padding(spark, data_dir):
    actual = rows(queries.packed_sequences(spark, data_dir), "sequence_id", "offset")
    corpus = rows(
        recipe.load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert Counter(row[:5] for row in actual) == Counter(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, doc_tokens, ids in _compute_expected_windows(corpus, 2048)
    )
    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence, offset in actual:
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert (
        max(sequence_lengths.values()) <= 2048
        and np.mean([*sequence_lengths.values()]) > 0.99 * 2048
    )


def test_empty_input_returns_no_rows(spark):
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, []), _tokenizer(), 8, end_id=1
    )
    assert rows(packing.pack_chunks(chunks_df, 8)) == []
