"""Token ids of texts, for use inside tasks."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tallymill.llm.words import lengths_to_offsets, split_into_slices, utf8_bytes

TOKEN = np.dtype("<u4")

_IDS = pa.list_(pa.uint32())
_CACHE_BYTES = 16 << 20
# What a byte-level tokenizer takes for a single word, as far as Latin and Cyrillic letters go.
_SIMPLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-žА-я]+\z"


class TextEncoder:
    """Gives the ids that a tokenizer gives for whole texts, with no special tokens added.

    A byte-level tokenizer never merges a word with the white space or punctuation after it. For
    such a one, texts are cut at those places and each distinct part is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self._marks = set(string.punctuation).difference(
            *(token.content for token in self._added)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds between texts. Null counts as empty."""
        if self._keeps_words_apart():
            parts, first_parts = _split_after_words(texts, "".join(self._marks))
            ids = self._recall_or_learn(parts)
        else:
            ids = self._encode_each(texts.fill_null(""))
            first_parts = np.arange(len(texts) + 1)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[first_parts],
        )

    def _keeps_words_apart(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        return (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(token.rstrip or token.single_word for token in self._added)
            and all(token.content.split() == [token.content] for token in self._added)
            and not any(token.content.isalpha() for token in self._added)
        )

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.large_string()), pa.array([], _IDS)

    def _recall_or_learn(self, parts: pa.Array) -> pa.ListArray:
        if self._parts.nbytes > _CACHE_BYTES:
            self._forget()
        known = len(self._parts)
        coded = pa.concat_arrays([self._parts, parts]).dictionary_encode()
        self._parts, new = coded.dictionary, coded.dictionary[known:]
        self._ids = pa.concat_arrays(
            [self._ids, *(self._learn(new[run]) for run in split_into_slices(new))]
        )
        return self._ids.take(coded.indices[known:])

    def _learn(self, parts: pa.Array) -> pa.ListArray:
        """Plain words need no further splitting, so they go straight to the tokenizer's model."""
        is_plain = pc.match_substring_regex(parts, _SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        spell = normalizers.ByteLevel().normalize_str
        spelled = spell("\n".join([*parts.filter(is_plain).to_pylist(), ""])).split(
            spell("\n")
        )
        merged = map(self._tokenizer.model.tokenize, spelled[:-1])
        plain = pa.array([[token.id for token in tokens] for tokens in merged], _IDS)
        others_first = pa.concat_arrays(
            [self._encode_each(parts.filter(~is_plain)), plain]
        )
        return others_first.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()],
            _IDS,
        )


def _split_after_words(texts: pa.Array, marks: str) -> tuple[pa.Array, np.ndarray]:
    """The texts' parts end to end, and the number of the first part of each text."""
    content, bounds = utf8_bytes(texts)

    def is_among(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(content.tobytes().translate(table), bool)

    # Printable ASCII and the two-byte characters from U+00C0 on are certainly not white space.
    is_visible = (content > 0x20) & (content < 0x7F)
    is_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_cut = np.zeros(len(content) + 1, bool)
    is_cut[1:-1] = is_visible[:-1] & is_among(" \n")[1:]
    is_cut[1:-1] |= is_among(string.ascii_letters)[:-1] & is_among(marks)[1:]
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    parts = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, *map(pa.py_buffer, (cuts, content))
    )
    return parts, np.searchsorted(cuts, bounds)
