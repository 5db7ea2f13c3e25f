"""Batch tokenization of texts with the Hugging Face `tokenizers` library."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from firmsift.llm.arrays import to_list_array

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_KNOWN_WORDS = 500_000
_WORDS_PER_BATCH = 256
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = " It's 42,  or\tSO!?\n\nÉté... (x) Straße; unTOKENisable-\n"


class Encoder:
    """Encodes texts to token IDs without truncation, padding or added special tokens.

    Some tokenizers lowercase, drop whitespace and split letters from punctuation, so a word's IDs do not depend on its
    context. In that case each distinct word is encoded once and cached, which is many times faster and gives the same
    IDs. A probe text determines whether the tokenizer supports this fast path.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._stems = _TokenCache()
        self._others = _TokenCache()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._ids([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text as a uint32 array."""
        if self._by_word:
            return self._encode_by_word(texts)
        return [np.array(self._ids([text])[0], np.uint32) for text in texts.to_pylist()]

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.split(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:-1]],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word.

        Most words are a Latin stem plus optional punctuation. Those stems bypass the full tokenizer pipeline.
        """
        stems = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_simple = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        stem_ids = self._stems.recall(
            pc.if_else(is_simple, pc.utf8_lower(stems), ""), self._stem_ids
        )
        other_ids = self._others.recall(
            pc.if_else(is_simple, suffixes, words), self._ids
        )
        interleaved = pa.concat_arrays([stem_ids, other_ids]).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return to_list_array(interleaved.flatten(), interleaved.offsets.to_numpy()[::2])

    def _stem_ids(self, stems: list[str]) -> list[list[int]]:
        # The byte-level alphabet maps each byte to one character; 'Ġ' represents a space.
        [(byte_text, _)] = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(" ".join(stems) + " ")
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(stem)] for stem in byte_text.split("Ġ")[:-1]
        ]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


class _TokenCache:
    """A size-bounded cache of token IDs, keyed by word."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def recall(
        self, words: pa.Array, encode: Callable[[list[str]], list[list[int]]]
    ) -> pa.Array:
        """Return the token IDs of each word, calling `encode` only for cache misses."""
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        misses = (
            dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        batches = (
            misses[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(encode(batch), _ID_LIST_TYPE) for batch in batches)]
        )
        if len(ids) <= _MAX_KNOWN_WORDS:
            self._words, self._ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[n_cached:])
