"""Vectorized word splitting with dictionary encoding, so each distinct word only needs to be processed once."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmsift.llm.arrays import lengths_to_offsets, raw_bytes


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    offsets: np.ndarray  # boundaries of each text's words in `codes`
    codes: np.ndarray  # each word's index into `distinct`
    distinct: pa.Array  # lowercased vocabulary
    starts: np.ndarray  # each word's byte offset in the concatenated texts
    ends: np.ndarray


def split_words(texts: pa.Array, categories: str = "LMN") -> Words:
    """Split texts into runs of characters in the given Unicode categories (default: letters, marks and numbers)."""
    data, text_offsets = raw_bytes(texts)
    is_word_byte = _category_byte_mask(data, categories)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(is_word_byte[boundaries[:-1]])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]

    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[is_word_byte]
    )
    cased = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    lowercased = pc.utf8_lower(cased.dictionary).dictionary_encode()
    codes = lowercased.indices.take(cased.indices).to_numpy().astype(np.int64)
    return Words(
        np.searchsorted(starts, text_offsets),
        codes,
        lowercased.dictionary.cast(pa.string()),
        starts,
        ends,
    )


def _category_byte_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose character is in one of the Unicode categories."""

    def in_categories(code_points: list[int]) -> np.ndarray:
        return np.array(
            [
                unicodedata.category(chr(point))[0] in categories
                for point in code_points
            ],
            bool,
        )

    mask = np.frombuffer(
        bytearray(data).translate(in_categories(list(range(256))).tobytes()), bool
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(points, return_inverse=True)
    mask[non_ascii] = np.repeat(
        in_categories(unique_points.tolist())[inverse],
        2 + (points >= 0x800) + (points >= 0x10000),
    )
    return mask
