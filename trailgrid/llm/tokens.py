"""Shared tokenization utilities: vocabulary files, packed token ids and a word encoding cache.

Token ids are serialized as a single binary value of little-endian unsigned 32-bit integers, the
format that training loops read.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgrid.llm.batches import (
    build_binary_array,
    concat_by_bounds,
    get_data_and_offsets,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_500_000
SLICE_BYTES = 8 << 20


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def unpack_ids(token_ids: Column) -> Column:
    """Decode packed token ids to an ``array<int>``. Null input yields an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = get_data_and_offsets(packed)
        return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))

    return F.arrow_udf(unpack, "array<int>")(token_ids)


class WordCache:
    """Encodes texts word by word, calling ``encode`` only on cache misses.

    ``encode`` maps a list of words to a binary array. The result matches encoding whole texts as
    long as the tokenizer splits at the positions returned by :func:`_find_word_boundaries`. When
    the cache is full, newer entries are evicted and the oldest half is kept, since it contains the
    frequent words.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], capacity: int = MAX_CACHED_WORDS
    ):
        self._encode, self._capacity = encode, capacity
        self._words = self._codes = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            self._words = self._words[: self._capacity // 2]
            self._codes = self._codes[: self._capacity // 2]
        data, offsets = get_data_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, build_binary_array(data, boundaries)]
        ).dictionary_encode()
        uncached_words = (
            dict_encoded.dictionary[n_cached:].cast(pa.string()).to_pylist()
        )
        self._codes = pa.concat_arrays([self._codes, self._encode(uncached_words)])
        self._words = dict_encoded.dictionary
        codes = self._codes.take(dict_encoded.indices[n_cached:])
        return concat_by_bounds(codes, np.searchsorted(boundaries, offsets))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus additional byte positions that no pre-token can span.

    Boundaries fall before a space adjacent to visible ASCII, between a letter and a following
    punctuation mark or newline, and after a single newline between visible characters.
    """
    is_letter, is_terminator = np.zeros((2, 256), bool)
    is_letter[list(string.ascii_letters.encode())] = is_terminator[
        list(b".,;:!?\n")
    ] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_visible = (data > 32) & (data < 127)
    is_visible_in_same_text = is_visible & ~is_boundary[:-1]
    is_boundary[1:-1] |= (data[1:] == 32) & is_visible[:-1] | is_letter[
        data[:-1]
    ] & is_terminator[data[1:]]
    is_boundary[:-2] |= (data[:-1] == 32) & is_visible_in_same_text[1:]
    is_boundary[2:-1] |= (
        is_visible[:-2] & (data[1:-1] == 10) & is_visible_in_same_text[2:]
    )
    return np.flatnonzero(is_boundary)
