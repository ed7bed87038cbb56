"""Word shingles, MinHash sketches and exact Jaccard similarity for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SKETCH_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATMUL_BATCH_COLUMNS = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are lowercased and split on whitespace. A text with fewer than ``width`` words, including
    an empty one, yields a single shingle.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    dict_encoded = words.flatten().dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = pd.util.hash_array(vocabulary, categorize=False)[
        dict_encoded.indices.to_numpy()
    ]

    word_counts = pc.list_value_length(words).to_numpy()
    pad_counts = np.maximum(width - word_counts, 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(word_counts), pad_counts), 0)
    shingles = hashes
    for offset in range(1, width):
        shingles = (
            shingles[:-1] ^ shingles[:-1] >> np.uint64(29)
        ) * _HASH_MULTIPLIER + hashes[offset:]
    bounds = pairwise([0, *np.cumsum(word_counts + pad_counts).tolist()])
    sorted_shingles = (
        np.sort(shingles[start : end - width + 1]) for start, end in bounds
    )
    return [
        values[np.append(True, values[1:] != values[:-1])] for values in sorted_shingles
    ]


def minhash_sketches(sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Return one MinHash sketch per set. The match rate of two rows estimates Jaccard similarity."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=SKETCH_TOKENS, dtype=np.uint32
    )
    min_hashes = [
        np.minimum.reduceat(values * (multiplier | 1), starts)
        for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1).astype(TOKEN_TYPE)


def jaccard_matrix(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return exact pairwise Jaccard similarities. Pass the same list twice for a self-join."""
    sizes = [np.array([len(values) for values in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    distinct, counts = np.unique(values[0], return_counts=True)
    shared = (
        distinct[counts > 1]
        if left is right
        else distinct[np.isin(distinct, values[1])]
    )

    nonzero_indices = []
    for side, size in zip(values, sizes, strict=True):
        columns = np.searchsorted(shared, side)
        is_shared = np.searchsorted(shared, side, "right") > columns
        nonzero_indices.append(
            (np.repeat(np.arange(len(size)), size)[is_shared], columns[is_shared])
        )

    intersection = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), _MATMUL_BATCH_COLUMNS):
        width = min(_MATMUL_BATCH_COLUMNS, len(shared) - start)
        incidence = [np.zeros((len(size), width), np.float32) for size in sizes]
        for matrix, (rows, columns) in zip(incidence, nonzero_indices, strict=True):
            in_batch = (columns >= start) & (columns < start + width)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        intersection += incidence[0] @ incidence[1].T
    if left is right:
        np.fill_diagonal(intersection, sizes[0])
    return intersection / (sizes[0][:, None] + sizes[1] - intersection)
