"""Byte-level BPE encoding and decoding with given merge ranks.

Each pre-token is a linked list of symbols, with candidate merges held in a :class:`RankQueue`. The
list is never rescanned, so a multi-megabyte pre-token has the same cost per byte as a single word.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.llm.batches import (
    WorkerSingleton,
    build_binary_array,
    byte_slices,
    concat_by_bounds,
    get_data_and_offsets,
)
from trailgrid.llm.documents import doc_id, read_documents
from trailgrid.llm.tokens import (
    ID_TYPE,
    SLICE_BYTES,
    WordCache,
    resolve_vocabulary_path,
)

# Pre-tokenizer pattern for the rank files: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """Column expressions that encode text to packed token ids and decode it, without a shuffle.

    ``ranks`` maps each token to its rank, which is also its id, and must include every single byte.
    The lowest rank merges first, with ties going to the leftmost pair. There are no special tokens.
    Null and empty texts encode to no ids, null ids decode to no bytes, and an unknown id raises an
    error. Rows are processed independently, so duplicates and other columns have no effect.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._coder = WorkerSingleton(spark, _WorkerCodec, ranks)

    def encode(self, text: Column) -> Column:
        return self._apply(_WorkerCodec.encode, "binary", F.make_valid_utf8(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes. A partial id sequence may end in the middle of a character."""
        return self._apply(_WorkerCodec.decode, "binary", token_ids)

    def round_trip(self, text: Column) -> Column:
        """Return ``struct(token_ids, decoded)`` from one UDF call, to verify lossless encoding."""
        schema = "token_ids binary, decoded binary"
        return self._apply(_WorkerCodec.round_trip, schema, F.make_valid_utf8(text))

    def _apply(self, method: Callable, result_type: str, column: Column) -> Column:
        codec = self._coder

        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in batches:
                for chunk in byte_slices(values, SLICE_BYTES):
                    yield method(codec.get(), values[chunk])

        # Mark as nondeterministic so the optimizer does not repeat the call at every use.
        return F.arrow_udf(apply_codec, result_type).asNondeterministic()(column)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    ranks = read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    result = BytePairCodec(spark, ranks).round_trip(F.col("text")).alias("coded")
    return (
        read_documents(spark, data_dir)
        .select(doc_id(), result)
        .select(
            "doc_id",
            (F.length("coded.token_ids") / ID_TYPE.itemsize)
            .cast("bigint")
            .alias("n_tokens"),
            F.sha2("coded.token_ids", 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


class RankQueue:
    """A priority queue of positions, with one bucket per rank and a three-level bitmap index.

    Leaf bits mark non-empty buckets, branch bits mark non-empty leaves and root bits mark non-empty
    branches, so finding the lowest rank takes three find-first-set operations.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        heappush(self._buckets[rank], position)
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the lowest ``rank, position`` until empty, including entries pushed mid-iteration."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                leaves[leaf] = leaf_bits = leaf_bits & (leaf_bits - 1)
                if not leaf_bits:
                    branches[branch] = branch_bits = branch_bits & (branch_bits - 1)
                    if not branch_bits:
                        self._root = root & (root - 1)
            yield rank, position


class _WorkerCodec:
    """Encoder and decoder state for a single Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._queue = RankQueue(len(self._tokens))
        self._pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        data, offsets = get_data_and_offsets(token_ids)
        tokens = self._tokens.take(data.view(ID_TYPE))
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return concat_by_bounds(tokens, offsets // ID_TYPE.itemsize)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for word in words:
            for pre_token in self._pre_tokens(word):
                ids += self._merge(pre_token.encode())
            offsets.append(len(ids))
        return build_binary_array(
            np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize
        )

    def _merge(self, piece: bytes) -> list[int]:
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(piece)
        if (token_id := get_rank(piece)) is not None:
            return [token_id]
        # Symbols are indexed by start offset; `pair_ranks` holds each one's rank with its successor.
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size - 1))
        pair_ranks: list[int | None] = [None] * size

        def enqueue_pair(start: int, end: int) -> None:
            pair_ranks[start] = rank = get_rank(piece[start:end])
            if rank is not None:
                push(rank, start)

        for start in range(size - 1):
            enqueue_pair(start, start + 2)
        for rank, start in self._queue.drain():
            if pair_ranks[start] != rank:
                continue
            right_start = next_start[start]
            next_start[start] = end = next_start[right_start]
            pair_ranks[start] = pair_ranks[right_start] = None
            if end < size:
                prev_start[end] = start
                enqueue_pair(start, next_start[end])
            if start:
                enqueue_pair(prev_start[start], end)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids
