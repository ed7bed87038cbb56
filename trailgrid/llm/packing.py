"""Pack documents into training sequences, in Hilbert curve order to keep similar ones adjacent."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailgrid.llm.batches import (
    WorkerSingleton,
    build_binary_array,
    byte_slices,
    get_data_and_offsets,
)
from trailgrid.llm.documents import read_documents, row_key, sanitised_text
from trailgrid.llm.ordering import with_running_total
from trailgrid.llm.staging import staged
from trailgrid.llm.tokens import (
    ID_TYPE,
    SLICE_BYTES,
    WordCache,
    resolve_vocabulary_path,
)

DIMENSIONS = 4
BITS_PER_DIMENSION = 15

_WORDS_PER_CALL = 2000
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Path | str,
    end_id: int,
    length: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``length`` tokens.

    Returns ``doc_id, start, length, token_ids, doc_tokens, sequence_id, offset`` for each piece,
    where ``start`` is its position in the document and ``offset`` its position in the sequence.
    ``end_id`` is appended to each document, so a null or empty text yields only that token. Every
    token belongs to exactly one piece, long documents span sequences, and only the last sequence
    can be short. Ties on the Hilbert key are broken by id. Duplicate rows and rows with null ids
    are all packed.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose tokens never cross word boundaries (see
    :class:`WordCache`). Texts are tokenized once, and their token ids are shuffled once.
    """
    if length < 1:
        raise ValueError("length must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    storage_dtype = np.min_scalar_type(vocab_size - 1)

    tokenized = _tokenize_with_curve_keys(
        docs, tokenizer_json, end_id, vocab_size, storage_dtype, seed
    )
    tokenized = staged(tokenized.withColumn("number", F.monotonically_increasing_id()))
    sort_keys = ["curve_key", "row", "number"]
    end_offsets = with_running_total(
        tokenized.drop("ids"), sort_keys, F.col("doc_tokens"), "end"
    )
    docs_with_offsets = tokenized.select("number", "row.doc_id", "ids").join(
        end_offsets.select("number", "end"), "number"
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["ids"], SLICE_BYTES):
                yield _split_into_pieces(batch[row_slice], storage_dtype, length)

    return docs_with_offsets.mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Concatenate pieces into sequences, returning ``sequence_id, n_tokens, offsets, token_ids``.

    ``offsets`` holds the start of each piece. A short sequence is padded to ``length``, unless its
    token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    tokens = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_count = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        length - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_count.cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(tokens, F.unhex(padding)).alias("token_ids"),
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack 4096-token sequences with the 49k word vocabulary and add ``ids_crc32`` to each piece."""
    pieces = pack_documents(
        docs, resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return the position and checksum of each piece."""
    return pack_for_training(read_documents(spark, data_dir), tokenizer_dir).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, using Skilling's method (2004)."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so decode them with a running XOR.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _tokenize_with_curve_keys(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    vocab_size: int,
    storage_dtype: np.dtype,
    seed: int,
) -> DataFrame:
    cache = WorkerSingleton(
        docs.sparkSession,
        lambda data: _build_word_cache(data, storage_dtype),
        tokenizer_json,
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = np.random.default_rng(seed).standard_normal(
            (vocab_size, DIMENSIONS)
        )
        for batch in batches:
            for row_slice in byte_slices(batch["text"], SLICE_BYTES):
                data, offsets = get_data_and_offsets(
                    cache.get().encode(batch["text"][row_slice])
                )
                offsets = offsets // storage_dtype.itemsize
                ids = np.insert(data.view(storage_dtype), offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "row": batch["row"][row_slice],
                        "ids": build_binary_array(
                            ids, offsets * storage_dtype.itemsize
                        ),
                        "doc_tokens": np.diff(offsets),
                        "curve_key": _compute_curve_keys(ids, offsets, projection),
                    }
                )

    texts = docs.select(row_key().alias("row"), sanitised_text().alias("text"))
    row_type = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"row {row_type}, ids binary, doc_tokens bigint, curve_key bigint",
    )


def _build_word_cache(tokenizer_json: str, storage_dtype: np.dtype) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> pa.Array:
        ids = [np.empty(0, storage_dtype)]
        counts = [np.zeros(1, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, storage_dtype))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(chunk))
            )
        offsets = np.cumsum(np.concatenate(counts)) * storage_dtype.itemsize
        return build_binary_array(np.concatenate(ids), offsets)

    return WordCache(encode)


def _compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return each document's Hilbert key, from a random projection of its token frequencies.

    Tokens are weighted by the square root of their relative frequency. The vector therefore has
    unit length and its projections are standard normal, so a logistic function maps them evenly
    onto the grid.
    """
    points = np.empty((len(offsets) - 1, DIMENSIONS))
    for point, (start, end) in zip(points, pairwise(offsets), strict=True):
        tokens, counts = np.unique(ids[start:end].astype(np.int32), return_counts=True)
        point[:] = np.sqrt(counts / (end - start)) @ projection.take(tokens, axis=0)
    unit_coords = (1 + np.tanh(0.85 * points)) / 2
    return compute_hilbert_keys(
        unit_coords * ((1 << BITS_PER_DIMENSION) - 1), BITS_PER_DIMENSION
    )


def _split_into_pieces(
    docs: pa.RecordBatch, storage_dtype: np.dtype, length: int
) -> pa.RecordBatch:
    """Split documents at multiples of ``length`` in the global token stream.

    The ``end`` column holds each document's exclusive end offset in that stream.
    """
    data, offsets = get_data_and_offsets(docs["ids"])
    doc_tokens = np.diff(offsets).astype(np.int64) // storage_dtype.itemsize
    doc_ends = docs["end"].to_numpy()
    doc_starts = doc_ends - doc_tokens
    piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = (doc_starts // length - (np.cumsum(piece_counts) - piece_counts))[
        doc_idx
    ] + np.arange(len(doc_idx))
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
    piece_lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length) - piece_starts
    )
    byte_offsets = np.concatenate([[0], np.cumsum(piece_lengths)]) * ID_TYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_lengths,
            "token_ids": build_binary_array(
                data.view(storage_dtype).astype(ID_TYPE), byte_offsets
            ),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
        }
    )
