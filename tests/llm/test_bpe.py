"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpus
from trailgrid.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankQueue,
    bpe_round_trip,
    read_ranks,
)
from trailgrid.llm.tokens import WordCache, unpack_ids, resolve_vocabulary_path

TRICKY_CHARACTERS = "ast'l 1.,!\n\r\t\x1c\x85\u00a0\u2028é漢😀"


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


def test_round_trip_matches_tiktoken(
    spark, small_data, tmp_path, ranks, in_small_pieces
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TRICKY_CHARACTERS, k=rng.randrange(30))) for _ in range(500)
    ]
    texts += [
        "a" * 50_001,
        "".join(rng.choices("abcdefgh", k=50_000)),
        "x <|endoftext|> y",
    ]
    rows = [
        *corpus.load_sample_rows(small_data),
        *corpus.EDGE_CASE_ROWS,
        *enumerate(texts, 1000),
    ]
    encoding = build_tiktoken_encoding(ranks)

    def build_expected_row(id_, text):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        return (id_, len(ids), *digests)

    actual = bpe_round_trip(spark, corpus.write_documents(tmp_path, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_codec_handles_shuffled_ranks_and_preserves_extra_columns(spark):
    # With shuffled ranks, a merge can create a candidate pair with a lower rank than its own.
    rng = random.Random(2)
    merges = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    ranks = dict(zip(tokens, rng.sample(range(20_000), len(tokens))))
    texts = ["".join(rng.choices("aabc", k=rng.randrange(200))) for _ in range(200)]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, [*enumerate(texts), *corpus.EDGE_CASE_ROWS])
    )
    codec = BytePairCodec(spark, ranks)
    encoding = build_tiktoken_encoding(ranks)

    encoded_df = docs.withColumn("packed", codec.encode(F.col("text")))
    encoded_df = encoded_df.withColumns(
        {"ids": unpack_ids(F.col("packed")), "back": codec.decode(F.col("packed"))}
    )
    records = corpus.collect_records(encoded_df)
    corpus.assert_conflicting_columns_unchanged(records)
    for record in records:
        assert record["ids"] == encoding.encode_ordinary(record["text"] or "")
        assert record["back"] == (record["text"] or "").encode()

    unknown_id = np.array(
        [min(set(range(20_000)) - set(ranks.values()))], "<u4"
    ).tobytes()
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.range(1).select(codec.decode(F.lit(unknown_id))).collect()


def test_empty_input(spark, tmp_path):
    assert bpe_round_trip(spark, corpus.write_documents(tmp_path, [])).collect() == []


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 50))))
def test_rank_queue_orders_by_rank_then_position(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.text(TRICKY_CHARACTERS, max_size=20), max_size=4), max_size=4)
)
def test_small_word_cache_preserves_pre_tokenization(batches):
    def mark_pre_tokens(text):
        return "".join(
            f"<{piece}>" for piece in regex.findall(SPLIT_PATTERN, text)
        ).encode()

    cache = WordCache(
        lambda words: pa.array(map(mark_pre_tokens, words), pa.binary()), capacity=4
    )
    for texts in batches:
        assert cache.encode(pa.array(texts, pa.string())).to_pylist() == [
            *map(mark_pre_tokens, texts)
        ]
