"""Test that sequence packing round-trips token IDs exactly and follows Hilbert curve order."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from trailgrid.llm.packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_documents,
    packed_pieces,
)
from trailgrid.llm.tokens import resolve_vocabulary_path

END_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_TOKEN_ID,
    )


def validate_and_sort_pieces(pieces_df, sequence_length):
    """Return the pieces in order, asserting that they fill their sequences without gaps."""
    pieces = sorted(
        corpus.collect_records(pieces_df), key=lambda p: (p["sequence_id"], p["offset"])
    )
    position = 0
    for piece in pieces:
        assert divmod(position, sequence_length) == (
            piece["sequence_id"],
            piece["offset"],
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    return pieces


def test_every_token_is_packed_once(spark, tokenizer_file, ids_of, in_small_pieces):
    rng = random.Random(1)
    alphabet = [*"aSt'l 1.,!\n\r\t\u00a0\u0301Σé漢", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(400)]
    rows = [
        *corpus.EDGE_CASE_ROWS,
        *enumerate(texts),
        (500, corpus.generate_text(rng, 30_000)),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.table(spark, rows))

    rebuilt = []
    for piece in validate_and_sort_pieces(
        pack_documents(docs_df, tokenizer_file, END_TOKEN_ID, length=64), 64
    ):
        if piece["start"] == 0:
            rebuilt.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["doc_id"], piece["start"]) == (
            rebuilt[-1][0],
            len(rebuilt[-1][2]),
        )
        rebuilt[-1][2].extend(np.frombuffer(piece["token_ids"], "<u4").tolist())
    assert all(n_tokens == len(token_ids) for _, n_tokens, token_ids in rebuilt)
    assert Counter((id_, tuple(token_ids)) for id_, _, token_ids in rebuilt) == Counter(
        (id_, ids_of(text)) for id_, text in rows
    )


def test_packed_pieces_checksums_match_token_ids(spark, small_data, ids_of):
    token_ids = {
        id_: np.array(ids_of(text), "<u4")
        for id_, text in corpus.load_sample_rows(small_data)
    }
    pieces = validate_and_sort_pieces(packed_pieces(spark, small_data), 4096)
    assert sum(piece["length"] for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )


def test_adjacent_documents_mostly_share_a_language(spark, tokenizer_file):
    rng = random.Random(2)
    languages = list(corpus.SYLLABLES)
    rows = [
        (id_, corpus.generate_text(rng, 400, languages[id_ % 3])) for id_ in range(150)
    ]
    pieces = validate_and_sort_pieces(
        pack_documents(corpus.table(spark, rows), tokenizer_file, END_TOKEN_ID), 4096
    )
    language_order = [piece["doc_id"] % 3 for piece in pieces if piece["start"] == 0]
    assert sum(a != b for a, b in itertools.pairwise(language_order)) <= 20


@pytest.mark.parametrize(
    "n_documents, last", [(11, [END_TOKEN_ID] * 3 + [0] * 5), (12, [END_TOKEN_ID] * 4)]
)
def test_only_the_last_sequence_is_padded(spark, tokenizer_file, n_documents, last):
    docs_df = corpus.table(spark, [(id_, None) for id_ in range(n_documents)])
    pieces_df = pack_documents(docs_df, tokenizer_file, END_TOKEN_ID, length=8)
    assert [
        piece["doc_id"] for piece in validate_and_sort_pieces(pieces_df, 8)
    ] == list(range(n_documents))
    sequences = sorted(assemble_sequences(pieces_df, pad_id=0, length=8).collect())
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences] == [
        [END_TOKEN_ID] * 8,
        last,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert packed_pieces(spark, corpus.write_documents(tmp_path, [])).collect() == []


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
