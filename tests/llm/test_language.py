"""Tests for language identification: held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from trailgrid.llm.documents import read_documents
from trailgrid.llm.language import (
    identify_languages,
    filter_by_language,
    language_predictions,
    train_language_model,
)

UNSEEN_LANGUAGE_TEXT = (
    "Это предложение написано на языке которого модель никогда не видела"
)


def create_labelled_df(spark, rows):
    return corpus.table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (corpus.generate_text(rng, 80, lang), lang)
        for lang in corpus.SYLLABLES
        for _ in range(10)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(create_labelled_df(spark, examples))


def test_accuracy_on_held_out_documents(spark, medium_data):
    predictions_df = language_predictions(spark, medium_data).join(
        read_documents(spark, medium_data), "doc_id"
    )
    rows = predictions_df.select(
        "doc_id", "held_out", "lang", "lang_pred", "score"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.99


def test_training_ignores_rows_without_label_or_letters(spark, examples, model):
    ignored_rows = [
        ("unlabelled words", None),
        (None, "xx"),
        ("", "xx"),
        ("12 !", "en"),
    ]
    retrained_model = train_language_model(
        create_labelled_df(spark, ignored_rows + examples[::-1])
    )
    assert retrained_model.languages == model.languages == ("de", "en", "es")
    assert np.array_equal(retrained_model.log_probabilities, model.log_probabilities)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_handles_edge_cases_and_scores_full_text(spark, model, in_small_pieces):
    rng = random.Random(2)
    long_text = (
        corpus.generate_text(rng, 20_000, "en")
        + " "
        + corpus.generate_text(rng, 60_000, "de")
    )
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (1, long_text),
        (2, UNSEEN_LANGUAGE_TEXT),
        (3, corpus.generate_text(rng, 9, "es").upper()),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))

    records = corpus.collect_records(
        identify_languages(docs.withColumn("score", docs.text), model)
    )
    corpus.assert_conflicting_columns_unchanged(records)
    assert len(records) == len(rows)
    for record in records:
        has_letter = any(char.isalpha() for char in record["text"] or "")
        assert (record["lang_pred"] != "und") == has_letter
        assert has_letter or record["score"] == 0
    by_id = {record["doc_id"]: record for record in records}
    assert (by_id[1]["lang_pred"], by_id[3]["lang_pred"]) == ("de", "es")
    assert by_id[2]["score"] < 0.2

    filtered_df = filter_by_language(docs.filter("doc_id < 9005 AND doc_id > 0"), model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.select("doc_id").collect()} == {1, 3}
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["de"]).collect()
    ] == [1]


def test_ties_are_broken_alphabetically(spark):
    tied_df = create_labelled_df(spark, [("same words", "zz"), ("same words", "aa")])
    predictions = identify_languages(tied_df, train_language_model(tied_df)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("aa", 0.5)}


def test_empty_input_and_empty_training_set(spark, model):
    empty_df = create_labelled_df(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    untrained_model = train_language_model(empty_df)
    docs = corpus.table(spark, [(1, "words"), (2, None)])
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language(docs, untrained_model).collect()
    ] == [1]


def test_rejects_model_too_large_to_broadcast(spark, examples):
    with pytest.raises(ValueError, match="at most 2 languages"):
        train_language_model(create_labelled_df(spark, examples), bucket_bits=23)
