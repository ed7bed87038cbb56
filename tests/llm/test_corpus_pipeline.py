"""Stage-by-stage tests for the corpus pipeline. The password in the test data is fake."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm import corpus
from trailgrid.llm.documents import read_documents
from trailgrid.llm.staging import staged


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    languages = [*corpus.SYLLABLES] * 5
    clean_docs = {
        id_: (corpus.generate_text(rng, 120, lang), lang)
        for id_, lang in enumerate(languages)
    }
    clean_docs[15] = (corpus.generate_text(rng, 30_000), "en")
    unique_line = corpus.generate_text(rng, 40)
    rewrapped = clean_docs[0][0].replace(" ", "\n", 1).replace(" the ", "\nthe ")
    rows = [
        *((id_, *document) for id_, document in clean_docs.items()),
        (3, *clean_docs[3]),
        (20, "Этот текст написан на языке без единого примера", None),
        (21, f"{unique_line}\n{clean_docs[0][0]}", None),
        (22, clean_docs[1][0], "de"),
        (23, rewrapped, "en"),
        (None, f"{corpus.generate_text(rng, 50)} password=b7db7aa4a5fc", "en"),
        *[(25, None, "en"), (26, "", None), (27, "1234 !!", "es")],
    ]
    data_dir = corpus.write_documents(tmp_path, rows)
    docs = corpus.with_conflicting_columns(read_documents(spark, data_dir))
    remaining_ids = Counter(row[0] for row in rows)

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20, 25, 26, 27], [22], [3, 23], []]
    ):
        input_df = docs
        docs = staged(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        records = corpus.collect_records(docs)
        remaining_ids -= Counter(dropped_ids)
        assert Counter(record["doc_id"] for record in records) == remaining_ids

    corpus.assert_conflicting_columns_unchanged(records)
    assert all(record["n_chars"] == len(record["text"]) for record in records)
    texts = {record["doc_id"]: record["text"] for record in records}
    assert texts.pop(None).endswith(" password=[REDACTED]")
    assert texts == {
        21: unique_line,
        **{id_: text for id_, (text, _) in clean_docs.items()},
    }
    first_segments = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter(
        "start = 0"
    )
    assert Counter(row.doc_id for row in first_segments.collect()) == remaining_ids


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, corpus.write_documents(tmp_path, [])).collect() == []
    )
