"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the document
schema, recomputing ``n_chars`` where the text may have changed; extra columns pass through.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.llm.documents import read_documents
from trailgrid.llm.jaccard_join import drop_near_duplicates
from trailgrid.llm.language import filter_by_language, train_language_model
from trailgrid.llm.line_dedup import dedup_lines
from trailgrid.llm.packing import pack_for_training
from trailgrid.llm.secret_model import generate_training_samples, train_randomness_model
from trailgrid.llm.secret_scan import redact_secrets
from trailgrid.llm.staging import staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop low-confidence documents.

    Null texts and texts with no letters are dropped. A null label only excludes a row from training.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left with no words."""
    return _recompute_n_chars(dedup_lines(docs, drop_emptied=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No documents are dropped, and null texts remain null."""
    return _recompute_n_chars(
        redact_secrets(docs, train_randomness_model(generate_training_samples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids. A null text yields one EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
