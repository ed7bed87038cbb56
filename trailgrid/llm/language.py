"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.llm.batches import byte_slices
from trailgrid.llm.documents import (
    doc_id,
    read_documents,
    unique_column_name,
    sanitised_text,
)

UNDETERMINED = "und"
# Upper bound on languages * buckets. Caps the collected and broadcast weights at 64 MB.
MAX_MODEL_CELLS = 1 << 24

_SLICE_BYTES = 1 << 18
_SMOOTHING = 0.1
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_probabilities`` has shape (languages, hash buckets)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


def train_language_model(
    labelled_df: DataFrame, max_order: int = 4, bucket_bits: int = 17
) -> LanguageModel:
    """Train a model on the 1- to ``max_order``-grams in ``text``, using ``lang`` as the label.

    Counts are pre-aggregated per task, so a dominant language causes no skew. Rows are ignored if
    the label or text is null, or the text has no letters. If no rows remain, the model is empty.
    """
    n_buckets = 1 << bucket_bits
    max_languages = MAX_MODEL_CELLS // n_buckets
    train_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
    train_df = train_df.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    docs_per_language = dict(train_df.groupBy("lang").count().take(max_languages + 1))
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"{bucket_bits} bucket bits allow at most {max_languages} languages"
        )
    languages = sorted(docs_per_language)
    folding_table_bc = labelled_df.sparkSession.sparkContext.broadcast(
        _build_case_folding_table()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros((len(languages), n_buckets), np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                language_counts = partition_counts[languages.index(language.as_py())]
                for chunk in byte_slices(texts, _SLICE_BYTES):
                    code_points, _ = _fold_and_concat_texts(
                        texts[chunk], folding_table_bc.value, max_order
                    )
                    for buckets in _ngram_buckets(code_points, max_order, n_buckets):
                        language_counts += np.bincount(buckets, minlength=n_buckets)
        nonzero_cells = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "n": partition_counts.ravel()[nonzero_cells]}
        )

    partial_counts = train_df.withColumn("text", sanitised_text()).mapInArrow(
        count_ngrams, "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), n_buckets), _SMOOTHING)
    counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    counts[:, 0] = _SMOOTHING
    doc_counts = np.array(
        [docs_per_language[language] for language in languages], float
    )
    return LanguageModel(
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        max_order,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` in [0, 1], based only on ``text``.

    The score is the posterior probability times the fraction of the text's n-grams that are common
    in at least one training language, so unseen scripts score low. Ties are broken alphabetically.
    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predicted = _with_prediction(docs, model, prediction_col)
    return predicted.withColumns(
        {f: F.col(prediction_col)[f] for f in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` in one of ``languages`` (default: any).

    Rows are returned unchanged. Texts that are null or have no letters are always dropped. An empty
    model cannot classify anything, so it keeps all other texts.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "prediction")
    is_allowed = F.col(prediction_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    score = F.col(prediction_col)["score"]
    predicted = _with_prediction(docs, model, prediction_col)
    return predicted.filter(is_allowed & (score > 0) & (score >= min_score)).drop(
        prediction_col
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out of training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out))
    predicted = identify_languages(docs.select("doc_id", "text"), model)
    return predicted.select(doc_id(), held_out.alias("held_out"), "lang_pred", "score")


def _with_prediction(
    docs: DataFrame, model: LanguageModel, output_col: str
) -> DataFrame:
    if not model.languages:
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        return docs.withColumn(output_col, undetermined)

    # Append two rows so the same sparse product also counts each text's common and total n-grams.
    n_buckets = model.log_probabilities.shape[1]
    max_order = model.max_order
    is_common = model.log_probabilities.max(axis=0) >= -np.log(n_buckets)
    weights = np.vstack(
        [model.log_probabilities, is_common, np.ones(n_buckets)]
    ).astype(np.float32)
    weights[:, 0] = 0
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (weights, _build_case_folding_table())
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in byte_slices(texts, _SLICE_BYTES):
                *log_likelihoods, n_common, n_grams = _sparse_product(
                    texts[chunk], *model_bc.value, max_order
                )
                # Each letter is counted once per n-gram order, so rescale to avoid overconfidence.
                log_joint = np.array(log_likelihoods) / max_order + log_priors[:, None]
                posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
                lang_pred = pa.array(
                    labels[np.where(n_grams, log_joint.argmax(axis=0), -1)], pa.string()
                )
                score = pa.array(posterior * n_common / np.maximum(n_grams, 1))
                yield pa.StructArray.from_arrays(
                    [lang_pred, score], ["lang_pred", "score"]
                )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every reference.
    predict_udf = F.arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    return docs.withColumn(output_col, predict_udf(sanitised_text()))


def _sparse_product(
    texts: pa.Array, weights: np.ndarray, folding_table: np.ndarray, max_order: int
) -> np.ndarray:
    """Multiply ``weights`` by the texts' n-gram counts, stored as bucket ids and row offsets."""
    code_points, offsets = _fold_and_concat_texts(texts, folding_table, max_order)
    totals = np.zeros((len(weights), len(texts)))
    for buckets in _ngram_buckets(code_points, max_order, weights.shape[1]):
        for total, weight_row in zip(totals, weights, strict=True):
            total += np.add.reduceat(weight_row.take(buckets), offsets)
    return totals


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(char.lower()[0]) if char.isalpha() else 0 for char in chars], np.uint32
    )


def _fold_and_concat_texts(
    texts: pa.Array, folding_table: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, case-folded code points and the start offset of each text.

    Texts are padded with spaces so that no n-gram spans two texts.
    """
    padding = " " * pad_width
    padded = [f"{padding}{text}{padding}" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return folding_table.take(code_points), np.cumsum(lengths) - lengths


def _ngram_buckets(
    code_points: np.ndarray, max_order: int, n_buckets: int
) -> Iterator[np.ndarray]:
    """Yield, for each order, the hash bucket of the n-gram at every position.

    Bucket 0 is reserved for n-grams without letters.
    """
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for order in range(max_order):
        hashes = (hashes[:-1] ^ code_points[order:]) * np.uint32(
            _HASH_MULTIPLIER + (order << 20)
        )
        buckets = hashes >> np.uint32(33 - n_buckets.bit_length())
        yield np.maximum(buckets, hashes != 0).astype(np.intp)
