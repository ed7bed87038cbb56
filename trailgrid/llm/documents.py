"""Helpers for reading the documents table, normalising its text and joining results back to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_WORD_CLASSES = r"\p{L}\p{N}\p{M}"
WORD_CHARACTER = f"[{_WORD_CLASSES}]"
# Matches any word separator other than a single space. The a-z range is a fast path.
_IRREGULAR_SEPARATOR_PATTERN = (
    f"[^a-z{WORD_CHARACTER}](?:(?<! )|(?![a-z{WORD_CHARACTER}]))[^{_WORD_CLASSES}]*"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitised_text() -> Column:
    """Return ``text`` with null as an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHARACTER}+"), 0)


def normalise_text(text: Column) -> Column:
    """Return the words from :func:`split_words` as one string, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), _IRREGULAR_SEPARATOR_PATTERN, " "))


def row_key() -> Column:
    """Build a non-null key that sorts by ``doc_id``, nulls last, with a text hash as tiebreaker.

    The key depends only on the row's values, so it is stable across scans and task retries.
    Rows with the same id and text have the same key.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        doc_id(),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, for one plan at any scale."""
    return df.hint("merge")


def join_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``results`` to ``docs``, matching its unique ``row`` column against ``key``.

    The default join key is :func:`row_key`. Documents without a result get nulls.
    """
    key_col = unique_column_name(docs, "row")
    keyed_df = docs.withColumn(key_col, row_key() if key is None else key)
    keyed_df = keyed_df.drop(*(column for column in results.columns if column != "row"))
    return keyed_df.join(
        no_broadcast(results.withColumnRenamed("row", key_col)), key_col, "left"
    ).drop(key_col)


def select_one_row_per_key(
    docs: DataFrame, keys_df: DataFrame, key: Column
) -> DataFrame:
    """Return exactly one row of ``docs`` for each ``key`` in the ``row`` column of ``keys_df``."""
    key_col = unique_column_name(docs, "row")
    row_number_col = unique_column_name(docs, "place")
    # Spark also applies the window limit before the shuffle, so duplicate rows do not cause skew.
    key_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    return (
        docs.withColumn(key_col, key)
        .withColumn(row_number_col, F.row_number().over(key_window))
        .filter(F.col(row_number_col) == 1)
        .join(
            no_broadcast(keys_df.select(F.col("row").alias(key_col))), key_col, "semi"
        )
        .drop(key_col, row_number_col)
    )
