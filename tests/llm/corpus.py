"""Helpers for building small synthetic corpora, including edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly sh wh".split(),
    "de": "sch ein ung keit ber ge ü ä ß tz pf ach lich zu".split(),
    "es": "ción os as ñ ll rr ue ado ez mi bo ja ó í".split(),
}
COMMON_WORDS = {
    "en": "the of and is a".split(),
    "de": "der die und".split(),
    "es": "el la y".split(),
}

# Null and blank texts, null and duplicate ids, a duplicate row, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "123 456 !!!"),
    (None, "a row without an id"),
    (None, None),
    (9005, "the very same row twice"),
    (9005, "the very same row twice"),
    (9006, "one id with this text"),
    (9006, "and with quite another"),
    (-7, "\ufeffİstanbul 😀 ΟΔΟΣ e\u0301 漢字\u00a0\x00\x1c end\r\n"),
]
# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row node bucket kept place part spans prediction first content position weight number end "
    "group point identity finding directory key odd.name back`tick"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with the given columns (default: ``doc_id, text``)."""
    return spark.createDataFrame(_to_arrow_table(rows, column_types)).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_unchanged(records: list[dict]) -> None:
    assert records
    assert all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )


def collect_records(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write ``doc_id, text[, lang]`` rows to ``documents.parquet`` and return the directory."""
    full_rows = [
        (id_, text, *(lang or [None]), None, text and len(text) or 0)
        for id_, text, *lang in rows
    ]
    string = pa.string()
    column_types = {
        "doc_id": pa.int64(),
        "text": string,
        "lang": string,
        "source": string,
        "n_chars": pa.int64(),
    }
    pq.write_table(
        _to_arrow_table(full_rows, column_types), data_dir / "documents.parquet"
    )
    return str(data_dir)


def load_sample_rows(data_dir: str) -> list[tuple[int, str]]:
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [(doc["doc_id"], doc["text"]) for doc in docs]


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(component) for node, component in components.items()}


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)


def _to_arrow_table(
    rows: Iterable[Sequence], column_types: dict[str, pa.DataType]
) -> pa.Table:
    column_types = column_types or {"doc_id": pa.int64(), "text": pa.string()}
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )
