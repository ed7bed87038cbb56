"""Per-file licence detection for a directory tree, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.llm.documents import (
    join_results,
    no_broadcast,
    sanitised_text,
    split_words,
)
from trailgrid.llm.expressions import bind
from trailgrid.llm.license_templates import TEMPLATES
from trailgrid.llm.staging import staged, staged_step

# SPDX value for a licence file that matches no template.
UNKNOWN_LICENSE = "NOASSERTION"
# Matches LICENSE, COPYING, etc., with an optional suffix (LICENSE-MIT) and text file extension.
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w-]*)?(\.(\d+|txt|md|rst|lesser|lib))*$"
)
# A passage must contain one of these keywords to be considered a licence notice.
NOTICE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|permission|redistribut|public domain"
)

_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.65,
) -> DataFrame:
    """Add ``license, license_origin, license_path, license_similarity`` to rows of ``path, text``.

    Each line, paragraph, comment block and full text that matches ``NOTICE_KEYWORD_PATTERN`` is
    compared with the ``templates`` by cosine similarity of sparse TF-IDF vectors, so a header is
    detected anywhere in a file. Document frequencies are computed over all files. Each passage is
    assigned its most similar template, provided it reaches ``min_similarity``. Within a file, the
    passage that matches the most text is selected, so a full licence grant takes precedence over an
    "All rights reserved" above it. Ties are broken by licence name.

    A file with a matching notice has origin ``file``. Other files have origin ``directory`` and
    inherit from the best-matching licence file in the nearest ancestor directory that has one. A
    licence file that matches no template yields ``NOASSERTION``, which is inherited in place of any
    licence higher in the tree. ``license_path`` is the file the licence was detected in. All four
    columns are null if no licence is found. Null text is treated as empty, a null path belongs to
    no directory, and duplicate rows or paths are each evaluated on their own text.
    """
    declared = _find_declared_licenses(files, templates, min_similarity)
    inherited = _resolve_inherited_licenses(files.select("path"), declared)

    file_keys = files.select(_file_key().alias("row")).distinct()
    resolved = (
        file_keys.join(declared.withColumnRenamed("finding", "own"), "row", "left")
        .withColumn("directory", _parent_directory(F.col("row.path")))
        .join(inherited, "directory", "left")
        .withColumn("finding", F.coalesce("own", "finding"))
        .filter(F.col("finding").isNotNull())
    )
    results = resolved.select(
        "row",
        F.col("finding.license").alias("license"),
        F.when(F.col("own").isNull(), "directory")
        .otherwise("file")
        .alias("license_origin"),
        F.col("finding.path").alias("license_path"),
        F.col("finding.similarity").alias("license_similarity"),
    )
    return join_results(files, results, _file_key())


def _file_key() -> Column:
    return F.struct(F.col("path"), F.xxhash64("text").alias("text_hash"))


def _parent_directory(path: Column) -> Column:
    """Return the parent directory as path segments, ignoring repeated slashes and ``./``."""
    return F.filter(
        F.split(F.regexp_replace(path, "(^|/)[^/]*+$", ""), "/"),
        lambda segment: ~segment.isin("", "."),
    )


def _license_match(score: Column, license: Column, similarity: Column) -> Column:
    """Build the ``finding`` struct for the file in ``row``. The best match sorts first."""
    return F.struct(
        (-F.round(score, 9)).alias("rank"),
        license.alias("license"),
        F.col("row.path").alias("path"),
        similarity.alias("similarity"),
    ).alias("finding")


@staged_step
def _find_declared_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``row, finding`` for every file with a matching notice and every licence file."""
    template_array = F.array(
        *(F.struct(F.lit(name), F.lit(text)) for name, text in templates)
    )
    templates_df = (
        files.sparkSession.range(1)
        .select(F.inline(template_array).alias("license", "text"))
        .distinct()
    )
    corpus = files.select(sanitised_text().alias("text")).union(
        templates_df.select("text")
    )
    terms = corpus.select(
        F.explode_outer(F.array_distinct(split_words(F.col("text")))).alias("term")
    )
    idf = 1 + F.log((1 + corpus.count()) / (1 + F.count("*")))
    term_idf = staged(terms.groupBy("term").agg(idf.alias("idf")))

    passage_vectors = _compute_tfidf_vectors(_extract_passages(files), term_idf)
    template_vectors = _compute_tfidf_vectors(
        templates_df.select(
            F.struct("license", F.xxhash64("text")).alias("key"), "text"
        ),
        term_idf,
    ).toDF("template", "term", "template_weight", "template_norm")
    similarity = F.round(F.sum(F.col("weight") * F.col("template_weight")), 9)
    # Broadcast only the terms that occur in the templates.
    similarities = (
        passage_vectors.join(F.broadcast(template_vectors), "term")
        .groupBy("key", "template", "template_norm")
        .agg(similarity.alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .withColumn("row", F.col("key.row"))
    )
    match = _license_match(
        F.col("similarity") * F.col("template_norm"),
        F.col("template.license"),
        F.col("similarity"),
    )
    best_matches = similarities.groupBy("key", "row").agg(
        F.min(F.struct(-F.col("similarity"), match))["finding"].alias("finding")
    )
    license_files = files.filter(F.col("path").rlike(LICENSE_FILE_PATTERN)).select(
        _file_key().alias("row")
    )
    fallback_match = _license_match(
        F.lit(0.0), F.lit(UNKNOWN_LICENSE), F.lit(None).cast("double")
    )
    findings = best_matches.select("row", "finding").union(
        license_files.select("row", fallback_match)
    )
    return findings.groupBy("row").agg(F.min("finding").alias("finding"))


def _extract_passages(files: DataFrame) -> DataFrame:
    text = F.col("text")
    passages = F.concat(
        F.array(text),
        F.split(text, "\n"),
        F.split(text, _BLANK_LINE_PATTERN),
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0),
    )
    notices = F.array_distinct(
        F.filter(passages, lambda passage: passage.rlike(NOTICE_KEYWORD_PATTERN))
    )
    return (
        files.filter(text.rlike(NOTICE_KEYWORD_PATTERN))
        .select(_file_key().alias("row"), "text")
        .select("row", F.explode_outer(notices).alias("text"))
        .select(
            F.struct("row", F.xxhash64("text").alias("passage")).alias("key"), "text"
        )
    )


@staged_step
def _compute_tfidf_vectors(texts: DataFrame, rarity: DataFrame) -> DataFrame:
    """Return L2-normalised sparse TF-IDF vectors as ``key, term, weight, norm``.

    ``rarity`` holds the IDF of each term. ``norm`` is the vector's length before normalisation.
    """
    terms = texts.select(
        "key", F.explode_outer(split_words(F.col("text"))).alias("term")
    )
    weight = ((1 + F.log("count")) * F.col("idf")).alias("weight")
    term_counts = terms.groupBy("key", "term").count()
    weights = staged(
        term_counts.join(no_broadcast(rarity), "term").select("key", "term", weight)
    )
    norms = weights.groupBy("key").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    normalised_weight = (F.col("weight") / F.col("norm")).alias("weight")
    return weights.join(norms, "key").select("key", "term", normalised_weight, "norm")


@staged_step
def _resolve_inherited_licenses(paths: DataFrame, stated: DataFrame) -> DataFrame:
    """Return ``directory, finding`` with the licence each directory's files inherit.

    Ancestors are exploded once per directory, regardless of how many files it contains.
    """
    directory_licenses = (
        stated.filter(F.col("row.path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(_parent_directory(F.col("row.path")).alias("ancestor"))
        .agg(F.min("finding").alias("finding"))
    )
    ancestors = bind(
        F.col("directory"),
        lambda segments: F.transform(
            F.sequence(F.lit(0), F.size(segments)),
            lambda depth: F.slice(segments, 1, depth),
        ),
    )
    return (
        paths.dropna()
        .select(_parent_directory(F.col("path")).alias("directory"))
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
        .join(staged(directory_licenses), "ancestor")
        .groupBy("directory")
        .agg(F.max_by("finding", F.size("ancestor")).alias("finding"))
    )
