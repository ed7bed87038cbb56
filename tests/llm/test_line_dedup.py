"""Tests for fuzzy line deduplication, using injected duplicates and a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm import corpus
from trailgrid.llm import line_dedup, linking, staging
from trailgrid.llm.documents import normalise_text
from trailgrid.llm.line_dedup import dedup_lines, deduplicated_lines


def words(line):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_first_occurrences(lines, percent=80):
    tokenized = [words(line) for line in lines]
    word_counts = [Counter(line) for line in tokenized]

    def is_similar(a, b):
        max_len = max(len(tokenized[a]), len(tokenized[b]))
        if 100 * (word_counts[a] & word_counts[b]).total() < percent * max_len:
            return False
        return (
            100 * (max_len - edit_distance(tokenized[a], tokenized[b]))
            >= percent * max_len
        )

    nodes = range(len(lines))
    components = corpus.reference_components(
        nodes, (pair for pair in combinations(nodes, 2) if is_similar(*pair))
    )
    return {min(component) for component in components.values()}


def get_retained_line_ids(spark, lines, percent=80):
    docs = corpus.table(spark, enumerate(lines))
    return {
        row.doc_id
        for row in dedup_lines(docs, percent / 100, drop_emptied=True).collect()
    }


def test_removes_duplicate_lines_and_handles_edge_cases(spark, in_small_pieces):
    rng = random.Random(1)
    footer, body, long_line = (corpus.generate_text(rng, n) for n in (30, 25, 5000))
    reordered = " ".join(footer.split()[::-1])
    many_lines = "\n".join(f"item {n}" for n in range(20_000))
    cases = [
        (2, f"{body}\n\n{footer}\n---\n{body}\n---", f"{body}\n\n{footer}\n---\n---"),
        (3, f"  {footer.upper()}!\r\nmenu", "menu"),
        (4, corpus.replace_random_words(rng, footer, 1), ""),
        (5, reordered, reordered),
        (6, "Menu\nmenus", "menus"),
        (None, f"{footer}\nwithout id", "without id"),
        (
            7,
            f"{long_line}\n{corpus.replace_random_words(rng, long_line, 1)}",
            long_line,
        ),
        (8, f"{many_lines}\n{many_lines}", many_lines),
        *((id_, text, text) for id_, text in corpus.EDGE_CASE_ROWS),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, [case[:2] for case in cases])
    )
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == docs.columns
    records = corpus.collect_records(deduped_df)
    corpus.assert_conflicting_columns_unchanged(records)
    assert Counter((r["doc_id"], r["text"]) for r in records) == Counter(
        case[::2] for case in cases
    )


def test_keeps_only_first_occurrence_of_templated_line(spark):
    template = "This page was generated for visitor number {} by the friendly example content system"
    rows = [(id_, f"entry {id_}\n{template.format(id_)}") for id_ in range(2000)] + [
        (2000, "entry 1")
    ]
    actual = dict(dedup_lines(corpus.table(spark, rows), drop_emptied=True).collect())
    assert actual == {id_: f"entry {id_}" if id_ else text for id_, text in rows[:-1]}


def test_matches_brute_force_and_removes_lightly_edited_lines(spark):
    rng = random.Random(2)
    originals = [corpus.generate_text(rng, rng.randint(10, 40)) for _ in range(100)]
    lines = originals + [
        corpus.replace_random_words(rng, line, n)
        for n in (1, 2, 3)
        for line in originals
    ]
    retained_ids = get_retained_line_ids(spark, lines)
    assert retained_ids == brute_force_first_occurrences(lines)
    assert retained_ids >= set(range(100))
    assert not retained_ids & set(range(100, 300))


@pytest.mark.parametrize("percent", [50, 70, 80, 90, 95])
def test_long_lines_match_up_to_max_edit_distance(spark, percent):
    # Synthetic lines with evenly spaced replacements, deletions or insertions to break most n-grams.
    rng = random.Random(percent)
    lines = []
    for n_words in (20, 37, 50, 100):
        max_edits = n_words * (100 - percent) // 100
        for n_edits in (max_edits, max_edits + 1):
            for edit_types in ("r", "d", "a", "rda"):
                line = corpus.generate_text(rng, n_words).split()
                lines.append(" ".join(line))
                for n in reversed(range(n_edits)):
                    pos = n * n_words // n_edits
                    new_word = f"new{rng.randrange(10**9)}"
                    edits = {"r": [new_word], "d": [], "a": [new_word, line[pos]]}
                    line[pos : pos + 1] = edits[rng.choice(edit_types)]
                lines.append(" ".join(line))
    assert get_retained_line_ids(
        spark, lines, percent
    ) == brute_force_first_occurrences(lines, percent)


def test_short_lines_with_one_edit_at_any_position_match_brute_force(spark):
    # Synthetic lines with one word replaced by a number or deleted, plus random lines drawn from
    # a three-word vocabulary.
    rng = random.Random(5)
    lines = []
    for n_words in range(2, 11):
        for pos in range(n_words):
            for replacement in ([str(rng.randrange(10**6))], []):
                line = corpus.generate_text(rng, n_words).split()
                lines += [
                    " ".join(line),
                    " ".join(line[:pos] + replacement + line[pos + 1 :]),
                ]
    lines += [
        " ".join(rng.choices(["a", "of", "to"], k=rng.randint(3, 9)))
        for _ in range(120)
    ]
    assert get_retained_line_ids(spark, lines) == brute_force_first_occurrences(lines)


def test_shared_passage_does_not_cause_quadratic_pair_count(spark, monkeypatch):
    # Dissimilar synthetic lines that share one passage, plus an edited copy of every tenth line.
    rng = random.Random(6)
    passage = corpus.generate_text(rng, 40)
    lines = [
        f"{passage} " + " ".join(f"w{n}x{i}" for i in range(20)) for n in range(150)
    ]
    lines += [corpus.replace_random_words(rng, line, 12) for line in lines[::10]]
    expected = brute_force_first_occurrences(lines)
    pair_counts = []
    dataframe_cls = type(spark.range(0))
    original_distinct = dataframe_cls.distinct

    def spy_distinct(df):
        if df.columns == ["root", "node"]:
            pair_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(dataframe_cls, "distinct", spy_distinct)
    monkeypatch.setattr(linking, "TILE_MEMBERS", 50)
    assert get_retained_line_ids(spark, lines) == expected
    assert 0 < sum(pair_counts) <= 10 * len(lines)


def test_ngrams_are_generated_once_per_pass(spark, monkeypatch, capsys):
    # Synthetic lines, plus an edited copy of each.
    rng = random.Random(7)
    lines = [corpus.generate_text(rng, 20) for _ in range(20)]
    lines += [corpus.replace_random_words(rng, line, 2) for line in lines]
    original_write_and_read = staging._write_and_read

    def spy_write_and_read(df, path):
        df.explain()
        return original_write_and_read(df, path)

    monkeypatch.setattr(staging, "_write_and_read", spy_write_and_read)
    assert get_retained_line_ids(spark, lines) == set(range(20))
    explode_nodes = regex.findall(
        r"Generate explode\(sequence\(.*n_words", capsys.readouterr().out
    )
    # Frequent n-grams need two extra explodes: one to sample them and one to list their occurrences.
    assert 0 < len(explode_nodes) <= line_dedup.NGRAM_PASSES + 2


def test_frequent_ngrams_match_lines_without_skewing_aggregation(spark, monkeypatch):
    # Synthetic lines: half share a prefix, and half are so similar that all n-grams are frequent.
    rng = random.Random(8)
    lines = [f"as it was said {corpus.generate_text(rng, 8)}" for _ in range(130)]
    lines += [corpus.replace_random_words(rng, line, 2) for line in lines[:20]]
    lines += [
        " ".join(rng.choices(["a", "of"], k=rng.randint(8, 16))) for _ in range(150)
    ]
    original_repeated = line_dedup._repeated
    max_group_sizes = []

    def spy_repeated(ngrams_df):
        max_group_sizes.append(
            ngrams_df.groupBy("gram").count().agg(F.max("count")).first()[0]
        )
        return original_repeated(ngrams_df)

    monkeypatch.setattr(line_dedup, "_repeated", spy_repeated)
    monkeypatch.setattr(line_dedup, "SAMPLED_GRAMS", 2000)
    assert get_retained_line_ids(spark, lines) == brute_force_first_occurrences(lines)
    assert 1 < max(max_group_sizes) < 50


def test_near_duplicates_are_bucketed_once_not_per_ngram(spark, monkeypatch):
    # Synthetic lines with no words in common, plus an edited copy of each.
    rng = random.Random(9)
    lines = [" ".join(f"w{n}x{i}" for i in range(100)) for n in range(20)]
    lines += [corpus.replace_random_words(rng, line, 3) for line in lines]
    original_fn = line_dedup._where_lines_first_meet
    member_counts = []

    def spy_bucket_members(members_df):
        member_counts.append(members_df.count())
        return original_fn(members_df)

    monkeypatch.setattr(line_dedup, "_where_lines_first_meet", spy_bucket_members)
    assert get_retained_line_ids(spark, lines) == set(range(20))
    assert member_counts == [len(lines)]


def test_normalise_text_joins_words_with_single_spaces(spark):
    rng = random.Random(3)
    alphabet = "aZ7\u00c9\u0301\u4e2d   \t\r.-\u00a0\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(1000)]
    docs = corpus.table(spark, enumerate(texts))
    actual = dict(docs.select("doc_id", normalise_text(F.col("text"))).collect())
    assert actual == {id_: " ".join(words(text)) for id_, text in enumerate(texts)}


def test_empty_input(spark, tmp_path):
    assert (
        deduplicated_lines(spark, corpus.write_documents(tmp_path, [])).collect() == []
    )
