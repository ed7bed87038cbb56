"""Corpus-wide removal of duplicate and near-duplicate lines, using only DataFrame operations.

The similarity search is exact and uses prefix filtering. Each line is padded at both ends and split
into overlapping word n-grams. An edit changes only the n-grams that overlap it, so similar lines
share a known minimum number of n-grams, and therefore at least one of their rarest. Lines are
paired on their first shared n-gram and verified by word-level edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.llm.documents import (
    WORD_CHARACTER,
    join_results,
    doc_id,
    no_broadcast,
    read_documents,
    row_key,
    normalise_text,
    unique_column_name,
)
from trailgrid.llm.expressions import bind
from trailgrid.llm.linking import SketchFilter, groups_within_buckets, with_root
from trailgrid.llm.staging import staged, staged_step

# Number of passes used to count all n-grams. Each pass keeps only its own subset on disk.
NGRAM_PASSES = 2
# Approximate sample size, and the count in that sample at which an n-gram is considered frequent.
# These affect performance only, not results.
SAMPLED_GRAMS = 1_000_000
MIN_FREQUENT_SAMPLE_COUNT = 8

# Size of the integer code space that words are hashed into.
_NUM_WORD_CODES = 1 << 19
_NUM_PARITY_MASKS = 8


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.8, *, drop_emptied: bool = False
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, keeping one per group of similar lines.

    Lines are normalised to lowercase words. Identical lines are always grouped. Distinct lines are
    linked if their edit similarity (1 - word edits / words in the longer line) is at least
    ``min_similarity``. In each connected component, the first occurrence by ``doc_id`` and line
    number is kept verbatim. Lines with no letters or digits count as formatting and are never
    removed.

    Other columns are unchanged. Null text stays null, and a text whose lines are all removed
    becomes empty; ``drop_emptied`` drops rows with no words left. Rows with the same id and text
    are treated as one document and get the same result. Different texts with the same id are
    ordered by hash.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    masks_col = unique_column_name(docs, "kept")
    docs_with_masks = join_results(
        docs,
        _build_keep_masks(docs, min_similarity).withColumnRenamed("kept", masks_col),
    )
    if drop_emptied:
        docs_with_masks = docs_with_masks.filter(F.col(masks_col).isNotNull())

    def should_keep(line: Column, line_no: Column) -> Column:
        mask = F.try_element_at(masks_col, F.shiftright(line_no, 6))
        return (F.getbit(mask, line_no % 64) == 1) | ~line.rlike(WORD_CHARACTER)

    return docs_with_masks.withColumn(
        "text", F.array_join(F.filter(_lines(), should_keep), "\n")
    ).drop(masks_col)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    docs = read_documents(spark, data_dir).select(
        doc_id(), "text", n_chars.alias("n_chars_before")
    )
    return dedup_lines(docs).withColumn("n_chars", n_chars)


def _lines() -> Column:
    return F.split("text", "\n")


@staged_step
def _build_keep_masks(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``row, kept``, where ``kept`` maps 64-line blocks to bitmasks of the lines to keep."""
    lines = staged(
        _aggregate_distinct_lines(docs).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    members = _where_lines_first_meet(_select_rarest_ngrams(lines, min_similarity))
    candidates = no_broadcast(lines).join(members.select("node").distinct(), "node")
    candidates = staged(
        candidates.select(
            "node", "place", _word_codes_to_string(F.col("codes")).alias("content")
        )
    )
    width = _choose_ngram_width(min_similarity)

    def max_edits(len_a: Column, len_b: Column) -> Column:
        return F.floor(F.greatest(len_a, len_b) * (1 - min_similarity) + 1e-9).cast(
            "int"
        )

    def may_match(a: Column, b: Column) -> Column:
        edit_limit = max_edits(a.n_words, b.n_words)
        min_overlap = (
            _ngram_count(F.greatest(a.n_words, b.n_words), width) - width * edit_limit
        )
        length_ok = F.abs(a.n_words - b.n_words) <= edit_limit
        return (
            (a.before != b.before)
            & length_ok
            & (F.least(a.remaining, b.remaining) >= min_overlap)
        )

    def within_hamming_bound(a: Column, b: Column) -> Column:
        hamming_distance = sum(
            F.bit_count(a.masks[n].bitwiseXOR(b.masks[n]))
            for n in range(_NUM_PARITY_MASKS)
        )
        return hamming_distance + F.abs(a.n_words - b.n_words) <= 2 * max_edits(
            a.n_words, b.n_words
        )

    def within_edit_distance(a: Column, b: Column) -> Column:
        return (
            F.call_function("levenshtein", a, b, max_edits(F.length(a), F.length(b)))
            >= 0
        )

    contents = no_broadcast(candidates.select("node", "content"))
    sketch_filter = SketchFilter(_parity_sketch, within_hamming_bound)
    components = groups_within_buckets(
        members, contents, may_match, within_edit_distance, sketch_filter
    )
    first_occurrences = (
        with_root(candidates, components)
        .groupBy("root")
        .agg(F.min("place").alias("place"))
    )
    # XOR aggregation: each distinct line sets its bit, each candidate clears it, and the first
    # occurrence in each component sets it again.
    toggles = lines.select("place.*").union(candidates.select("place.*"))
    line_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("line_no") % 64
    )
    by_block = toggles.union(first_occurrences.select("place.*")).groupBy(
        "row", F.shiftright("line_no", 6)
    )
    mask_entries = (
        by_block.agg(F.bit_xor(line_bit))
        .toDF("row", "key", "value")
        .filter(F.col("value") != 0)
    )
    return mask_entries.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("kept")
    )


def _aggregate_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one row per distinct normalised line: ``place, weight, codes, n_words``.

    ``place`` is the position of the first occurrence and ``weight`` is the occurrence count.
    Partial aggregation runs before the only shuffle, so even a line that occurs in most documents
    shuffles just one row per task.
    """
    codes = F.transform(
        F.split("line", " "), lambda word: F.hash(word).bitwiseAND(_NUM_WORD_CODES - 1)
    )
    occurrences = (
        docs.select(row_key().alias("row"), "text")
        .select("row", F.posexplode_outer(_lines()).alias("line_no", "line"))
        .filter(F.col("line").rlike(WORD_CHARACTER))
        .select(F.struct("row", "line_no").alias("place"), "line")
        .withColumn("line", normalise_text(F.col("line")))
        .select("place", F.xxhash64("line").alias("digest"), codes.alias("codes"))
    )
    distinct_lines = occurrences.groupBy("digest", "codes").agg(
        F.min("place").alias("place"), F.count("*").alias("weight")
    )
    return distinct_lines.select(
        "place", "weight", "codes", F.size("codes").alias("n_words")
    )


def _word_codes_to_string(codes: Column) -> Column:
    """Encode each word as one supplementary-plane character, so ``levenshtein`` compares words."""
    hex_code_points = F.transform(codes, lambda code: F.hex(code + _NUM_WORD_CODES))
    return F.decode(
        F.unhex(F.concat(F.lit("000"), F.array_join(hex_code_points, "000"))), "UTF-32"
    )


def _parity_sketch(content: Column) -> Column:
    """Build an ``n_words, masks`` sketch in which each word flips one bit, selected by its hash.

    A substitution therefore changes at most two bits, and an insertion or deletion changes one.
    """

    def build_mask(hashes: Column, mask_index: int) -> Column:
        mask_hashes = F.filter(
            hashes,
            lambda h: F.pmod(F.shiftright(h, 6), _NUM_PARITY_MASKS) == mask_index,
        )
        zero, one = (F.lit(n).cast("bigint") for n in (0, 1))
        return F.aggregate(
            mask_hashes,
            zero,
            lambda acc, h: acc.bitwiseXOR(
                F.call_function("shiftleft", one, F.pmod(h, 64))
            ),
        )

    masks = bind(
        F.transform(F.split(content, ""), lambda word: F.hash(word)),
        lambda hashes: F.array(
            *(build_mask(hashes, i) for i in range(_NUM_PARITY_MASKS))
        ),
    )
    return F.struct(F.length(content).alias("n_words"), masks.alias("masks"))


def _choose_ngram_width(min_similarity: float) -> int:
    """Choose the n-gram width for a similarity threshold.

    Longer n-grams are more selective, but enough of them must be unaffected by the allowed edits.
    """
    return 3 if min_similarity >= 0.75 else 2 if min_similarity >= 0.6 else 1


def _ngram_count(n_words: Column, width: int) -> Column:
    """Return the number of n-grams in a line padded with ``width // 2`` words at each end."""
    return n_words + 2 * (width // 2) - width + 1


@staged_step
def _select_rarest_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``bucket, node, weight, summary`` for the prefix of each line's n-grams, rarest first.

    The prefix has one more n-gram than the allowed edits can change. All lines use the same global
    order, so the first n-gram that two similar lines share is in both prefixes. For that n-gram,
    ``summary.remaining`` is an upper bound on their overlap. ``summary.before`` is the preceding
    n-gram, or the line's node id if there is none; if it is equal for two lines, the current n-gram
    is not the first they share.
    """
    n_words = F.col("n_words")
    width = _choose_ngram_width(min_similarity)
    # Skip lines too short to allow even one inserted word; they can only match exactly.
    eligible_lines = lines.filter(n_words / (n_words + 1) >= min_similarity - 1e-9)
    grams = _extract_ngrams(eligible_lines, width)
    frequent = _estimate_frequent_ngrams(
        grams, eligible_lines.agg(F.sum(_ngram_count(n_words, width))).first()[0] or 0
    )
    rare = grams.join(F.broadcast(frequent), "gram", "anti")
    pass_results = (
        _repeated(rare.filter(F.pmod("gram", NGRAM_PASSES) == n))
        for n in range(NGRAM_PASSES)
    )
    shared_grams = reduce(
        lambda a, b: a.union(b),
        pass_results,
        _assign_ngram_buckets(grams.join(F.broadcast(frequent), "gram")),
    )
    # Repartition first: a task holds few n-grams per line, so partial aggregation would not help.
    buckets_per_line = (
        shared_grams.repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("bucket")).alias("shared"))
    )
    max_changed = F.floor(n_words * width * (1 - min_similarity) + 1e-6).cast("int")
    min_overlap = _ngram_count(n_words, width) - max_changed
    # N-grams that occur only once sort first and may take up a line's entire prefix.
    prefix = F.slice(
        "shared", 1, F.greatest(F.col("n_shared") - min_overlap + 1, F.lit(0))
    )
    previous_bucket = F.coalesce(F.get("shared", F.col("position") - 1), "node")
    remaining = F.col("n_shared") - F.col("position")
    summary = F.struct(
        "n_words", remaining.alias("remaining"), previous_bucket.alias("before")
    )
    return (
        buckets_per_line.join(
            no_broadcast(lines.select("node", "weight", "n_words")), "node"
        )
        .withColumn("n_shared", F.size("shared"))
        .select("*", F.posexplode(prefix).alias("position", "bucket"))
        .filter(previous_bucket != F.col("bucket"))
        .select("bucket", "node", "weight", summary.alias("summary"))
    )


@staged_step
def _where_lines_first_meet(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and buckets whose lines all share the same preceding n-gram."""
    previous_differs = F.min("summary.before") != F.max("summary.before")
    buckets = (
        members.groupBy("bucket")
        .agg(previous_differs.alias("differs"))
        .filter("differs")
    )
    return members.join(no_broadcast(staged(buckets.select("bucket"))), "bucket")


def _extract_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return ``node, gram`` with the hash of every n-gram occurrence, using nulls as padding."""
    offsets = F.sequence(F.lit(0), _ngram_count(F.col("n_words"), width) - 1)
    gram_hash = F.xxhash64(
        *(F.get("codes", F.col("start") + (n - width // 2)) for n in range(width))
    )
    exploded = lines.select("node", "codes", F.explode_outer(offsets).alias("start"))
    return exploded.select("node", gram_hash.alias("gram"))


@staged_step
def _estimate_frequent_ngrams(grams: DataFrame, n_grams: int) -> DataFrame:
    """Return ``gram, count`` with estimated counts for a bounded set of skew-prone n-grams.

    Estimates are sufficient: these n-grams are known to repeat, and the search is exact under any
    ordering that is consistent across lines.
    """
    sample_fraction = SAMPLED_GRAMS / max(n_grams, SAMPLED_GRAMS)
    sample_counts = grams.sample(sample_fraction, seed=0).groupBy("gram").count()
    frequent = sample_counts.filter(F.col("count") >= MIN_FREQUENT_SAMPLE_COUNT)
    return frequent.withColumn("count", F.col("count") / sample_fraction)


@staged_step
def _repeated(grams: DataFrame) -> DataFrame:
    """Return ``node, bucket`` for each occurrence of an n-gram that appears in multiple lines.

    N-grams that appear in the same lines share a bucket, so near duplicates are not paired once per
    n-gram.
    """
    aggregates = {"first": F.min("node"), "last": F.max("node"), "count": F.count("*")}
    gram_window = Window.partitionBy("gram")
    with_stats = grams.withColumns(
        {name: agg.over(gram_window) for name, agg in aggregates.items()}
    )
    shared_grams = with_stats.filter(F.col("first") != F.col("last"))
    return _assign_ngram_buckets(
        shared_grams.withColumn("gram", F.xxhash64(*aggregates))
    )


def _assign_ngram_buckets(grams: DataFrame) -> DataFrame:
    """Return ``node, bucket``, with bucket ids that sort rare n-grams first.

    The id is the n-gram hash prefixed with nine bits of log-scaled ``count``.
    """
    log_count = F.floor(8 * F.log2("count"))
    bucket = F.shiftleft(log_count, 54).bitwiseOR(F.shiftrightunsigned("gram", 10))
    return grams.select("node", bucket.alias("bucket"))
