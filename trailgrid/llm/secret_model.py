"""Train and apply character-level Markov chains that tell random strings from identifiers."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.llm.expressions import bind, array_literal

# State 0 represents both the start of a token and any character outside the alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1

# Common words in source code identifiers. They supplement the vocabulary of a prose corpus.
IDENTIFIER_WORDS = """
    abstract account action adapter address application array async attribute authentication
    background backup base binary block body buffer build button byte cache callback change channel
    check child class client code column command component config connection content context control
    convert count create current custom data date debug default delete description device directory
    display document download element encode engine environment error event exception execute export
    factory field file filter find first format frame function get global graph group handler hash
    header height helper http image index info initialize input instance interface item java job
    json key label layout length level library limit list load local lock manager map max memory
    message method min model module name network new next node number object offset option order
    output package page parameter parse path payload pixel point policy process project property
    provider public python query queue read record remove request resource response result row save
    schema search server service session set size socket source start status stream string style
    system table target task template test text thread timeout type update url user util validate
    value version view width window worker wrapper write xml year zone
""".split()

_PLAIN_WORD_PATTERN = r"(?<![A-Za-z0-9+/_=])[A-Za-z][a-z]{1,23}(?![A-Za-z0-9+/_=])"
# Common encodings for secret keys: hex, base32, base36, base62 and base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character transition, for random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score ``token``: positive if likely random, negative if likely an identifier, 0 if empty."""
        ratios = array_literal(self.log_ratios, "double")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, idx: acc + F.get(ratios, idx),
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit both chains on all ``token, is_random`` rows, skipping those that contain a null.

    At most two counts per transition are collected to the driver. A chain with no samples is
    uniform.
    """
    transitions = samples.select(
        "is_random", F.explode_outer(_transition_indices(F.col("token"))).alias("step")
    )
    counts = {label: [smoothing] * NUM_STATES**2 for label in (False, True)}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().dropna().collect()
    ):
        counts[is_random][transition] += count

    def compute_log_probs(transition_counts: list[float]) -> list[float]:
        totals = [
            sum(transition_counts[start : start + NUM_STATES])
            for start in range(0, len(transition_counts), NUM_STATES)
        ]
        return [
            math.log(count / totals[transition // NUM_STATES])
            for transition, count in enumerate(transition_counts)
        ]

    log_prob_pairs = zip(
        compute_log_probs(counts[True]), compute_log_probs(counts[False]), strict=True
    )
    return RandomnessModel(
        tuple(
            round(random_logp - identifier_logp, 3)
            for random_logp, identifier_logp in log_prob_pairs
        )
    )


def generate_training_samples(
    docs: DataFrame,
    max_documents: int = 2000,
    max_words: int = 60,
    n_generated: int = 16_000,
) -> DataFrame:
    """Generate a bounded ``token, is_random`` training set for use when no labelled data exists.

    Identifiers are built in common naming styles from up to ``max_words`` plain words in each of
    at most ``max_documents`` hash-sampled texts. Another ``n_generated`` identifiers are built from
    ``IDENTIFIER_WORDS``, and ``n_generated`` random keys are added.
    """
    sample_key = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    words = F.slice(
        F.regexp_extract_all("text", F.lit(_PLAIN_WORD_PATTERN), 0), 1, max_words
    )
    sampled = docs.filter(sample_key < 2 * max_documents / max(docs.count(), 1))
    sampled = sampled.select(sample_key.alias("draw"), words.alias("words")).distinct()
    triples = F.transform(
        "words", lambda _, i: F.when(i % 3 == 0, F.slice("words", i + 1, 3))
    )
    corpus_phrases = (
        sampled.orderBy("draw")
        .limit(max_documents)
        .select(F.explode(F.array_compact(triples)))
    )

    def choose_by_hash(options: Column, *seed: Column) -> Column:
        return F.get(options, F.pmod(F.hash(*seed), F.size(options)))

    sample_ids = docs.sparkSession.range(n_generated, numPartitions=1)
    vocabulary = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    parts = F.array(
        *(choose_by_hash(vocabulary, F.col("id"), F.lit(n)) for n in range(3))
    )
    phrases = sample_ids.select(parts.alias("parts")).union(corpus_phrases)
    suffix = F.when(
        F.hash("parts") % 4 == 0,
        F.pmod(F.xxhash64("parts"), F.lit(2100)).cast("string"),
    )
    identifier = F.concat_ws(
        "",
        choose_by_hash(_identifier_variants(F.col("parts")), F.lit(0), F.col("parts")),
        suffix,
    )

    alphabet = choose_by_hash(
        F.array(*(F.split(F.lit(chars), "") for chars in _KEY_ALPHABETS)), F.col("id")
    )
    key_chars = F.transform(
        F.sequence(F.lit(1), F.lit(32)),
        lambda n: choose_by_hash(alphabet, F.col("id"), n),
    )
    identifiers = phrases.select(
        identifier.alias("token"), F.lit(False).alias("is_random")
    )
    return identifiers.union(
        sample_ids.select(F.array_join(key_chars, ""), F.lit(True))
    )


def _identifier_variants(parts: Column) -> Column:
    """Format ``parts`` in camel, Pascal, flat, snake, kebab, path, upper and upper snake case."""
    phrase = F.lower(F.array_join(parts, " "))
    pascal = F.replace(F.initcap(phrase), F.lit(" "))
    camel = F.concat(F.substring(phrase, 1, 1), F.substr(pascal, F.lit(2)))
    flat, snake, kebab, path = (
        F.replace(phrase, F.lit(" "), F.lit(sep)) for sep in ("", *"_-/")
    )
    return F.array(
        camel, pascal, flat, snake, kebab, path, F.upper(flat), F.upper(snake)
    )


def _transition_indices(token: Column) -> Column:
    """Return, for each character, the index of the transition from the previous state."""
    characters = F.array_remove(F.split(token, ""), "")
    return bind(
        F.transform(characters, lambda character: F.instr(F.lit(ALPHABET), character)),
        lambda states: F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * NUM_STATES
            + state,
        ),
    )
