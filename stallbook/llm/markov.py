"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import (
    drop_first,
    bind,
    array_literal,
    total,
    text_or_empty,
)

# All characters outside the alphabet map to state 0.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(_ALPHABET) + 1

# Pseudo-count used to smooth each state's transitions towards the unigram distribution.
_SMOOTHING = 8

# Common source code words, so the model recognises identifiers regardless of the corpus domain.
CODE_WORDS = """
    abstract access account adapter add application array async attribute auth backup base block
    buffer build byte cache callback change check class client column command config connection
    content context controller copy count create current data database default delete directory
    document element empty error event example exception execute factory field file filter find
    format function get global group handler header helper http image index input instance item
    java job json key length library link list load local lock log manager map max message method
    model module name network next node number object option output package parse password path
    policy position process project property public query queue quick read remove request resource
    response result return scheme search service session set size source split start status stream
    string supply system table task test text thread time token type update url user utility value
    version view window worker write xml zone
""".split()

_NAMES_PER_DOCUMENT = 8


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each state transition."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on transition counts from ``samples``, with columns ``value`` and ``is_random``.

        Rows with a null are skipped. A class with no samples gets uniform transition probabilities.
        """
        transitions = samples.select(
            "is_random", F.explode(_steps(F.col("value"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, n in (
            transitions.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][transition] = n
        pairs = zip(
            _transition_log_probs(counts[True]),
            _transition_log_probs(counts[False]),
            strict=True,
        )
        return cls([round(random - ordinary, 6) for random, ordinary in pairs])

    def log_ratio(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio. Positive values suggest a random string."""
        lookup = array_literal(self.log_ratios, "array<double>")
        return total(
            F.transform(_steps(value), lambda transition: F.get(lookup, transition)),
            "double",
        )


def _steps(value: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        transitions = F.zip_with(
            states, drop_first(states, 1), lambda a, b: a * _N_STATES + b
        )
        return F.filter(transitions, lambda transition: transition.isNotNull())

    characters = F.regexp_extract_all(value, F.lit("(?s)."), 0)
    return bind(
        F.transform(characters, lambda c: F.instr(F.lit(_ALPHABET), c)),
        encode_transitions,
    )


def _transition_log_probs(transition_counts: Counter) -> list[float]:
    outgoing, incoming = Counter(), Counter()
    for transition, n in transition_counts.items():
        outgoing[transition // _N_STATES] += n
        incoming[transition % _N_STATES] += n
    unigram = [
        (incoming[state] + 1) / (incoming.total() + _N_STATES)
        for state in range(_N_STATES)
    ]
    return [
        math.log(
            (transition_counts[a * _N_STATES + b] + _SMOOTHING * unigram[b])
            / (outgoing[a] + _SMOOTHING)
        )
        for a in range(_N_STATES)
        for b in range(_N_STATES)
    ]


def generate_training_samples(
    docs: DataFrame, max_samples: int = 60_000, seed: int = 0
) -> DataFrame:
    """Generate up to ``max_samples`` synthetic training strings for an unlabelled corpus.

    A third are hashes in common key encodings, a third are identifiers built from ``CODE_WORDS``,
    and the rest are identifiers built from the words in a seeded sample of documents.
    """
    row_seeds = docs.sparkSession.range(max_samples // 3).select(
        F.xxhash64(F.lit(seed), "id").alias("draw")
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    hashed = docs.select(doc_hash, text_or_empty().alias("text"))
    n_docs = max_samples // 3 // _NAMES_PER_DOCUMENT
    cutoff = (
        hashed.select("draw")
        .orderBy("draw")
        .limit(n_docs)
        .agg(F.max("draw"))
        .first()[0]
    )
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]++(?=[.,]?(?!\S))"), 0
    )
    sampled = hashed.filter(F.col("draw") <= F.lit(cutoff)).dropDuplicates(["draw"])
    seeds = [F.xxhash64("draw", F.lit(i)) for i in range(_NAMES_PER_DOCUMENT)]
    identifiers = bind(
        plain_words,
        lambda w: F.transform(F.array(*seeds), lambda s: _random_identifier(w, s)),
    )

    def label_samples(df: DataFrame, value: Column, is_random: bool) -> DataFrame:
        return df.select(value.alias("value"), F.lit(is_random).alias("is_random"))

    code_identifier = _random_identifier(
        array_literal(CODE_WORDS, "array<string>"), F.col("draw")
    )
    return (
        label_samples(row_seeds, _random_string(F.col("draw")), True)
        .union(label_samples(row_seeds, code_identifier, False))
        .union(label_samples(sampled, F.explode(identifiers), False))
    )


def _random_choice(values: Column, seed: Column, salt: str) -> Column:
    index = F.pmod(F.xxhash64(seed, F.lit(salt)), F.greatest(F.size(values), F.lit(1)))
    return F.get(values, index.cast("int"))


def _random_identifier(words: Column, seed: Column) -> Column:
    def format_identifier(parts: Column) -> Column:
        pascal_case = F.concat_ws("", F.transform(parts, lambda part: F.initcap(part)))
        number = _random_choice(
            F.lit(["1", "2", "3", "10", "32", "64", "256", "2019", "2024"]), seed, "n"
        )
        delimiter = _random_choice(F.lit(["_", "-", "/"]), seed, "joint")
        styles = F.array(
            *(F.concat_ws(separator, parts) for separator in ("", "_", "-", "/")),
            pascal_case,
            F.concat(pascal_case, number),
            F.upper(F.concat_ws("_", parts)),
            F.concat(parts[0], delimiter, number, delimiter, parts[1]),
        )
        return _random_choice(styles, seed, "style")

    return bind(
        F.array(*(F.lower(_random_choice(words, seed, salt)) for salt in "abc")),
        format_identifier,
    )


def _random_string(seed: Column) -> Column:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = F.array(
        *(digest, F.upper(digest), base64, F.translate(base64, "+/", "-_")),
        *(alphanumeric, F.lower(alphanumeric), F.upper(alphanumeric)),
    )
    return F.substring(_random_choice(encodings, seed, "alphabet"), 1, 32)
