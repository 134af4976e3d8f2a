"""Quality filtering with weak supervision, using only Spark SQL functions.

No single rule rejects a document. Each rule votes good, votes bad or abstains. Rule accuracies are
estimated from their agreement across the corpus, and documents are filtered on the posterior
probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import (
    WORD_PATTERN,
    drop_first,
    bind,
    count_matches,
    total,
    text_or_empty,
)
from stallbook.llm.label_model import LabelModel, count_vote_patterns
from stallbook.llm.tables import row_key, exclude_documents
from stallbook.sources.scratch import materialize

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les un une du en est que qui dans pour pas sur au avec
    el y los del se las por con no una su para al lo
""".split()

# Matches any token other than a normally cased word with ordinary surrounding punctuation.
_ODD_WORD = r"""(?<!\S)(?!["(\p{Pi}¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?]?[")\p{Pf}]?[.,]?(?!\S))\S"""
_SENTENCE_END = r"[.!?。！？](?<![.!?]{2})(?![.!?\w])"
_PUNCTUATION_RUN = r"[!?#*$%&|<>=~]{2,}"


@dataclass(frozen=True)
class Rule:
    """A labeling rule with two SQL predicates on the quality signals. Abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 (bad), 1 (good) or 0 (abstain)."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# Prose rules vote either way. Defect rules only vote bad or abstain, because the absence of a
# defect is weak evidence of quality.
RULES = (
    Rule(
        "plain_words",
        bad="n_odd_words + n_stutters > 0.4 * n_words",
        good="n_odd_words + n_stutters <= 0.2 * n_words",
    ),
    Rule(
        "stop_words", bad="n_stop_words = 0 AND n_words >= 50", good="n_stop_words >= 6"
    ),
    Rule(
        "sentences",
        bad="n_words > 100 * (n_sentences + 1)",
        good="n_words BETWEEN 4 * n_sentences AND 40 * n_sentences",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    Rule("symbols", bad="n_symbols > 0.2 * n_words"),
    Rule("capitals", bad="n_capitals > 0.4 * word_chars"),
    Rule("punctuation_runs", bad="n_punctuation_runs > 0.2 * n_words"),
    Rule("separators", bad="n_separators > 0.15 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.5 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.3 * n_words"),
    Rule("stutters", bad="n_stutters > 0.3 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
)


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and the counts used by the quality rules."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs.select(
        "doc_id", row_key(), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind(_hash_8grams(words), _count_repeated_ngram_words),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_distinct_words": F.size("vocabulary"),
        "n_stop_words": F.size(F.array_intersect("vocabulary", F.lit(STOP_WORDS))),
        "n_odd_words": count_matches(text, _ODD_WORD),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_sentences": count_matches(text, _SENTENCE_END),
        "n_punctuation_runs": count_matches(text, _PUNCTUATION_RUN),
        "n_separators": count_matches(text, r"[|•·»>/](?<!\S.)(?!\S)"),
    }
    return tokenized_df.withColumn("vocabulary", F.array_distinct(words)).select(
        "doc_id",
        "row_key",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _hash_8grams(words: Column) -> Column:
    """Return a 64-bit hash of each 8-gram by repeatedly combining adjacent half-width windows."""

    def merge_adjacent(windows: Column, width: int) -> Column:
        return bind(
            windows,
            lambda w: F.zip_with(
                w, drop_first(w, width), lambda a, b: F.xxhash64(a, b)
            ),
        )

    padded_hashes = merge_adjacent(merge_adjacent(merge_adjacent(words, 1), 2), 4)
    return F.slice(padded_hashes, 1, F.greatest(F.size(words) - 7, F.lit(0)))


def _count_repeated_ngram_words(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.zip_with(
                starts, drop_first(starts, 1), lambda a, b: F.least(b - a, width)
            )
        )

    width = F.lit(8)
    indexed = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    count = bind(
        bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's signals, rule ``votes``, ``quality`` probability and ``kept`` flag.

    A document is marked ``base_failed`` and rejected if it has fewer than ``min_words`` words or
    more than ``max_repeat_percent`` percent of its words are in repeated 8-grams. Otherwise it is
    kept if its probability is at least ``min_probability``. A tie or no votes gives 0.5.

    Null texts are treated as empty and fail. Long texts are not truncated. Null ids, duplicate ids
    and duplicate rows are scored normally. Extra columns are ignored. Empty input gives empty
    output.
    """
    votes_df = materialize(quality_signals(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    label_model = LabelModel.fit(count_vote_patterns(votes_df, len(rules)), len(rules))
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    quality = label_model.posterior(F.col("votes"))
    return votes_df.withColumns(
        {
            "quality": quality,
            "base_failed": failed,
            "kept": ~failed & (quality >= min_probability),
        }
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return exclude_documents(
        docs, assess_quality(docs, **options).filter(~F.col("kept"))
    )
