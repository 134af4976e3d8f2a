"""Detect credentials in text using only Spark SQL functions.

Regex patterns match secrets with a known format. Other keys are detected by comparing each long
token's likelihood as a random string with its likelihood as an ordinary identifier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import (
    bind,
    find_match_spans,
    cumulative_max,
    text_or_empty,
)
from stallbook.llm.markov import RandomnessModel, generate_training_samples

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6

PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
KINDS = (*PATTERNS, "random")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    *,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Add ``spans`` with each secret's (kind, start, end), sorted by start, then ``KINDS`` order.

    Offsets are in code points and the end is exclusive. An assignment span runs from the keyword
    to the end of the value, which must have at least six characters. A token is classified as
    ``random`` if it contains a letter, has at least ``min_length`` characters and a log-likelihood
    ratio of at least ``min_log_ratio``, and is not already covered by a pattern match. If ``model``
    is omitted, one is fitted on ``generate_training_samples(docs)``.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are scanned
    independently, regardless of their ids or duplicates. An existing ``spans`` column is
    overwritten. Empty input returns an empty DataFrame.
    """
    model = model or RandomnessModel.fit(generate_training_samples(docs))
    text = text_or_empty()

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["match"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_random_token(match: Column) -> Column:
        token = F.rtrim(match["match"], F.lit("="))
        return token.rlike("[A-Za-z]") & (model.log_ratio(token) >= min_log_ratio)

    token_pattern = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
    matches = {
        kind: find_match_spans(text, pattern) for kind, pattern in PATTERNS.items()
    }
    matches["assign"] = F.filter(matches["assign"], has_long_value)
    matches["random"] = F.filter(find_match_spans(text, token_pattern), is_random_token)
    sorted_spans = F.sort_array(
        F.concat(*(_to_sortable_spans(matches[kind], kind) for kind in KINDS))
    )
    return docs.withColumn("spans", bind(sorted_spans, _drop_covered_tokens))


def _to_sortable_spans(matches: Column, kind: str) -> Column:
    rank_col = F.lit(KINDS.index(kind)).alias("rank")
    kind_col = F.lit(kind).alias("kind")
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), rank_col, m["end"].alias("end"), kind_col
        ),
    )


def _drop_covered_tokens(spans: Column) -> Column:
    def is_pattern_match(span: Column) -> Column:
        return span["kind"] != "random"

    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: is_pattern_match(span) | (span["end"] > F.get(max_ends, i)),
        )

    pattern_ends = F.transform(
        spans, lambda s: F.when(is_pattern_match(s), s["end"]).otherwise(0)
    )
    return F.transform(
        bind(cumulative_max(pattern_ends), drop_covered),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
