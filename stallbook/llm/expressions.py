"""Column expressions over full texts. All run in the JVM in near-linear time."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost non-overlapping regex matches."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_literal(value: Sequence, data_type: str) -> Column:
    """Build a large array from one literal, which plans much faster than a literal per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def drop_first(values: Column, count: int) -> Column:
    """Drop the first ``count`` elements of an array."""
    return F.slice(values, count + 1, F.size(values))


def running_totals(values: Column) -> Column:
    """Return the cumulative sum of an array of counts."""
    return _prefix_scan(values, lambda a, b: a + b)


def cumulative_max(values: Column) -> Column:
    """Return the cumulative maximum of an array of counts."""
    return _prefix_scan(values, F.greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan by stride doubling; appending to an array would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(steps, values, scan_step)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (start, end, match), with code point offsets."""

    def make_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("match"))

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, bind(segment_lengths, running_totals), make_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)
