"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - width + 1))
    return {tuple(words[i : i + width]) for i in starts} if words else set()


def near_duplicate_components(
    rows: list[tuple], width: int, threshold: float
) -> Counter:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text, *_ in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, x), (b, y) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and x
            and len(x & y) >= Fraction(str(threshold)) * len(x | y)
        ):
            merged = {labels[a], labels[b]}
            labels = {
                key: min(merged) if label in merged else label
                for key, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_duplicate_windows(rows: list[tuple], window: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for i in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[i : i + window], doc_id)
    results = Counter()
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if doc_id is not None and first_doc_ids[data[i : i + window]] < doc_id:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, len(data), sum(duplicate_mask), spans, deduplicated] += 1
    return results


def _digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    products = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(p - 9 if p > 9 else p for p in products) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
