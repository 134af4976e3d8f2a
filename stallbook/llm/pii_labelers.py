"""Candidate span extraction and noisy labeling functions for PII detection.

Each labeler returns 1 (PII), -1 (not PII) or 0 (abstain). Three use the span's format, three use
word lists and three use the surrounding words.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# PATTERN_KINDS need only a regex and its validator; LEARNED_KINDS also need the classifier.
PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("masked_email", "account", "birth_date", "number", "address", "person")
KINDS = PATTERN_KINDS + LEARNED_KINDS

# Consume the whole local part even when no domain follows, to keep the search linear-time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NAME = r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]++(?:[-'’]?[A-Z][a-z]++)?"
_NAMES = re.compile(rf"{_NAME}(?: (?:[A-Z]\. )?{_NAME}){{1,3}}")
_TITLED_NAME = re.compile(rf"(?:Mrs?|Ms|Mme|Dr|Prof|Sra?)\. ({_NAME})(?! [A-ZÀ-Þ])")
_MASK = r" ?[\[(]{0}[\])] ?"
_MASKED_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]++{_MASK.format('at')}[\w-]++(?:(?:\.|{_MASK.format('dot')})[\w-]++)++"
)
_ACCOUNT = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_DATE = re.compile(r"[0-9](?<!\w.)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})\b")
_NUMBER = re.compile(
    r"[0-9(](?<![\w.+-].)(?<![0-9] .)(?:[ ().-]{0,2}[0-9]){6,20}+(?!\w)"
)
_ADDRESS = re.compile(rf"[0-9](?<![\w.].)[0-9]{{0,4}}(?: {_NAME}){{2,4}}")
_NUMERIC_FORMS = {
    "account": _ACCOUNT,
    "birth_date": _DATE,
    "number": _NUMBER,
    "address": _ADDRESS,
}
_PERSONAL_NUMBER = re.compile(
    r"\d{3}-\d{2}-\d{4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_QUANTITY = re.compile(
    r"\d+\.\d+|\d{1,3}(?:[ .]\d{3})+|\d+000|(?:19|20)\d\d ?- ?(?:19|20)\d\d"
)
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"[0-9]")

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    alice ana andrea andreas anna anne antonio barbara bob camille carlos carmen charles claire
    daniel david elizabeth emily emma francisco françois george hans helen isabel jacques james jane
    javier jean jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda lisa
    lucía luis manuel maria maría marie mary matthew michael michel monika nicolas olivia pablo
    patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william
    """.split())
SURNAMES = frozenset("""
    anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia
    garcía gonzález harris hernández hoffmann jackson johnson jones laurent lee lefebvre leroy lewis
    lópez martin martínez meyer miller moore moreau müller pérez petit robinson rodríguez sánchez
    schmidt schneider schulz smith taylor thompson wagner walker weber williams wilson
    """.split())
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
)
# Words indicating that a capitalized phrase is not a person's name.
INSTITUTION_WORDS = STREET_WORDS.union("""
    act agency airport association bank city college commons company corporation council county
    department foundation group hospital inc institute island kingdom lake licence license ltd
    museum national new north office park policy project public republic reserved rights river
    school service society software south states system union united university version
    """.split())
TITLES = frozenset(
    "dear dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)

# Context words shortly before a span that suggest PII of its kind (CUES) or non-PII (COUNTER_CUES).
CUES = {
    "email": "contact email mail write",
    "ip": "address client ip login",
    "card": "amex card carte karte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon telephone teléfono téléphone",
    "masked_email": "contact email mail write",
    "account": "account compte cuenta iban konto",
    "birth_date": "birth birthday born dob geboren nacida nacido née",
    "number": "account call card fax mobile passport phone security ssn tel telefon telephone",
    "address": "address adresse dirección live lives living resides",
    "person": "author called contact name named patient regards signed sincerely",
}
COUNTER_CUES = frozenset(
    "build doi invoice isbn model order published released serial sku updated version".split()
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3


class Candidate(NamedTuple):
    """A candidate PII span with its lowercased words and surrounding context words."""

    kind: str
    start: int
    end: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, kind: str, start: int, end: int) -> "Candidate":
        """Build a candidate for ``text[start:end]``."""
        before = _WORD.findall(text[max(0, start - _CONTEXT_CHARS) : start].lower())
        after = _WORD.findall(text[end : end + _CONTEXT_CHARS].lower())
        value = text[start:end]
        words = _WORD.findall(value.lower())
        return cls(
            kind,
            start,
            end,
            value,
            words,
            before[-_CONTEXT_WORDS:],
            after[:_CONTEXT_WORDS],
        )


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield validated pattern matches, then looser matches for the classifier to score."""
    has_digits = any(digit in text for digit in "0123456789")
    for kind, start, end in (
        *_pattern_spans(text, has_digits),
        *_loose_spans(text, has_digits),
    ):
        yield Candidate.at(text, kind, start, end)


def _pattern_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if has_digits:
        checks = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _loose_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    if "at]" in text or "at)" in text:
        yield from (
            ("masked_email", *match.span()) for match in _MASKED_EMAIL.finditer(text)
        )
    if has_digits:
        for kind, pattern in _NUMERIC_FORMS.items():
            yield from ((kind, *match.span()) for match in pattern.finditer(text))
    for match in _NAMES.finditer(text):
        yield "person", match.start() + _name_prefix_length(match[0]), match.end()
    yield from (("person", *match.span(1)) for match in _TITLED_NAME.finditer(text))


def _name_prefix_length(phrase: str) -> int:
    """Return the offset of the name within a capitalized phrase such as "Ask Mr John Smith"."""
    words = phrase.split(" ")
    lower = [word.lower() for word in words]
    after_title_indices = (
        i for i in range(len(words) - 1, 0, -1) if lower[i - 1] in TITLES
    )
    given_name_indices = (i for i, word in enumerate(lower[:-1]) if word in GIVEN_NAMES)
    name_index = next(after_title_indices, None) or next(given_name_indices, 0)
    return sum(len(word) + 1 for word in words[:name_index])


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in _DIGIT.findall(value)]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_DIGIT.findall(value)) <= 15


def _vote_pii_format(span: Candidate) -> int:
    if span.kind == "number":
        return int(bool(_PERSONAL_NUMBER.fullmatch(span.value)))
    return int(span.kind in PATTERN_KINDS or span.kind == "masked_email")


def _vote_non_pii_format(span: Candidate) -> int:
    is_number = span.kind == "number"
    return -int(
        is_number
        and any(pattern.fullmatch(span.value) for pattern in (_QUANTITY, _DATE))
    )


def _vote_checksum(span: Candidate) -> int:
    if span.kind != "account":
        return int(span.kind == "card")
    iban = span.value.replace(" ", "")
    return (
        1
        if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        else -1
    )


def _vote_given_name(span: Candidate) -> int:
    return int(
        span.kind in ("person", "email") and not GIVEN_NAMES.isdisjoint(span.words[:1])
    )


def _vote_surname_or_street(span: Candidate) -> int:
    if span.kind == "address":
        return -1 if STREET_WORDS.isdisjoint(span.words[1:]) else 1
    return int(span.kind in ("person", "email") and not SURNAMES.isdisjoint(span.words))


def _vote_institution(span: Candidate) -> int:
    return -int(span.kind == "person" and not INSTITUTION_WORDS.isdisjoint(span.words))


def _vote_title_or_article(span: Candidate) -> int:
    if span.kind != "person":
        return 0
    if span.words[-1] in TITLES or "the" in span.before[-1:] + span.words[:1]:
        return -1
    return int(not TITLES.isdisjoint(span.before[-1:]))


def _vote_cue(span: Candidate) -> int:
    return int(any(word in span.before for word in CUES[span.kind].split()))


def _vote_counter_cue(span: Candidate) -> int:
    return -int(span.kind != "person" and not COUNTER_CUES.isdisjoint(span.before))


LABELERS = (
    *(_vote_pii_format, _vote_non_pii_format, _vote_checksum),
    *(_vote_given_name, _vote_surname_or_street, _vote_institution),
    *(_vote_title_or_article, _vote_cue, _vote_counter_cue),
)
