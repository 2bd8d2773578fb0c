"""Find rule-based and candidate PII spans, and extract features for the span classifier.

All patterns run in linear time, and none matches across a line break.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNT_KINDS = (
    "spelled_email",
    "device",
    "account",
    "local_phone",
    "national_id",
    "birth_date",
    "secret",
)
KINDS = BASE_KINDS + LEARNT_KINDS

# Lines that do not match contain no spans. The syntax is valid in both the Python and Arrow regex engines.
PREFILTER_PATTERN = (
    r"[0-9@=:]|[\[({][aA][tT][\])}]| (?:dot|DOT) | (?:at|AT) [A-Za-z-]+\.[A-Za-z]"
)

# Context keywords that indicate the kind of a nearby value, in English, German, French and Spanish.
CUES = {
    "spelled_email": "email mail contact write reach courriel correo kontakt",
    "device": "ip ipv6 mac host address client device adresse dirección",
    "account": "card visa mastercard amex credit iban account bank karte konto carte compte tarjeta cuenta",
    "local_phone": "phone tel telephone call mobile cell fax dial telefon handy téléphone portable teléfono móvil",
    "national_id": "ssn social taxpayer tin passport ausweis passeport dni pasaporte",
    "birth_date": "born dob birth birthday birthdate geboren geburtsdatum née naissance nacido nacimiento",
    "secret": "token key apikey secret password passwd pwd bearer auth passwort passe clave contraseña",
    "harmless": (
        "order invoice isbn version ref sku serial commit sha checksum md5 total price published item tracking id"
    ),
}

# API key and token prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-", "eyJ")

# If the first alternative fails at the start of a run, it would fail throughout, so the second consumes the run.
_BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+(?:\.[0-9]+){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ ?|@ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_NAME, _LABEL = r"[\w+-]{1,64}", r"[\w-]{1,64}"
_SPELLED_EMAIL = rf"(?<![\w.+-])((?:{_NAME}{_DOT}){{0,3}}{_NAME}{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,5}})"
_CANDIDATE_PATTERNS = (
    ("spelled_email", re.compile(_SPELLED_EMAIL, re.I)),
    (
        "device",
        re.compile(r"(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?!\w)", re.I),
    ),
    (
        "account",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])([A-Za-z0-9_+/-]{16,}={0,2})"),
    ),
    ("secret", re.compile(r"[:=] ?[\"']?([^\s\"']{5,}[^\s\"'.,;])")),
)
_DIGIT_GROUP = re.compile(r"\([0-9]+\)|[0-9]+")
_GROUP_SEPARATOR = re.compile(r"[ ./_-]{0,2}")
_MAX_GROUPS = 6
# Allowed digit counts for each numeric PII kind.
_DIGIT_COUNTS_BY_KIND = {
    "birth_date": range(6, 9),
    "national_id": [9],
    "local_phone": range(7, 15),
    "account": range(13, 20),
}

_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)
_NOT_DIGIT = re.compile(r"[^0-9]")
_LETTERS = re.compile(r"[^\W_]+")
_NUMBER_BEFORE = re.compile(r"[0-9]\)?([ ./_:,-]?)$")
_NUMBER_AFTER = re.compile(r"([ ./_:,-]?)\(?[0-9]")
_CUE_KINDS = {word: kind for kind, words in CUES.items() for word in words.split()}
_CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A text span given by code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that matches the prefilter."""
    start = 0
    for line in text.split("\n"):
        if _PREFILTER_REGEX.search(line):
            yield start, start + len(line)
        start += len(line) + 1


def find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield spans identified as PII by format alone: the leftmost matches of each kind that pass validation."""
    for kind, pattern in _BASE_PATTERNS.items():
        for match in pattern.finditer(text, start, end):
            if match[1] and _is_valid(kind, match[1]):
                yield Span(kind, *match.span())


def candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield candidate PII spans for every plausible interpretation. They may overlap, and most are false positives."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (
            Span(kind, *match.span(1)) for match in pattern.finditer(text, start, end)
        )
    run: list[re.Match] = []
    for group in _DIGIT_GROUP.finditer(text, start, end):
        continues_run = run and _GROUP_SEPARATOR.fullmatch(
            text, run[-1].end(), group.start()
        )
        run = [*run[1 - _MAX_GROUPS :], group] if continues_run else [group]
        n_digits = 0
        for first in reversed(run):
            n_digits += len(first[0].strip("()"))
            yield from (
                Span(kind, first.start(), group.end())
                for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items()
                if n_digits in valid_counts
            )


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN returns 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def describe(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and context."""
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in LEARNT_KINDS]
    context = [
        *_context_features(span.kind, before, after),
        _is_in_numeric_row(text, span.start, span.end),
    ]
    return [*kind_one_hot, *_format_features(text[span.start : span.end]), *context]


def _is_in_numeric_row(text: str, start: int, end: int) -> bool:
    """Return whether the span has numbers on both sides, delimited like its own digit groups, as in a table row."""
    before = text[max(0, start - 2) : start]
    after = text[end : end + 2]
    return (
        before[:1].isdigit()
        and after[1:].isdigit()
        and before[1:] == after[0]
        and after[0] in text[start:end]
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet := part.lstrip("0")) <= 3 and int(octet or 0) <= 255
            for part in value.split(".")
        )
    digits = _NOT_DIGIT.sub("", value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _format_features(value: str) -> list[float]:
    digits = _NOT_DIGIT.sub("", value)
    groups = _LETTERS.findall(value) or [""]
    compact = value.replace(" ", "")
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        len(digits),
        len(groups),
        *(
            min(len(group), 20)
            for group in (groups[0], groups[len(groups) // 2], groups[-1])
        ),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *(min(value.count(separator), 8) for separator in " .-/:("),
        sum(
            value.lower().count(marker)
            for marker in ("[at]", "(at)", "{at}", "@", "dot")
        ),
        value.startswith(("0", "(0")),
        value.startswith(KEY_PREFIXES),
        any(
            len(group) == 4 and group.startswith(("19", "20"))
            for group in (groups[0], groups[-1])
        ),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        15 <= len(compact) <= 34
        and compact.isascii()
        and compact.isalnum()
        and iban_remainder(compact) == 1,
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    cues = [
        _CUE_KINDS.get(word) for word in reversed(_LETTERS.findall(before.lower())[-4:])
    ]
    adjacent_numbers = _NUMBER_BEFORE.search(before[-3:]), _NUMBER_AFTER.match(after)
    return [
        next(filter(None, cues), None) == kind,
        *(
            cues.index(cue_kind) if cue_kind in cues else 9
            for cue_kind in (kind, "harmless")
        ),
        before.rstrip(" \"'").endswith((":", "=")),
        before.endswith(("$", "€", "£", "#", "/")),
        before[-1:].isalnum() or after[:1].isalnum(),
        any(match and match[1] != " " for match in adjacent_numbers),
        any(match and match[1] == " " for match in adjacent_numbers),
    ]
