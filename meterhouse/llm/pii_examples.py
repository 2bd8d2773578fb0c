"""Generate synthetic PII training examples for use when no labelled data is available.

All values are randomly generated, not taken from real people. Each PII kind has hard negatives
(similar-looking non-PII values), so the classifier has to use both format and context.
"""

import random
import string
from collections.abc import Iterator

from meterhouse.llm.pii_spans import (
    CUES,
    KEY_PREFIXES,
    LEARNT_KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# Template placeholders for a random character. Also, "~" is a word, "Y" a year, "M" a month and "D" a day.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "spelled_email": (
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~ at ~ dot net",
        "~.~ @ ~.com",
        "~ dot ~ at ~ dot co dot uk",
    ),
    "device": (
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%",
        "2001:%%%::%%%%:%",
        "%%:%%:%%:%%:%%:%%",
    ),
    "local_phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
    ),
    "national_id": ("###-##-####",),
}
# Formats that are PII only when preceded by a matching cue word.
_AMBIGUOUS_TEMPLATES = {
    "spelled_email": ("~ at ~.com",),
    "device": ("%%%%::%",),
    "account": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "###############",
    ),
    "local_phone": (
        "##########",
        "###-####",
        "### ### ###",
        "### ### ####",
        "0##########",
        "0### ######",
    ),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("Y-M-D", "D.M.Y", "M/D/Y", "D/M/##"),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "^" * 20,
        "^" * 40,
        "*" * 24,
        "*" * 40,
        "~##!",
        "*" * 10,
        "~_~_####",
    ),
}
_NON_PII_TEMPLATES = (
    "978-#-###-#####-#",
    "#.##.###",
    "##:##:##",
    "Y-M-D ##:##:##",
    "Y-Y",
    "Y Y Y",
    "# ### ###",
    "$#######.##",
    "##.######",
    "3##.###.4##.###",
    "## ## ### # #### ##",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "https://~.com/~/~-#######",
)
_PHONE_LIST_TEMPLATES = ("### ### ####", "0## #### ####", "0### ######")
_CUE_SUFFIX_TEMPLATES = (
    " {}",
    ": {}",
    " = {}",
    "={}",
    ' = "{}"',
    ": '{}'",
    " is {}",
    " number {}",
    " me on {}",
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences containing one generated value each, along with its span if the value is PII."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(LEARNT_KINDS)
        is_pii = rng.random() < 0.5
        value, cue_kind = (
            _generate_pii_value(rng, kind)
            if is_pii
            else _generate_hard_negative(rng, kind)
        )
        cue = rng.choice(CUES[cue_kind].split()) if cue_kind else _generate_word(rng)
        prefix, suffix = rng.choice(
            _CUE_SUFFIX_TEMPLATES if cue_kind or rng.random() < 0.3 else [" {}"]
        ).split("{}")
        before = f"{_words(rng)} {rng.choice([cue, cue.title(), cue.upper()])}{prefix}"
        after = suffix + rng.choice([" ", " ", ". ", ", ", "\n"]) + _words(rng)
        yield before + value + after, (
            [Span(kind, len(before), len(before) + len(value))] if is_pii else []
        )


def generate_synthetic_number_rows(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield uniformly delimited numeric rows: phone lists with their spans, and table rows with no spans."""
    rng = random.Random(seed)
    for _ in range(count):
        if rng.random() < 0.5:
            template, cue = rng.choice(_PHONE_LIST_TEMPLATES), rng.choice(
                CUES["local_phone"].split()
            )
            before = _words(rng) + rng.choice([f" {cue}: ", f" {cue} ", " "])
            row = " ".join(
                _fill_template(rng, template) for _ in range(rng.randint(3, 4))
            )
            starts = range(len(before), len(before + row), len(template) + 1)
            spans = [
                Span("local_phone", start, start + len(template)) for start in starts
            ]
        else:
            before, spans, widths = (
                f"{_words(rng)} ",
                [],
                rng.choices(range(1, 6), k=rng.choice([1, 1, 5])),
            )
            cells = [
                _fill_template(rng, "#" * rng.choice(widths))
                for _ in range(rng.randint(6, 12))
            ]
            row = rng.choice("    .-/").join(cells)
        yield f"{before}{row} {_words(rng)}", spans


def _generate_pii_value(rng: random.Random, kind: str) -> tuple[str, str | None]:
    if kind == "birth_date" or rng.random() < 0.5:
        return _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind])), kind
    if kind == "account":
        value = (
            _generate_iban(rng)
            if rng.random() < 0.6
            else _generate_nonstandard_card(rng)
        )
    elif kind == "secret":
        value = rng.choice(KEY_PREFIXES) + _fill_template(
            rng, "#" + rng.choice("^*") * rng.randint(15, 40)
        )
    else:
        value = _fill_template(rng, rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]))
    return value, rng.choice([kind, None, None])


def _generate_hard_negative(rng: random.Random, kind: str) -> tuple[str, str | None]:
    if kind in ("local_phone", "national_id") and rng.random() < 0.25:
        return _fill_template(rng, rng.choice(_UNAMBIGUOUS_TEMPLATES[kind])), "harmless"
    templates = (
        _NON_PII_TEMPLATES if rng.random() < 0.35 else _AMBIGUOUS_TEMPLATES[kind]
    )
    return _fill_template(rng, rng.choice(templates)), rng.choice(
        ["harmless", None, None]
    )


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "YMD":
            return f"{rng.randint(*{'Y': (1940, 2030), 'M': (1, 12), 'D': (1, 28)}[char]):02}"
        return (
            _generate_word(rng)
            if char == "~"
            else rng.choice(_ALPHABETS.get(char, char))
        )

    return "".join(map(expand_placeholder, template))


def _format_in_groups_of_four(value: str, separator: str) -> str:
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))


def _generate_iban(rng: random.Random) -> str:
    country = rng.choice(["DE", "ES", "FR", "GB", "NL"])
    account = _fill_template(
        rng, rng.choice(["####", "^^^^"]) + "#" * rng.randint(10, 19)
    )
    return _format_in_groups_of_four(
        f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}",
        rng.choice(["", " "]),
    )


def _generate_nonstandard_card(rng: random.Random) -> str:
    body = rng.choice("45") + _fill_template(rng, "#" * 14)
    number = next(body + digit for digit in string.digits if passes_luhn(body + digit))
    return _format_in_groups_of_four(number, rng.choice([".", "/", "_", "  "]))


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _words(rng: random.Random) -> str:
    return " ".join(_generate_word(rng) for _ in range(rng.randint(0, 5)))
