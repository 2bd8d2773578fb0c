"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document text_key block shard bucket class route member group line form words size rate copy spans kept "
    "verdict score rank vector query part index dropped n_words start length a.b"
).split()

# Texts with no words, unusual whitespace, or non-ASCII upper- and lowercase letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "É é Ü ü\x0bİ\x0c\U0001f600 \x00 \x1f",
    "a\r\nb\r\na\r\n",
]


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate random words of 2 to 12 letters. Each word ID always maps to the same word."""
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    rng = random.Random(word_id)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 12)))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in a text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            make_word(rng.randrange(20))
        ] * rng.randint(0, 1)
        words = words or ["x"]
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts, and add edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-3))
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[2] + " again"),
        (None, texts[3]),
        (None, "no id here"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of IDs and texts in three partitions, plus columns that collide with internal names."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string").coalesce(3)
    )
