"""Test PII detection against reference rules and held-out sentences. All values are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import pii, pii_spans
from meterhouse.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


def is_luhn_valid(digits):
    return (
        sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def brute_force_find_pii(text):
    def extract_digits(value):
        return re.findall("[0-9]", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


TEXT_FRAGMENTS = [
    *"aé_@. \n-(0",
    "b.c",
    "+1",
    "25",
    "256",
    "1.2.",
    "4111 1111 1111 1111",
    "5550100",
]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    actual = [
        span
        for line in pii_spans.find_candidate_lines(text)
        for span in pii_spans.find_base_spans(text, *line)
    ]
    assert sorted(actual) == sorted(brute_force_find_pii(text))


def test_numeric_table_has_no_spans_and_each_listed_phone_is_a_candidate():
    numeric_table = "1234 " * 1_000
    phones = "202-555-0147 202-555-0148 202-555-0149"
    assert pii.default_model().find([numeric_table]) == [{}]
    assert {("local_phone", start, start + 12) for start in (0, 13, 26)} <= set(
        pii_spans.candidates(phones, 0, 38)
    )


def test_detects_adjacent_phone_numbers():
    phones = "555 123 4567 555 987 6543 555 222 3333"
    assert ("local_phone", 13, 25) in pii_spans.candidates(phones, 0, len(phones))
    assert list(pii.default_model().find([phones])[0]) == [
        ("local_phone", start, start + 12) for start in (0, 13, 26)
    ]


def test_model_detects_spans_in_held_out_examples():
    texts, labels = zip(*generate_synthetic_examples(1_500, seed=99))
    cases = list(zip(pii.default_model().find(list(texts)), labels))
    hits = [
        any(p.start <= e.start and e.end <= p.end for p in predicted)
        for predicted, expected in cases
        for e in expected
    ]
    false_positives = [
        any(p.kind in pii_spans.LEARNT_KINDS for p in predicted)
        for predicted, expected in cases
        if not expected
    ]
    assert sum(hits) / len(hits) > 0.95
    assert sum(false_positives) / len(false_positives) < 0.02


def test_context_disambiguates_similar_values(spark):
    cases = {
        "You can call me on 2025550147 after lunch.": "You can call me on <LOCAL_PHONE> after lunch.",
        "Your order 2025550147 has shipped.": None,
        "Ask the desk, (202) 555-0147, for a room.": "Ask the desk, <LOCAL_PHONE>, for a room.",
        "The patient was born 1984-03-09 in a small town.": "The patient was born <BIRTH_DATE> in a small town.",
        "The law came into force 1984-03-09 at noon.": None,
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" is set': 'token = "<SECRET>" is set',
        "Fixed in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 today": None,
        "Write to sam [at] example [dot] org soon": "Write to <SPELLED_EMAIL> soon",
        "Pay to DE89 3704 0044 0532 0130 00 please": "Pay to <ACCOUNT> please",
        "It weighs 1234567890123456 tons, under licence 4.0, at 12:30:45.": None,
        "😀 a@b.example, 10.0.0.1 and +1 (202) 555-0147 or 4111 1111 1111 1111": "😀 <EMAIL>, <IP> and <PHONE> or <CARD>",
        "to root@10.0.0.1.example now": "to <EMAIL> now",
    }
    actual = (
        pii.redact(documents(spark, list(enumerate(cases)))).orderBy("doc_id").collect()
    )
    assert [row.redacted for row in actual] == [
        redacted or text for text, redacted in cases.items()
    ]
    assert [span[:3] for span in actual[-1].spans] == [("email", 3, 24), ("ip", 8, 16)]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = "a" * 300_000 + "@ " + "9" * 300_000 + " " + "x." * 100_000 + " "
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "1.1.1.1"),
        (3, "1.1.1.1"),
        (4, long_text + "z@y.x"),
    ]
    expected = [
        (1, None),
        (2, ""),
        (None, "<EMAIL>"),
        (3, "<IP>"),
        (3, "<IP>"),
        (4, " <EMAIL>"),
    ]
    assert_rows_equal(
        pii.redact(documents(spark, rows)).selectExpr("doc_id", "right(redacted, 8)"),
        expected,
    )
    assert pii.redact(documents(spark, [])).collect() == []


def test_fits_span_model_on_labelled_dataframe(spark):
    labelled_df = spark.createDataFrame(
        list(generate_synthetic_examples(1_200, seed=5)) + [(None, None)],
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
    (spans,) = pii.fit_span_model(labelled_df, max_rows=1_000).find(
        ["my phone: 202-555-0147 thanks"]
    )
    assert list(spans) == [("local_phone", 10, 22)]
    with pytest.raises(ValueError):
        pii.fit_span_model(labelled_df.limit(0))
