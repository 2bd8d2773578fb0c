"""Test repeated substring removal against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterhouse.llm import radix, repeats
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal


def brute_force_remove_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = ",".join(
            f"{run.start()}-{run.end()}" for run in re.finditer(b"\1+", removal_mask)
        )
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_equals_brute_force(spark, rows, window):
    spans = F.array_join(
        F.transform("spans", lambda span: F.concat_ws("-", span["start"], span["end"])),
        ",",
    )
    result_df = repeats.remove_repeated_substrings(
        documents(spark, rows), window
    ).withColumn("spans", spans)
    assert_rows_equal(result_df, list(brute_force_remove_repeats(rows, window)))


def test_removes_duplicates_shared_passages_and_periodic_text(spark):
    rng = random.Random(6)
    texts = [random_text(rng, rng.randint(40, 400)) for _ in range(30)]
    passage = "".join(rng.choices("ABCDEFGH", k=1_201))
    texts += [apply_random_edits(rng, text, 2) for text in texts[10:]]
    for start, end in ((0, 399), (400, 800), (800, 1_201)):
        texts += [
            f"{random_text(rng, 30)}{delimiter}{passage[start:end]}{delimiter}{random_text(rng, 30)}"
            for delimiter in "12"
        ]
    text_to_split = random_text(rng, 80)
    texts += [
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
        "z" * 400,
        "y" * 401,
        "ab" * 100_000,
    ]
    texts.append(f"{texts[5]}|{random_text(rng, 40_000)}{texts[6]}")
    assert_equals_brute_force(spark, with_edge_case_rows(texts), 400)


@pytest.mark.parametrize("window", [1, 13])
def test_short_windows_with_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    assert_equals_brute_force(spark, with_edge_case_rows(texts), window)


def test_splitting_skewed_buckets_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", 3)
    rng = random.Random(7)
    passage = random_text(rng, 12)
    excerpts = (passage[rng.randint(0, 40) : rng.randint(50, 90)] for _ in range(80))
    texts = [
        random_text(rng, 4, 3) + excerpt + random_text(rng, 4, 3)
        for excerpt in excerpts
    ]
    assert_equals_brute_force(
        spark, with_edge_case_rows(texts) + [(500, random_text(rng, 9))] * 6, 40
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert_equals_brute_force(spark, rows, 400)


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=20, max_size=120), st.integers(1, 20))
def test_radix_sort_flags_exactly_the_repeated_windows(text, depth):
    windows = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    data = np.frombuffer(text.encode(), np.uint8)
    zeros = np.zeros(len(windows), bool)
    is_repeated = radix.find_repeated_windows(
        data, np.arange(len(windows)), zeros.astype(int), zeros, depth
    )
    assert is_repeated.tolist() == [windows.count(window) > 1 for window in windows]
