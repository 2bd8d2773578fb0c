"""Test quality metrics against a brute-force reference and evaluate the model on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.llm.calibration import Calibration, sigmoid
from meterhouse.llm.quality import fit_quality_model, classify_quality
from meterhouse.llm.tables import read_table
from meterhouse.llm.text_signals import COUNT_COLUMNS
from tests.llm.corpus import documents, random_text, with_edge_case_rows, split_words
from tests.support import assert_rows_equal, table

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    repeated_line = random_text(rng, 25)
    texts = [
        random_text(rng, n_words, vocab_size)
        for n_words in (2, 3, 49, 50, 300)
        for vocab_size in (2, 6, 5_000)
    ]
    texts += [
        f"{repeated_line}\n{random_text(rng, n_words)}\n{repeated_line}"
        for n_words in (49, 50)
    ]
    return with_edge_case_rows(
        [
            *texts,
            "#*$ %&|<>!",
            "a\n \na\n \nA\na ",
            "x" * 700_000,
            random_text(rng, 120_000),
        ]
    )


def test_metrics_match_brute_force_and_only_rules_apply_without_labels(spark, rows):
    docs = documents(spark, rows)
    classified_df = classify_quality(
        docs, fit_quality_model(docs, table(spark, [], LABELS_SCHEMA))
    )
    expected = [
        (
            doc_id,
            *brute_force_quality_metrics(text),
            not brute_force_quality_metrics(text)[-1],
            "verdict",
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        classified_df.select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "verdict"
        ),
        expected,
    )


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 4 != 0"))
    classified_df = classify_quality(docs, model).where("NOT base_failed")
    holdout = classified_df.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert (holdout.quality == 0).sum() >= 3
    assert (holdout.kept == (holdout.quality == 1)).mean() >= 0.98
    assert ((holdout.probability - holdout.quality) ** 2).mean() < 0.02


def test_scores_are_independent_of_row_order(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            (
                random_text(rng, 80)
                if n % 2
                else random_text(rng, 80).upper().replace(" ", "!! ")
            ),
        )
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (1, 0),
        (None, 0),
        (41, None),
        (43, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows + rows[:2]),
        table(spark, labels, LABELS_SCHEMA),
        max_entries=40_000,
    )
    forward_df, reversed_df = (
        classify_quality(documents(spark, input_rows), model)
        for input_rows in (rows, rows[::-1])
    )
    assert_rows_equal(
        forward_df.select("doc_id", "probability"),
        reversed_df.select("doc_id", "probability"),
    )
    assert forward_df.where(F.col("kept") != (F.col("doc_id") % 2 == 1)).count() == 0


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        classify_quality(
            docs, fit_quality_model(docs, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(3 * margins - 1)
    )
    assert (calibration.slope, calibration.shift) == pytest.approx((3, -1), abs=0.15)
