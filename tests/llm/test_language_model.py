"""Test the n-gram automaton's scores against the smoothing formula applied token by token."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterhouse.llm import counting, exchange, queries
from meterhouse.llm.language_model import score_documents
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal

END_TOKEN = None


class ReferenceModel:
    def __init__(self, texts, strengths):
        self.strengths, self.counts = strengths, Counter()
        for text in texts:
            for context, token in self.steps(text):
                self.counts.update(
                    (*context[start:], token) for start in range(len(context) + 1)
                )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.n_tokens = sum(self.counts[token,] for token in self.vocabulary)

    def steps(self, text):
        tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
        return [
            (tuple(tokens[max(0, i - len(self.strengths)) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 0.5) / (
                self.n_tokens + 0.5 * (len(self.vocabulary) + 1)
            )
        backoff_prob = self.probability(context[1:], token)
        context_count = self.counts[context]
        prior_weight = self.strengths[len(context) - 1] * math.sqrt(context_count)
        return (
            (self.counts[(*context, token)] + prior_weight * backoff_prob)
            / (context_count + prior_weight)
            if context_count
            else backoff_prob
        )

    def scores(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(self.counts[token,] > 0 for _, token in steps),
            self.n_tokens,
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
        )


@pytest.mark.parametrize(
    "strengths, fan_out",
    [((), 99), ((2.0,), 2), ((60.0, 10.0), 99), ((3.0, 2.0, 1.0), 6)],
)
def test_scores_match_reference_model(spark, strengths, fan_out, monkeypatch):
    monkeypatch.setattr(counting, "KEYS_PER_SHARD", 10_000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    rng = random.Random(5)
    texts = [
        random_text(rng, rng.randint(1, 200), rng.choice([4, 30, 5_000]))
        for _ in range(60)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            *(apply_random_edits(rng, text, 3).title() for text in texts),
            random_text(rng, 30_000, 200),
        ]
    )
    is_held_out = {doc_id: doc_id is not None and doc_id % 7 == 0 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], strengths
    )
    actual = score_documents(
        documents(spark, rows), F.col("doc_id") % 7 == 0, strengths
    )
    assert_rows_equal(
        actual,
        [(doc_id, is_held_out[doc_id], *model.scores(text)) for doc_id, text in rows],
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a", "", "a b a b"], (2.0, 0.5))
    for context in [
        (),
        (END_TOKEN,),
        (END_TOKEN, b"a"),
        (b"a", b"b"),
        (b"b", b"a"),
        (b"c", b"c"),
        (b"a", b"new"),
    ]:
        assert sum(
            model.probability(context, token) for token in [*model.vocabulary, b"new"]
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.85


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, rows):
    expected = [
        (doc_id, True, len(split_words(text)) + 1, 0, 0, 0.0, 0.0)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        score_documents(documents(spark, rows), F.lit(True)).withColumn(
            "score", F.round("score", 9)
        ),
        expected,
    )
