"""Score documents with a smoothed word n-gram model trained on the corpus itself.

The model keeps every n-gram of the training texts, so it does not fit on a single machine. Each block
of documents fetches the counts of only its own n-grams, and uses them to build the part of the backoff
automaton that is reachable from its texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays, counting
from meterhouse.llm.automaton import ROOT, BackoffAutomaton
from meterhouse.llm.counting import Block
from meterhouse.llm.tasks import Columns

# End-of-text token. When used as context, it acts as the start-of-text token.
_END_TOKEN = np.uint64(1 << 63)
_WORD_KIND, _PHRASE_KIND = 0, 1
# Hash bits used as the key of a multi-word n-gram. Even with a trillion n-grams, only one in 18,000 collides.
_NGRAM_HASH_BITS = 54
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame, held_out: Column, strengths: Sequence[float] = (60.0, 10.0)
) -> DataFrame:
    """Train a model on the documents that are not ``held_out``, and use it to score all documents.

    Tokens are the words of ``text``, with A to Z lowercased, plus one end token. Given ``N`` training
    tokens and a vocabulary of size ``V``, a token with count ``c`` has the base probability
    ``(c + 0.5) / (N + 0.5 * (V + 1))``. Each entry of ``strengths`` adds a word of context, so the default
    is a trigram model. A context ``h`` is smoothed towards the next shorter one ``h'`` with a
    Dirichlet prior (MacKay and Peto, 1995), whose mass grows like the number of distinct continuations::

        P(w | h) = (c(h w) + m * P(w | h')) / (c(h) + m),    m = strength * sqrt(c(h))

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (``N``), and the text's log10 probability under the base distribution
    (``base_score``) and the full model (``score``). Other columns are ignored. A null or empty text
    consists of only the end token. Rows where ``held_out`` is null are used for training, and duplicate
    rows are each counted. Without training rows all scores are 0. Empty input gives empty output.
    """
    if not all(strength > 0 for strength in strengths):
        raise ValueError("Smoothing strengths must be positive")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    blocks = counting.build_word_blocks(
        docs.select(F.col("doc_id").cast("long"), is_held_out, "text")
    )
    order = len(strengths) + 1
    totals = counting.aggregate_corpus_counts(
        blocks,
        partial(_count_training_ngrams, order),
        n_kinds=2,
        per_word=max(order - 1, 1),
    )
    smoothing = _Smoothing(
        totals.metrics["total"][_WORD_KIND],
        totals.metrics["n_keys"][_WORD_KIND],
        tuple(strengths),
    )
    return counting.map_with_totals(
        blocks, totals, partial(_score_block, smoothing), _SCORES_SCHEMA
    )


@dataclass(frozen=True)
class _Smoothing:
    n_tokens: int
    n_types: int
    strengths: tuple[float, ...]

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))


@dataclass(frozen=True)
class _NGrams:
    """The n-grams of a single order in a token stream.

    ``keys`` holds the distinct n-grams and ``ends`` one end position for each. ``at`` maps each position
    to the index of the n-gram that ends there, or -1 if it would cross a document boundary.
    """

    keys: np.ndarray
    ends: np.ndarray
    at: np.ndarray


def _extract_ngrams(block: Block, order: int) -> list[_NGrams]:
    """Extract n-grams up to ``order`` from a block, with end tokens inserted at the start and after each text."""
    tokens = np.insert(
        block.words, arrays.lengths_to_offsets(block.lengths), _END_TOKEN
    )
    context_length = np.concatenate([[0], arrays.concat_ranges(1, block.lengths + 1)])
    hashes, ngrams = tokens, []
    for length in range(1, order + 1):
        if length > 1:
            hashes = arrays.combine_hashes(np.roll(hashes, 1), tokens)
        positions = np.flatnonzero(context_length >= length - 1).astype(np.int32)
        kind, bits = (
            (_WORD_KIND, counting.HASH_BITS)
            if length == 1
            else (_PHRASE_KIND, _NGRAM_HASH_BITS)
        )
        keys = counting.hashes_to_keys(hashes[positions], kind, bits)
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        positions = positions[sort_indices]
        is_run_start = arrays.run_start_mask(keys)
        ngram_ids = np.full(len(tokens), -1, np.int32)
        ngram_ids[positions] = np.cumsum(is_run_start, dtype=np.int32) - 1
        ngrams.append(_NGrams(keys[is_run_start], positions[is_run_start], ngram_ids))
    return ngrams


def _sort_ngram_keys(ngrams: list[_NGrams]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([table.keys for table in ngrams])
    sort_indices = np.argsort(keys, kind="stable")
    return keys[sort_indices], sort_indices


def _count_training_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _extract_ngrams(block, order)
    held_out = block.docs.field("held_out").to_numpy(zero_copy_only=False)
    train_mask = np.concatenate([[False], np.repeat(~held_out, block.lengths + 1)])
    counts = [
        np.bincount(table.at[train_mask & (table.at >= 0)], minlength=len(table.keys))
        for table in ngrams
    ]
    keys, sort_indices = _sort_ngram_keys(ngrams)
    return keys, np.concatenate(counts)[sort_indices]


def _build_automaton(
    ngrams: list[_NGrams], counts: list[np.ndarray], smoothing: _Smoothing
) -> BackoffAutomaton:
    """Build an arc per unigram and per longer n-gram seen in training, and a state per n-gram below the top order."""
    symbols = ngrams[0].at
    n_symbols = len(ngrams[0].keys)
    end_symbol = symbols[0]
    state_offsets = (
        ROOT + 1 + arrays.lengths_to_offsets([len(table.keys) for table in ngrams[:-1]])
    )
    failure_targets = np.full(state_offsets[-1], ROOT, np.int32)
    failure_weights = np.zeros(state_offsets[-1])

    # For each n-gram of the current order: the conditional probability of its last word, and its target state.
    probability = smoothing.base(counts[0])
    target = (
        state_offsets[0] + np.arange(n_symbols)
        if smoothing.strengths
        else np.full(n_symbols, ROOT)
    )
    arcs = [(ROOT * n_symbols + np.arange(n_symbols), target, probability)]
    for length, strength in enumerate(smoothing.strengths, 1):
        lower_order = ngrams[length - 1]
        current = ngrams[length]
        context_counts = counts[length - 1]
        prior = strength * np.sqrt(np.maximum(context_counts, 1))
        backoff = prior / (context_counts + prior)
        failure_weights[state_offsets[length - 1] : state_offsets[length]] = np.log10(
            backoff
        )

        context = lower_order.at[current.ends - 1]
        suffix = lower_order.at[current.ends]
        symbol = symbols[current.ends]
        probability = (
            counts[length] / (context_counts + prior)[context]
            + backoff[context] * probability[suffix]
        )
        is_known = counts[length] > 0
        target = target[suffix]
        if length < len(smoothing.strengths):
            states = np.arange(state_offsets[length], state_offsets[length + 1])
            failure_targets[states] = target
            target = np.where(is_known & (symbol != end_symbol), states, target)
        label = (state_offsets[length - 1] + context[is_known]) * n_symbols + symbol[
            is_known
        ]
        arcs.append((label, target[is_known], probability[is_known]))

    labels, targets, probabilities = map(np.concatenate, zip(*arcs))
    return BackoffAutomaton(
        n_symbols,
        pd.Index(labels),
        targets,
        np.log10(probabilities),
        failure_targets,
        failure_weights,
        len(ngrams) - 1,
    )


def _score_block(
    smoothing: _Smoothing, block: Block, totals: np.ndarray
) -> Iterator[Columns]:
    ngrams = _extract_ngrams(block, len(smoothing.strengths) + 1)
    totals_by_order = np.empty_like(totals)
    totals_by_order[_sort_ngram_keys(ngrams)[1]] = totals
    counts = np.split(
        totals_by_order, np.cumsum([len(table.keys) for table in ngrams])[:-1]
    )
    symbols = ngrams[0].at
    offsets = arrays.lengths_to_offsets(block.lengths + 1)
    log_probs = _build_automaton(ngrams, counts, smoothing).traverse(symbols)
    yield {
        "doc_id": block.docs.field("doc_id"),
        "held_out": block.docs.field("held_out"),
        "n_tokens": block.lengths + 1,
        "n_known": arrays.segment_sums((counts[0] > 0)[symbols[1:]], offsets),
        "train_tokens": np.full(len(block.lengths), smoothing.n_tokens),
        "base_score": arrays.segment_sums(
            np.log10(smoothing.base(counts[0]))[symbols[1:]], offsets, np.float64
        ),
        "score": arrays.segment_sums(log_probs[1:], offsets, np.float64),
    }
