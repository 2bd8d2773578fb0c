"""Quality filtering with two heuristic rules followed by a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.calibration import Calibration
from meterhouse.llm.expressions import unpack_input_columns, pack_input_columns
from meterhouse.llm.logistic import SparseRows, fit_logistic, inner_products
from meterhouse.llm.tasks import Columns, checkpoint, map_batches, ship_library
from meterhouse.llm.text_signals import (
    COUNT_COLUMNS,
    FEATURE_BITS,
    count_signals,
    hash_ngrams,
)
from meterhouse.llm.texts import Words, split_text_batch

N_FEATURES = 1 << FEATURE_BITS

_BATCH_BYTES = _ENTRIES_AT_ONCE = 1 << 19
_CALIBRATION_FOLDS = 4
_PREDICTION_FIELDS = dict.fromkeys(COUNT_COLUMNS, "long") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "probability": "double",
}


@dataclass(frozen=True)
class Thresholds:
    """Word count and repetition limits for the base rules, and the minimum probability for texts that pass them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def fails_base(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of texts rejected by the base rules, regardless of model score."""
        n_words = counts["n_words"]
        return (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over :data:`N_FEATURES` hashed n-gram frequencies, normalized per n-gram type."""

    weights: np.ndarray
    intercept: float
    calibration: Calibration = Calibration()

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        margins = np.full(len(words.counts), self.intercept)
        for features, offsets in hash_ngrams(words):
            margins += arrays.segment_sums(
                self.weights[features], offsets, np.float64
            ) / np.diff(offsets).clip(1)
        return self.calibration(margins)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    max_rows: int = 4_000,
    max_entries: int = 8_000_000,
    penalty: float = 1e-5,
) -> QualityModel:
    """Train on documents that pass the base rules and have a ``quality`` of 0 or 1 in ``labels``.

    Samples at most ``max_rows`` labelled ids by hash, or fewer if their texts have more than
    ``max_entries`` nonzero feature entries in total. A quarter of the texts are held out for
    calibration. Duplicate texts count once. Other label values and null ids are ignored. Multiple
    labels for an id are resolved by majority vote, with ties counted as positive. If the training
    set lacks either class, the model predicts the smoothed positive rate for every text, which is
    0.5 when there are no examples.
    """
    sample_df = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("is_good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    hashed_df = labelled_df.select("text", "is_good", F.xxhash64("text").alias("draw"))
    schema = "draw long, is_good boolean, length long, features binary, shares binary"
    checkpointed = checkpoint(
        map_batches(
            hashed_df.dropDuplicates(["draw", "is_good"]),
            partial(_build_training_examples, thresholds),
            schema,
        )
    )
    sizes = (
        checkpointed.rows.select("draw", "length")
        .orderBy("draw")
        .limit(max_rows + 1)
        .toArrow()
    )
    n_selected = min(
        max_rows,
        int(
            np.searchsorted(np.cumsum(sizes["length"].to_numpy()), max_entries, "right")
        ),
    )
    within_budget = (
        F.col("draw") < sizes["draw"][n_selected].as_py()
        if n_selected < len(sizes)
        else F.lit(True)
    )
    examples = (
        checkpointed.rows.filter(within_budget).orderBy("draw", "is_good").toArrow()
    )
    checkpointed.release()
    return _fit(examples, penalty)


def classify_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality signals and a prediction for each row's ``text``, without a shuffle.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line), ``n_repeat_words`` (words in a repeated trigram),
    ``base_failed``, ``kept`` and the model's ``probability``, replacing existing columns with those
    names. A null text is treated as empty and fails the base rules. Rows are classified independently,
    so ids and duplicates have no effect. Empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
    )
    def predict_quality(texts: pa.Array) -> pa.Array:
        return _classify_batch(broadcast_model, thresholds, texts)

    predictions_df = docs.select(
        pack_input_columns(),
        predict_quality(F.col("text").cast("string")).alias("verdict"),
    )
    return predictions_df.select(
        *unpack_input_columns(docs, but=_PREDICTION_FIELDS), "verdict.*"
    )


def _fit(examples: pa.Table, penalty: float) -> QualityModel:
    is_good = examples["is_good"].to_numpy()
    is_holdout = examples["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
    if len(set(is_good[~is_holdout])) < 2:
        return QualityModel(
            np.zeros(N_FEATURES, np.float32),
            np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)),
        )

    def to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
        features, offsets = arrays.from_binary_column(batch["features"], np.int32)
        return SparseRows(
            features,
            arrays.from_binary_column(batch["shares"], np.float32)[0],
            np.diff(offsets),
        )

    row_slices = arrays.batch_slices(examples["length"].to_numpy(), _ENTRIES_AT_ONCE)
    chunks = [
        to_sparse_rows(batch)
        for row_slice in row_slices
        for batch in examples[row_slice].to_batches()
    ]
    # Give both classes the same total weight. Calibration restores the true class priors.
    sample_weights = sum(
        0.5 * class_mask / class_mask.sum()
        for class_mask in (is_good & ~is_holdout, ~is_good & ~is_holdout)
    )
    weights, intercept = fit_logistic(
        chunks, is_good, sample_weights, N_FEATURES, penalty
    )
    margins = inner_products(chunks, weights) + intercept
    return QualityModel(
        weights.astype(np.float32),
        intercept,
        Calibration.fit(margins[is_holdout], is_good[is_holdout]),
    )


def _build_training_examples(
    thresholds: Thresholds, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield sparse rows of the features used by :meth:`QualityModel.probabilities` for texts passing the base rules."""
    for chunk in split_text_batch(batch, _BATCH_BYTES):
        valid_rows = chunk.filter(
            ~thresholds.fails_base(count_signals(Words.of(chunk["text"])))
        )
        entry_keys, frequencies = [], []
        for features, offsets in hash_ngrams(Words.of(valid_rows["text"])):
            unique_keys, counts = np.unique(
                arrays.lengths_to_segment_ids(np.diff(offsets)) << FEATURE_BITS
                | features,
                return_counts=True,
            )
            entry_keys.append(unique_keys)
            frequencies.append(counts / np.diff(offsets)[unique_keys >> FEATURE_BITS])
        entry_keys, inverse_idx = np.unique(
            np.concatenate(entry_keys), return_inverse=True
        )
        row_offsets = np.searchsorted(
            entry_keys >> FEATURE_BITS, np.arange(len(valid_rows) + 1)
        )
        yield {
            "draw": valid_rows["draw"],
            "is_good": valid_rows["is_good"],
            "length": np.diff(row_offsets),
            "features": arrays.to_binary_column(
                (entry_keys % N_FEATURES).astype(np.int32), row_offsets
            ),
            "shares": arrays.to_binary_column(
                np.bincount(inverse_idx, np.concatenate(frequencies)).astype(
                    np.float32
                ),
                row_offsets,
            ),
        }


def _classify_batch(
    model: Broadcast, thresholds: Thresholds, texts: pa.Array
) -> pa.Array:
    predictions = []
    for chunk in split_text_batch(pa.record_batch({"text": texts}), _BATCH_BYTES):
        words = Words.of(chunk["text"])
        counts = count_signals(words)
        probability = model.value.probabilities(words)
        base_failed = thresholds.fails_base(counts)
        passes_filter = ~base_failed & (probability >= thresholds.min_probability)
        predictions.append(
            pa.StructArray.from_arrays(
                [*counts.values(), base_failed, passes_filter, probability],
                list(_PREDICTION_FIELDS),
            )
        )
    return pa.concat_arrays(predictions)
