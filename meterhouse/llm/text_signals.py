"""Text features for quality filtering: counts for the rules and hashed n-grams for the model."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from meterhouse.llm import arrays
from meterhouse.llm.texts import Words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_BITS = 18

# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))
_REPEAT_WINDOW = 3
_CHAR_NGRAM_SIZES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(arrays.GOLDEN_GAMMA >> np.uint64(32))


def count_signals(words: Words) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNT_COLUMNS` for each text."""
    n_continuation_bytes = arrays.segment_sums(
        words.data & 0xC0 == 0x80, words.text_offsets
    )
    return {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(words.lengths, words.offsets)
        - n_continuation_bytes,
        "n_symbols": arrays.segment_sums(_IS_SYMBOL[words.data], words.text_offsets),
        "n_dup_lines": np.array(
            [_count_repeated_lines(text) for text in _encoded_texts(words)], np.int64
        ),
        "n_repeat_words": arrays.segment_sums(
            _repeated_window_mask(words), words.offsets
        ),
    }


def hash_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature indices of all occurrences and the per-text offsets.

    The types are word unigrams, word bigrams, and character 2- to 4-grams. Case is preserved.
    """
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 1
    for hashes in (words.hashes, arrays.combine_hashes(prev_hashes, words.hashes)):
        yield (hashes >> 64 - FEATURE_BITS).view(np.int64), words.offsets

    # Pad each text so that no n-gram spans two texts.
    padding = "\n" * (max(_CHAR_NGRAM_SIZES) - 1)
    texts = [padding + text.decode(errors="replace") for text in _encoded_texts(words)]
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(
        "".join([*texts, padding]).encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(offsets[-1], np.uint32)
    for length in range(1, max(_CHAR_NGRAM_SIZES) + 1):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[length - 1 :][: len(hashes)]
        ) * _HASH_MULTIPLIER
        if length in _CHAR_NGRAM_SIZES:
            yield (hashes >> 32 - FEATURE_BITS).astype(np.int64), offsets


def _encoded_texts(words: Words) -> list[bytes]:
    return arrays.to_binary_column(words.data, words.text_offsets).to_pylist()


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words) -> np.ndarray:
    n_windows = np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
    hashes = arrays.lengths_to_segment_ids(n_windows).view(np.uint64)
    for offset in range(_REPEAT_WINDOW):
        hashes = arrays.combine_hashes(hashes, words.hashes[starts + offset])
    repeated_starts = starts[pd.Series(hashes).duplicated(keep=False).to_numpy()]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
