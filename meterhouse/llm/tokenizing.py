"""Batch-encode texts with a ``tokenizers`` vocabulary, caching token ids per distinct word where possible."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from meterhouse.llm import arrays
from meterhouse.llm.texts import Words

MAX_CACHED_WORDS = 1_500_000

_WORDS_PER_CALL = 2_000
_PUNCTUATION = ",.!?;:#*$%&"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_PROBE_TEXT = "It's a  Test,\tof 12 Words:\n\nÉté \r\n 'll  end... " + " ".join(
    f"No{mark}yes{mark * 2}" for mark in _PUNCTUATION
)


def plain_words(texts: pa.Array) -> Words:
    """Return words with the first letter lowercased, split where punctuation follows a letter, to reduce cardinality.

    Only ASCII is changed, and never a letter that a combining accent could follow, so Unicode composition is unaffected.
    """
    words = Words.of(texts)
    data, starts = words.data.copy(), words.starts
    data[starts[(data[starts] - ord("A") < 26) & (data[starts + 1] < 0x80)]] |= 0x20
    punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(data))
    splits = punct_positions[(data[punct_positions - 1] | 0x20) - ord("a") < 26]
    next_word = np.searchsorted(starts, splits)
    starts, ends = np.insert(starts, next_word, splits), np.insert(
        starts + words.lengths, next_word - 1, splits
    )
    return Words(data, words.text_offsets, starts, ends - starts)


class Encoder:
    """A caching encoder that returns exactly the tokenizer's ids, without special tokens.

    If the tokenizer discards whitespace, texts are encoded word by word. If it also ignores case and
    splits on punctuation, :func:`plain_words` is used. Words repeat, so caching their ids is many
    times faster. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split = next(filter(self._is_blind_to, (plain_words, Words.of)), None)
        self._forget()

    @property
    def n_ids(self) -> int:
        """The size of the vocabulary."""
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null text is treated as empty."""
        if self._split is None:
            encoded = [
                np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), arrays.lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        words = self._split(texts)
        cache_idx = self._words.get_indexer(words.hashes)
        if len(cache_misses := np.flatnonzero(cache_idx < 0)):
            hashes, first_idx, inverse = np.unique(
                words.hashes[cache_misses], return_index=True, return_inverse=True
            )
            cache_idx[cache_misses] = len(self._words) + inverse
            self._remember(hashes, words.spell(cache_misses[first_idx]))
        starts = self._offsets[cache_idx]
        lengths = self._offsets[cache_idx + 1] - starts
        return (
            self._tokens[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths)[words.offsets],
        )

    def _is_blind_to(self, split: Callable[[pa.Array], Words]) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        )
        words = split(pa.array([probe]))
        decoded_words = words.spell(np.arange(words.counts[0]))
        return self._ids(probe) == [
            token for word in decoded_words for token in self._ids(word)
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pd.Index([], np.uint64)
        self._offsets, self._tokens = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        tokens = [self._tokens]
        lengths = [np.diff(self._offsets)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            tokens.append(np.array(encoded.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        self._words = pd.Index(np.concatenate([self._words.to_numpy(), hashes]))
        self._offsets, self._tokens = arrays.lengths_to_offsets(
            np.concatenate(lengths)
        ), np.concatenate(tokens)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(tokenizer_json)
