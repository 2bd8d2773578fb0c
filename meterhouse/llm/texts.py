"""Vectorized word splitting and hashing for batches of texts.

A word is a run of characters other than ASCII whitespace (``[^\\x20\\x09-\\x0D]+``). Null text is treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm import arrays

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_text_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch so that memory use scales with ``max_bytes``, or with the longest text if that is larger."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
    return (batch[rows] for rows in arrays.batch_slices(sizes, max_bytes))


@dataclass
class Words:
    """Word boundaries for a batch of texts. ``data`` holds the texts as UTF-8, each followed by a newline."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words, lowercasing ASCII letters first if ``lower`` is set."""
        filled = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(filled) if lower else filled, "", "\n"
        )
        data, text_offsets = arrays.from_binary_column(terminated)
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, text_offsets, bounds[::2].copy(), bounds[1::2] - bounds[::2])

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        chunks = arrays.sliding_8byte_view(self.data)
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = arrays.mix64(heads) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offset = 8 * arrays.concat_ranges(1, n_tail_chunks)
        tails = (
            chunks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        )
        tail_hashes = arrays.combine_hashes(arrays.mix64(tails), offset.view(np.uint64))
        hashes[long_words] += arrays.segment_sums(
            tail_hashes, arrays.lengths_to_offsets(n_tail_chunks), np.uint64
        )
        return arrays.mix64(hashes)

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        padded_lengths = self.lengths[indices] + 1
        word_bytes = self.data[
            arrays.concat_ranges(self.starts[indices], padded_lengths)
        ]
        word_bytes[np.cumsum(padded_lengths) - 1] = ord(" ")
        return word_bytes.tobytes().decode(errors="replace").split(" ")[:-1]
