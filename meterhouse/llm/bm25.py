"""BM25 retrieval: corpus-wide statistics and inverted indexes over a corpus shard or a batch of queries."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.tasks import Columns, map_partitions
from meterhouse.llm.texts import Words, split_text_batch

# Terms are hashed to this many bits, so the size of the statistics is independent of the corpus.
TERM_BITS = 20

_N_TERMS = 1 << TERM_BITS
_COUNT_BITS = 32 - TERM_BITS
_K1, _B = 1.2, 0.75
_BATCH_BYTES = 1 << 20
# A term shared by more than 1 in _DENSE_FROM query-document pairs is faster to score as a dense matrix row.
# The posting lists of the other terms are copied in chunks. These sizes do not affect the results.
_DENSE_FROM = 128
_MAX_DENSE_TERMS = 1024
_CHUNK = 16
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


@dataclass(frozen=True)
class TermBags:
    """Bags of words for a batch of texts. Each of ``entries`` packs a hashed term with its count in the low bits."""

    entries: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermBags":
        """Count lowercased words, ignoring ASCII punctuation. Counts are capped at 4,095, well past BM25 saturation."""
        data, offsets = arrays.from_binary_column(texts.fill_null(""))
        normalised = np.frombuffer(
            data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        words = Words.of(arrays.to_binary_column(normalised, offsets).view(pa.string()))
        doc_terms = np.sort(
            arrays.lengths_to_segment_ids(words.counts) << TERM_BITS
            | (words.hashes >> 64 - TERM_BITS).view(np.int64)
        )
        starts = arrays.run_starts(doc_terms)
        doc_terms, counts = doc_terms[starts], np.diff(
            starts, append=len(doc_terms)
        ).clip(max=(1 << _COUNT_BITS) - 1)
        entry_offsets = np.searchsorted(
            doc_terms, np.arange(len(texts) + 1) << TERM_BITS
        )
        return cls(
            (doc_terms << _COUNT_BITS | counts).astype(np.uint32),
            entry_offsets,
            words.counts,
        )

    @property
    def terms(self) -> np.ndarray:
        """The hashed term of each entry."""
        return self.entries >> _COUNT_BITS


@dataclass(frozen=True)
class Statistics:
    """Corpus statistics: the document frequency of each term, and total document and word counts."""

    frequencies: np.ndarray
    n_docs: int
    n_words: int

    @classmethod
    def of(cls, docs_df: DataFrame) -> "Statistics":
        """Compute statistics over the ``text`` column. At most one row per hashed term is collected to the driver."""
        partition_counts_df = map_partitions(
            docs_df.select("text"), _count_terms, "counter int, n long"
        )
        totals = (
            partition_counts_df.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
        )
        counters = np.zeros(_N_TERMS + 2, np.int64)
        for batch in totals.to_batches():
            counters[batch["counter"].to_numpy()] = batch["n"].to_numpy()
        return cls(counters[:_N_TERMS], *counters[_N_TERMS:].tolist())

    def weights(self, bags: TermBags) -> np.ndarray:
        """Return each entry's contribution to its document's BM25 score for a query containing its term."""
        return self.weights_at(self.rarities(bags.terms), bags)

    def rarities(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term."""
        return np.log((self.n_docs + 1) / (self.frequencies[terms] + 0.5)).astype(
            np.float32
        )

    def weights_at(self, idf: np.ndarray, bags: TermBags) -> np.ndarray:
        """Compute :meth:`weights` using a precomputed ``idf`` for each entry."""
        tf = (bags.entries & (1 << _COUNT_BITS) - 1).astype(np.float32)
        length_norm = _K1 * (
            1 - _B + _B * bags.lengths * (self.n_docs / max(self.n_words, 1))
        )
        return (
            idf
            * tf
            * (_K1 + 1)
            / (tf + np.repeat(length_norm.astype(np.float32), np.diff(bags.offsets)))
        )


class InvertedIndex:
    """Per-term posting lists for a set of documents, weighted using corpus-wide statistics."""

    def __init__(self, bags: TermBags, statistics: Statistics):
        weights = statistics.weights(bags)
        self._offsets = bags.offsets
        by_term = np.sort(bags.terms.astype(np.int64) << 32 | np.arange(len(weights)))
        order = by_term & 0xFFFFFFFF
        starts = arrays.run_starts(by_term >> 32)
        self._docs = arrays.lengths_to_segment_ids(np.diff(bags.offsets))[order]
        self._weights = weights[order]
        lengths = np.diff(starts, append=len(order))
        self._list_starts = np.empty_like(order)
        self._list_lengths = np.empty_like(order)
        self._list_starts[order], self._list_lengths[order] = np.repeat(
            starts, lengths
        ), np.repeat(lengths, lengths)

    def more_like(self, doc_index: int) -> np.ndarray:
        """Score every document, using all terms of the document at ``doc_index`` as the query."""
        entries = np.arange(self._offsets[doc_index], self._offsets[doc_index + 1])
        postings = arrays.concat_ranges(
            self._list_starts[entries], self._list_lengths[entries]
        )
        scores = np.bincount(
            self._docs[postings], self._weights[postings], len(self._offsets) - 1
        )
        return scores.astype(float, copy=False)


class QueryIndex:
    """An inverted index from terms to queries, for scoring a stream of documents without indexing them.

    Each query is the serialised :class:`TermBags` entries of one text.
    """

    def __init__(self, queries: Sequence[bytes], statistics: Statistics):
        self._statistics = statistics
        self._n_queries = len(queries)
        terms = np.frombuffer(b"".join(queries), np.uint32) >> _COUNT_BITS
        by_term = np.sort(
            terms.astype(np.int64) << 32
            | arrays.lengths_to_segment_ids([len(query) // 4 for query in queries])
        )
        starts = arrays.run_starts(by_term >> 32)
        query_ids = by_term & 0xFFFFFFFF
        terms = by_term[starts] >> 32
        lengths = np.diff(starts, append=len(by_term))

        n_pairs = lengths * statistics.frequencies[terms]
        dense = np.flatnonzero(n_pairs * _DENSE_FROM > len(queries) * statistics.n_docs)
        dense = dense[np.argsort(-n_pairs[dense])[:_MAX_DENSE_TERMS]]
        # Map each term to a slot once, so that later lookups use tables small enough to fit in the CPU cache.
        self._slots = np.full(_N_TERMS, -1, np.int32)
        self._slots[terms] = np.arange(len(terms))
        self._rarities = statistics.rarities(terms)
        self._dense_row = np.full(len(terms), -1, np.int16)
        self._dense_row[dense] = np.arange(len(dense))
        # Pad the last chunk of each posting list with ids of dummy columns after the query columns.
        padding_ids = np.arange(
            len(queries),
            len(queries) + _CHUNK,
            dtype=np.min_scalar_type(len(queries) + _CHUNK),
        )
        self._asked = np.zeros((len(dense), len(queries) + _CHUNK))
        self._asked[
            arrays.lengths_to_segment_ids(lengths[dense]),
            query_ids[arrays.concat_ranges(starts[dense], lengths[dense])],
        ] = 1

        chunk_offsets = arrays.lengths_to_offsets(-(-lengths // _CHUNK))
        self._chunks = np.tile(padding_ids, (chunk_offsets[-1], 1))
        self._chunks.put(
            arrays.concat_ranges(chunk_offsets[:-1] * _CHUNK, lengths), query_ids
        )
        self._first_chunk = chunk_offsets[:-1].astype(np.int32)
        self._n_chunks = np.diff(chunk_offsets).astype(np.int32)
        self._n_chunks[dense] = 0

    def scores(self, docs: TermBags) -> np.ndarray:
        """Return a BM25 score matrix with one row per document and one column per query."""
        slots = self._slots.take(docs.terms)
        matched = np.flatnonzero(slots >= 0)
        slots = slots[matched]
        docs = TermBags(
            docs.entries[matched], matched.searchsorted(docs.offsets), docs.lengths
        )
        weights = self._statistics.weights_at(self._rarities.take(slots), docs).astype(
            float
        )
        dense_rows = self._dense_row.take(slots)
        doc_indices = arrays.lengths_to_segment_ids(np.diff(docs.offsets))
        doc_term_matrix = np.zeros((len(docs.lengths), len(self._asked)))
        dense = np.flatnonzero(dense_rows >= 0)
        doc_term_matrix[doc_indices[dense], dense_rows[dense]] = weights[dense]
        scores = doc_term_matrix @ self._asked

        n_chunks = self._n_chunks.take(slots)
        chunks = arrays.concat_ranges(self._first_chunk.take(slots), n_chunks)
        weights = weights.repeat(n_chunks)
        for doc_scores, (start, end) in zip(
            scores, pairwise(arrays.lengths_to_offsets(n_chunks)[docs.offsets].tolist())
        ):
            query_ids = self._chunks.take(chunks[start:end], 0)
            contributions = np.empty((end - start, _CHUNK))
            contributions[:] = weights[start:end, None]
            doc_scores += np.bincount(
                query_ids.ravel(), contributions.ravel(), len(doc_scores)
            )
        return scores[:, : self._n_queries]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a partition's non-zero counters: per-term document frequencies, then the document and word counts."""
    counters = np.zeros(_N_TERMS + 2, np.int64)
    for batch in batches:
        for sub_batch in split_text_batch(batch, _BATCH_BYTES):
            bags = TermBags.of(sub_batch["text"])
            np.add.at(counters, bags.terms, 1)
            counters[_N_TERMS:] += len(sub_batch), bags.lengths.sum()
    nonzero_indices = np.flatnonzero(counters)
    yield {"counter": nonzero_indices, "n": counters[nonzero_indices]}
