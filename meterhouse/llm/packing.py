"""Pack documents into training sequences, filling each with the BM25 neighbours of its seed document.

Neighbours are retrieved from the whole corpus. A corpus that fits in one shard is packed by a single
task. For larger corpora, :mod:`meterhouse.llm.lanes` sends each seed's query to all shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.bm25 import InvertedIndex, Statistics, TermBags
from meterhouse.llm.expressions import text_key
from meterhouse.llm.lanes import fill_lanes
from meterhouse.llm.tasks import (
    Columns,
    checkpoint,
    map_batches,
    map_each_group,
    map_partitions,
)
from meterhouse.llm.texts import split_text_batch
from meterhouse.llm.tokenizing import encoder_for

_BATCH_BYTES = 1 << 21
# Fixed per-document overhead, in words, so that empty documents also count towards the shard size.
_WORDS_PER_DOC = 32
_SHARDS_PER_TASK = 4
_ENCODED_SCHEMA = "row long, doc_id long, text_key long, n_words long, doc_tokens long, tokens binary, terms binary"
_PIECES_SCHEMA = "doc_id long, row_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id and shard size used for packing."""

    window: int = 2048
    end_id: int = 1
    shard_words: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.window, self.shard_words) < 1 or self.end_id < 0:
            raise ValueError(
                "Sizes must be at least 1, and the end id must not be negative"
            )


@dataclass(frozen=True)
class _PackingJob:
    packing: PackingConfig
    tokenizer: Broadcast
    statistics: Broadcast
    id_type: type

    @property
    def n_shards(self) -> int:
        stats = self.statistics.value
        return (
            stats.n_words + _WORDS_PER_DOC * stats.n_docs
        ) // self.packing.shard_words + 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text``, append the end-of-document token, and assign every token to exactly one sequence.

    Each window starts with a seed document and is filled with its highest-scoring unused neighbours.
    A document that overflows is split, and the remainder seeds the next window. Duplicates of a text
    already in the window rank last. A multi-shard corpus is packed in parallel lanes, whose trailing
    partial windows are concatenated. Only the final sequence can be shorter than the window.

    Returns one row per document piece: ``doc_id``, ``row_id`` (distinguishes duplicate ids), ``start``
    and ``length`` within the document's ``doc_tokens`` tokens, ``sequence_id``, ``offset`` within the
    sequence, and ``ids`` as little-endian uint32 values. Other input columns are ignored. A null or
    empty text yields only the end-of-document token. All rows are packed, including those with null or
    duplicate ids. Score ties go to the smaller id. Empty input returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_key(), F.col("text").cast("string")
    )
    id_type = (
        np.uint16
        if max(_get_vocab_size(docs.sparkSession, tokenizer) - 1, config.end_id)
        < 1 << 16
        else np.uint32
    )
    job = _PackingJob(config, tokenizer, sc.broadcast(Statistics.of(texts_df)), id_type)
    if job.n_shards > 1:
        return _pack_in_lanes(job, texts_df)
    encoded_df = map_partitions(
        texts_df.withColumn("row", F.monotonically_increasing_id()),
        partial(_encode, job),
        _ENCODED_SCHEMA,
    )
    single_shard_df = encoded_df.withColumn("shard", F.lit(0).cast("long"))
    return map_each_group(
        single_shard_df, "shard", 1, partial(_pack_shard, job), _PIECES_SCHEMA
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def retrieval_order(
    lengths: np.ndarray,
    text_ids: np.ndarray,
    window: int,
    score_neighbours: Callable[[int], np.ndarray],
) -> list[int]:
    """Return document indices in greedy packing order. Equal values in ``text_ids`` identify duplicates."""
    order, window_offset, is_seed = [], 0, True
    used = np.zeros(len(lengths), bool)
    has_duplicates = np.bincount(text_ids)[text_ids] > 1
    scores = np.zeros(len(lengths))
    for _ in range(len(lengths)):
        doc_idx = int(scores.argmax())
        order.append(doc_idx)
        used[doc_idx] = True
        windows_completed, window_offset = divmod(
            window_offset + int(lengths[doc_idx]), window
        )
        if is_seed or windows_completed:
            scores = score_neighbours(doc_idx)
            scores[used] = -np.inf
        scores[doc_idx], is_seed = -np.inf, window_offset == 0
        if has_duplicates[doc_idx]:
            scores[(text_ids == text_ids[doc_idx]) & ~used] = -1
    return order


def _get_vocab_size(spark: SparkSession, tokenizer: Broadcast) -> int:
    """Return the vocabulary size, computed in a task so the driver does not have to instantiate a tokenizer."""
    single_row_df = spark.range(1, numPartitions=1)
    return map_batches(
        single_row_df,
        lambda _: [{"n_ids": [encoder_for(tokenizer.value).n_ids]}],
        "n_ids long",
    ).collect()[0][0]


def _encode(job: _PackingJob, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    encoder = encoder_for(job.tokenizer.value)
    for batch in batches:
        for chunk in split_text_batch(batch, _BATCH_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(
                ids.astype(job.id_type), offsets[1:], job.packing.end_id
            )
            bags = TermBags.of(chunk["text"])
            yield {
                "row": chunk["row"],
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "n_words": bags.lengths,
                "doc_tokens": np.diff(offsets) + 1,
                "tokens": arrays.to_binary_column(
                    ids_with_eos, offsets + np.arange(len(offsets))
                ),
                "terms": arrays.to_binary_column(bags.entries, bags.offsets),
            }


def _pack_in_lanes(job: _PackingJob, texts_df: DataFrame) -> DataFrame:
    window = job.packing.window
    sort_keys = (F.asc_nulls_last("doc_id"), "text_key")
    n_partitions = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        job.n_shards // _SHARDS_PER_TASK,
    )
    sorted_df = texts_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    indexed_df = sorted_df.withColumn("row", F.monotonically_increasing_id())
    docs = checkpoint(
        map_partitions(indexed_df, partial(_encode, job), _ENCODED_SCHEMA),
        n_tokens=F.sum("doc_tokens"),
    )
    n_tokens = docs.metrics["n_tokens"]
    assignments_df, lane_lengths = fill_lanes(
        docs.rows, docs.size, n_tokens, job.statistics, window, job.packing.shard_words
    )
    assigned_df = docs.rows.select("row", "doc_id", "tokens").join(
        assignments_df, "row"
    )
    return map_batches(
        assigned_df, partial(_split_documents, job, lane_lengths), _PIECES_SCHEMA
    )


def _split_documents(
    job: _PackingJob, lane_lengths: np.ndarray, docs: pa.RecordBatch
) -> Iterator[Columns]:
    """Split documents at their lane's window boundaries. Partial windows are concatenated into an extra lane."""
    window, (tokens, offsets) = job.packing.window, arrays.from_binary_column(
        docs["tokens"], job.id_type
    )
    doc_idx, start, length = _split_at_window_boundaries(
        docs["position"].to_numpy(), np.diff(offsets), window
    )
    lane = docs["lane"].to_numpy()[doc_idx]
    position = docs["position"].to_numpy()[doc_idx] + start
    is_partial = position // window == lane_lengths[lane] // window
    position = np.where(
        is_partial,
        arrays.lengths_to_offsets(lane_lengths % window)[lane] + position % window,
        position,
    )
    lane = np.where(is_partial, len(lane_lengths), lane)
    piece_idx, piece_offset, length = _split_at_window_boundaries(
        position, length, window
    )
    doc_idx = doc_idx[piece_idx]
    position = position[piece_idx] + piece_offset
    yield {
        "doc_id": docs["doc_id"].take(doc_idx),
        "row_id": docs["row"].take(doc_idx),
        "start": start[piece_idx] + piece_offset,
        "length": length,
        "doc_tokens": np.diff(offsets)[doc_idx],
        "sequence_id": arrays.lengths_to_offsets(lane_lengths // window)[
            lane[piece_idx]
        ]
        + position // window,
        "offset": position % window,
        "ids": arrays.to_binary_column(
            tokens.astype("<u4"), arrays.lengths_to_offsets(length)
        ),
    }


def _split_at_window_boundaries(
    positions: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split segments at window boundaries, returning each piece's segment index, offset in the segment and length."""
    first_windows = positions // window
    ends = positions + lengths
    counts = (ends - 1) // window - first_windows + 1
    segment_ids = arrays.lengths_to_segment_ids(counts)
    window_starts = arrays.concat_ranges(first_windows, counts) * window
    starts = np.maximum(window_starts, positions[segment_ids])
    return (
        segment_ids,
        starts - positions[segment_ids],
        np.minimum(window_starts + window, ends[segment_ids]) - starts,
    )


def _pack_shard(job: _PackingJob, shard: pa.Table) -> Iterator[Columns]:
    docs = shard.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
    window = job.packing.window
    tokens, offsets = arrays.from_binary_column(docs["tokens"], job.id_type)
    bags = TermBags(
        *arrays.from_binary_column(docs["terms"], np.uint32), docs["n_words"].to_numpy()
    )
    score_neighbours = InvertedIndex(bags, job.statistics.value).more_like
    lengths = np.diff(offsets)
    text_ids = np.unique(docs["text_key"].to_numpy(), return_inverse=True)[1]
    order = np.array(retrieval_order(lengths, text_ids, window, score_neighbours))

    # Concatenate the documents in packing order, then split the stream at document and window boundaries.
    stream = np.concatenate(
        [tokens[offsets[doc_idx] : offsets[doc_idx + 1]] for doc_idx in order],
        dtype="<u4",
    )
    doc_starts = arrays.lengths_to_offsets(lengths[order])
    boundaries = np.union1d(doc_starts, np.arange(0, len(stream), window))
    doc_rank = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
    yield {
        "doc_id": docs["doc_id"].combine_chunks().take(order[doc_rank]),
        "row_id": doc_rank,
        "start": boundaries[:-1] - doc_starts[doc_rank],
        "length": np.diff(boundaries),
        "doc_tokens": lengths[order[doc_rank]],
        "sequence_id": boundaries[:-1] // window,
        "offset": boundaries[:-1] % window,
        "ids": arrays.to_binary_column(stream, boundaries),
    }
