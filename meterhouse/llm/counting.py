"""Compute corpus-wide n-gram counts and join them back to each document.

One row per n-gram would shuffle many times the corpus size. Instead, documents are packed into
blocks of hashed words. Each block sends its distinct keys and local counts to the shards that own
them, and receives the totals in the same order. A block emits each key once regardless of frequency,
so shards stay balanced under skew. Sorted keys are delta-encoded and compressed for the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from meterhouse.llm import arrays, exchange
from meterhouse.llm.exchange import MESSAGE_SCHEMA, Route
from meterhouse.llm.tasks import Columns, checkpoint, map_batches, map_each_group
from meterhouse.llm.texts import Words, split_text_batch
from meterhouse.sources.scratch import Stored

# These limit per-task memory and do not affect results.
BLOCK_BYTES = 4 << 20
KEYS_PER_SHARD = 2_000_000

# A key's high bits encode its kind. Distinct key counts and total counts are also aggregated by kind.
_KIND_BITS = 2
HASH_BITS = 64 - _KIND_BITS
_POSITION_BITS = 33


def hashes_to_keys(
    hashes: np.ndarray, kind: int = 0, bits: int = HASH_BITS
) -> np.ndarray:
    """Build keys of one kind from the top ``bits`` of each hash, preserving sort order. Fewer bits use less space."""
    return hashes >> 64 - bits << HASH_BITS - bits | np.uint64(kind << HASH_BITS)


@dataclass(frozen=True)
class Block:
    """A batch of documents stored as hashes of their lowercased words. ``docs`` holds the non-text columns."""

    docs: pa.StructArray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, content: pa.StructScalar) -> "Block":
        """Deserialize the ``content`` of a row from :func:`build_word_blocks`."""
        vocabulary = np.frombuffer(content["vocabulary"].as_buffer(), np.uint64)
        words = vocabulary[arrays.decompress(content["words"].as_py())]
        return cls(content["docs"].values, content["lengths"].values.to_numpy(), words)


def build_word_blocks(docs: DataFrame) -> Stored:
    """Checkpoint ``text`` as word blocks with the other columns. The ``n_items`` metric counts words plus documents."""
    metadata_schema = docs.drop("text").schema
    schema = StructType.fromDDL(
        "n_items long, lengths array<long>, vocabulary binary, words binary"
    )
    packed = map_batches(
        docs, _pack_blocks, schema.add("docs", ArrayType(metadata_schema.toNullable()))
    )
    content = F.struct("docs", "lengths", "vocabulary", "words").alias("content")
    # Each id encodes a partition and a row position. Once both ranges are known, renumber the blocks with few gaps.
    partition = F.shiftright("id", _POSITION_BITS)
    position = F.col("id") % (1 << _POSITION_BITS)
    metrics = {
        "n_items": F.sum("n_items"),
        "partitions": F.max(partition) + 1,
        "longest": F.max(position) + 1,
    }
    stored = checkpoint(
        packed.select(F.monotonically_increasing_id().alias("id"), "n_items", content),
        **{name: F.zeroifnull(metric) for name, metric in metrics.items()},
    )
    numbered = stored.rows.select(
        (partition * stored.metrics["longest"] + position).alias("block"), "content"
    )
    return replace(
        stored,
        rows=numbered,
        size=stored.metrics["partitions"] * stored.metrics["longest"],
    )


def aggregate_corpus_counts(
    blocks: Stored,
    count_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    n_kinds: int = 1,
    per_word: int = 1,
) -> Stored:
    """Sum counts by key across all blocks. ``count_keys`` returns a block's sorted keys and their counts.

    Each word may produce up to ``per_word`` keys of each kind. For each kind, the ``n_keys`` metric
    holds the number of keys with a positive count, and ``total`` holds the sum of those counts.
    """
    shards_per_kind = blocks.metrics["n_items"] * per_word // KEYS_PER_SHARD + 1
    n_shards = n_kinds * shards_per_kind
    request_route = Route.to(n_shards, partial(_assign_shards, shards_per_kind))
    response_route = Route.to(blocks.size)
    requests = request_route.relay(
        map_batches(
            blocks.rows,
            partial(_build_count_requests, count_keys, request_route),
            MESSAGE_SCHEMA,
        ),
        blocks.size,
    )
    schema = f"{MESSAGE_SCHEMA}, kind int, n_keys long, total long"
    metrics_by_kind = {
        name: F.array(
            *(
                F.zeroifnull(F.sum(F.when(F.col("kind") == kind, F.col(name))))
                for kind in range(n_kinds)
            )
        )
        for name in ("n_keys", "total")
    }
    responses = checkpoint(
        map_each_group(
            requests,
            "target",
            n_shards,
            partial(_build_count_responses, response_route),
            schema,
        ),
        **metrics_by_kind,
    )
    return replace(
        responses,
        rows=response_route.relay(
            responses.rows.select("source", "target", "columns"), n_shards
        ),
    )


def map_with_totals(
    blocks: Stored,
    totals: Stored,
    func: Callable[[Block, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and the corpus totals of its keys, in the order the block emitted them."""

    def process_block(rows: pa.Table) -> Iterable[Columns]:
        responses = rows.select(["source", "columns"]).drop_null()
        counts = (
            exchange.unpack(responses)[1] if len(responses) else np.zeros(0, np.int64)
        )
        return func(Block.read(rows["content"].drop_null()[0]), counts)

    combined = blocks.rows.withColumnRenamed("block", "target").unionByName(
        totals.rows, allowMissingColumns=True
    )
    return map_each_group(combined, "target", blocks.size, process_block, schema)


def _pack_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in split_text_batch(batch, BLOCK_BYTES):
        words = Words.of(chunk["text"], lower=True)
        word_ids, vocabulary = pd.factorize(words.hashes)
        yield {
            "n_items": [len(word_ids) + len(chunk)],
            "lengths": [words.counts],
            "vocabulary": [vocabulary.tobytes()],
            "words": [arrays.compress(word_ids)],
            "docs": pa.ListArray.from_arrays(
                [0, len(chunk)], chunk.drop_columns(["text"]).to_struct_array()
            ),
        }


def _assign_shards(shards_per_kind: int, keys: np.ndarray) -> np.ndarray:
    return (keys >> HASH_BITS - 32) * shards_per_kind >> 32


def _build_count_requests(
    count_keys: Callable, route: Route, blocks: pa.RecordBatch
) -> Iterator[Columns]:
    for block_id, content in zip(blocks["block"].to_pylist(), blocks["content"]):
        keys, counts = count_keys(Block.read(content))
        yield route.pack(block_id, keys, [counts, np.full(len(keys), block_id)])


def _build_count_responses(route: Route, requests: pa.Table) -> Iterator[Columns]:
    keys, counts, block_ids = exchange.unpack(requests)
    kind = int(keys[0] >> HASH_BITS)
    order = np.argsort(keys, kind="stable")
    starts = arrays.run_starts(keys[order])
    sums = np.add.reduceat(counts[order], starts)
    counts[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    summary = {"kind": kind, "n_keys": np.count_nonzero(sums), "total": sums.sum()}
    del keys, order, starts, sums
    responses = route.pack(
        requests["target"][0].as_py(), *exchange.sort_by_address(block_ids, counts)
    )
    yield responses | {
        name: [value] + [None] * (len(responses["target"]) - 1)
        for name, value in summary.items()
    }
