"""Pack context windows with BM25 neighbours from all shards of a corpus.

A lane is a sequence of windows, and many lanes are filled concurrently. In each iteration their seed
documents query every shard of the unplaced documents, and Spark merges the results. The lanes then select
documents in turn, so each selection is its seed's best unplaced neighbour in the whole corpus. A lane
searches again if other lanes took its neighbours. The cost is O(windows * documents).
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.bm25 import TERM_BITS, QueryIndex, TermBags
from meterhouse.llm.tasks import (
    Columns,
    checkpoint,
    map_batches,
    map_groups,
    map_partitions,
)
from meterhouse.sources.layouts import union_all

# These limits bound driver memory per iteration. Anything that does not fit is fetched in a later iteration.
_MAX_LANES = 2048
_NEIGHBOURS_PER_SEARCH = 128
_WINDOWS_PER_LANE = 16
# These sizes do not affect results. Each task indexes and answers all queries, so it needs many shards to amortise that.
_SCORES_PER_BATCH = 1 << 19
_SHARDS_PER_TASK = 32
# Until a task has seen this multiple of k documents, so many enter the top k that ranking all scores is cheaper.
_LISTS_RANKED_BY_SCORE = 16
# Checkpoint the candidates without the placed documents once 1 in N is placed, or the driver holds too many placements.
_COPY_AT_ONE_IN, _MAX_HELD_PLACES = 4, 1 << 15
_NEIGHBOUR_DTYPE = np.dtype(
    [("score", "<f8"), ("row", "<i8"), ("doc_tokens", "<i8"), ("text_key", "<i8")]
)
_DUPLICATE_SCORE = -1


@dataclass
class Lane:
    """A lane's token count, and the seed and text keys of its current window. ``query`` is None until loaded."""

    number: int
    length: int = 0
    seed: int = -1
    query: bytes | None = b""
    texts: set[int] = field(default_factory=set)

    def take(
        self,
        neighbours: np.ndarray,
        is_exhaustive: bool,
        window: int,
        placements: dict[int, tuple[int, int]],
    ) -> None:
        """Append unplaced neighbours in rank order, stopping once one becomes the new seed."""
        duplicates = []
        for _, row, n_tokens, text_key in neighbours.tolist():
            if row in placements:
                continue
            if text_key in self.texts:
                duplicates.append((row, n_tokens, text_key))
            elif self.add(row, n_tokens, text_key, window, placements):
                return
        if is_exhaustive or neighbours["score"][-1] == _DUPLICATE_SCORE:
            for duplicate in duplicates:
                if self.add(*duplicate, window, placements):
                    return

    def add(
        self,
        row: int,
        n_tokens: int,
        text: int,
        window: int,
        placements: dict[int, tuple[int, int]],
    ) -> bool:
        """Append a document to the lane and return whether it becomes the new seed."""
        placements[row], window_offset = (
            self.number,
            self.length,
        ), self.length % window
        self.length += n_tokens
        if is_seed := window_offset == 0 or window_offset + n_tokens >= window:
            self.seed, self.query, self.texts = row, None, set()
        self.texts.add(text)
        return is_seed


def fill_lanes(
    docs: DataFrame,
    n_docs: int,
    n_tokens: int,
    statistics: Broadcast,
    window: int,
    shard_words: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``lane`` and ``position`` of each document's first token, keyed by ``row``, and the lane lengths.

    ``docs`` has ``n_docs`` rows and ``n_tokens`` tokens in total. Score ties are broken by ascending ``row``.
    """
    spark = docs.sparkSession
    candidates_df = docs.select("row", "doc_tokens", "text_key", "n_words", "terms")
    n_lanes = min(_MAX_LANES, n_tokens // (window * _WINDOWS_PER_LANE) + 1)
    seeds = (
        candidates_df.select("row", "doc_tokens", "text_key")
        .orderBy("row")
        .limit(n_lanes)
        .collect()
    )
    lanes = [Lane(lane_id) for lane_id in range(len(seeds))]
    placements = {}
    for lane, seed in zip(lanes, seeds):
        lane.add(*seed, window, placements)

    placement_dfs = []
    prev_checkpoint = None
    n_active = len(lanes)
    while n_unplaced := n_docs - len(placements):
        _read_queries(candidates_df, lanes)
        if len(placements) >= min(n_docs / _COPY_AT_ONE_IN, _MAX_HELD_PLACES):
            placement_dfs.append(_checkpoint_placements(spark, placements))
            unplaced = checkpoint(
                candidates_df.join(F.broadcast(placement_dfs[-1]), "row", "left_anti")
            )
            if prev_checkpoint is not None:
                prev_checkpoint.release()
            candidates_df = unplaced.rows
            prev_checkpoint = unplaced
            placements = {}
            n_docs = unplaced.size

        active_lanes = sorted(lanes, key=lambda lane: lane.length)[:n_active]
        k = _NEIGHBOURS_PER_SEARCH * len(lanes) // n_active
        n_shards = (n_tokens - sum(lane.length for lane in lanes)) // shard_words
        coalesced_df = candidates_df.coalesce(
            _n_tasks(n_shards, spark.sparkContext.defaultParallelism)
        )
        for lane, neighbours in zip(
            active_lanes,
            _search(coalesced_df, placements, active_lanes, k, statistics, shard_words),
        ):
            lane.take(neighbours, n_unplaced <= k, window, placements)
        # When lanes contend for the same documents, fewer queries with a larger k make more progress.
        enough_progress = (
            4 * sum(lane.query is None for lane in active_lanes) >= n_active
        )
        n_active = (
            min(len(lanes), 2 * n_active) if enough_progress else max(1, n_active // 4)
        )
    placement_dfs.append(_checkpoint_placements(spark, placements))
    if prev_checkpoint is not None:
        prev_checkpoint.release()
    return union_all(placement_dfs), np.array([lane.length for lane in lanes])


def _n_tasks(n_shards: int, n_cores: int) -> int:
    """Return a task count divisible by ``n_cores``. Iterations are sequential, so a partial wave leaves cores idle."""
    return n_cores * max(1, n_shards // (n_cores * _SHARDS_PER_TASK))


def _checkpoint_placements(
    spark: SparkSession, placements: dict[int, tuple[int, int]]
) -> DataFrame:
    columns = dict(
        zip(("row", "lane", "position"), (list(placements), *zip(*placements.values())))
    )
    return checkpoint(spark.createDataFrame(pa.table(columns)).coalesce(1)).rows


def _read_queries(docs: DataFrame, lanes: list[Lane]) -> None:
    if lanes_by_seed := {lane.seed: lane for lane in lanes if lane.query is None}:
        seeds_df = docs.filter(f"row IN ({', '.join(map(str, lanes_by_seed))})").select(
            "row", "terms"
        )
        repartitioned_df = seeds_df.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        for row, query in map_batches(
            repartitioned_df, _compress_queries, "row long, query binary"
        ).collect():
            lanes_by_seed[row].query = bytes(query)


def _compress_queries(seeds: pa.RecordBatch) -> Iterator[Columns]:
    """Drop term counts and delta-encode term ids to keep queries small, since they pass through the driver."""
    entries, offsets = arrays.from_binary_column(seeds["terms"], np.uint32)
    queries = np.split(entries >> 32 - TERM_BITS, offsets[1:-1])
    yield {
        "row": seeds["row"],
        "query": [arrays.compress(np.diff(terms, prepend=0)) for terms in queries],
    }


def _decompress_query(query: bytes) -> bytes:
    return (
        (np.cumsum(arrays.decompress(query)) << 32 - TERM_BITS)
        .astype(np.uint32)
        .tobytes()
    )


def _search(
    docs: DataFrame,
    placed_rows: Collection[int],
    lanes: list[Lane],
    k: int,
    statistics: Broadcast,
    shard_words: int,
) -> list[np.ndarray]:
    """Return each lane's top ``k`` unplaced ``docs``, best first. Duplicates of texts in its window rank last."""
    payload = (
        [lane.query for lane in lanes],
        [list(lane.texts) for lane in lanes],
        np.sort(np.fromiter(placed_rows, np.int64)),
    )
    queries = docs.sparkSession.sparkContext.broadcast(payload)
    schema = "query long, neighbours binary"
    partial_results_df = map_partitions(
        docs, partial(_search_shards, queries, k, statistics, shard_words), schema
    )
    merged_checkpoint = checkpoint(
        map_groups(partial_results_df, "query", partial(_merge_top_k, k), schema)
    )
    neighbours_by_query = dict(merged_checkpoint.rows.collect())
    merged_checkpoint.release()
    queries.destroy()
    return [
        np.frombuffer(neighbours_by_query[query_id], _NEIGHBOUR_DTYPE)
        for query_id in range(len(lanes))
    ]


def _search_shards(
    queries: Broadcast,
    k: int,
    statistics: Broadcast,
    shard_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    compressed_queries, window_text_keys, placed_rows = queries.value
    entries = list(map(_decompress_query, compressed_queries))
    index = QueryIndex(entries, statistics.value)
    top_k = _TopKCollector(len(entries), k)
    query_ids_by_text = defaultdict(list)
    for query_id, text_keys in enumerate(window_text_keys):
        for text_key in text_keys:
            query_ids_by_text[text_key].append(query_id)
    # Even an empty document needs one score per query, so give each document a minimum size.
    min_words = shard_words * len(entries) // _SCORES_PER_BATCH + 1
    for batch in batches:
        for shard_slice in arrays.batch_slices(
            batch["n_words"].to_numpy().clip(min_words), shard_words
        ):
            if not len(
                shard := batch[shard_slice].filter(
                    ~arrays.contains(placed_rows, batch["row"][shard_slice].to_numpy())
                )
            ):
                continue
            docs = np.zeros(len(shard), _NEIGHBOUR_DTYPE)
            for name in _NEIGHBOUR_DTYPE.names[1:]:
                docs[name] = shard[name].to_numpy()
            bags = TermBags(
                *arrays.from_binary_column(shard["terms"], np.uint32),
                shard["n_words"].to_numpy(),
            )
            scores = index.scores(bags)
            for doc_scores, text_key in zip(scores, docs["text_key"].tolist()):
                if text_key in query_ids_by_text:
                    doc_scores[query_ids_by_text[text_key]] = _DUPLICATE_SCORE
            top_k.offer(docs, scores)
    yield {
        "query": np.arange(len(entries)),
        "neighbours": [hits.tobytes() for hits in top_k.lists()],
    }


class _TopKCollector:
    """Track the top ``k`` documents per query in a candidate buffer that is pruned periodically."""

    def __init__(self, n_queries: int, k: int):
        self._depth = k
        self._least = np.full(n_queries, -np.inf)
        self._askers = [np.empty(0, np.int64)]
        self._found = [np.empty(0, _NEIGHBOUR_DTYPE)]
        self._tops = np.full((n_queries, k), -np.inf)
        self._n_offered = 0

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Buffer the ``docs`` that meet each query's score threshold. ``scores`` has one row per document."""
        if self._n_offered < _LISTS_RANKED_BY_SCORE * self._depth:
            combined_scores = np.empty((len(self._least), self._depth + len(docs)))
            np.concatenate([self._tops, scores.T], 1, out=combined_scores).partition(
                len(docs)
            )
            self._tops = combined_scores[:, len(docs) :]
            self._least = self._tops[:, 0].copy()
        self._n_offered += len(docs)
        doc_indices, query_ids = np.divmod(
            np.flatnonzero(scores >= self._least), len(self._least)
        )
        candidates = docs.take(doc_indices)
        candidates["score"] = scores[doc_indices, query_ids]
        self._askers.append(query_ids)
        self._found.append(candidates)
        if sum(map(len, self._askers)) >= 2 * self._depth * len(self._least):
            self._weed()

    def lists(self) -> list[np.ndarray]:
        """Return the top k documents for each query, in no particular order."""
        self._drop_beaten()
        hit_lists = self._by_query(self._found[0])
        return [
            (
                _select_top_k(hits.tobytes(), self._depth)
                if len(hits) > self._depth
                else hits
            )
            for hits in hit_lists
        ]

    def _weed(self) -> None:
        """Prune the buffer by score, breaking ties only if too many candidates remain."""
        self._drop_beaten()
        if 2 * len(self._askers[0]) > 3 * self._depth * len(self._least):
            hit_lists = self.lists()
            self._askers = [
                arrays.lengths_to_segment_ids([len(hits) for hits in hit_lists])
            ]
            self._found = [_concat_neighbours(hit_lists)]

    def _drop_beaten(self) -> None:
        """Drop candidates below each query's k-th best score, which becomes the threshold for future candidates."""
        candidates = _concat_neighbours(self._found)
        scores = candidates["score"].copy()
        if self._n_offered > _LISTS_RANKED_BY_SCORE * self._depth:
            for query_id, query_scores in enumerate(self._by_query(scores)):
                if len(query_scores) >= self._depth:
                    query_scores.partition(-self._depth)
                    self._least[query_id] = query_scores[-self._depth]
        query_ids = np.concatenate(self._askers)
        keep_indices = np.flatnonzero(scores >= self._least.take(query_ids))
        self._askers, self._found = [query_ids.take(keep_indices)], [
            candidates.take(keep_indices)
        ]

    def _by_query(self, values: np.ndarray) -> list[np.ndarray]:
        query_ids = np.concatenate(self._askers)
        sorted_values = values.take(
            np.argsort(
                query_ids.astype(np.min_scalar_type(len(self._least))), kind="stable"
            )
        )
        offsets = arrays.lengths_to_offsets(
            np.bincount(query_ids, minlength=len(self._least))
        )
        return [sorted_values[start:end] for start, end in pairwise(offsets.tolist())]


def _concat_neighbours(hit_lists: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([hits.view(np.uint8) for hits in hit_lists]).view(
        _NEIGHBOUR_DTYPE
    )


def _merge_top_k(k: int, partial_results: pa.Table) -> Iterator[Columns]:
    queries = partial_results["query"].to_numpy()
    hit_lists = partial_results["neighbours"].to_pylist()
    starts = arrays.run_starts(queries)
    merged = [
        _select_top_k(b"".join(hit_lists[start:end]), k).tobytes()
        for start, end in zip(starts, [*starts[1:], None])
    ]
    yield {"query": queries[starts], "neighbours": merged}


def _select_top_k(packed: bytes, k: int) -> np.ndarray:
    neighbours = np.frombuffer(packed, _NEIGHBOUR_DTYPE)
    return neighbours.take(np.lexsort((neighbours["row"], -neighbours["score"]))[:k])
