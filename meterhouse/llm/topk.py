"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are paired in tiles, each scored as a matrix product in one task. The score
matrices are never shuffled. Instead, each pass merges the per-tile histograms and narrows the range
that contains each query's k-th best score. If the range shrinks to a single score with too many
ties, further passes break the tie by id. A final pass emits only the k candidates within the cutoff.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.tasks import Columns, checkpoint, map_batches
from meterhouse.sources.scratch import Stored

MAX_SCORE = 2**63 - 1

_BIN_BITS = 12
_QUERY_BATCH_SIZE = 128
# Integer addition and multiplication in doubles is exact below 2**53. One bit is reserved for error in the bound.
_EXACT_DOUBLE_LIMIT = 2.0**52

# Per-query cutoff state. Candidates are ordered by cost (the negated score), then by id.
# The k-th has a key in [low, high], and `before` candidates precede that range. The key is the cost
# while tied_cost is null; once it is set, the key is the id among candidates with that cost.
_CUTOFF_COLUMNS = ("low", "high", "before", "tied_cost")
_QUERY_COLUMNS = ("query", "query_id", "vector")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    tile: tuple[int, int] = (1024, 4096)
) -> DataFrame:
    """Return the ``k`` candidates with the highest integer inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to ``floor(scale * x)``. Candidates with the query's own id are excluded. ``tile`` is
    the number of queries and of candidates that a task holds at a time.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and
    a query with fewer than ``k`` candidates returns all of them. Rows with a null id, a null vector or
    a null or non-finite component are dropped. Shorter vectors are zero-padded, and scores that
    overflow 64 bits are clamped to plus or minus :data:`MAX_SCORE`. Both queries and candidates are
    deduplicated. Empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_candidates = _filter_valid_vectors(candidates)
    n_candidates, max_norm, *id_range = valid_candidates.agg(
        F.count("*"), F.max(_norm_bound(scale)), F.min("vec_id"), F.max("vec_id")
    ).first()
    block_id = F.pmod(
        F.xxhash64("vec_id", "vector"), F.lit(n_candidates // tile[1] + 1)
    ).alias("number")
    blocks = checkpoint(
        valid_candidates.groupBy(block_id).agg(
            F.collect_set(F.struct("vec_id", "vector")).alias("candidates")
        )
    )

    score_bound = F.ceil(
        F.least(_norm_bound(scale) * (max_norm or 0.0) + 1, F.lit(float(MAX_SCORE)))
    )
    cutoffs = checkpoint(
        _filter_valid_vectors(queries)
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("query"),
            F.col("vec_id").alias("query_id"),
            "vector",
            (-score_bound).alias("low"),
            score_bound.alias("high"),
            F.lit(0).cast("long").alias("before"),
            F.lit(None).cast("long").alias("tied_cost"),
            F.lit(False).alias("settled"),
        ),
        n_open=F.count("*"),
    )
    n_queries = cutoffs.size
    converged = [cutoffs.rows.filter("settled")]
    while cutoffs.metrics["n_open"]:
        pending = cutoffs.right_sized().filter("NOT settled")
        tiles = _build_tiles(pending, cutoffs.metrics["n_open"], blocks, tile[0])
        histograms = map_batches(
            tiles,
            partial(_compute_histograms, k, scale),
            "query long, bin long, n long, min long, max long",
        )
        narrowed = _narrow_cutoffs(
            pending, histograms, k, cutoffs.metrics["n_open"] // tile[0] + 1, *id_range
        )
        cutoffs = checkpoint(narrowed, n_open=F.count_if(~F.col("settled")))
        converged.append(cutoffs.rows.filter("settled"))

    tiles = _build_tiles(
        reduce(DataFrame.unionByName, converged), n_queries, blocks, tile[0]
    )
    matches = map_batches(
        tiles,
        partial(_select_within_cutoff, scale),
        "query long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def _norm_bound(scale: int) -> Column:
    """Return an upper bound on the quantised vector's L2 norm. The product of two such values bounds the score."""
    return F.sqrt(
        F.aggregate(
            "vector",
            F.lit(0.0),
            lambda acc, x: acc + (F.abs(x.cast("double")) * scale + 1) ** 2,
        )
    )


def _build_tiles(
    cutoffs: DataFrame, n_queries: int, blocks: Stored, queries_per_block: int
) -> DataFrame:
    """Pair every block of ``queries`` with every block of ``candidates``, distributed evenly across tasks."""
    n_query_blocks = n_queries // queries_per_block + 1
    n_buckets = min(
        max(blocks.size, 1), blocks.rows.sparkSession.sparkContext.defaultParallelism
    )

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))

    grouped = cutoffs.groupBy(
        F.pmod(F.xxhash64("query"), F.lit(n_query_blocks)).alias("block")
    )
    query_blocks = grouped.agg(
        F.collect_list(F.struct(*_QUERY_COLUMNS, *_CUTOFF_COLUMNS)).alias("queries")
    ).withColumn("lane", explode_range(n_buckets))
    candidate_blocks = blocks.rows.withColumn(
        "lane", F.col("number") % n_buckets
    ).withColumn("block", explode_range(n_query_blocks))
    return candidate_blocks.join(query_blocks, ["block", "lane"]).select(
        "queries", "candidates"
    )


def _narrow_cutoffs(
    cutoffs: DataFrame,
    histograms: DataFrame,
    k: int,
    n_partitions: int,
    min_id: int | None,
    max_id: int | None,
) -> DataFrame:
    """Narrow each cutoff to the key range of the bin with the k-th candidate, or the last bin if there are fewer than k."""
    aggregations = (
        F.sum("n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
    bin_totals = (
        histograms.groupBy("query", "bin").agg(*aggregations).coalesce(n_partitions)
    )
    bin_window = Window.partitionBy("query").orderBy("bin")
    cumulative_count = F.col("before") + F.col("through")
    cutoff_bins = (
        bin_totals.withColumns(
            {
                "through": F.sum("n").over(bin_window),
                "is_last": F.lead("bin").over(bin_window).isNull(),
            }
        )
        .join(cutoffs, "query")
        .filter(
            (cumulative_count - F.col("n") < k)
            & ((cumulative_count >= k) | F.col("is_last"))
        )
    )
    is_single_key = F.col("min") == F.col("max")
    is_converged = (cumulative_count <= k) | (
        is_single_key & F.col("tied_cost").isNotNull()
    )
    needs_tiebreak = is_single_key & ~is_converged
    return cutoff_bins.select(
        *_QUERY_COLUMNS,
        F.when(needs_tiebreak, min_id).otherwise(F.col("min")).alias("low"),
        F.when(needs_tiebreak, max_id).otherwise(F.col("max")).alias("high"),
        (cumulative_count - F.col("n")).alias("before"),
        F.when(needs_tiebreak, F.col("min"))
        .otherwise(F.col("tied_cost"))
        .alias("tied_cost"),
        is_converged.alias("settled"),
    )


@dataclass
class _ScoredTile:
    """Cost matrix of a query batch (rows) against a candidate block (columns), with masks for each query's cutoff."""

    queries: pa.StructArray
    ids: np.ndarray
    costs: np.ndarray

    def __post_init__(self) -> None:
        keyed_by_id = (
            self.queries.field("tied_cost")
            .is_valid()
            .to_numpy(zero_copy_only=False)[:, None]
        )
        tied_cost = self.field("tied_cost")[:, None]
        not_self_match = self.ids != self.field("query_id")[:, None]
        self.keys = np.where(keyed_by_id, self.ids, self.costs)
        self.ahead = not_self_match & keyed_by_id & (self.costs < tied_cost)
        self.up_to_high = (
            not_self_match
            & (~keyed_by_id | (self.costs == tied_cost))
            & (self.keys <= self.field("high")[:, None])
        )

    def field(self, name: str) -> np.ndarray:
        return self.queries.field(name).fill_null(0).to_numpy()


def _score_tiles(tiles: pa.RecordBatch, scale: int) -> Iterator[_ScoredTile]:
    for queries, candidates in zip(tiles["queries"], tiles["candidates"]):
        ids = candidates.values.field("vec_id").to_numpy()
        candidate_matrix = _quantise(candidates.values.field("vector"), scale)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries.values.slice(offset, _QUERY_BATCH_SIZE)
            yield _ScoredTile(
                query_batch,
                ids,
                -_inner_products(
                    _quantise(query_batch.field("vector"), scale), candidate_matrix
                ),
            )


def _quantise(vectors: pa.ListArray, scale: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    clip_limit = np.finfo(np.float64).max / (2 * scale)
    components = (
        vectors.flatten().to_numpy().astype(np.float64).clip(-clip_limit, clip_limit)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(scale * components)
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued rows, falling back to Python ints where doubles could round."""
    n_dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :n_dims], right[:, :n_dims]
    with np.errstate(over="ignore", invalid="ignore"):
        is_exact = (
            np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
            < _EXACT_DOUBLE_LIMIT
        )
        products = np.where(is_exact, left @ right.T, 0).astype(np.int64)
    for row, column in zip(*np.nonzero(~is_exact)):
        product = sum(int(a) * int(b) for a, b in zip(left[row], right[column]))
        products[row, column] = max(-MAX_SCORE, min(product, MAX_SCORE))
    return products


def _compute_histograms(k: int, scale: int, tiles: pa.RecordBatch) -> Iterator[Columns]:
    """Count the keys in each query's range by bin. Skip bins past a tile's local k-th key, which cannot hold the global one."""
    for scored in _score_tiles(tiles, scale):
        low = scored.field("low")
        high = scored.field("high")
        bin_width = ((high - low).view(np.uint64) >> _BIN_BITS) + 1
        in_range = scored.up_to_high & (scored.keys >= low[:, None])
        bins = np.where(
            in_range,
            (scored.keys - low[:, None]).view(np.uint64) // bin_width[:, None],
            1 << _BIN_BITS,
        )
        flat_indices = bins.astype(np.int64) + np.arange(len(low))[:, None] * (
            (1 << _BIN_BITS) + 1
        )
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(low) * ((1 << _BIN_BITS) + 1)
        ).reshape(len(low), -1)
        in_local_top_k = (
            counts.cumsum(axis=1) - counts < (k - scored.field("before"))[:, None]
        )
        row, column = np.nonzero(in_range & in_local_top_k.ravel()[flat_indices])
        order = np.lexsort((scored.keys[row, column], row))
        row, column = row[order], column[order]
        keys = scored.keys[row, column]
        bin_starts = arrays.run_starts(flat_indices[row, column])
        bin_counts = np.diff(bin_starts, append=len(keys))
        yield {
            "query": scored.field("query")[row[bin_starts]],
            "bin": bins[row, column][bin_starts].astype(np.int64),
            "n": bin_counts,
            "min": keys[bin_starts],
            "max": keys[bin_starts + bin_counts - 1],
        }


def _select_within_cutoff(scale: int, tiles: pa.RecordBatch) -> Iterator[Columns]:
    for scored in _score_tiles(tiles, scale):
        row, column = np.nonzero(scored.ahead | scored.up_to_high)
        yield {
            "query": scored.field("query")[row],
            "query_id": scored.field("query_id")[row],
            "vec_id": scored.ids[column],
            "score": -scored.costs[row, column],
        }
