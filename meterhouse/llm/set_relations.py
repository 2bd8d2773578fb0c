"""Index-level and answer-level skipping for exact set similarity joins.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join", 2017.
Thresholds are integer percentages, so all comparisons use integer arithmetic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meterhouse.llm import arrays

# Minimum Jaccard similarity to the pivot for a set to join its cluster. Affects performance only.
_MIN_PIVOT_SIMILARITY = 0.6
_COLUMNS_PER_BATCH = 2048


def prefix_length(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the prefix length within which two similar sets must share a token, under any common token order."""
    return sizes * (100 - threshold_pct) // 100 + 1


def reach(sizes: np.ndarray, positions: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the maximum size of a matching set, given the position of the first shared token."""
    return (sizes - positions) * (100 + threshold_pct) // threshold_pct - sizes


@dataclass(frozen=True)
class Postings:
    """Inverted index entries: the posting list id, the set size, and the set's :func:`reach` at that token."""

    lists: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Postings":
        return Postings(self.lists[rows], self.sizes[rows], self.reaches[rows])


def probe_with_skipping(
    index: Postings, probes: Postings
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of (probe, entry) pairs that share a posting list and satisfy each other's :func:`reach`.

    Each list is split into blocks of equal set size, and each block is sorted by position, i.e. by
    descending reach. A probe scans only blocks of a compatible size, and skips the rest of a block
    from the first entry that fails the positional filter.
    """
    order = np.lexsort((-index.reaches, index.sizes, index.lists))
    index = index[order]
    stride = (
        max(
            values.max(initial=0)
            for values in (index.sizes, index.reaches, probes.sizes, probes.reaches)
        )
        + 1
    )
    is_block_start = arrays.run_start_mask(index.lists, index.sizes)
    starts = np.flatnonzero(is_block_start)

    running_max_reach = np.maximum.accumulate(
        index.lists[starts] * stride + index.reaches[starts]
    )
    first = np.searchsorted(running_max_reach, probes.lists * stride + probes.sizes)
    end = np.searchsorted(
        index.lists[starts] * stride + index.sizes[starts],
        probes.lists * stride + probes.reaches,
        "right",
    )
    n_blocks = np.maximum(end - first, 0)
    probe_idx = arrays.lengths_to_segment_ids(n_blocks)
    block_idx = arrays.concat_ranges(first, n_blocks)

    entry_keys = (np.cumsum(is_block_start) - 1) * stride - index.reaches
    n_entries = (
        np.searchsorted(
            entry_keys, block_idx * stride - probes.sizes[probe_idx], "right"
        )
        - starts[block_idx]
    )
    return (
        np.repeat(probe_idx, n_entries),
        order[arrays.concat_ranges(starts[block_idx], n_entries)],
    )


@dataclass
class Family:
    """A cluster of similar sets, stored as a sorted ``pivot`` and each member's symmetric difference from it."""

    pivot: np.ndarray
    changes: np.ndarray
    n_changes: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The member index of each change."""
        return arrays.lengths_to_segment_ids(self.n_changes)

    @cached_property
    def signs(self) -> np.ndarray:
        """The sign of each change: 1 for a token added to the pivot, -1 for a token removed from it."""
        return 1 - 2 * arrays.contains(self.pivot, self.changes)

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the pairwise intersection sizes between these members (rows) and those of ``other`` (columns).

        Only the two pivots are intersected in full. All other sizes are derived from that result and
        the changes, since ``(p + a) . (q + b) = p . q + a . q + p . b + a . b``.
        """
        pivot_overlap = np.count_nonzero(arrays.contains(other.pivot, self.pivot))
        overlaps = (
            pivot_overlap + self._gains(other.pivot)[:, None] + other._gains(self.pivot)
        )
        shared_changes = arrays.distinct(
            self.changes[arrays.contains(np.sort(other.changes), self.changes)]
        )
        for start in range(0, len(shared_changes), _COLUMNS_PER_BATCH):
            tokens = shared_changes[start : start + _COLUMNS_PER_BATCH]
            overlaps += (
                self._change_matrix(tokens) @ other._change_matrix(tokens).T
            ).astype(np.int64)
        return overlaps

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        is_match = arrays.contains(tokens, self.changes)
        return np.bincount(
            self.owners[is_match], self.signs[is_match], len(self.n_changes)
        ).astype(np.int64)

    def _change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        is_match = arrays.contains(tokens, self.changes)
        matrix = np.zeros((len(self.n_changes), len(tokens)), np.float32)
        matrix[
            self.owners[is_match], np.searchsorted(tokens, self.changes[is_match])
        ] = self.signs[is_match]
        return matrix


def cluster_sets(sets: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, Family]]:
    """Cluster non-empty sets around pivots, largest first. Yield each cluster's set indices and :class:`Family`."""
    sizes = np.array([len(tokens) for tokens in sets])
    unassigned = np.argsort(-sizes, kind="stable")
    while len(unassigned):
        pivot = np.sort(sets[unassigned[0]])
        candidates = unassigned[sizes[unassigned] >= _MIN_PIVOT_SIMILARITY * len(pivot)]
        in_pivot = arrays.contains(pivot, np.concatenate([sets[i] for i in candidates]))
        overlaps = arrays.segment_sums(
            in_pivot, arrays.lengths_to_offsets(sizes[candidates])
        )
        is_similar = overlaps >= _MIN_PIVOT_SIMILARITY * (
            len(pivot) + sizes[candidates] - overlaps
        )
        changes = [
            np.setxor1d(pivot, sets[i], assume_unique=True)
            for i in candidates[is_similar]
        ]
        yield candidates[is_similar], Family(
            pivot, np.concatenate(changes), np.array([len(diff) for diff in changes])
        )
        unassigned = np.concatenate(
            [candidates[~is_similar], unassigned[len(candidates) :]]
        )


def find_bipartite_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a column mask for each connected component of a bipartite adjacency matrix."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.zeros_like(unvisited)
        columns = np.zeros(adjacency.shape[1], bool)
        frontier = np.arange(len(rows)) == unvisited.argmax()
        while frontier.any():
            rows |= frontier
            new_columns = adjacency[frontier].any(axis=0) & ~columns
            columns |= new_columns
            frontier = adjacency[:, new_columns].any(axis=1) & ~rows
        yield rows, columns
        unvisited &= ~rows
