"""Find repeated windows in a byte string using a depth-limited radix sort of its suffixes."""

from functools import lru_cache

import numpy as np

from meterhouse.llm import arrays

_DIGIT_BYTES = 8
_POSITION_BITS = 24
MAX_ANCHORED_BYTES = 1 << _POSITION_BITS


def find_repeated_windows(
    data: np.ndarray,
    suffixes: np.ndarray,
    group_ids: np.ndarray,
    has_copies: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return a mask of the suffixes that share their first ``depth`` bytes with another suffix in their group.

    ``suffixes`` are positions in ``data``; ``has_copies`` flags those that represent several duplicates.
    Each pass sorts the groups by their next digit, most significant first, and splits them where
    it differs. Singleton groups are dropped from later passes, and sorting stops at ``depth``,
    where the remaining groups are exactly the repeated windows.
    """
    digit_view = arrays.sliding_8byte_view(data)
    active = np.argsort(group_ids, kind="stable")
    positions = suffixes[active]
    is_group_start = arrays.run_start_mask(group_ids[active])
    for offset in range(0, depth, _DIGIT_BYTES):
        if not (keep_mask := _non_singleton_mask(is_group_start)).all():
            active = active[keep_mask]
            positions = positions[keep_mask]
            is_group_start = is_group_start[keep_mask]
        digits = digit_view[offset:][positions]
        if depth - offset < _DIGIT_BYTES:
            digits &= np.uint64((1 << 8 * (depth - offset)) - 1)
        if (is_split := arrays.run_start_mask(digits) & ~is_group_start).any():
            rows, order = _order_within_groups(digits, is_group_start, is_split)
            active[rows], positions[rows] = active[order], positions[order]
            is_group_start[rows] |= arrays.run_start_mask(digits[order])
    is_repeated = has_copies.copy()
    is_repeated[active[_non_singleton_mask(is_group_start)]] = True
    return is_repeated


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    mask = ~is_group_start
    mask[:-1] |= ~is_group_start[1:]
    return mask


def _order_within_groups(
    digits: np.ndarray, is_group_start: np.ndarray, is_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of groups with differing digits, both in current order and sorted by digit."""
    bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    split_groups = np.searchsorted(bounds, np.flatnonzero(is_split)) - 1
    split_groups = split_groups[arrays.run_start_mask(split_groups)]
    sizes = bounds[split_groups + 1] - bounds[split_groups]
    rows = arrays.concat_ranges(bounds[split_groups], sizes)
    return (
        rows,
        rows[
            np.lexsort((digits[rows].byteswap(), arrays.lengths_to_segment_ids(sizes)))
        ],
    )


def find_anchors(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the position of the minimum-hash substring of length ``anchor_bytes`` for each window of ``data``.

    Ties resolve to the leftmost position, so identical windows have the same anchor at the same
    relative offset (minimizers: Roberts et al., 2004). Adjacent windows usually share an anchor.
    """
    powers, inverse_powers = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
    hashes *= inverse_powers[: len(hashes)]
    hashes &= ~np.uint64(MAX_ANCHORED_BYTES - 1)
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return (hashes & np.uint64(MAX_ANCHORED_BYTES - 1)).view(np.int64)


@lru_cache(maxsize=4)
def _powers(count: int) -> list[np.ndarray]:
    """Return the first ``count`` powers of the rolling hash base and of its inverse modulo 2**64."""
    bases = int(arrays.GOLDEN_GAMMA), pow(int(arrays.GOLDEN_GAMMA), -1, 1 << 64)
    return [
        np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))
        for base in bases
    ]
