"""Depth-limited suffix arrays and longest previous factors (Crochemore and Ilie, 2008)."""

import numpy as np

from reelhouse.llm.kernels.arrays import sliding_uint64_view, expand_indices

_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def build_suffix_array(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sort order, as indices into ``starts``, and the longest common prefix (LCP) length
    of each adjacent pair. Each pass reads eight more bytes and re-sorts only the tied groups that
    are out of order. ``text`` must have seven bytes of padding after the last significant byte.
    """
    words = sliding_uint64_view(text)
    order = np.arange(len(starts))
    is_tied = np.ones(max(len(starts) - 1, 0), bool)
    lcp = np.full(len(is_tied), depth, np.int32)
    for offset in range(0, depth, 8):
        width = min(8, depth - offset)
        keys = words[offset:][starts[order]].byteswap() >> np.uint64(64 - 8 * width)
        _sort_within_ties(order, keys, is_tied)
        resolved = np.flatnonzero(is_tied & (keys[1:] != keys[:-1]))
        unmatched_bytes = np.searchsorted(
            _BYTE_STEPS, keys[resolved] ^ keys[resolved + 1], "right"
        )
        lcp[resolved], is_tied[resolved] = offset + width - unmatched_bytes, False
    return order, lcp


def _sort_within_ties(order: np.ndarray, keys: np.ndarray, is_tied: np.ndarray) -> None:
    inversions = np.flatnonzero(is_tied & (keys[1:] < keys[:-1]))
    if len(inversions):
        bounds = np.flatnonzero(~np.pad(is_tied, 1))
        ends = np.searchsorted(bounds, inversions, "right")
        ends = ends[np.diff(ends, prepend=0) > 0]
        group_ids, group_offsets = expand_indices(bounds[ends] - bounds[ends - 1])
        rows = bounds[ends - 1][group_ids] + group_offsets
        by_key = np.argsort(keys[rows])
        sorted_rows = rows[
            by_key[np.sort(group_ids[by_key] << 32 | np.arange(len(rows))) & 0xFFFFFFFF]
        ]
        order[rows], keys[rows] = order[sorted_rows], keys[sorted_rows]


def longest_previous_factors(
    text: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    at_least: int = 1,
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any suffix at a smaller position.

    The best match is the nearest suffix with a smaller position on either side in suffix order.
    Lengths are capped at ``depth``, and those below ``at_least`` are returned as 0. Suffixes with
    equal positions do not match each other.
    """
    order, lcp = build_suffix_array(text, starts, depth)
    lcp *= lcp >= at_least
    sorted_positions = positions[order]
    left_lcp = _match_with_previous_smaller(sorted_positions, lcp)
    right_lcp = _match_with_previous_smaller(sorted_positions[::-1].copy(), lcp[::-1])[
        ::-1
    ]
    factors = np.empty(len(starts), np.int32)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the previous one at a smaller position, by pointer jumping."""
    match_lengths = np.pad(lcp, (1, 0))[: len(positions)]
    previous = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        min_lcp = np.minimum(match_lengths[active], match_lengths[skipped])
        match_lengths[active], previous[active] = min_lcp, previous[skipped]
        active = active[min_lcp > 0]
    return match_lengths
