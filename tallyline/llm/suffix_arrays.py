"""Suffix array construction and repeat detection for integer sequences.

Symbols must be non-negative, and each sequence must end with a unique sentinel.
"""

import numpy as np

_COMPARISONS_PER_BATCH = 2**18


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][key_order], keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    If the same symbol precedes both, the LCP is one less than that of the suffix starting one position earlier, so only
    the remaining pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessor = np.empty_like(suffixes)
    predecessor[suffixes] = np.roll(suffixes, 1)
    match_end = positions.copy()
    pending = np.flatnonzero(symbols[positions - 1] != symbols[predecessor - 1])
    match_length = 0
    while len(pending):
        offsets = match_length + np.arange(
            max(1, min(match_length, _COMPARISONS_PER_BATCH // len(pending)))
        )
        left, right = (
            symbols.take(start[:, None] + offsets, mode="clip")
            for start in (pending, predecessor[pending])
        )
        is_match = np.logical_and.accumulate(left == right, axis=1)
        match_end[pending] += is_match.sum(axis=1)
        pending, match_length = pending[is_match[:, -1]], match_length + len(offsets)
    return (np.maximum.accumulate(match_end) - positions)[suffixes]


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of repeats of at least `min_length` symbols not contained in a longer repeat.

    Suffixes with a common prefix form an LCP interval of the suffix array. The depth of a suffix's innermost interval
    is the larger of its LCPs with its two neighbours, which is the length of the longest repeat starting there.
    Occurrences of a repeat may overlap.
    """
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    repeat_lengths = np.empty_like(suffixes)
    repeat_lengths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length)
        & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, starts + repeat_lengths[starts]


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Both `starts` and `ends` must be sorted in ascending order."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
