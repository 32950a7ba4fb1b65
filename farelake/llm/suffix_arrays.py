"""In-memory suffix arrays and longest common prefix (LCP) arrays over integer symbols, built within a task."""

import numpy as np

from farelake.llm.arrays import duplicate_run_mask, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be a unique sentinel. Uses prefix doubling (Manber and Myers, 1993). Each pass
    sorts only the suffixes that are still tied, so text with few repeats costs about two sorts.
    The LCP lengths are then derived from the ranks of all passes, one bit at a time.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int32)
    ranks = []
    tied, keys = suffix_array.copy(), symbols
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = suffixes
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(duplicate_run_mask(is_run_start))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * np.int64(size) + rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank)
    return suffix_array, _compute_lcp_array(suffix_array, symbols, ranks[:-1])


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeat occurrence that is not contained in a longer one.

    The depth of the innermost LCP interval around a suffix is the larger of its two LCP values. This is
    the length of the longest repeat starting there, so that repeat is right-maximal. It is also
    left-maximal unless the suffix one symbol earlier lies in a deeper interval.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    depth = np.empty(len(symbols), np.int64)
    depth[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth > 0) & (depth >= np.roll(depth, 1)))
    return starts, depth[starts]


def _compute_lcp_array(
    suffix_array: np.ndarray, symbols: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP array. Suffixes have equal ``ranks[k]`` if and only if their first 2**k symbols match."""
    indices = np.flatnonzero(~run_start_mask(symbols[suffix_array]))
    left = suffix_array[indices - 1]
    right = suffix_array[indices]
    for level, rank in reversed(list(enumerate(ranks))):
        equal = np.flatnonzero(rank[left] == rank[right])
        left[equal] += 2**level
        right[equal] += 2**level
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[indices] = right - suffix_array[indices]
    return lcp
