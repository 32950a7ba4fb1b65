"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import groupby

Match = tuple[int, int]


def common_blocks(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[range]:
    """Return the index range in ``a`` of each maximal contiguous block aligned with a block of ``b``."""
    runs = groupby(
        enumerate(align(a, b)),
        lambda item: (item[1][0] - item[0], item[1][1] - item[0]),
    )
    run_indices = ([i for _, (i, _) in run] for _, run in runs)
    return [range(run[0], run[-1] + 1) for run in run_indices]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching items, increasing in both sequences.

    The common prefix and suffix of each region are matched first. The longest increasing subsequence of its
    unique items then provides anchors, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    regions = [(0, len(a), 0, len(b))]
    while regions:
        a_start, a_end, b_start, b_end = regions.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a_start == a_end or b_start == b_end:
            continue
        if anchors := _longest_increasing_subsequence(
            _find_anchors(
                _index_positions(a, a_start, a_end), _index_positions(b, b_start, b_end)
            )
        ):
            matches += anchors
            bounds = [(a_start - 1, b_start - 1), *anchors, (a_end, b_end)]
            regions += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(bounds, bounds[1:])
            ]
    return sorted(matches)


def _index_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        positions[items[position]].append(position)
    return positions


def _find_anchors(
    a_index: dict[Hashable, list[int]], b_index: dict[Hashable, list[int]]
) -> list[Match]:
    """Match items that are unique in both sequences, or pair each item's nth occurrences if there are none."""
    shared = [
        (a_positions, b_index[item])
        for item, a_positions in a_index.items()
        if item in b_index
    ]
    unique = [
        (a_positions, b_positions)
        for a_positions, b_positions in shared
        if len(a_positions) == len(b_positions) == 1
    ]
    return sorted(
        match
        for a_positions, b_positions in unique or shared
        for match in zip(a_positions, b_positions)
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches with increasing ``b`` indices, using patience sorting.

    Each match goes on the leftmost eligible pile, with a back-pointer to the top of the previous pile.
    """
    top_values, top_nodes = [], []
    for match in matches:
        pile = bisect_left(top_values, match[1])
        node = (match, top_nodes[pile - 1] if pile else None)
        top_values[pile : pile + 1], top_nodes[pile : pile + 1] = [match[1]], [node]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
