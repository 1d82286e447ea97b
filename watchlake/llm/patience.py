"""Patience diff of two sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

Lines = Sequence[Hashable]


def align(left: Lines, right: Lines) -> dict[int, int]:
    """Return an order-preserving mapping of matching line indices from ``left`` to ``right``.

    Lines that occur exactly once on each side are anchors. The longest increasing subsequence of
    anchors is matched, then each gap around them is aligned the same way. In a gap without
    anchors, only the common prefix and suffix are matched.
    """
    matches: dict[int, int] = {}
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        if not left_range or not right_range:
            continue
        if anchors := _longest_increasing_subsequence(
            _find_unique_matches(left, left_range, right, right_range)
        ):
            matches.update(anchors)
            i, j = left_range.start, right_range.start
            for next_i, next_j in [*anchors, (left_range.stop, right_range.stop)]:
                gaps.append((range(i, next_i), range(j, next_j)))
                i, j = next_i + 1, next_j + 1
            continue
        for end, remaining in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches[left_range[end]] = right_range[end]
                left_range = left_range[remaining]
                right_range = right_range[remaining]
    return matches


def find_common_blocks(left: Lines, right: Lines) -> Iterator[range]:
    """Yield the index ranges of maximal blocks in ``left`` that also occur in ``right``.

    Blocks are extended from the diff's matches. The diff preserves order, so it misses blocks that
    were moved or are repeated in ``left``; these are extended from the first matching line in
    ``right``.
    """
    matches = align(left, right)
    first_index = {right[j]: j for j in reversed(range(len(right)))}
    end = 0
    for i, line in enumerate(left):
        if i < end or line not in first_index:
            continue
        offset = matches.get(i, first_index[line]) - i
        start, end = i, i + 1
        while start > max(0, -offset) and left[start - 1] == right[start - 1 + offset]:
            start -= 1
        while (
            end < min(len(left), len(right) - offset)
            and left[end] == right[end + offset]
        ):
            end += 1
        yield range(start, end)


def _find_unique_matches(
    left: Lines, left_range: range, right: Lines, right_range: range
) -> list[tuple[int, int]]:
    left_counts = Counter(left[i] for i in left_range)
    right_counts = Counter(right[j] for j in right_range)
    right_index = {right[j]: j for j in right_range if right_counts[right[j]] == 1}
    return [
        (i, right_index[left[i]])
        for i in left_range
        if left_counts[left[i]] == 1 and left[i] in right_index
    ]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        index = bisect_left(pile_tops, pair[1])
        pile_tops[index : index + 1] = [pair[1]]
        piles[index : index + 1] = [(pair, piles[index - 1] if index else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
