"""Bin packing on a length histogram: dominance reduction (Martello and Toth, 1990), then best-fit decreasing.

Items of equal length are interchangeable, so the plan is a list of patterns whose size depends only on the capacity,
not on the item count. The result matches packing the items one at a time in a single process.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A group of identical bins: `content` maps item length to count per bin, and `bins` is the number of bins."""

    content: Counter[int]
    bins: int

    @property
    def filled(self) -> int:
        """Total length of the items in one bin."""
        return sum(length * count for length, count in self.content.items())


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly the items in the histogram. Lengths must be between 1 and `capacity`."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Only lengths from 1 to {capacity} can be packed.")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter[int]]:
    """Return patterns of up to three items that are part of some optimal packing, and the remaining items.

    A dominant set stays dominant when other items are removed, so it is applied as often as the item counts allow.
    """
    remaining, patterns = +Counter(histogram), []
    while True:
        previous_count = len(patterns)
        for length in sorted(remaining, reverse=True):
            while length in remaining:
                partners = _dominant_partners(
                    remaining - Counter([length]), capacity - length
                )
                if partners is None:
                    break
                content = Counter([length, *partners])
                patterns.append(
                    Pattern(
                        content,
                        min(
                            remaining[size] // count for size, count in content.items()
                        ),
                    )
                )
                remaining -= Counter(
                    {size: count * patterns[-1].bins for size, count in content.items()}
                )
        if len(patterns) == previous_count:
            return patterns, remaining


def _dominant_partners(available: Counter[int], free_space: int) -> list[int] | None:
    """Return a dominant set of up to two items that fits in `free_space`, or None if none is found.

    A set is dominant if any other feasible set could be packed into the space its items occupy.
    """
    candidates = sorted(
        length
        for length, count in available.items()
        if length <= free_space
        for _ in range(min(count, 3))
    )
    if not candidates or candidates[-1] == free_space:
        return candidates[-1:]
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    # At most two items fit. Pair each item with the largest preceding item that fits alongside it.
    partner_indices = [
        bisect_right(candidates, free_space - larger, hi=index) - 1
        for index, larger in enumerate(candidates)
    ]
    pairs = [
        (larger, candidates[index])
        for larger, index in zip(candidates, partner_indices)
        if index >= 0
    ]
    if all(sum(pair) <= candidates[-1] for pair in pairs):
        return candidates[-1:]
    if pairs[-1] == (candidates[-1], max(smaller for _, smaller in pairs)):
        return list(pairs[-1])
    return None


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each item, longest first, to the fullest bin that can hold it.

    That bin remains the best fit for the next item of the same length, so bins are filled in batches.
    """
    patterns = [Pattern(Counter(), sum(histogram.values()))]

    def get_free_space(pattern: Pattern) -> int:
        return capacity - pattern.filled

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=get_free_space))
            items_per_bin = min(get_free_space(best_fit) // length, remaining)
            num_bins = min(best_fit.bins, remaining // items_per_bin)
            insort(
                patterns,
                Pattern(best_fit.content + Counter({length: items_per_bin}), num_bins),
                key=get_free_space,
            )
            if num_bins < best_fit.bins:
                insort(
                    patterns,
                    Pattern(best_fit.content, best_fit.bins - num_bins),
                    key=get_free_space,
                )
            remaining -= items_per_bin * num_bins
    return [pattern for pattern in patterns if pattern.content]
