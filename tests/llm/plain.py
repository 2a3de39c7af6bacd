"""Exact, single-process reference implementations used to validate the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicate_groups(
    texts: dict, width: int, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    neighbours = defaultdict(list)
    for left_id, right_id in combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    ):
        min_size, max_size = sorted(
            (len(shingle_sets[left_id]), len(shingle_sets[right_id]))
        )
        if min_size * threshold.denominator >= max_size * threshold.numerator:
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if overlap >= threshold * (min_size + max_size - overlap):
                neighbours[left_id].append(right_id)
                neighbours[right_id].append(left_id)
    group_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in group_ids:
                group_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def remove_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove previously seen substrings, returning the removed spans and remaining bytes of each text in order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removed_mask)], remaining)
        )
    return results


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    open_bin_candidates = {
        tuple(sorted((*loads[:index], load + first, *loads[index + 1 :])))
        for index, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in open_bin_candidates | {(*loads, first)}
    )
