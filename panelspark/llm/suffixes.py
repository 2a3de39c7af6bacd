"""Task-local suffix operations: grouping suffixes into runs and sorting them with multikey quicksort.

Only a suffix's window, its first `length` bytes, is compared. A window's anchor is its minimizer: the lowest-hashing
substring of about a quarter of its length. Identical windows have identical anchors, and consecutive suffixes usually
share one, so a run of them can be shuffled as a single substring only slightly longer than a window.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from panelspark.llm.batches import strings_to_buffer, concat_ranges

# A sort key packs up to this many bytes of a string, followed by the number of bytes used.
_KEY_BYTES = 7
# Anchors are computed for this many windows at a time so that the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 14


class TextBuffer:
    """Buffer of concatenated strings that supports 8-byte reads at any offset."""

    def __init__(self, strings: pa.Array) -> None:
        data, self.bounds = strings_to_buffer(strings)
        self.data = data.tobytes() + bytes(8)
        self.words = np.ndarray(len(data) + 1, ">u8", self.data, strides=1)

    def hashes(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        """Return 64-bit hashes of the `length`-byte substrings at `starts`."""
        hashes = np.uint64(length)
        for offset in range(0, length, 8):
            word = self.words[offset:][starts] >> np.uint64(
                8 * max(offset + 8 - length, 0)
            )
            hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def stretches(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the `length`-byte substrings at `starts` as a byte matrix, one per row."""
        num_offsets = max(len(self.data) - length + 1, 0)
        return np.ndarray((num_offsets, length), np.uint8, self.data, strides=(1, 1))[
            starts
        ]


def multikey_quicksort(
    text: TextBuffer, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort substrings of `text` within `groups`, which must be in ascending order (Bentley and Sedgewick, 1997).

    Returns the sort indices and a dense rank per sorted position, shared only by equal substrings in the same group.
    Each range is partitioned three ways on a pivot's next bytes, and only the equal partition advances to later
    bytes. Each step is vectorized across all active ranges.
    """
    order = np.arange(len(starts))
    is_first = np.diff(groups, prepend=-1) != 0
    low = np.flatnonzero(is_first)
    size = np.diff(low, append=len(starts))
    depth = np.zeros(len(low), np.int64)
    is_active = size > 1
    rng = np.random.default_rng(0)
    while is_active.any():
        low = low[is_active]
        size = size[is_active]
        depth = depth[is_active]
        indices, range_ids = order[concat_ranges(low, size)], np.repeat(
            np.arange(len(low)), size
        )
        offsets = depth[range_ids]
        key_lengths = np.minimum(lengths[indices] - offsets, _KEY_BYTES).astype(
            np.uint64
        )
        keys = (
            text.words[starts[indices] + offsets] & ~(~np.uint64(0) >> 8 * key_lengths)
            | key_lengths
        )
        pivots = keys[np.cumsum(size) - 1 - rng.integers(size)]
        pivot_per_key = pivots[range_ids]
        side = (keys >= pivot_per_key).astype(np.uint8) + (keys > pivot_per_key)

        size = np.bincount(
            side.astype(np.int64) * len(low) + range_ids, minlength=3 * len(low)
        )
        less, equal, greater = size.reshape(3, -1)
        low = np.concatenate([low, low + less, low + less + equal])
        order[concat_ranges(low, size)] = np.concatenate(
            [indices[side == i] for i in range(3)]
        )
        is_first[low[size > 0]] = True
        depth = np.concatenate([depth, depth + _KEY_BYTES, depth])
        is_active = np.concatenate(
            [
                less > 1,
                (equal > 1) & (pivots & np.uint64(0xFF) == _KEY_BYTES),
                greater > 1,
            ]
        )
    return order, np.cumsum(is_first)


def anchor_length(length: int) -> int:
    """Return the anchor length for windows of `length` bytes."""
    return max(length * 6 // 25, 1)


# A run is `count` consecutive suffixes starting at `position` in document `row`. `start` and `anchor` are the offsets
# of the run and its anchor in the task's text buffer. After sorting, identical runs have the same `group`.
_RUN_FIELDS = ("row", "position", "count", "start", "anchor", "group")


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive suffixes that share an anchor, stored in columnar form with one array per field."""

    text: TextBuffer
    length: int
    row: np.ndarray
    position: np.ndarray
    count: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    group: np.ndarray

    @classmethod
    def of_documents(cls, rows: np.ndarray, texts: pa.Array, length: int) -> "Runs":
        """Build runs covering every suffix of at least `length` bytes, in input order."""
        text = TextBuffer(texts)
        change_points, anchors = _find_anchors(text, length)
        doc_starts = text.bounds[:-1]
        start_limits = np.maximum(text.bounds[1:] - length + 1, text.bounds[:-1])
        boundaries = np.sort(np.concatenate([change_points, doc_starts, start_limits]))
        start = boundaries[:-1]
        count = np.diff(boundaries)
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        is_run = (count > 0) & (start < start_limits[doc_idx])
        start = start[is_run]
        count = count[is_run]
        doc_idx = doc_idx[is_run]
        anchor = anchors[np.searchsorted(change_points, start, "right") - 1]
        return cls(
            text,
            length,
            rows[doc_idx],
            start - doc_starts[doc_idx],
            count,
            start,
            anchor,
            np.zeros_like(start),
        )

    def __len__(self) -> int:
        return len(self.row)

    def __getitem__(self, indexer: np.ndarray) -> "Runs":
        return replace(
            self, **{name: getattr(self, name)[indexer] for name in _RUN_FIELDS}
        )

    @property
    def size(self) -> np.ndarray:
        """Number of bytes covered by each run's windows."""
        return self.count + self.length - 1

    def contents(self) -> list[bytes]:
        """Return the bytes covered by each run's windows."""
        return [
            self.text.data[start:end]
            for start, end in zip(
                self.start.tolist(), (self.start + self.size).tolist()
            )
        ]

    def anchor_hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each run's anchor."""
        return self.text.hashes(self.anchor, anchor_length(self.length)).view(np.int64)

    def singles(self) -> "Runs":
        """Explode the runs into one run per suffix."""
        runs = self[np.repeat(np.arange(len(self)), self.count)]
        offset = concat_ranges(np.zeros_like(self.count), self.count)
        return replace(
            runs,
            position=runs.position + offset,
            start=runs.start + offset,
            count=np.ones_like(offset),
        )

    def sorted_by_anchor(self) -> "Runs":
        """Return the runs sorted by anchor, with one group per distinct anchor."""
        lengths = np.full(len(self), anchor_length(self.length))
        order, groups = multikey_quicksort(
            self.text, self.anchor, lengths, np.zeros_like(lengths)
        )
        return replace(self[order], group=groups)

    def in_company(self) -> "Runs":
        """Return the runs whose group contains more than one run."""
        return self[np.bincount(self.group)[self.group] > 1]

    def are_later_copies(self) -> np.ndarray:
        """Return a mask of the runs that duplicate an earlier run in the same group, by corpus position."""
        order, ranks = multikey_quicksort(self.text, self.start, self.size, self.group)
        rank_starts = np.flatnonzero(np.diff(ranks, prepend=0))
        is_earliest = np.ones(len(self), bool)
        for field in (self.row[order], self.position[order]):
            min_per_rank = np.minimum.reduceat(
                np.where(is_earliest, field, np.iinfo(np.int64).max), rank_starts
            )
            is_earliest &= field == min_per_rank[ranks - 1]
        is_duplicate = np.ones(len(self), bool)
        is_duplicate[order[is_earliest]] = False
        return is_duplicate

    def anchor_keys(self) -> np.ndarray:
        """Return the anchors as fixed-width byte strings."""
        return _as_strings(self.text.stretches(self.anchor, anchor_length(self.length)))

    def sort_keys(self) -> np.ndarray:
        """Return binary keys that sort individual suffixes by anchor, then window, then corpus position."""
        anchors = self.text.stretches(self.anchor, anchor_length(self.length))
        location = (
            np.column_stack([self.row ^ np.iinfo(np.int64).min, self.position])
            .astype(">i8")
            .view(np.uint8)
        )
        return _as_strings(
            np.hstack([anchors, self.text.stretches(self.start, self.length), location])
        )

    def spans(self) -> dict[str, np.ndarray]:
        """Return the windows' byte spans as `row`, `position` and `end`, merging overlapping or adjacent spans."""
        sorted_runs = self[np.lexsort((self.position, self.row))]
        row = sorted_runs.row
        position = sorted_runs.position
        end = sorted_runs.position + sorted_runs.size
        is_boundary = np.ones(len(self) + 1, bool)
        is_boundary[1:-1] = (row[1:] != row[:-1]) | (position[1:] > end[:-1])
        return {
            "row": row[is_boundary[:-1]],
            "position": position[is_boundary[:-1]],
            "end": end[is_boundary[1:]],
        }


def _as_strings(byte_matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(byte_matrix).view(f"S{byte_matrix.shape[1]}").ravel()


def _find_anchors(text: TextBuffer, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes and the new anchor offsets. Hash ties pick the leftmost."""
    num_candidates = length - anchor_length(length) + 1
    num_windows = int(text.bounds[-1]) - length + 1
    offsets = np.arange(_WINDOW_BATCH_SIZE + num_candidates, dtype=np.uint64)
    offset_mask = np.uint64((1 << len(offsets).bit_length()) - 1)
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    prev_anchor = -1
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, num_windows - start) + num_candidates - 1
        min_keys = (
            text.hashes(slice(start, start + count), anchor_length(length))
            & ~offset_mask
            | offsets[:count]
        )
        width = 1
        while width < num_candidates:
            shift = min(width, num_candidates - width)
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
            width = width + shift
        anchor = (min_keys & offset_mask).view(np.int64)
        change_idx = np.flatnonzero(np.diff(anchor, prepend=prev_anchor - start))
        change_points.append(change_idx + start)
        anchors.append(anchor[change_idx] + start)
        prev_anchor = anchor[-1] + start
    return np.concatenate(change_points), np.concatenate(anchors)
