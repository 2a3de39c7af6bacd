"""Circulant MinHash (Li and Li, "C-MinHash", 2022) over word shingles, with exact Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    iter_slices,
    to_struct_array,
)
from panelspark.llm.words import is_new, split_words, tuple_ids

# Sized so that the signature coordinates of one batch of shingles fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 128


class Shingles:
    """The distinct shingles of each text in a batch, stored contiguously by text.

    ASCII letters are lowercased. A text with fewer than `width` words has one shingle, or none if it has no words.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        offsets = sizes_to_offsets(np.bincount(words.owner, minlength=len(texts)))
        positions = np.arange(len(words.ids))
        ends = offsets[words.owner + 1]
        starts = np.flatnonzero(
            (positions + width <= ends) | (positions == offsets[words.owner])
        )
        padding_id = len(words.vocabulary)
        columns = [
            np.where(
                starts + shift < ends[starts],
                words.ids.take(starts + shift, mode="clip"),
                padding_id,
            )
            for shift in range(width)
        ]
        distinct_mask = is_new(tuple_ids(words.owner[starts], *columns))
        self._vocabulary = words.vocabulary
        self._columns = [column[distinct_mask] for column in columns]
        self.owner = words.owner[starts][distinct_mask]
        self.sizes = np.bincount(self.owner, minlength=len(texts))

    def ids(self) -> np.ndarray:
        """Return collision-free shingle ids, comparable only within this batch."""
        return tuple_ids(*self._columns)

    def hashes(self) -> np.ndarray:
        """Return 64-bit shingle hashes that are stable across tasks."""
        strings = np.append(self._vocabulary.to_numpy(zero_copy_only=False), "")
        word_hashes = pd.util.hash_array(strings, categorize=False)
        hashes = np.zeros(len(self.owner), np.uint64)
        for column in self._columns:
            hashes = (hashes ^ word_hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-shingle values into one array per text."""
        return np.split(values, np.cumsum(self.sizes))[:-1]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words. Two texts of similarity s match in no band with probability
    (1 - s ** band_rows) ** bands. With the defaults, this false negative rate is 8 in a million at 0.8, and 2 in a
    billion at 0.85. Shingles are hashed into a range of size `universe`, which should be much larger than the
    number of shingles in a text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_rows: int = 8
    universe: int = 1 << 21
    seed: int = 0

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the text's `n_shingles` and its LSH `buckets`, one hash per signature band."""

        def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            signer = CirculantSigner(
                self.bands * self.band_rows, self.universe, self.seed
            )
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        self._sketch(signer, texts[row_slice])
                        for row_slice in iter_slices(texts)
                    ]
                )

        return F.arrow_udf(sketch_batches, "n_shingles bigint, buckets array<bigint>")(
            text
        )

    def are_alike(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def link(
        self, texts: pa.Array, probe_mask: np.ndarray, target_mask: np.ndarray
    ) -> np.ndarray:
        """Compare probe texts with target texts by the exact Jaccard similarity of their full shingle sets.

        Return, for each text, the lowest index in its connected component of matching texts.
        """
        shingles = Shingles(texts, self.shingle_words)
        ids = shingles.ids()
        sizes = shingles.sizes
        is_target = target_mask[shingles.owner]
        shingle_sets = shingles.per_text(ids)
        target_ids = ids[is_target]
        target_owner = shingles.owner[is_target]
        components = np.arange(len(texts))
        for probe in np.flatnonzero(probe_mask):
            in_probe = np.zeros(len(ids), bool)
            in_probe[shingle_sets[probe]] = True
            intersection_sizes = np.bincount(
                target_owner[in_probe[target_ids]], minlength=len(texts)
            )
            is_match = self.are_alike(
                intersection_sizes, sizes + sizes[probe] - intersection_sizes
            )
            to_merge = np.append(components[is_match], components[probe])
            components[np.isin(components, to_merge)] = to_merge.min()
        return components

    def _sketch(self, signer: "CirculantSigner", texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, self.shingle_words)
        signatures = np.array(
            [signer.sign(hashes) for hashes in shingles.per_text(shingles.hashes())],
            np.int64,
        )
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 63, size=(self.bands, self.band_rows)
        )
        buckets = (
            signatures.reshape(-1, self.bands, self.band_rows) * multipliers
        ).sum(axis=2)
        return to_struct_array(
            n_shingles=shingles.sizes,
            buckets=to_list_array(buckets.ravel(), np.full(len(texts), self.bands)),
        )


class CirculantSigner:
    """Computes MinHash signatures of `length` coordinates from only two permutations.

    The first permutation shuffles the set's elements. Coordinate k is the minimum over those elements of the second
    permutation, circularly shifted by k positions. All values for one element are therefore contiguous in memory.
    """

    def __init__(self, length: int, universe: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._scatter, ranks = (
            rng.permutation(np.arange(universe, dtype=np.int32)) for _ in range(2)
        )
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            np.resize(ranks, universe + length - 1), length
        )

    def sign(self, hashes: np.ndarray) -> np.ndarray:
        """Compute a set's signature from the unsigned hashes of its elements."""
        universe, length = self._shifts.shape
        indices = self._scatter[hashes % np.uint64(universe)]
        signature = np.full(length, universe, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
        return signature
