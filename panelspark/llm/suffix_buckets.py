"""Range partitioning of all suffixes of a corpus by sampled splitters.

Suffixes are ordered by anchor, then window, then corpus position, so identical windows are adjacent with the earliest
first. A run is assigned to a bucket as a unit unless its anchor is a hot key. In that case its suffixes are assigned
individually to mitigate skew, and even identical windows may be split across ranges.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import per_text
from panelspark.llm.corpus import uniform
from panelspark.llm.suffixes import Runs
from panelspark.operators.skew import shuffle_partitions
from panelspark.sinks.scratch import materialize

_SAMPLES_PER_BUCKET = 32
_SINGLES_PER_RUN = 32
# An anchor sampled this many times accounts for about one eighth of a bucket's suffixes.
_HOT_KEY_SAMPLES = 4
# Limits on the data collected and broadcast. Above them, ranges are subpartitioned by hash and the least frequent
# hot keys are treated as regular anchors; neither changes the result.
_MAX_SPLITTERS = 1 << 13
_MAX_HOT_KEYS = 1 << 20


@dataclass(frozen=True)
class SuffixBuckets:
    """Suffix partitioner. Range n covers (splitter n - 1, splitter n] and is hash-partitioned into buckets.

    A range's runs use `parts` buckets. Individual suffixes add far more shuffle data, so they use many times more.
    """

    splitters: pa.Table
    keys: np.ndarray
    crowded: np.ndarray
    parts: int

    @property
    def per_range(self) -> int:
        """Maximum number of buckets per range."""
        return self.parts * _SINGLES_PER_RUN

    def is_crowded(self, runs: Runs) -> np.ndarray:
        """Return a mask of the runs with a hot-key anchor, which must be split into individual suffixes."""
        hashes = runs.anchor_hashes()
        return np.searchsorted(self.crowded, hashes) < np.searchsorted(
            self.crowded, hashes, "right"
        )

    def of_runs(self, runs: Runs) -> np.ndarray:
        """Return bucket ids for runs without a hot key, using the anchor as the partition key."""
        anchors = runs.anchor_keys()
        range_ids = np.searchsorted(self.keys.astype(anchors.dtype), anchors)
        return range_ids * self.per_range + runs.anchor_hashes() % self.parts

    def of_singles(self, suffixes: Runs) -> np.ndarray:
        """Return bucket ids for individual suffixes."""
        window_hashes = suffixes.text.hashes(suffixes.start, suffixes.length).view(
            np.int64
        )
        return (
            np.searchsorted(self.keys, suffixes.sort_keys()) * self.per_range
            + window_hashes % self.per_range
        )

    def of_rows(self, rows: np.ndarray) -> np.ndarray:
        """Return evenly distributed bucket ids for pass-through records."""
        range_ids, bucket_offsets = np.divmod(
            rows % ((len(self.keys) + 1) * self.parts), self.parts
        )
        return range_ids * self.per_range + bucket_offsets

    def boundary(self, bucket_id: int) -> pa.Table:
        """Return the last suffix before the bucket's range, since the range's first suffixes may duplicate it."""
        range_id = bucket_id // self.per_range
        return self.splitters.slice(max(range_id - 1, 0), min(range_id, 1))


def sample_buckets(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> SuffixBuckets:
    """Sample the binary `text` column to build a partitioner with about `bucket_suffixes` suffixes per bucket."""
    samples = materialize(
        _sample_windows(texts, length, max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1))
    )
    num_samples = samples.count()
    max_samples = _MAX_SPLITTERS * _SAMPLES_PER_BUCKET
    subsample = samples.filter(
        uniform(F.xxhash64("row", "position")) * num_samples < max_samples
    ).toArrow()
    target_buckets = max(
        math.ceil(num_samples / _SAMPLES_PER_BUCKET), 2 * shuffle_partitions(texts)
    )

    suffixes = Runs.of_documents(
        subsample["row"].to_numpy(), subsample["content"].combine_chunks(), length
    )
    suffixes.position[:] = subsample["position"].to_numpy()
    keys = suffixes.sort_keys()
    step = math.ceil(len(subsample) / min(target_buckets, _MAX_SPLITTERS)) or 1
    splitter_idx = np.argsort(keys)[step - 1 :: step]
    splitters = subsample.append_column(
        "anchor", pa.array(suffixes.anchor - suffixes.start)
    ).take(splitter_idx)

    hot_key_counts = (
        samples.groupBy("anchor_hash")
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLES)
    )
    hot_keys = (
        hot_key_counts.sort(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()["anchor_hash"]
        .to_numpy()
    )
    return SuffixBuckets(
        splitters,
        keys[splitter_idx],
        np.sort(hot_keys),
        math.ceil(target_buckets / _MAX_SPLITTERS),
    )


def _sample_windows(texts: DataFrame, length: int, stride: int) -> DataFrame:
    """Sample every `stride`-th window of each text from a pseudorandom offset, so all windows are equally likely."""

    def hash_anchors(windows: pa.Array) -> pa.Array:
        return pa.array(
            Runs.of_documents(np.arange(len(windows)), windows, length).anchor_hashes()
        )

    first = f"pmod(xxhash64(row), {stride})"
    last = f"length(text) - {length}"
    positions_expr = f"explode(if({first} <= {last}, sequence({first}, {last}, {stride}), NULL)) AS position"
    positions_df = texts.selectExpr("row", "text", positions_expr)
    windows_df = positions_df.selectExpr(
        "row", "position", f"substr(text, position + 1, {length}) AS content"
    )
    return windows_df.withColumn(
        "anchor_hash", per_text(hash_anchors, "bigint")("content")
    )
