"""Exact substring deduplication across a corpus, using a distributed suffix sort.

1. Count anchors (minimizers). A suffix with a unique anchor has no duplicates, so it is not shuffled to a bucket.
2. Range-partition the remaining suffixes by sampled splitters, after map-side deduplication within each task.
3. Sort each bucket with multikey quicksort, including the last suffix of the preceding range. Among suffixes with
   identical windows, all but the earliest are duplicates.
4. Remove the duplicate windows from the documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import iter_slices
from panelspark.llm.corpus import with_row_key
from panelspark.llm.suffix_buckets import SuffixBuckets, sample_buckets
from panelspark.llm.suffixes import Runs, TextBuffer
from panelspark.sinks.scratch import scratch_scope

# Truncating the hash reduces shuffle size. Collisions only cause unnecessary sorting.
_ANCHOR_HASH_BITS = 48

# A run and its target bucket. If `content` is null, the record is a known duplicate span from `position` to `end`.
_SHUFFLE_SCHEMA = "bucket bigint, row bigint, position bigint, end bigint, anchor bigint, content binary"


def remove_repeated_spans(
    docs: DataFrame, length: int = 100, bucket_suffixes: int = 1 << 20
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that also starts earlier in the corpus.

    Returns `doc_id`, `n_bytes`, the `removed` spans as [`start`, `end`), and `kept_bytes`, which may contain partial
    characters at span boundaries. Matches are computed on the original input, never cross documents, and may overlap
    their earlier occurrence. Nothing is removed from null, empty or shorter texts. Duplicate rows count as later
    occurrences, and null ids sort last. Other columns are ignored. A task sorts about `bucket_suffixes` at a time.
    """
    keyed_df = with_row_key(docs.select("doc_id", "text"))
    texts = keyed_df.selectExpr(
        "row", "doc.doc_id", "binary(coalesce(doc.text, '')) AS text"
    )
    with scratch_scope(docs.sparkSession) as retain:
        buckets = sample_buckets(texts, length, bucket_suffixes)
        unique_df = retain(_unique_runs(texts, length))

    def find_duplicate_spans(bucket: pa.Table) -> pa.Table:
        return _sort_bucket(buckets, length, bucket)

    records = texts.join(unique_df, "row", "left").mapInArrow(
        partial(_emit_bucket_records, buckets, length), _SHUFFLE_SCHEMA
    )
    spans = records.groupBy("bucket").applyInArrow(
        find_duplicate_spans, "row bigint, position bigint, end bigint"
    )
    bound_aggs = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("position", "end")
    ]
    texts_with_spans = texts.join(spans.groupBy("row").agg(*bound_aggs), "row", "left")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept_bytes binary"
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, schema)


def _unique_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return a `unique` array per `row` with the indices of its runs whose anchor occurs only once in the corpus."""

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in _runs_by_slice(batches, length):
            idx_in_batch = np.arange(len(runs))
            idx_in_doc = idx_in_batch - np.maximum.accumulate(
                np.where(runs.position == 0, idx_in_batch, 0)
            )
            hashes = runs.anchor_hashes() & ((1 << _ANCHOR_HASH_BITS) - 1)
            yield pa.record_batch(
                {
                    "anchor": hashes,
                    "row": runs.row,
                    "number": idx_in_doc.astype(np.int32),
                }
            )

    anchors = texts.select("row", "text").mapInArrow(
        emit_anchors, "anchor bigint, row bigint, number int"
    )
    counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("runs"), *[F.min(c).alias(c) for c in ("row", "number")]
    )
    return (
        counts.filter("runs = 1")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("number")).alias("unique"))
    )


def _runs_by_slice(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], 2 << 20)
    ):
        yield docs, Runs.of_documents(docs["row"].to_numpy(), docs["text"], length)


def _emit_bucket_records(
    buckets: SuffixBuckets, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs, runs in _runs_by_slice(batches, length):
        first_run = np.searchsorted(runs.start, runs.text.bounds)[
            pc.list_parent_indices(docs["unique"]).to_numpy()
        ]
        is_candidate = np.ones(len(runs), bool)
        is_candidate[first_run + docs["unique"].flatten().to_numpy()] = False
        runs = runs[is_candidate]

        is_dup_run = runs.are_later_copies()
        is_hot_key = buckets.is_crowded(runs)
        regular_runs = runs[~is_dup_run & ~is_hot_key]
        hot_suffixes = runs[~is_dup_run & is_hot_key].singles()
        is_dup_suffix = hot_suffixes.are_later_copies()
        yield _runs_to_record_batch(regular_runs, buckets.of_runs(regular_runs))
        yield _runs_to_record_batch(
            hot_suffixes[~is_dup_suffix],
            buckets.of_singles(hot_suffixes[~is_dup_suffix]),
        )
        for spans in (runs[is_dup_run].spans(), hot_suffixes[is_dup_suffix].spans()):
            placeholders = {
                "anchor": spans["row"] * 0,
                "content": pa.nulls(len(spans["row"]), pa.binary()),
            }
            yield pa.record_batch(
                {"bucket": buckets.of_rows(spans["row"]), **spans, **placeholders}
            )


def _runs_to_record_batch(runs: Runs, bucket_ids: np.ndarray) -> pa.RecordBatch:
    location = {
        "row": runs.row,
        "position": runs.position,
        "end": np.zeros_like(runs.position),
    }
    content = pa.array(runs.contents(), pa.binary())
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            **location,
            "anchor": runs.anchor - runs.start,
            "content": content,
        }
    )


def _sort_bucket(buckets: SuffixBuckets, length: int, records: pa.Table) -> pa.Table:
    cols = ["row", "position", "anchor", "content"]
    is_run = records["content"].is_valid()
    boundary = buckets.boundary(records["bucket"][0].as_py())
    table = pa.concat_tables(
        [records.filter(is_run).select(cols), boundary.select(cols)],
        promote_options="default",
    )
    row, position, anchor = (table[name].to_numpy() for name in cols[:3])
    text = TextBuffer(table["content"].combine_chunks())
    start = text.bounds[:-1]
    count = np.diff(text.bounds) - length + 1
    runs = Runs(
        text, length, row, position, count, start, start + anchor, np.zeros_like(start)
    ).sorted_by_anchor()

    # Most duplicates are whole runs. Only distinct runs that share an anchor need a per-suffix comparison.
    is_dup_run = runs.are_later_copies()
    suffixes = runs[~is_dup_run].in_company().singles()
    span_tables = [
        pa.table(dups.spans())
        for dups in (runs[is_dup_run], suffixes[suffixes.are_later_copies()])
    ]
    return pa.concat_tables(
        [
            *span_tables,
            records.filter(pc.invert(is_run)).select(["row", "position", "end"]),
        ]
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        removed = list(
            map(_merge_spans, docs["positions"].to_pylist(), docs["ends"].to_pylist())
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
                "removed": pa.array(removed, spans_type),
                "kept_bytes": pa.array(
                    list(map(_remove_spans, docs["text"].to_pylist(), removed)),
                    pa.binary(),
                ),
            }
        )


def _merge_spans(
    starts: list[int] | None, ends: list[int] | None
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. Sorting `starts` and `ends` independently does not affect their union."""
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts or [], ends or []):
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, end)
        )
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
