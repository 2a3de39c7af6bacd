"""Exact token counts, with very large documents distributed across tasks.

Long texts are split into overlapping chunks, and each chunk is encoded with offsets. Tokens near a chunk's edges may
differ from those of the full text, but tokens between two stable boundaries always match. Adjacent chunks are therefore
merged at a shared stable boundary in their overlap. If there is none, the text is re-chunked with a larger overlap.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import iter_slices
from panelspark.llm.corpus import with_row_key, sanitize_text
from panelspark.llm.vocabularies import Vocabulary
from panelspark.operators.skew import shuffle_partitions
from panelspark.sinks.scratch import materialize, scratch_scope

_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    vocabulary: Callable[[], Vocabulary],
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 64,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per document, with the same count as encoding the text unchunked.

    Null or empty texts have zero tokens. Texts of up to `chunk_chars` bytes are counted without a shuffle; longer ones
    are split every `chunk_chars` characters. Every input row produces a result, even if its id is null or duplicated.
    Extra columns are ignored.
    """

    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = vocabulary()
        for texts in batches:
            counts = [
                pc.list_value_length(tokenizer.encode(texts[row_slice]))
                for row_slice in iter_slices(texts)
            ]
            yield pa.concat_arrays(counts).cast(pa.int64())

    keyed_df = with_row_key(docs.select("doc_id", "text")).select(
        "row", "doc.doc_id", sanitize_text("doc.text").alias("text")
    )
    sized_df = keyed_df.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    is_long = F.col("n_bytes") > chunk_chars
    short_df = sized_df.filter(~is_long).withColumn(
        "n_tokens", F.arrow_udf(count_unchunked, "bigint")("text")
    )
    with scratch_scope(docs.sparkSession) as retain:
        long_df = retain(
            reduce(
                DataFrame.union,
                _iter_chunked_counts(
                    sized_df.filter(is_long), vocabulary, chunk_chars, overlap_chars
                ),
            )
        )
    return short_df.select(long_df.columns).union(long_df)


def _iter_chunked_counts(
    texts_df: DataFrame, vocabulary: Callable[[], Vocabulary], step: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield the counts from each attempt, increasing the overlap until every text aligns or fits in one chunk."""
    pending_df = texts_df
    while True:
        step = max(step, overlap)
        base_schema = (
            "row bigint, doc_id bigint, n_bytes bigint, chunk bigint, is_last boolean"
        )
        chunks_df = pending_df.mapInArrow(
            partial(_split_into_chunks, step, overlap), f"{base_schema}, text string"
        )
        shuffled_df = chunks_df.repartition(
            shuffle_partitions(texts_df), "row", "chunk"
        )
        token_schema = (
            "n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"
        )
        encoded_df = shuffled_df.mapInArrow(
            partial(_encode_chunks, vocabulary, step, overlap),
            f"{base_schema}, {token_schema}",
        )
        counts_df = materialize(_merge_chunk_counts(encoded_df))
        yield counts_df.filter("is_aligned").select("doc_id", "n_bytes", "n_tokens")
        unaligned_df = counts_df.filter("NOT is_aligned")
        if unaligned_df.isEmpty():
            return
        pending_df = materialize(pending_df.join(unaligned_df, "row", "left_semi"))
        overlap = max(overlap, 1) * _OVERLAP_GROWTH_FACTOR


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum chunk token counts per document without double-counting the overlaps.

    Each overlap adds the left chunk's tokens before the shared boundary and subtracts the right chunk's.
    The last chunk then adds its full token count.
    """
    left = (
        "struct(chunk AS seam, tail, NULL AS head, if(is_last, n_tokens, NULL) AS rest)"
    )
    right = "struct(chunk - 1 AS seam, NULL AS tail, head, NULL AS rest)"
    sides_df = chunks_df.selectExpr(
        "row", "doc_id", "n_bytes", f"inline(array({left}, {right}))"
    ).filter("seam >= 0")
    overlaps_df = sides_df.groupBy("row", "doc_id", "n_bytes", "seam").agg(
        *[F.any_value(name, True).alias(name) for name in ("tail", "head", "rest")]
    )
    boundary = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("head")))
    token_delta = F.coalesce(
        "rest", F.try_element_at("tail", boundary) - F.try_element_at("head", boundary)
    )
    by_document = overlaps_df.withColumn("gained", token_delta).groupBy(
        "row", "doc_id", "n_bytes"
    )
    return by_document.agg(
        F.sum("gained").alias("n_tokens"),
        F.every(F.isnotnull("gained")).alias("is_aligned"),
    )


def _split_into_chunks(
    step: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, text in enumerate(map(pa.StringScalar.as_py, batch["text"])):
            chunks = [
                text[start : start + step + overlap]
                for start in range(0, max(len(text) - overlap, 1), step)
            ]
            chunk_ids = np.arange(len(chunks))
            passthrough = {
                name: batch[name].take(np.full(len(chunks), index))
                for name in ("row", "doc_id", "n_bytes")
            }
            yield pa.record_batch(
                {
                    **passthrough,
                    "chunk": chunk_ids,
                    "is_last": chunk_ids == chunk_ids[-1],
                    "text": chunks,
                }
            )


def _encode_chunks(
    vocabulary: Callable[[], Vocabulary],
    step: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's token count and the stable boundaries in its overlaps with the previous and next chunks."""
    tokenizer = vocabulary()
    map_type = pa.map_(pa.int64(), pa.int64())
    for batch in batches:
        counts, heads, tails = [], [], []
        for text in map(pa.StringScalar.as_py, batch["text"]):
            starts = tokenizer.token_starts(text)
            counts.append(len(starts))
            heads.append(_stable_boundaries(tokenizer, text, starts, 0, overlap))
            tails.append(_stable_boundaries(tokenizer, text, starts, step, overlap))
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        boundary_cols = {
            "head": pa.array(heads, map_type),
            "tail": pa.array(tails, map_type),
        }
        yield pa.record_batch(
            {**passthrough, "n_tokens": pa.array(counts, pa.int64()), **boundary_cols}
        )


def _stable_boundaries(
    tokenizer: Vocabulary, text: str, starts: np.ndarray, offset: int, width: int
) -> list[tuple[int, int]]:
    """Return (position in overlap, preceding token count) for each stable boundary strictly inside an overlap."""
    positions = np.unique(
        starts[(starts > offset) & (starts < min(offset + width, len(text)))]
    )
    candidates = zip(positions.tolist(), np.searchsorted(starts, positions).tolist())
    return [
        (pos - offset, n_before)
        for pos, n_before in candidates
        if tokenizer.is_stable(text[pos - 1], text[pos])
    ]
