"""Pack tokenized documents into as few training sequences as possible, splitting only those too long for one.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of piece lengths, a packing plan
is built from it, and each piece is joined to its slot by its length and its index among pieces of that length.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    buffer_to_strings,
)
from panelspark.llm.bin_packing import Pattern, plan_bins
from panelspark.llm.corpus import with_row_key, sanitize_text
from panelspark.llm.numbering import with_group_index
from panelspark.llm.vocabularies import Vocabulary
from panelspark.sinks.scratch import materialize
from panelspark.sources.literals import create_small_df

CAPACITY = 1024

_ID_TYPE = np.dtype("<u4")
# Larger batches have a higher share of repeated words, which are almost free to encode.
_ENCODE_BATCH_BYTES = 16 << 20
_SLOTS_SCHEMA = "length bigint, first_place bigint, end_place bigint, copies bigint, first_sequence bigint, begin bigint"


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Callable[[], Vocabulary],
    end_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Return one row per piece: the unique document key `row`, `doc_id`, the `piece` index, `start`, `length`, and the
    token `ids` as little-endian uint32 values. Only a document's first piece can be shorter than `capacity`. A null
    or empty text yields just `end_id`. Rows with null or duplicate ids are treated like any other document. Other
    columns are ignored.
    """
    texts = with_row_key(docs.select("doc_id", "text")).select(
        "row", "doc.doc_id", sanitize_text("doc.text").alias("text")
    )
    schema = (
        "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(
        partial(_tokenize_and_split, vocabulary, end_id, capacity), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and gapless, and drop `row`.

    Pieces of equal length are assigned to slots in an order that depends only on `row` and `piece`, so the result
    is the same on any cluster. Other columns are passed through. Empty input produces empty output.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("row", "sequence_id", "offset")
    ]
    materialized = materialize(
        pieces.select(
            "row", "piece", "length", F.struct(*passthrough_cols).alias("carried")
        )
    )
    # The histogram has at most `capacity` rows and is the only data needed to plan the slots.
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    slots = create_small_df(
        pieces.sparkSession, _iter_slots(plan_bins(histogram, capacity)), _SLOTS_SCHEMA
    )
    joined = with_group_index(materialized, "length", "row", "piece").join(
        F.broadcast(slots), "length"
    )
    return joined.filter("first_place <= place AND place < end_place").selectExpr(
        "carried.*",
        "first_sequence + (place - first_place) DIV copies AS sequence_id",
        "begin + (place - first_place) % copies * length AS offset",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token `ids` per `sequence_id`, keeping the pieces' `doc_ids` and `offsets` for attention masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concat_ids_sql = (
        "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_sql,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of piece indices to its starting sequence and offset."""
    assigned, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.content.items():
            yield length, assigned[length], assigned[
                length
            ] + count * pattern.bins, count, first_sequence, offset
            assigned[length] += count * pattern.bins
            offset += count * length
        first_sequence += pattern.bins


def _tokenize_and_split(
    vocabulary: Callable[[], Vocabulary],
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = vocabulary()
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _ENCODE_BATCH_BYTES)
    ):
        encoded = tokenizer.encode(docs["text"])
        n_tokens = pc.list_value_length(encoded).to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(n_tokens), end_id
        ).astype(_ID_TYPE, copy=False)
        n_pieces = n_tokens // capacity + 1
        first_length = n_tokens % capacity + 1
        doc_index = np.repeat(np.arange(len(docs)), n_pieces)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        length = np.where(piece_index == 0, first_length[doc_index], capacity)
        yield pa.record_batch(
            {
                "row": docs["row"].take(doc_index),
                "doc_id": docs["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": first_length[doc_index] + piece_index * capacity - length,
                "length": length,
                "ids": buffer_to_strings(
                    ids, sizes_to_offsets(length) * _ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
