"""Reference tokenization using the upstream libraries, and assertions for sequence packing invariants."""

import os
import struct
from functools import cache
from itertools import accumulate, groupby

import pytest
import sentencepiece
import tokenizers

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@cache
def library(file: str):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    if file == PIECES:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_chunks(rows, capacity: int = 1024) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = [*library(BYTES)(text or ""), 2]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    end - len(chunk),
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return chunks


def assert_valid_packing(packed_rows: list, capacity: int = 1024) -> int:
    """Assert that sequence IDs and offsets are contiguous and no sequence exceeds capacity; return the sequence count."""
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        sequence_id: list(rows)
        for sequence_id, rows in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    for rows in sequences.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)
