from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.queries import token_count_report
from panelspark.llm.token_counts import count_tokens
from panelspark.llm.vocabularies import open_vocabulary
from tests.llm.corpora import (
    with_conflicting_columns,
    create_docs_df,
    make_edge_case_rows,
    read_texts,
)
from tests.llm.tokens import BYTES, PIECES, library, needs_tokenizers
from tests.support import assert_same_rows

pytestmark = needs_tokenizers

TOKENIZER_FILES = [PIECES, BYTES, "word_bpe_49k.json"]
FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x7f",
        "\x85",
        " ",
        " ",
        "　",
        "▁",
    ],
    *[
        "the",
        "tion",
        "a",
        "É",
        "é",
        "'s",
        "'",
        ".",
        "12",
        "日本",
        "🙂",
        "𐍈",
        "<s>",
        "<|endoftext|>",
    ],
]


@cache
def loaded(file: str):
    return open_vocabulary(file)()


def reference_counts(rows, file: str) -> list[tuple]:
    return [
        (doc_id, len((text or "").encode()), len(library(file)(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(file, texts):
    assert loaded(file).encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(library(file), texts)
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_chunked_counts_match_unchunked_counts_on_edge_case_rows(spark, odd_docs, file):
    random = Random(3)
    texts = ["".join(random.choices(FRAGMENTS, k=400)) for _ in range(40)]
    # Overlaps within these repeated characters have no stable token boundary, so they must be widened.
    texts += ["words before " * 9 + "a" * 90 + " and after" * 90, " " * 700]
    rows = list(enumerate(texts, start=100))
    docs_df = odd_docs.filter("coalesce(length(text), 0) < 10000").union(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    counts_df = count_tokens(
        docs_df, open_vocabulary(file), chunk_chars=40, overlap_chars=24
    )
    assert_same_rows(
        counts_df,
        reference_counts(
            [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000] + rows,
            file,
        ),
    )


def test_long_texts_with_default_chunk_size(odd_docs):
    assert_same_rows(
        count_tokens(odd_docs, open_vocabulary(PIECES)),
        reference_counts(make_edge_case_rows(), PIECES),
    )


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = [
        (*row, row[-1] > 4096)
        for row in reference_counts(read_texts(sample_dir).items(), PIECES)
    ]
    assert_same_rows(token_count_report(spark, sample_dir), expected)


def test_empty_input(no_docs):
    assert count_tokens(no_docs, open_vocabulary(PIECES)).collect() == []


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        open_vocabulary("ranks.txt")
