import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.queries import repeated_span_report
from panelspark.llm.repeated_spans import remove_repeated_spans
from panelspark.llm.suffix_buckets import sample_buckets
from panelspark.llm.suffixes import Runs, TextBuffer, multikey_quicksort
from tests.llm import plain
from tests.llm.corpora import (
    mutate_text,
    create_docs_df,
    make_edge_case_rows,
    generate_prose,
    read_texts,
)
from tests.support import assert_same_rows


def assert_matches_reference(result_df, rows: list[tuple], length: int) -> None:
    ids, texts = zip(*rows)
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *expected)
            for doc_id, expected in zip(ids, plain.remove_repeats(texts, length))
        ],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 7]), max_size=6).map(
            b"".join
        ),
        max_size=40,
    )
)
def test_multikey_quicksort_orders_and_groups_strings(strings):
    buffer = TextBuffer(pa.array(strings, pa.binary()))
    order, ranks = multikey_quicksort(
        buffer, buffer.bounds[:-1], np.diff(buffer.bounds), np.zeros(len(strings), int)
    )
    assert [strings[index] for index in order] == sorted(strings)
    assert ranks.tolist() == [
        sorted(set(strings)).index(string) + 1 for string in sorted(strings)
    ]


def test_runs_cover_each_window_once_and_equal_windows_share_anchor_offset():
    random = Random(0)
    passage = generate_prose(random, 150)
    texts = [
        "",
        passage,
        "short",
        "ab" * 300,
        "x" * 100,
        generate_prose(random, 9) + passage,
    ]
    suffixes = Runs.of_documents(np.arange(len(texts)), pa.array(texts), 100).singles()
    windows = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 99)
    ]
    assert list(zip(suffixes.row, suffixes.position)) == windows
    assert len(set(zip(suffixes.contents(), suffixes.anchor - suffixes.start))) == len(
        set(suffixes.contents())
    )


def test_hot_window_is_distributed_across_buckets(spark):
    texts_df = create_docs_df(spark, enumerate(["y" * 100] * 4000)).selectExpr(
        "doc_id AS row", "binary(text) AS text"
    )
    buckets = sample_buckets(texts_df, 100, bucket_suffixes=256)
    duplicates = Runs.of_documents(np.arange(4000), pa.array(["y" * 100] * 4000), 100)
    assert (
        buckets.is_crowded(duplicates).all()
        and np.bincount(buckets.of_singles(duplicates)).max() < 2 * 256
    )


@pytest.mark.parametrize(
    ("length", "max_splitters"), [(100, 500), (100, 4), (13, 500), (1, 500)]
)
def test_matches_reference_with_small_buckets(
    spark, monkeypatch, length, max_splitters
):
    monkeypatch.setattr("panelspark.llm.suffix_buckets._MAX_SPLITTERS", max_splitters)
    random = Random(length)
    hot_text = generate_prose(random, 2)
    base_text = generate_prose(random, 8, "aébü")
    texts = [
        generate_prose(random, 1)
        + hot_text[random.randrange(60) :]
        + generate_prose(random, 1)
        for _ in range(120)
    ]
    texts += [mutate_text(random, base_text, num_edits) for num_edits in range(8)] + [
        hot_text
    ] * 40
    texts += ["".join(random.choices("ab", k=400)) for _ in range(8)] + [
        "abc" * 90,
        "\x00" * 101,
    ]
    texts += [f"<{base_text[:size]}>" for size in range(60, 75)] + [
        base_text[:50],
        base_text[50:100],
    ]
    rows = list(enumerate(random.sample(texts, len(texts)), start=-20))
    assert_matches_reference(
        remove_repeated_spans(create_docs_df(spark, rows), length, bucket_suffixes=512),
        rows,
        length,
    )


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = read_texts(sample_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), plain.remove_repeats(list(texts.values()), 100)
        )
    ]
    assert_same_rows(repeated_span_report(spark, sample_dir), expected)


@pytest.mark.usefixtures("tiny_tasks")
def test_edge_case_rows(odd_docs):
    assert_matches_reference(
        remove_repeated_spans(odd_docs), make_edge_case_rows(), 100
    )


def test_empty_input(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
