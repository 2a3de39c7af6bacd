import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from panelspark.llm.packing import tokenize_into_pieces, pack_pieces, build_sequences
from panelspark.llm.queries import packing_plan
from panelspark.llm.recipe import build_training_pieces
from panelspark.llm.vocabularies import open_vocabulary
from panelspark.session import overridden
from tests.llm import plain
from tests.llm.corpora import create_docs_df, make_edge_case_rows, read_texts
from tests.llm.tokens import (
    BYTES,
    assert_valid_packing,
    needs_tokenizers,
    reference_chunks,
)
from tests.support import assert_same_rows

pytestmark = needs_tokenizers


def get_bin_loads(patterns) -> list[int]:
    return sorted(pattern.filled for pattern in patterns for _ in range(pattern.bins))


def items(patterns) -> Counter:
    return sum(
        (pattern.content for pattern in patterns for _ in range(pattern.bins)),
        Counter(),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(3, 24), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = reduce_by_dominance(Counter(lengths), 24)
    assert items(fixed_bins) + remaining == Counter(lengths) and all(
        load <= 24 for load in get_bin_loads(fixed_bins)
    )
    assert len(get_bin_loads(fixed_bins)) + plain.min_bin_count(
        list(remaining.elements()), 24
    ) == plain.min_bin_count(lengths, 24)


def test_dominance_reduction_can_use_fewer_bins_than_best_fit():
    histogram = Counter([53, 45, 44, 38, 32, 28, 27, 22])
    assert [
        len(get_bin_loads(pack(histogram, 100)))
        for pack in (plan_bins, best_fit_decreasing)
    ] == [3, 4]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_histogram_best_fit_matches_per_item_reference(lengths):
    patterns = best_fit_decreasing(Counter(lengths), 16)
    assert get_bin_loads(patterns) == plain.best_fit_loads(lengths, 16) and items(
        patterns
    ) == Counter(lengths)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    assert (
        len(plan_bins({length: 10**12 // length for length in range(1, 257)}, 256))
        <= 3 * 256
    )


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_bins({9: 1}, 8)


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    packed = packing_plan(spark, sample_dir).collect()
    expected = reference_chunks(read_texts(sample_dir).items())
    assert_same_rows(
        [row[:5] for row in packed],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        assert_valid_packing(packed) <= 1.005 * sum(row.length for row in packed) / 1024
    )


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    packed_df = pack_pieces(build_training_pieces(odd_docs))
    rows = packed_df.collect()
    sequences = dict(build_sequences(packed_df).select("sequence_id", "ids").collect())
    assert assert_valid_packing(rows) == len(sequences)
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert_same_rows(unpacked, reference_chunks(make_edge_case_rows()))


def test_packing_of_ties_and_exact_multiples_is_independent_of_partitioning(spark):
    rows = [(doc_id, " a" * (doc_id % 18)) for doc_id in range(200)]

    def run_packing(num_partitions: int) -> list:
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            pieces = tokenize_into_pieces(
                create_docs_df(spark, rows, num_partitions),
                open_vocabulary(BYTES),
                2,
                capacity=8,
            )
            return sorted(pack_pieces(pieces, capacity=8).collect())

    packed = run_packing(1)
    assert packed == run_packing(5) and assert_valid_packing(packed, 8)
    assert_same_rows([row[:5] for row in packed], reference_chunks(rows, 8))


def test_handles_empty_input(no_docs):
    assert pack_pieces(build_training_pieces(no_docs)).collect() == []
