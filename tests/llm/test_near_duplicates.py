from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm import near_duplicates
from panelspark.llm.minhash import CirculantSigner, MinHash, Shingles
from panelspark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from panelspark.llm.queries import near_duplicate_report
from panelspark.operators.skew import HOT_GROUP_ROWS
from panelspark.session import overridden
from tests.llm import plain
from tests.llm.corpora import (
    mutate_text,
    create_docs_df,
    make_edge_case_rows,
    read_texts,
    words,
)
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abAÉé \n\x0b\x1c ", max_size=14), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingles_match_reference(texts, width):
    shingles = Shingles(pa.array(texts), width)
    expected = [plain.shingles(text, width) for text in texts]
    for encoded in (shingles.ids(), shingles.hashes()):
        sets = list(map(set, shingles.per_text(encoded)))
        assert [len(a & b) for a in sets for b in sets] == [
            len(a & b) for a in expected for b in expected
        ]
    assert shingles.sizes.tolist() == list(map(len, expected))


def test_signature_coordinates_are_circular_shifts_of_one_permutation():
    signer = CirculantSigner(length=4, universe=16, seed=0)
    singleton_signatures = np.array(
        [signer.sign(np.array([member], np.uint64)) for member in range(16)]
    )
    assert all(
        sorted(coordinate) == list(range(16)) for coordinate in singleton_signatures.T
    )
    assert {tuple(row[1:]) for row in singleton_signatures} == {
        tuple(row[:-1]) for row in singleton_signatures
    }
    assert (
        signer.sign(np.array([3, 7, 12], np.uint64))
        == singleton_signatures[[3, 7, 12]].min(axis=0)
    ).all()


def test_coordinate_and_band_collision_rates_match_jaccard_similarity():
    signer = CirculantSigner(512, 1 << 20, seed=0)
    rng = np.random.default_rng(0)
    hash_sets = rng.integers(1 << 63, size=(300, 200), dtype=np.uint64)
    collisions = np.array(
        [signer.sign(hashes[:180]) == signer.sign(hashes[20:]) for hashes in hash_sets]
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions.reshape(-1, 8).all(axis=1).mean() == pytest.approx(
        0.8**8, abs=0.01
    )


def test_sample_corpus_matches_all_pairs_reference(spark, sample_dir):
    assert_same_rows(
        near_duplicate_report(spark, sample_dir),
        plain.find_near_duplicate_groups(read_texts(sample_dir), 2),
    )


def test_clusters_spanning_multiple_blocks_stay_connected(spark):
    rng = Random(2)
    base = " ".join(words(rng, 100))
    chain = [" ".join(words(rng, 100))]
    boundary_words = words(rng, 12)
    for _ in range(40):
        chain.append(mutate_text(rng, chain[-1], 4))
    variants = [
        mutate_text(rng, base, rng.choice([1, 1, 2, 4, 5, 6, 8])) for _ in range(250)
    ]
    indirect_variants = [mutate_text(rng, text, 4) for text in variants[:40]]
    at_and_below_threshold = [
        " ".join(boundary_words[:10]),
        " ".join(boundary_words[1:11]).upper(),
        " ".join(boundary_words[3:]),
    ]
    texts = [
        *variants,
        *indirect_variants,
        *chain,
        *at_and_below_threshold,
        *[base] * 30,
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    with overridden(spark, {HOT_GROUP_ROWS: "150"}):
        groups = near_duplicate_groups(
            create_docs_df(spark, texts.items()),
            MinHash(shingle_words=2),
            block_texts=8,
        )
    assert_same_rows(groups, plain.find_near_duplicate_groups(texts, 2))


def test_templated_pages_avoid_pairwise_block_comparison(spark, monkeypatch):
    rng = Random(3)
    link_blocks = near_duplicates._link_blocks
    row_counts = []
    template = words(rng, 80)
    texts = {doc_id: " ".join(template + words(rng, 12)) for doc_id in range(400)}
    texts |= {1000 + doc_id: mutate_text(rng, texts[doc_id], 1) for doc_id in range(5)}

    def spy_link_blocks(df, minhash):
        row_counts.append(df.count())
        return link_blocks(df, minhash)

    monkeypatch.setattr(near_duplicates, "_link_blocks", spy_link_blocks)
    groups = near_duplicate_groups(create_docs_df(spark, texts.items()), block_texts=16)
    assert_same_rows(groups, plain.find_near_duplicate_groups(texts, 5))
    assert row_counts[0] < 10 * len(texts) and row_counts[1] < 50


@pytest.mark.parametrize("near_copies", [0, 2])
def test_exact_duplicates_add_no_edges(spark, monkeypatch, near_copies):
    rng = Random(4)
    components = near_duplicates._components
    edge_counts = []
    frequent_text, rare_text, unique_text = (
        " ".join(words(rng, 100)) for _ in range(3)
    )
    variants = [mutate_text(rng, frequent_text, 1) for _ in range(near_copies)]
    texts = dict(
        enumerate(
            [*variants, unique_text, *[frequent_text, ""] * 150, rare_text, rare_text]
        )
    )
    monkeypatch.setattr(
        near_duplicates,
        "_components",
        lambda edges: edge_counts.append(edges.count()) or components(edges),
    )
    with overridden(spark, {HOT_GROUP_ROWS: "100"}):
        groups = near_duplicate_groups(create_docs_df(spark, texts.items()))
    assert_same_rows(groups, plain.find_near_duplicate_groups(texts, 5))
    assert sum(edge_counts) == near_copies


def test_handles_edge_case_rows(odd_docs):
    ids, texts = zip(*make_edge_case_rows())
    groups = plain.find_near_duplicate_groups(dict(enumerate(texts)), 5)
    expected = [
        (ids[index], size, ids[root_index], is_canonical)
        for index, size, root_index, is_canonical in groups
    ]
    assert_same_rows(near_duplicate_groups(odd_docs), expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [
            (ids[index], texts[index])
            for index, *_, is_canonical in groups
            if is_canonical
        ],
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
