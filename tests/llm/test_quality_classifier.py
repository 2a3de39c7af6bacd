from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm.chain_crf import ChainCrf
from panelspark.llm.corpus import LABELS_SCHEMA, read_documents, read_labels
from panelspark.llm.quality_classifier import (
    fit_quality_model,
    is_held_out,
    filter_by_quality,
    score_quality,
)
from panelspark.llm.queries import quality_score_report
from panelspark.llm.recipe import fit_line_classifier
from panelspark.sources.literals import create_small_df
from tests.llm.corpora import (
    create_docs_df,
    generate_junk,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(spark, labelled_dir):
    return fit_line_classifier(
        read_documents(spark, labelled_dir), read_labels(spark, labelled_dir)
    )


def enumerate_labellings(
    crf: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    states = np.array(list(product([0, 1], repeat=len(features))))
    scores = states @ (features @ crf.weights + crf.bias) + crf.coupling * (
        np.diff(states) == 0
    ).sum(axis=1)
    return states, np.exp(scores) / np.exp(scores).sum()


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 4.0])
def test_marginals_match_brute_force_enumeration(coupling):
    crf = ChainCrf((1.5, -2.0), 0.3, coupling)
    lengths = [3, 1, 9, 2, 8]
    chains = [
        np.random.default_rng(length).normal(size=(length, 2)) for length in lengths
    ]
    expected = [
        probs @ states
        for states, probs in (enumerate_labellings(crf, chain) for chain in chains)
    ]
    actual = crf.marginals(
        np.vstack(chains), np.repeat(np.arange(len(lengths)), lengths)
    )
    assert actual == pytest.approx(np.concatenate(expected))


def test_fit_recovers_true_crf_parameters():
    crf = ChainCrf((1.0, -0.5), -0.2, 1.2)
    rng = np.random.default_rng(0)
    chains = rng.normal(0.5, size=(2500, 5, 2))
    sampled_labels = [
        rng.choice(states, p=probs)
        for states, probs in (enumerate_labellings(crf, chain) for chain in chains)
    ]
    fitted = ChainCrf.fit(
        chains.reshape(-1, 2),
        np.arange(2500).repeat(5),
        np.concatenate(sampled_labels) == 1,
    )
    assert (*fitted.weights, fitted.bias, fitted.coupling) == pytest.approx(
        (1.0, -0.5, -0.2, 1.2), abs=0.08
    )


def test_marginals_are_numerically_stable_for_long_chain_with_extreme_features():
    features = np.resize([900.0, -900.0], (100_000, 1))
    marginals = ChainCrf((1.0,), 0.0, 9.0).marginals(
        features, np.zeros(len(features), int)
    )
    assert np.allclose(marginals, features[:, 0] > 0)


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    held_out_df = (
        quality_score_report(spark, sample_dir)
        .filter("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    confusion = Counter((row.quality, row.predicted) for row in held_out_df.collect())
    assert confusion[1, 1] >= 40 * confusion[1, 0] and confusion[0, 0] >= 9 * max(
        confusion[0, 1], 1
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, labelled_dir, model
):
    labels = read_labels(spark, labelled_dir)
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(is_held_out().cast("int"))
    )
    assert (
        fit_line_classifier(
            read_documents(spark, labelled_dir).repartition(5), flipped_labels
        )
        == model
    )


def test_oversized_example_does_not_exclude_later_examples(spark, labelled_dir):
    docs = read_documents(spark, labelled_dir)
    labels = read_labels(spark, labelled_dir)
    second_id = labels.sort(F.xxhash64("doc_id")).take(2)[1].doc_id
    oversized_df = docs.withColumn(
        "text",
        F.when(docs.doc_id == second_id, "A line.\n" * 9_998).otherwise(docs.text),
    )
    expected_model = fit_quality_model(
        docs.filter(docs.doc_id != second_id), labels, max_lines=10_000
    )
    assert fit_quality_model(oversized_df, labels, max_lines=10_000) == expected_model


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = Random(5)
    prose = generate_prose(rng, 8, longest=3)
    junk = generate_junk(rng, 8)
    row = score_quality(create_docs_df(spark, [(1, f"{prose}\n{junk}")]), model).first()
    assert [round(prob) for prob in row.line_scores] == [1] * 8 + [0] * 8
    assert row.score == pytest.approx(len(prose) / len(prose + junk), abs=0.03)


def test_handles_edge_case_rows(odd_docs, model):
    scored = score_quality(odd_docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(
        make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and len(row.line_scores) == (row.text or "").count("\n") + 1
        for row in scored
    )
    assert len({round(row.score, 12) for row in scored if not row.text}) == 1
    filtered_df = filter_by_quality(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [(row.doc_id, row.text) for row in scored if row.score >= 0.7],
    )


def test_keeps_all_documents_without_labels(spark, odd_docs, no_docs):
    untrained_model = fit_quality_model(
        no_docs, create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert filter_by_quality(odd_docs, untrained_model).count() == len(
        make_edge_case_rows()
    )
    assert score_quality(no_docs, untrained_model).collect() == []
