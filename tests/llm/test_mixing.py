from collections import Counter
from random import Random

import numpy as np
import pytest

from panelspark.llm.corpus import read_documents, read_labels
from panelspark.llm.domains import fit_domain_model
from panelspark.llm.mixing import mix_domains, compute_mixing_rates
from panelspark.llm.queries import mixing_plan
from panelspark.llm.recipe import LANGUAGE_WEIGHTS, fit_language_classifier
from tests.llm.corpora import ALPHABETS, create_docs_df, make_edge_case_rows, words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark, labelled_dir):
    return read_documents(spark, labelled_dir).filter("doc_id % 5 > 0")


@pytest.fixture(scope="module")
def model(spark, labelled_dir, docs):
    return fit_language_classifier(
        docs, read_labels(spark, labelled_dir).filter("doc_id < 300")
    )


def expected_tokens(rows: list) -> dict[str, float]:
    return {
        name: sum(row.n_tokens * row.rate * row.membership[name] for row in rows)
        for name in rows[0].membership
    }


def test_sample_corpus_mix_matches_true_languages_and_target_weights(spark, sample_dir):
    rows = (
        mixing_plan(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [max(row.membership, key=row.membership.get) == row.lang for row in rows]
        )
        > 0.95
    )
    total_tokens = sum(row.n_tokens for row in rows)
    for lang, weight in LANGUAGE_WEIGHTS.items():
        assert expected_tokens(rows)[lang] == pytest.approx(
            weight * total_tokens, rel=1e-4
        )
        lang_tokens = sum(row.n_tokens * row.rate for row in rows if row.lang == lang)
        assert lang_tokens == pytest.approx(weight * total_tokens, rel=0.05)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies for row in rows) == pytest.approx(
        sum(row.rate for row in rows), rel=0.04
    )


def test_soft_memberships_with_infeasible_targets_yield_least_squares_solution(
    spark, model
):
    rng = Random(0)
    english = ALPHABETS["en"]
    german = ALPHABETS["de"]
    bilingual = [
        words(rng, 3, english, 2) + words(rng, size % 6, german, 2)
        for size in range(60)
    ]
    bilingual_df = create_docs_df(spark, enumerate(map(" ".join, bilingual)))
    rows = compute_mixing_rates(
        bilingual_df, model, {"en": 1, "de": 4}, total_tokens=400, max_rate=1.5
    ).collect()
    memberships = np.array(
        [[row.membership[name] for name in ALPHABETS] for row in rows]
    )
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    assert (
        memberships.max(axis=1) < 0.9
    ).any() and 0 <= rates.min() < rates.max() == 1.5
    # At the optimum, a projected gradient step leaves the rates unchanged.
    gradient = memberships @ (
        ((tokens * rates) @ memberships - [80, 320, 0, 0]) / (tokens @ memberships)
    )
    assert np.clip(rates - gradient, 0, 1.5) == pytest.approx(rates, abs=1e-3)


def test_largest_mix_without_upsampling_uses_all_of_limiting_domain(
    docs, model, capsys
):
    weights = {"en": 1, "es": 1, "absent": 5}
    rows = compute_mixing_rates(docs, model, weights).join(docs, "doc_id").collect()
    spanish_tokens = sum(row.n_tokens for row in rows if row.lang == "es")
    assert expected_tokens(rows) == pytest.approx(
        {"en": spanish_tokens, "es": spanish_tokens, "de": 0, "fr": 0}, abs=1
    )
    mixed_df = mix_domains(docs.repartition(5), model, weights)
    assert_same_rows(
        mixed_df.select("doc_id"), [(row.doc_id,) for row in rows if row.copies]
    )
    model.posteriors(docs, "doc_id").explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_rows(odd_docs, model):
    rows = compute_mixing_rates(odd_docs, model, LANGUAGE_WEIGHTS, max_rate=3).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(
        0 <= row.rate <= 3 and sum(row.membership.values()) == pytest.approx(1)
        for row in rows
    )
    (blank_result,) = {
        (row.n_tokens, row.rate, *row.membership.values())
        for row in rows
        if row.doc_id in (2, 3, 4, 8)
    }
    assert blank_result[0] == 0 and sorted(blank_result[2:]) == pytest.approx(
        sorted(np.exp(list(model.priors.values())))
    )


def test_sampling_rate_is_uniform_without_labels(odd_docs, no_docs):
    untrained_model = fit_domain_model(
        no_docs, no_docs.selectExpr("doc_id", "text AS domain")
    )
    token_count = sum(
        len((text or "").encode().split()) for _, text in make_edge_case_rows()
    )
    upsampled_df = mix_domains(
        odd_docs,
        untrained_model,
        LANGUAGE_WEIGHTS,
        total_tokens=2 * token_count,
        max_rate=5,
    )
    assert upsampled_df.dtypes == odd_docs.dtypes
    assert_same_rows(upsampled_df.select("doc_id", "text"), make_edge_case_rows() * 2)


def test_handles_empty_input(no_docs, model):
    assert compute_mixing_rates(no_docs, model, LANGUAGE_WEIGHTS).collect() == []
