import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from panelspark.llm.fingerprints import SAMPLES, fingerprints, estimate_similarity
from panelspark.sinks.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import create_docs_df, make_edge_case_rows, words


def weights(text: str) -> Counter:
    return Counter(
        {word: 1 + math.log(count) for word, count in Counter(text.split()).items()}
    )


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rng, pairs = Random(0), []
    for index in range(300):
        # In every second pair, the texts share a vocabulary and differ only in term frequency.
        vocab = words(rng, 30)
        doc_vocabs = [
            vocab if index % 2 else rng.sample(vocab, rng.randint(8, 30))
            for _ in range(2)
        ]
        pairs.append(
            [
                " ".join(
                    word for word in doc_vocab for _ in range(rng.choice([1, 2, 60]))
                )
                for doc_vocab in doc_vocabs
            ]
        )
    fingerprints_df = materialize(
        fingerprints(
            create_docs_df(spark, enumerate(text for pair in pairs for text in pair))
        )
    )
    grouped_df = fingerprints_df.groupBy(
        (fingerprints_df.doc_id / 2).cast("int").alias("pair")
    ).agg({"fingerprint": "collect_list"})
    pairs_df = grouped_df.toDF("pair", "both").selectExpr(
        "pair", "both[0] AS one", "both[1] AS other"
    )
    estimated = np.array(
        [
            similarity
            for _, similarity in sorted(
                pairs_df.select("pair", estimate_similarity("one", "other")).collect()
            )
        ]
    )

    exact = np.array([plain.weighted_jaccard(*map(weights, pair)) for pair in pairs])
    z_scores = (estimated - exact) / np.sqrt(exact * (1 - exact) / SAMPLES)
    assert abs(z_scores[::2].mean()) < 0.25 and abs(z_scores[1::2].mean()) < 0.25
    assert z_scores.std() == pytest.approx(1, abs=0.15)


def test_edge_case_fingerprints_depend_only_on_text(odd_docs, capsys):
    result_df = fingerprints(odd_docs)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {len(row.fingerprint) for row in rows} == {8 * SAMPLES}
    by_id = {
        doc_id: {row.fingerprint for row in rows if row.doc_id == doc_id}
        for doc_id, _ in make_edge_case_rows()
    }
    assert (
        by_id[1] == by_id[5] != by_id[2] == by_id[3] == by_id[4] == by_id[8] != by_id[6]
    )
    assert (len(by_id[1]), len(by_id[7]), len(by_id[None])) == (1, 2, 1)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_input(no_docs):
    assert fingerprints(no_docs).collect() == []
