from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelspark.crosscheck import build_sql_query
from panelspark.llm.corpus import (
    LABELS_SCHEMA,
    sample_labelled_documents,
    read_documents,
    read_labels,
)
from panelspark.llm.decision_list import Condition, DecisionList, learn_decision_list
from panelspark.llm.quality_rules import apply_quality_rules, learn_quality_rules
from panelspark.llm.queries import quality_rule_report
from panelspark.sources.literals import create_small_df
from tests.llm.corpora import (
    with_conflicting_columns,
    create_docs_df,
    make_edge_case_rows,
    read_texts,
    words,
)
from tests.support import assert_same_rows


def reference_counts(rows: list[tuple]) -> tuple[list[str], list[tuple]]:
    ids, texts = zip(*rows)
    with duckdb.connect() as conn:
        conn.register(
            "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
        )
        result = conn.sql(build_sql_query("text_counts"))
        return result.columns, [
            (ids[index], *counts) for index, *counts in result.fetchall()
        ]


def test_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in ("a", "b", "c", "noise")}
    is_bad = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)
    rules = learn_decision_list(
        features, is_bad ^ (rng.random(3000) < 0.02), min_support=20
    ).rules
    actual = [
        {(name, is_above, round(threshold, 1)) for name, is_above, threshold in rule}
        for rule in rules
    ]
    assert actual == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]


def test_constant_features_produce_no_rules():
    for is_bad in ([], [True] * 9, [False] * 9, [True, False] * 9):
        assert (
            learn_decision_list({"a": np.ones(len(is_bad))}, np.array(is_bad, bool))
            == DecisionList()
        )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 1.5), Condition("id", False, 2)),
            (Condition("id", True, 0),),
        )
    )
    reasons = spark.range(4).select("id", rules.rejected_by({"id": F.col("id")}))
    assert_same_rows(
        reasons, [(0, None), (1, "id > 0"), (2, "id > 1.5 AND id <= 2"), (3, "id > 0")]
    )


def test_sample_corpus_counts_match_reference(spark, sample_dir):
    columns, expected = reference_counts(list(read_texts(sample_dir).items()))
    report = quality_rule_report(spark, sample_dir)
    assert_same_rows(report.select(columns), expected)
    assert report.filter("base_failed AND kept").isEmpty()


def test_learned_rules_generalize_to_unseen_documents(spark, labelled_dir):
    docs = read_documents(spark, labelled_dir)
    labels = read_labels(spark, labelled_dir)
    rules = learn_quality_rules(docs, labels.filter("doc_id < 300"), max_examples=200)
    result_df = (
        apply_quality_rules(docs, rules).join(labels, "doc_id").filter("doc_id >= 300")
    )
    assert_same_rows(
        result_df.select("quality", "base_failed", "kept").distinct(),
        [(0, False, False), (1, False, True)],
    )


def test_handles_edge_case_rows_and_base_rule_boundaries(spark, odd_docs):
    rng = Random(0)
    repeated_words = words(rng, 25) * 2
    boundary_cases = [
        words(rng, 49),
        words(rng, 50),
        repeated_words + words(rng, 49),
        repeated_words + words(rng, 50),
    ]
    noise = [
        "".join(rng.choices(["a ", "b ", "A\n", "\n", "a\r\n", "<é>\t"], k=size))
        for size in range(60)
    ]
    rows = list(enumerate([*map(" ".join, boundary_cases), *noise], start=100))
    result_df = apply_quality_rules(
        odd_docs.union(with_conflicting_columns(create_docs_df(spark, rows))),
        DecisionList(),
    )
    columns, expected = reference_counts(make_edge_case_rows() + rows)
    assert_same_rows(
        result_df.select(*columns, "kept"), [(*row, not row[-1]) for row in expected]
    )
    assert [
        row[-1] for row in sorted(row for row in expected if row[0] in range(100, 104))
    ] == [True, False] * 2


def test_samples_only_existing_documents_with_unambiguous_labels(spark, odd_docs):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, None),
        (5, 0, 0),
        (5, 1, 0),
        (6, None, 0),
        (None, 1, 0),
        (77, 1, 0),
    ]
    examples = sample_labelled_documents(
        odd_docs, create_small_df(spark, labels, LABELS_SCHEMA), "quality", 2
    )
    assert_same_rows(
        examples.select("label", "text"), [(0, ""), (1, dict(make_edge_case_rows())[1])]
    )


def test_handles_empty_input(spark, no_docs):
    assert (
        apply_quality_rules(
            no_docs,
            learn_quality_rules(no_docs, create_small_df(spark, [], LABELS_SCHEMA)),
        ).collect()
        == []
    )
