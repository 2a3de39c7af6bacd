from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelspark.llm.corpus import read_documents
from panelspark.llm.recipe import LANGUAGE_WEIGHTS
from panelspark.sinks.scratch import materialize, get_scratch_root
from tests.llm.corpora import (
    with_conflicting_columns,
    mutate_text,
    generate_labelled_corpus,
    make_edge_case_rows,
    write_corpus,
)
from tests.llm.tokens import assert_valid_packing, needs_tokenizers, reference_chunks
from tests.stops import stopped_at
from tests.support import assert_same_rows

pytestmark = needs_tokenizers


def run_stages(spark, docs, corpus_dir: str) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes, name
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    (docs, labels), rng = generate_labelled_corpus(1000), Random(0)
    # Dummy token, not a real credential.
    docs[1]["text"] += ' token = "0123456789abcdef0123"'
    near_duplicates = [
        doc | {"doc_id": 1000 + doc["doc_id"], "text": mutate_text(rng, doc["text"], 1)}
        for doc in docs[:20]
    ]
    corpus_dir = write_corpus(tmp_path, docs + near_duplicates, labels)
    filtered, deduplicated, masked, mixed, packed = run_stages(
        spark, read_documents(spark, corpus_dir), corpus_dir
    )

    assert sorted(row.doc_id for row in filtered) == [
        doc_id for doc_id in range(1020) if doc_id % 5
    ]
    assert sorted(row.doc_id for row in deduplicated) == [
        doc_id for doc_id in range(1000) if doc_id % 5
    ]
    (masked_row,) = set(masked) - set(deduplicated)
    assert masked_row.text.endswith(
        ' token = "[SECRET]"'
    ) and masked_row.n_chars == len(masked_row.text)
    assert len(masked) == len(deduplicated) and len(set(mixed) & set(masked)) == len(
        mixed
    )
    word_counts = Counter(row.lang for row in mixed for _ in row.text.split())
    assert {
        lang: count / word_counts.total() for lang, count in word_counts.items()
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.03)
    assert_same_rows(
        [row[:5] for row in packed],
        reference_chunks([(row.doc_id, row.text) for row in mixed]),
    )
    assert_valid_packing(packed)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        [{"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()],
        [{}],
    )
    *stage_outputs, packed = run_stages(
        spark, with_conflicting_columns(read_documents(spark, corpus_dir)), corpus_dir
    )
    assert [len(make_edge_case_rows()) - len(rows) for rows in stage_outputs] == [
        0,
        3,
        3,
        3,
    ]
    assert_same_rows(
        [row[:5] for row in packed],
        reference_chunks([(row.doc_id, row.text) for row in stage_outputs[-1]]),
    )


def test_empty_corpus_returns_no_pieces_and_cleans_up_intermediate_data(
    spark, tmp_path
):
    scratch_root = Path(get_scratch_root(spark))
    existing_paths = set(scratch_root.iterdir())
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1


def test_interrupted_run_resumes_and_exports_identical_sequences(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    corpus_dir = write_corpus(tmp_path / "corpus", *generate_labelled_corpus(200))
    arguments = ["--corpus", corpus_dir, "--warehouse", warehouse.root]
    with stopped_at("secret_scan"):
        corpus_pipeline.main(arguments)
    committed_dirs = warehouse.table("near_duplicates").folders()
    corpus_pipeline.main(arguments)

    assert warehouse.table("near_duplicates").folders() == committed_dirs
    assert warehouse.last_report("quality_classifier") == {"rows_written": 160}
    expected = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).sort("offset").collect():
        expected[piece.sequence_id] = expected.get(piece.sequence_id, b"") + piece.ids
    exported = pq.read_table(warehouse.path("sequences")).to_pylist()
    assert {row["sequence_id"]: row["ids"] for row in exported} == expected


def test_stages_rerun_only_when_corpus_changes(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    calls = []

    def drop_first_doc(spark, docs, corpus_dir):
        calls.append(corpus_dir)
        return docs.sort("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first_doc), ("other", drop_first_doc)]
    )
    for expected_runs, size in enumerate([5, 8], start=1):
        corpus_dir = write_corpus(tmp_path / "corpus", *generate_labelled_corpus(size))
        for _ in range(2):
            assert (
                corpus_pipeline.run_with_checkpoints(
                    spark, corpus_dir, warehouse_dir
                ).count()
                == size - 2
            )
            assert len(calls) == 2 * expected_runs
