from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelspark.llm.queries import shard_manifest
from panelspark.llm.sharding import assign_shards, assign_shard, write_shards
from tests.llm.corpora import make_edge_case_rows, read_texts
from tests.support import assert_same_rows


def assert_contiguous_slots(rows: list) -> None:
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def compute_shard_transitions(
    spark, old_weights: list[float], new_weights: list[float]
) -> dict[tuple[int, int], float]:
    counts = (
        spark.range(100_000)
        .groupBy(assign_shard("id", old_weights), assign_shard("id", new_weights))
        .count()
        .collect()
    )
    return {
        (old_shard, new_shard): count / 100_000
        for old_shard, new_shard, count in counts
    }


def test_key_distribution_is_proportional_to_shard_weights(spark):
    expected = {(0, 0): 0.1, (2, 2): 0.25, (3, 3): 0.65}
    assert compute_shard_transitions(
        spark, [1, 0, 2.5, 6.5], [2, 0, 5, 13]
    ) == pytest.approx(expected, abs=0.006)


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    reassigned = {
        transition: fraction
        for transition, fraction in compute_shard_transitions(
            spark, [1, 1, 1], [1, 1, 1, 1]
        ).items()
        if transition[0] != transition[1]
    }
    assert reassigned == pytest.approx(
        {(0, 3): 1 / 12, (1, 3): 1 / 12, (2, 3): 1 / 12}, abs=0.004
    )


def test_removing_shard_reassigns_only_its_keys(spark):
    assert compute_shard_transitions(spark, [1, 1, 1], [1, 0, 1]).keys() == {
        (0, 0),
        (2, 2),
        (1, 0),
        (1, 2),
    }


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        assign_shard("id", weights)


def test_manifest_on_sample_corpus(spark, sample_dir):
    rows = shard_manifest(spark, sample_dir).collect()
    texts = read_texts(sample_dir)
    assert_contiguous_slots(rows)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )


def test_shard_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        spark.range(500).toDF("doc_id"),
        str(tmp_path / "shards"),
        [1, 3],
        rows_per_file=50,
    )
    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in tmp_path.glob("shards/shard=?/*.parquet")
    ]
    assert sorted(doc_id for file in files for doc_id in file["doc_id"]) == list(
        range(500)
    )
    for slots in (file["slot"] for file in files):
        assert (
            slots[0] % 50 == 0
            and slots == list(range(slots[0], slots[0] + 50))[: len(slots)]
        )


def test_edge_case_rows(odd_docs):
    sharded_df = assign_shards(odd_docs, [1, 1, 1])
    rows = sharded_df.collect()
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)
    assert_same_rows([(row.doc_id, row.text) for row in rows], make_edge_case_rows())
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        dict(make_edge_case_rows())
    )


def test_empty_input(no_docs):
    assert assign_shards(no_docs, [1]).collect() == []
