from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from panelspark.operators.versions import MergeRule, aggregate_each
from panelspark.session import overridden
from panelspark.sinks.journal import ConcurrentWriteError, Journal
from panelspark.sinks.scratch import materialize, scratch_scope, get_scratch_root
from panelspark.sinks.tables import MissingTableError
from panelspark.sinks.warehouse import Warehouse
from tests.support import assert_same_rows


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(MissingTableError):
        table.read()
    assert table.replace(spark.range(3)) == 3
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    assert table.replace(spark.range(5)) == 5
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    assert table.superseded_folders() == snapshot_folders


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).selectExpr("id DIV (id - 99) AS id"))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_retried_task_output_is_written_and_counted_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert (
        warehouse.publish("numbers", df, even=F.expr("count_if(id % 2 = 0)")).count()
        == 50_000
    )
    assert warehouse.last_report("numbers") == {"rows_written": 50_000, "even": 25_000}


def test_empty_input_replaces_table_unless_keep_if_empty(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    table.replace(spark.range(0), keep_if_empty=True)
    assert table.read().count() == 3
    table.replace(spark.range(0))
    assert table.read().count() == 0


def test_append_is_idempotent_per_batch_and_enforces_schema(spark, warehouse):
    table = warehouse.table("numbers")
    assert [
        table.append(spark.range(2), batch_id=batch_id) for batch_id in (0, 0, 1, 0)
    ] == [2, 0, 2, 0]
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(2).selectExpr("string(id) AS id"))


def test_merged_totals_are_unaffected_by_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("panelspark.sinks.tables.MAX_PARTS", 3)
    table = warehouse.table(
        "totals", MergeRule(["id"], totals=aggregate_each("sum", "total"))
    )
    batch_sizes = [300, 1, 2, 3, 200, 400, 1]
    for num_merged, batch_size in enumerate(batch_sizes, start=1):
        table.merge(spark.range(batch_size).withColumn("total", F.lit(1)))
        expected = [
            (key, sum(key < size for size in batch_sizes[:num_merged]))
            for key in range(max(batch_sizes[:num_merged]))
        ]
        assert_same_rows(table.read(), expected)
        assert len(table.folders()) <= 3


def test_partitioned_table_supports_merge_and_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("panelspark.sinks.tables.MAX_PARTS", 2)
    table = warehouse.table(
        "totals",
        MergeRule(["id"], totals=aggregate_each("sum", "total")),
        partition_by="id",
    )
    for batch_size in (3, 0, 2, 1):
        table.merge(spark.range(batch_size).withColumn("total", F.lit(1)))
    assert_same_rows(warehouse.table("totals").read(), [(0, 3), (1, 2), (2, 1)])


def test_reader_without_merge_rule_sees_only_latest_non_deleted_rows(spark, warehouse):
    reader = warehouse.table("cells")
    writer = warehouse.table("cells", MergeRule(["id"], ["version"], live="NOT gone"))
    for batch in [
        [(1, 1, False), (2, 1, False)],
        [(1, 3, True), (2, 2, False)],
        [(1, 2, False)],
    ]:
        writer.merge(spark.createDataFrame(batch, "id int, version int, gone boolean"))
    assert_same_rows(reader.read(), [(2, 2, False)])


def test_quarantine_reports_write_metrics(spark, warehouse):
    rejected_df = spark.range(5).selectExpr("IF(id < 2, 'low', 'high') AS reason")
    warehouse.quarantine("rejected", rejected_df, ["low", "high", "other"])
    assert warehouse.last_report("rejected") == {
        "rows_written": 5,
        "low": 2,
        "high": 3,
        "other": 0,
    }


def test_journal_rejects_conflicting_write(spark, warehouse_dir):
    journal = Journal(spark, warehouse_dir)
    journal.publish(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        journal.publish(1, {"writer": "second"})
    assert journal.latest() == (1, {"writer": "first"})


def test_journal_finds_and_caches_latest_entry_without_listing_files(
    spark, warehouse_dir
):
    writer = Journal(spark, warehouse_dir)
    reader = Journal(spark, warehouse_dir)
    mock_fs = reader._files = Mock(
        exists=Mock(wraps=writer._files.exists), open=Mock(wraps=writer._files.open)
    )
    for version in range(1, 101):
        writer.add({"number": version})
    assert [reader.latest() for _ in range(5)] == [(100, {"number": 100})] * 5
    assert (mock_fs.open.call_count, mock_fs.globStatus.call_count) == (
        1,
        0,
    ) and mock_fs.exists.call_count < 20
    writer.add({})
    assert reader.latest() == (101, {})


def test_scratch_scope_deletes_only_its_own_unretained_files(spark):
    def input_files_exist(df) -> bool:
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    existing_df = materialize(spark.range(3))
    original_conf = spark.conf.getAll
    with scratch_scope(spark) as retain:
        temp_df = materialize(existing_df)
        retained_df = retain(temp_df)
    assert list(map(input_files_exist, (existing_df, temp_df, retained_df))) == [
        True,
        False,
        True,
    ]
    assert spark.conf.getAll == original_conf


def test_overridden_config_is_restored_regardless_of_exit_order(spark):
    first, second = (
        overridden(spark, {"spark.panelspark.test": value}) for value in "ab"
    )
    first.__enter__(), second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get("spark.panelspark.test") == "b"
    second.__exit__(None, None, None)
    assert spark.conf.get("spark.panelspark.test", None) is None


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.startswith(Path(checkpoint_dir).as_uri())
        for file in materialize(spark.range(3)).inputFiles()
    )
    assert Warehouse(spark).root.startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(**{"sparkContext.master": "yarn"})
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
