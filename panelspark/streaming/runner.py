"""Write a stream to warehouse tables with exactly-once semantics.

The Spark checkpoint is stored in the warehouse alongside the tables and ensures that a replayed micro-batch has
the same rows and batch ID. Each table records its last committed batch ID, so writes are idempotent across restarts.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import overridden
from panelspark.sinks.scratch import materialize, scratch_scope
from panelspark.sinks.tables import Table
from panelspark.sources.literals import create_small_df

# Config key for the processing-time trigger, e.g. "1 minute". If unset, streams process available data and stop.
STREAM_INTERVAL = "spark.panelspark.stream.interval"

# Defaults that the session can override: keep state on disk instead of the heap, and checkpoint only the changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra lookup per row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    rows: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its ID to `write_batch`, which writes to `target` and optionally other tables."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if target.has_batch(batch_id):
            # The table skips a replayed batch, but the state store only commits if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        write_batch(batch, batch_id)

    spark = rows.sparkSession
    interval = spark.conf.get(STREAM_INTERVAL, None)
    writer = rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{target.path}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with overridden(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONF.items()
        },
    ):
        query = triggered_writer.start(outputMode=output_mode)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        # No input files have arrived yet. Write an empty batch with ID -1 so the tables exist for readers.
        write_batch(create_small_df(spark, [], rows.schema), -1)


@contextmanager
def settled(
    spark: SparkSession, batch: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Materialize a stateful micro-batch once for reuse within the context, adding a `batch_id` column."""
    with scratch_scope(spark):
        yield materialize(batch, spark).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context, for batches written to multiple tables."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_distinct_months(rows: DataFrame) -> list[int]:
    """Collect the distinct `month` values. Calendar months have low cardinality, so they fit on the driver."""
    return [month for (month,) in rows.select("month").distinct().collect()]
