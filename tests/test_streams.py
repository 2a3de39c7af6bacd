"""Tests for streaming jobs with out-of-order input files, duplicate deliveries and failures between writes."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from panelspark.jobs import JOBS
from panelspark.session import overridden
from panelspark.sinks.tables import Table
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import FILES_PER_BATCH, SCHEMAS, Landing
from panelspark.sources.literals import create_small_df
from panelspark.streaming.alerts import stream_price_jump_alerts
from panelspark.streaming.poverty import stream_poverty_responses
from panelspark.streaming.prices import stream_price_windows
from panelspark.streaming.runner import STREAM_INTERVAL
from tests.messy import CATALOG, COUNTRIES, generate_messy_tables
from tests.stops import stopped_at
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_timestamp,
    append_to_landing,
    write_landing,
)

# Maps each streaming job to its source tables and the sink tables it writes in every micro-batch.
STREAMS = {
    "stream_macro_revisions": (["macro_revisions"], ["revised_cells"]),
    "stream_latest_indicators": (["macro_revisions"], ["latest_indicators"]),
    "stream_poverty_responses": (
        ["poverty_responses"],
        ["poverty_maxima", "poverty_failed_responses"],
    ),
    "stream_price_windows": (["price_quotes"], ["price_weekly", "late_quotes"]),
    "stream_price_jump_alerts": (["price_quotes"], ["price_alerts", "price_reports"]),
    "stream_conflict_price_watch": (
        ["price_quotes", "conflict_events"],
        ["watched_prices", "watched_events", "price_watch"],
    ),
}


def make_quote(quote_id: int, day: float, price: float, delay: float = 0) -> tuple:
    return (
        quote_id,
        "AAA",
        1,
        "maize",
        make_timestamp(day).date(),
        price,
        make_timestamp(day + delay),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_unaffected_by_batching_and_restarts(
    spark, tmp_path, warehouse_dir, name
):
    (sources, sinks), tables = STREAMS[name], generate_messy_tables()
    landing_dir = write_landing(
        tmp_path,
        **{table: rows for table, rows in tables.items() if table not in sources},
    )
    num_chunks = len(sinks) + 2

    def append_chunk(chunk_index: int) -> None:
        for table in sources:
            append_to_landing(
                landing_dir, table, tables[table][chunk_index::num_chunks]
            )

    append_chunk(0)
    assert_matches_statement(
        JOBS[name](spark, landing_dir, warehouse_dir), landing_dir, name
    )
    with overridden(spark, {FILES_PER_BATCH: "1"}):
        for chunk_index, table in enumerate(sinks, start=1):
            append_chunk(chunk_index)
            with stopped_at(table):
                JOBS[name](spark, landing_dir, warehouse_dir)
        append_chunk(num_chunks - 1)
        assert_matches_statement(
            JOBS[name](spark, landing_dir, warehouse_dir), landing_dir, name
        )


def test_failure_between_last_write_and_checkpoint_preserves_state(
    spark, tmp_path, warehouse_dir
):
    name = "stream_macro_revisions"
    commit = Table._commit
    revisions = generate_messy_tables()["macro_revisions"]
    landing_dir = write_landing(tmp_path, macro_revisions=revisions[::2])

    def commit_and_fail(*args) -> None:
        commit(*args)
        raise OSError("stopped by the test")

    with patch.object(Table, "_commit", commit_and_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        JOBS[name](spark, landing_dir, warehouse_dir)
    append_to_landing(landing_dir, "macro_revisions", revisions)
    assert_matches_statement(
        JOBS[name](spark, landing_dir, warehouse_dir), landing_dir, name
    )


@contextmanager
def unreadable(files: list[Path]):
    contents = {file: file.read_bytes() for file in files}
    try:
        for file, content in contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "stream_poverty_responses"]
)
def test_micro_batch_reads_only_affected_and_adjacent_month_partitions(
    spark, tmp_path, warehouse_dir, name
):
    def make_month_rows(month: int, seq_num: int) -> dict[str, tuple]:
        day = 15 + 30.44 * month - seq_num // 100
        return {
            "price_quotes": make_quote(seq_num, day, 2.0 + seq_num % 3),
            "conflict_events": (
                month,
                make_timestamp(seq_num),
                "AAA",
                make_timestamp(day).date(),
                "riot",
                None,
                None,
                seq_num,
            ),
            "macro_revisions": (
                seq_num,
                "IND.0",
                "AAA",
                f"YR{2010 + month % 15}",
                day,
                False,
                *[make_timestamp(day)] * 2,
            ),
        }

    history = [make_month_rows(month, month) for month in range(40)]
    tables = {table: [rows[table] for rows in history] for table in history[0]}
    landing_dir = write_landing(
        tmp_path / "landing", countries=COUNTRIES, series_catalog=CATALOG, **tables
    )
    JOBS[name](spark, landing_dir, warehouse_dir)
    processed_files = [
        file
        for table in tables
        for file in Path(landing_dir, f"{table}.parquet").iterdir()
    ]

    # Append a row for a new month, plus a late row and a duplicate for an earlier month.
    for table in tables:
        append_to_landing(
            landing_dir,
            table,
            [make_month_rows(*args)[table] for args in [(40, 40), (5, 100), (5, 5)]],
        )
    required_partitions = {f"month={2025 * 12 + month}" for month in (4, 5, 6, 39)}
    pruned_files = [
        file
        for file in Path(warehouse_dir).rglob("*.parquet")
        if file.parent.name not in required_partitions
    ]
    with unreadable(processed_files + pruned_files):
        result_df = JOBS[name](spark, landing_dir, warehouse_dir)
    assert_matches_statement(result_df, landing_dir, name)


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, warehouse_dir):
    (tmp_path / "price_quotes.parquet").mkdir()
    assert stream_price_windows(spark, str(tmp_path), warehouse_dir).count() == 0
    append_to_landing(tmp_path, "price_quotes", [make_quote(1, 0, 2.0)])
    assert stream_price_windows(spark, str(tmp_path), warehouse_dir).count() == 1


def test_stream_with_trigger_interval_stays_active_and_allows_concurrent_reads(
    spark, tmp_path, warehouse
):
    weekly_table = warehouse.table("price_weekly")
    append_to_landing(tmp_path, "price_quotes", [make_quote(1, 0, 2.0)])
    with overridden(spark, {STREAM_INTERVAL: "100 milliseconds"}), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(stream_price_windows, spark, str(tmp_path), warehouse.root)
        while not (weekly_table.exists() or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            Landing(spark, tmp_path).add(
                "price_quotes",
                create_small_df(
                    spark, [make_quote(2, 0, 4.0)], SCHEMAS["price_quotes"]
                ),
            )
            query.processAllAvailable()
            assert weekly_table.read().select("quotes", "mean_price").collect() == [
                (2, 3.0)
            ]
        finally:
            query.stop()
        assert future.result().count() == 1


def test_late_quotes_are_counted_and_quarantined(spark, tmp_path, warehouse_dir):
    late_quote = make_quote(2, 0, 9.0, delay=31)
    append_to_landing(
        tmp_path,
        "price_quotes",
        [make_quote(1, 0, 2.0, delay=30.999), late_quote, late_quote],
    )
    weekly_df = stream_price_windows(spark, str(tmp_path), warehouse_dir)
    assert_same_rows(
        weekly_df, [("AAA", "maize", make_timestamp(-2).date(), 1, 1, 2.0, 2.0, 2.0)]
    )
    assert_same_rows(
        Warehouse(spark, warehouse_dir).table("late_quotes").read(), [late_quote]
    )


def test_alert_is_written_once_and_withdrawn_if_invalidated_by_late_quote(
    spark, tmp_path, warehouse_dir
):
    def ingest_and_get_alerts(*quotes: tuple) -> list[tuple]:
        append_to_landing(tmp_path, "price_quotes", list(quotes))
        alerts_df = stream_price_jump_alerts(spark, str(tmp_path), warehouse_dir)
        return sorted(alerts_df.select("previous_quote_id", "quote_id").collect())

    assert ingest_and_get_alerts(make_quote(1, 0, 2.0)) == []
    assert ingest_and_get_alerts(make_quote(3, 20, 3.0)) == [(1, 3)]
    assert ingest_and_get_alerts(make_quote(3, 20, 3.0), make_quote(4, 30, 4.5)) == [
        (1, 3),
        (3, 4),
    ]
    assert (
        spark.read.parquet(
            *Warehouse(spark, warehouse_dir).table("price_alerts").folders()
        ).count()
        == 2
    )
    assert ingest_and_get_alerts(make_quote(2, 10, 2.5)) == [(3, 4)]
    assert ingest_and_get_alerts(make_quote(5, 25, 2.9), make_quote(6, 5, 2.1)) == [
        (5, 4)
    ]
    assert ingest_and_get_alerts(make_quote(7, 15, 1.0)) == [(5, 4), (7, 3)]
    changelog_df = spark.read.parquet(
        *Warehouse(spark, warehouse_dir).table("price_alerts").folders()
    )
    expected = [
        (3, "alert"),
        (4, "alert"),
        (3, "withdrawal"),
        (4, "correction"),
        (3, "alert"),
    ]
    assert (
        changelog_df.sort("batch_id").select("quote_id", "kind").collect() == expected
    )


def test_series_in_same_state_bucket_track_last_price_independently(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("panelspark.streaming.alerts._STATE_BUCKETS", 3, raising=False)
    name = "stream_price_jump_alerts"
    landing_dir = write_landing(tmp_path / "landing")
    # The second batch omits half of the markets and adds new ones; the third is late for only some markets.
    for day, factor, markets in [
        (0, 2, range(40)),
        (90, 4, range(0, 60, 2)),
        (45, 3, range(60)),
    ]:
        prices = {2**60 + market: factor * (market + 1.0) for market in markets}
        quotes = [
            (market_id + 100 * day, "AAA", market_id, *make_quote(0, day, price)[3:])
            for market_id, price in prices.items()
        ]
        append_to_landing(landing_dir, "price_quotes", quotes)
        assert_matches_statement(
            JOBS[name](spark, landing_dir, warehouse.root), landing_dir, name
        )
    checkpoint_dir = warehouse.path("price_alerts/checkpoint")
    operators_df = spark.read.format("state-metadata").load(checkpoint_dir)
    pandas_operator_id = (
        operators_df.where("operatorName = 'applyInPandasWithState'").first().operatorId
    )
    assert (
        spark.read.format("statestore")
        .load(checkpoint_dir, operatorId=pandas_operator_id)
        .count()
        == 3
    )


def test_failed_responses_are_quarantined(spark, messy_dir, warehouse_dir):
    stream_poverty_responses(spark, messy_dir, warehouse_dir)
    failed_df = Warehouse(spark, warehouse_dir).table("poverty_failed_responses").read()
    assert {row.outcome for row in failed_df.collect()} == {
        "no_answer",
        "rate_limited",
        "http_error",
        "bad_json",
    }


def test_stream_preserves_session_config(spark, messy_dir):
    original_conf = spark.conf.getAll
    stream_price_windows(spark, messy_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
