"""Tests for the load jobs' output tables, run reports and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from panelspark.jobs import JOBS
from panelspark.operators.reshape import RepeatedKeyError
from panelspark.operators.versions import filter_by_batch_ids
from panelspark.plans.conflict.events import conflict_monthly_load
from panelspark.plans.food.panel import food_all_items_panel
from panelspark.plans.macro.panel import macro_panel_load
from panelspark.plans.poverty.load import poverty_guarded_refresh, poverty_records_load
from panelspark.plans.poverty.quality import poverty_response_audit
from panelspark.plans.prices.quotes import price_monthly_load
from panelspark.sources.arrivals import iter_pending_batches
from panelspark.sources.literals import create_small_df
from tests.messy import CATALOG, COUNTRIES, generate_messy_tables
from tests.stops import stopped_at
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_timestamp,
    append_to_landing,
    run_sql,
    write_landing,
)


def make_response(
    response_id: int, body: str | None, status: int | None = 200, day: int = 6
) -> tuple:
    return response_id, date(2025, 1, day), "AAA", 1, make_timestamp(day), status, body


def make_event_version(
    event_id: int, issued_offset: int, month: int, fatalities: int | None
) -> tuple:
    return (
        event_id,
        make_timestamp(issued_offset),
        "AAA",
        date(2024, month, 15),
        "Riot",
        None,
        None,
        fatalities,
    )


def test_macro_load_quarantines_invalid_records(spark, messy_dir, warehouse):
    panel_df = macro_panel_load(spark, messy_dir, warehouse.root)
    assert warehouse.last_report("macro_panel") == {"rows_written": panel_df.count()}
    assert_matches_statement(
        warehouse.table("macro_quarantine").read(), messy_dir, "macro_rejected_records"
    )
    counts = warehouse.last_report("macro_quarantine")
    assert counts.pop("rows_written") == sum(counts.values()) and all(counts.values())


def test_strict_macro_load_rejects_duplicate_key_before_writing(
    spark, tmp_path, warehouse
):
    record = ("IND.0", "AAA", "YR2010", 1.0)
    landing = write_landing(
        tmp_path, countries=COUNTRIES, series_catalog=CATALOG, macro_records=[record]
    )
    assert macro_panel_load(spark, landing, warehouse.root, strict=True).count() == 1
    files_before = set(Path(warehouse.root).rglob("*"))
    append_to_landing(landing, "macro_records", [record])
    with pytest.raises(RepeatedKeyError):
        macro_panel_load(spark, landing, warehouse.root, strict=True)
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_wide_food_tables_store_each_value_in_its_item_column(
    spark, messy_dir, warehouse
):
    for columns_per_table, expected_table_count in [(4, 3), (10_000, 1)]:
        cells_df = food_all_items_panel(
            spark, messy_dir, warehouse.root, columns_per_table=columns_per_table
        )
        tables = [
            warehouse.table(folder.name).read()
            for folder in Path(warehouse.root).glob("food_all_items*")
        ]
        actual = [
            (*row[:2], field.metadata["comment"], text)
            for wide_df in tables
            for row in wide_df.collect()
            for field, text in zip(wide_df.schema[2:], row[2:], strict=True)
            if text is not None
        ]
        assert_same_rows(
            actual, cells_df.select("country_code", "year", "item", "value_text")
        )
        assert (
            sum(len(wide_df.columns) > 2 for wide_df in tables) == expected_table_count
        )


def test_detects_conflicting_values_in_non_panel_indicators(spark, tmp_path):
    conflicts = [("EXTRA", "AAA", "YR2010", value) for value in (1.0, 2.0)]
    records = [
        *conflicts,
        *[("EXTRA", "AAA", "YR2011", 1.0)] * 2,
        ("IND.0", "AAA", "YR2010", 5.0),
    ]
    catalog = [*CATALOG, ("EXTRA", "extra", "percent", 0.0, 100.0)]
    landing = write_landing(
        tmp_path, countries=COUNTRIES, series_catalog=catalog, macro_records=records
    )
    assert_same_rows(
        JOBS["macro_rejected_records"](spark, landing),
        [(*record, "conflict") for record in conflicts],
    )


def test_loads_valid_json_exceeding_default_parser_limits(spark, tmp_path, warehouse):
    # Synthetic responses with a huge value in an ignored field, plus malformed variants.
    huge_values = ["9" * 1100, f'"{"x" * 20_000_001}"', "[" * 1010 + "]" * 1010]
    valid = [
        f'{{"data": [{{"mpi": 0.5, "reference_period_start": 2015.10, "note": {note}}}]}}'
        for note in huge_values
    ]
    body = valid[0]
    injected = '{"data": [{"mpi": 0.9}]},"end of body"'
    malformed = [
        body[:-1],
        body + "]",
        body.replace('"mpi"', "'mpi'"),
        body.replace("0.5", "NaN"),
        injected,
    ]
    responses = [
        make_response(response_id, payload)
        for response_id, payload in enumerate(valid + malformed)
    ]
    stored_df = poverty_records_load(
        spark, write_landing(tmp_path, poverty_responses=responses), warehouse.root
    )
    assert_same_rows(stored_df, [(None, 0.5, None, None, "2015.10")] * 3)
    assert warehouse.last_report("poverty_records")["responses"].items() >= {
        ("ok", 3),
        ("bad_json", 5),
    }


def test_valid_json_with_oversized_field_name_fails_job(spark, tmp_path):
    landing = write_landing(
        tmp_path,
        poverty_responses=[make_response(1, f'{{"data": [{{"{"n" * 60_000}": 1}}]}}')],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        poverty_response_audit(spark, landing)


def test_pending_batches_include_only_days_with_new_rows(spark):
    df = spark.range(1000).selectExpr(
        "id", "timestamp_seconds(id * 8640) AS arrived_at"
    )
    ((_, checkpoint),) = iter_pending_batches(df, "arrived_at", {}, 1)
    ((batch_filter, _),) = iter_pending_batches(
        df.union(df.filter("id IN (0, 999)")), "arrived_at", checkpoint, 1
    )
    assert sorted(row.id for row in df.filter(batch_filter).collect()) == [
        *range(10),
        *range(990, 1000),
    ]


def test_unparseable_field_becomes_null_without_dropping_records(
    spark, tmp_path, warehouse
):
    # Synthetic response covering every kind of malformed field and record.
    body = """{"data": [
        {"location_code": "AAA", "mpi": "withheld", "headcount_ratio": "40.5", "reference_period_start": 2015},
        null, 7, {"location_code": {"iso": "AAA"}, "mpi": 0.30000000000000004, "MPI": 1, "headcount_ratio": [1]},
        {}]}"""
    responses = [
        make_response(1, body),
        make_response(2, body[:-3]),
        make_response(3, body, 206),
        make_response(4, None, None),
    ]
    stored_df = poverty_records_load(
        spark, write_landing(tmp_path, poverty_responses=responses), warehouse.root
    )
    assert set(stored_df.collect()) == {
        ("AAA", None, 40.5, None, "2015"),
        (None, 0.1 + 0.2, None, None, None),
        (None,) * 5,
    }
    outcomes = {
        "ok": 1,
        "bad_json": 1,
        "http_error": 1,
        "no_answer": 1,
        "rate_limited": 0,
        "empty": 0,
    }
    assert warehouse.last_report("poverty_records") == {
        "action": "replaced",
        "rows_written": 3,
        "responses": outcomes,
    }


@pytest.mark.parametrize("load", [poverty_records_load, poverty_guarded_refresh])
def test_outage_leaves_poverty_table_unchanged(spark, tmp_path, warehouse, load):
    good_dir = write_landing(
        tmp_path / "good",
        poverty_responses=[make_response(1, '{"data": [{"mpi": 0.5}]}')],
    )
    outage_dir = write_landing(
        tmp_path / "outage",
        poverty_responses=[
            make_response(2, "", 503, 13),
            make_response(3, "{}", 200, 13),
        ],
    )
    for landing in (good_dir, outage_dir):
        load(spark, landing, warehouse.root)
    assert_same_rows(
        warehouse.table("poverty_records").read(), [(None, 0.5, None, None, None)]
    )
    assert warehouse.last_report("poverty_records")["action"] == "kept"


def test_guarded_refresh_reports_current_state_of_existing_table(
    spark, tmp_path, warehouse
):
    one_record = '{"data": [{}]}'
    two_records = '{"data": [{}, {}]}'
    good_dir = write_landing(
        tmp_path / "good",
        poverty_responses=[
            make_response(1, two_records),
            make_response(2, one_record, day=13),
        ],
    )
    outage_dir = write_landing(
        tmp_path / "outage", poverty_responses=[make_response(3, "", 503, 20)]
    )

    def run_refresh(landing: str) -> tuple:
        latest_run = max(
            poverty_guarded_refresh(spark, landing, warehouse.root).collect()
        )
        assert (
            latest_run.table_rows == warehouse.table("poverty_records").read().count()
        )
        return latest_run.action, latest_run.table_rows, latest_run.table_run_date

    assert run_refresh(good_dir) == ("replaced", 1, date(2025, 1, 13))
    assert poverty_records_load(spark, good_dir, warehouse.root).count() == 3
    assert run_refresh(good_dir) == ("replaced", 1, date(2025, 1, 13))
    assert (
        run_refresh(outage_dir)
        == run_refresh(outage_dir)
        == ("kept", 1, date(2025, 1, 13))
    )


def test_audit_lists_failed_requests_for_retry(spark, messy_dir, warehouse):
    failed_df = poverty_response_audit(spark, messy_dir, warehouse.root).filter(
        "outcome NOT IN ('ok', 'empty')"
    )
    retries_df = warehouse.table("poverty_retries").read()
    assert retries_df.count()
    assert_same_rows(retries_df, failed_df.select(retries_df.columns))


def test_price_load_counts_reconcile_with_source(spark, messy_dir, warehouse):
    monthly_df = price_monthly_load(spark, messy_dir, warehouse.root)
    counts = run_sql(
        messy_dir,
        "SELECT count(*) AS rows, count(DISTINCT quote_id) AS ids FROM price_quotes",
    )
    (source_counts,) = counts.to_pylist()
    report = warehouse.last_report("price_monthly_load")
    assert (report["quotes_read"], report["rows_written"]) == (
        source_counts["rows"],
        monthly_df.count(),
    )
    assert (
        report["quotes_used"] + warehouse.table("price_quarantine").read().count()
        == source_counts["ids"]
    )


@pytest.mark.parametrize(
    ("name", "growing", "table"),
    [
        ("macro_revision_upsert", "macro_revisions", "macro_values"),
        ("poverty_records_upsert", "poverty_responses", "poverty_answers"),
        ("poverty_guarded_refresh", "poverty_responses", "poverty_records"),
        ("conflict_monthly_load", "conflict_events", "conflict_current"),
    ],
)
def test_merges_handle_late_rows_and_are_resumable_and_idempotent(
    spark, tmp_path, warehouse, name, growing, table
):
    tables = generate_messy_tables()
    rows = tables.pop(growing)
    landing = write_landing(tmp_path, **tables, **{growing: rows[::2]})
    assert_matches_statement(JOBS[name](spark, landing, warehouse.root), landing, name)

    append_to_landing(landing, growing, rows[1::2])
    with stopped_at(table, after_commits=0 if growing == "conflict_events" else 1):
        JOBS[name](spark, landing, warehouse.root)
    assert_matches_statement(JOBS[name](spark, landing, warehouse.root), landing, name)

    folders_before = warehouse.table(table).folders()
    assert_matches_statement(JOBS[name](spark, landing, warehouse.root), landing, name)
    assert warehouse.table(table).folders() == folders_before


@pytest.mark.parametrize("stops", [False, True])
def test_corrections_move_events_between_monthly_aggregates(
    spark, tmp_path, warehouse, stops
):
    initial_events = [
        make_event_version(1, 5, 1, 4),
        make_event_version(2, 5, 2, None),
        make_event_version(3, 5, 2, 7),
        make_event_version(4, 5, 6, 1),
    ]
    landing = write_landing(tmp_path, conflict_events=initial_events)
    conflict_monthly_load(spark, landing, warehouse.root)

    month_update = make_event_version(1, 9, 3, 5)
    fatalities_update = make_event_version(2, 9, 2, 2)
    stale_version = make_event_version(3, 1, 4, 9)
    new_event = make_event_version(5, 9, 3, None)
    append_to_landing(landing, "conflict_events", [month_update, fatalities_update])
    if stops:
        with stopped_at("conflict_monthly"):
            conflict_monthly_load(spark, landing, warehouse.root)
    append_to_landing(landing, "conflict_events", [stale_version, new_event])
    counts_by_month = {2: (2, 9, 0, 2), 3: (2, 5, 1, 1), 6: (1, 1, 0, 0)}
    expected = [
        ("AAA", date(2024, month, 1), "Riot", *counts)
        for month, counts in counts_by_month.items()
    ]
    assert_same_rows(conflict_monthly_load(spark, landing, warehouse.root), expected)


@pytest.mark.parametrize("wanted", [[], [7], [-(2**63), -1, 0, 7, 7, 2**63 - 1]])
def test_filter_by_batch_ids_returns_only_matching_rows(spark, wanted):
    stored_df = create_small_df(
        spark, [(key,) for key in [-(2**63), *range(-9, 9), 2**63 - 1]], "id bigint"
    )
    batch_df = create_small_df(spark, [(key,) for key in wanted], "id bigint")
    assert sorted(
        key for (key,) in filter_by_batch_ids(stored_df, batch_df, "id").collect()
    ) == sorted(set(wanted))
