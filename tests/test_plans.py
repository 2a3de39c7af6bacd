"""Tests for the physical plan properties that determine job performance at scale."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from panelspark.jobs import JOBS
from panelspark.session import overridden
from panelspark.sinks.tables import Table
from tests.support import (
    assert_matches_statement,
    make_timestamp,
    append_to_landing,
    write_landing,
)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield explain


def test_master_view_uses_one_window_and_pushes_down_only_country_filter(
    spark, messy_dir, plan_of
):
    plan = plan_of(
        JOBS["master_view"](spark, messy_dir).filter(
            "country_code = 'AAA' AND year = 2020"
        )
    )
    assert len(re.findall(r"- Window ", plan)) == 1
    assert plan.count("EqualTo(country_code,AAA)") == plan.count("FileScan") == 4
    assert "EqualTo(year,2020)" not in plan
    assert "women_parliament_pct" not in plan


def test_macro_load_scans_records_three_times(spark, messy_dir, plan_of, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    collect = type(spark.range(0)).collect

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        write(writer, *args, **kwargs)

    monkeypatch.setattr(
        "panelspark.session.ThreadPoolExecutor", lambda workers: ThreadPoolExecutor(1)
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(
        type(spark.range(0)),
        "collect",
        lambda df: plans.append(plan_of(df)) or collect(df),
    )
    JOBS["macro_panel_load"](spark, messy_dir)
    assert "".join(plans).count("macro_records.parquet") == 3


def test_event_merge_pushes_down_batch_id_ranges_to_stored_events(
    spark, tmp_path, warehouse, plan_of, monkeypatch
):
    def merge_events(day: int, event_ids):
        append_to_landing(
            landing_dir,
            "conflict_events",
            [
                (event_id, make_timestamp(day), "AAA", make_timestamp(day).date())
                for event_id in event_ids
            ],
        )
        return JOBS["conflict_monthly_load"](spark, landing_dir, warehouse.root)

    landing_dir = write_landing(tmp_path)
    write = Table._write
    written_dfs = []
    merge_events(0, range(5000))
    merge_events(40, range(5000, 5100))
    existing_parts = [
        folder[-32:] for folder in warehouse.table("conflict_current").folders()
    ]
    monkeypatch.setattr(
        Table, "_write", lambda table, df: written_dfs.append(df) or write(table, df)
    )
    assert_matches_statement(
        merge_events(80, [17, 5099, 5100]), landing_dir, "conflict_monthly_load"
    )
    scans = [
        line
        for line in plan_of(written_dfs[-1]).splitlines()
        if any(part in line for part in existing_parts)
    ]
    assert scans and all(
        "And(GreaterThanOrEqual(event_id,17),LessThanOrEqual(event_id,17))" in scan
        for scan in scans
    )


def test_large_catalog_is_not_broadcast_and_result_is_unchanged(
    spark, messy_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("panelspark.sources.landing._MAX_BROADCAST_BYTES", 0)
    trends_df = JOBS["indicator_trend"](spark, messy_dir)
    assert "Broadcast" not in plan_of(trends_df)
    assert_matches_statement(trends_df, messy_dir, "indicator_trend")


def test_unused_source_is_not_scanned(spark, messy_dir, plan_of):
    assert "poverty_responses" not in plan_of(
        JOBS["dashboard_scorecard"](spark, messy_dir)
    )


@pytest.mark.parametrize(
    "name", ["price_volatility", "price_now_vs_history", "price_spike_episodes"]
)
def test_price_series_jobs_shuffle_once(spark, messy_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, messy_dir))
    assert plan.count("Exchange") == 1
    assert "reported_at" not in plan and "GreaterThan(price,0.0)" in plan


@pytest.mark.parametrize(
    "name", ["indicator_forward_fill", "indicator_outliers", "indicator_trend"]
)
def test_indicator_series_are_partially_aggregated_before_first_shuffle(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, messy_dir))
    assert re.search(
        r"Exchange hashpartitioning\(country_code#\d+, indicator#\d+, \d+\).*\n.*HashAggregate",
        plan,
    )
    assert "In(time_label" in plan


@pytest.mark.parametrize(
    "name",
    [
        "macro_panel_load",
        "food_unmapped_areas",
        "poverty_survey_asof",
        "indicator_gap_runs",
        "indicator_benchmark_gap",
        "indicator_coverage",
        "forward_fill_backtest",
        "priority_countries",
        "peer_countries",
        "market_conflict_exposure",
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_windows(
    spark, messy_dir, plan_of, monkeypatch, name
):
    write, written_dfs = Table._write, []
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, *args: written_dfs.append(df) or write(table, df, *args),
    )
    plans = "".join(map(plan_of, [JOBS[name](spark, messy_dir), *written_dfs]))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plans)
