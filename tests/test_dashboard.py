"""Tests for the master view's business rules, refresh and materialization."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from panelspark.domain import BENCHMARK_COLUMNS, PANEL_INDICATORS, UNDERNOURISHMENT_ITEM
from panelspark.plans.dashboard.extracts import dashboard_extract
from panelspark.plans.dashboard.incremental import (
    master_view_incremental,
    stored_master_view,
)
from panelspark.plans.dashboard.lineage import master_view_lineage
from panelspark.plans.dashboard.refresh import warehouse_publish, warehouse_refresh
from panelspark.plans.dashboard.staging import STAGING_TABLES
from panelspark.plans.dashboard.view import (
    build_master_view,
    master_view,
    open_warehouse,
)
from panelspark.plans.food.panel import FOOD_COLUMNS
from panelspark.plans.poverty.load import STAGED_COLUMNS
from panelspark.sources.landing import SCHEMAS
from tests.messy import CATALOG, COUNTRIES, SERIES_BY_INDICATOR, generate_messy_tables
from tests.stops import stopped_at
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_timestamp,
    append_to_landing,
    run_statement,
    write_landing,
)


@pytest.fixture(scope="module")
def view(spark):
    """Return master view rows keyed by country and year, built from staging tables with string-typed measures."""

    def create_staging_df(key_ddl: str, columns, rows: list[dict]):
        return spark.createDataFrame(
            rows, ", ".join([key_ddl, *[f"{name} string" for name in columns]])
        )

    key_ddl = "country_code string, year int"
    energy_column = next(iter(FOOD_COLUMNS.values()))
    benchmarks = {
        "sas_poverty_avg": "10",
        "lcn_poverty_avg": "20",
        "ssf_poverty_avg": "30",
    }
    macro_rows = [
        {
            "country_code": "AAA",
            "year": 2010,
            "poverty_ratio": "12.345",
            "total_population": "1005000",
            **benchmarks,
        },
        {"country_code": "AAA", "year": 2012},
        {"country_code": "AAA", "year": 2013, "poverty_ratio": "abc"},
        *[
            {"country_code": code, "year": 2010, **benchmarks}
            for code in ("BBB", "CCC", "ZZZ")
        ],
    ]
    food_rows = [
        {"country_code": "AAA", "year": year, energy_column: text}
        for year, text in [
            (2010, " 98 "),
            (2011, "5"),
            (2012, "<2.5"),
        ]
    ]
    poverty_rows = [
        ("AAA", "0.9", "99", "99", "2008-01-01"),
        ("AAA", "0.1", "60", "9", "2012-01-01"),
        ("AAA", "0.2345", "40", "10", "2012"),
    ]
    view_df = build_master_view(
        create_staging_df(
            key_ddl, [*PANEL_INDICATORS, *BENCHMARK_COLUMNS.values()], macro_rows
        ),
        create_staging_df(key_ddl, FOOD_COLUMNS.values(), food_rows),
        create_staging_df("country_code string", STAGED_COLUMNS[1:], poverty_rows),
        spark.createDataFrame(COUNTRIES, SCHEMAS["countries"]),
    )
    return {(row.country_code, row.year): row for row in view_df.collect()}


def test_forward_fills_values_and_data_year_but_not_raw_values(view):
    row = view["AAA", 2012]
    assert (row.poverty_ratio, row.poverty_ratio_raw, row.poverty_data_year) == (
        0.1235,
        None,
        2010,
    )
    assert (
        view["AAA", 2010].total_population_millions,
        row.total_population_millions,
    ) == (1.01, None)


def test_non_numeric_text_parses_to_null_but_updates_data_year(view):
    row = view["AAA", 2013]
    assert (row.poverty_ratio, row.poverty_ratio_raw, row.poverty_data_year) == (
        0.1235,
        None,
        2013,
    )


def test_forward_fill_ignores_years_missing_from_macro_panel(view):
    assert view["AAA", 2010].mpi_score is None
    assert view["AAA", 2012].energy_adequacy == 0.98


def test_takes_numeric_max_of_each_poverty_metric_independently(view):
    row = view["AAA", 2012]
    assert (row.mpi_score, row.mpi_headcount_pct, row.mpi_intensity) == (
        0.235,
        0.6,
        0.1,
    )


def test_unknown_names_and_regions_use_fallbacks(view):
    actual = [
        (view[code, 2010].country_name, view[code, 2010].regional_poverty_avg)
        for code in ("AAA", "BBB", "CCC", "ZZZ")
    ]
    assert actual == [("Azur", 0.1), ("BBB", 0.2), ("Bolas", 0.3), ("ZZZ", 0.3)]


def test_rounds_values_in_staging_and_again_in_view(spark, tmp_path):
    records = [(SERIES_BY_INDICATOR["poverty_ratio"], "AAA", "YR2010", 12.344995)]
    landing = write_landing(
        tmp_path, countries=COUNTRIES, series_catalog=CATALOG, macro_records=records
    )
    assert master_view(spark, landing).first().poverty_ratio == 0.1235


def test_filtering_registered_view_preserves_values(spark, messy_dir):
    all_rows = master_view(spark, messy_dir).collect()
    filtered_df = spark.sql(
        "SELECT * FROM master_view WHERE year >= 2020 AND country_code = 'AAA'"
    )
    assert_same_rows(
        filtered_df,
        [
            tuple(row)
            for row in all_rows
            if row.year >= 2020 and row.country_code == "AAA"
        ],
    )


def test_extract_is_partitioned_by_year_and_idempotent(spark, messy_dir, warehouse):
    dashboard_extract(spark, messy_dir, warehouse.root)
    assert_matches_statement(
        dashboard_extract(spark, messy_dir, warehouse.root),
        messy_dir,
        "dashboard_extract",
    )
    assert Path(warehouse.path("dashboard_extract"), "year=2015").is_dir()
    expected = run_statement(messy_dir, "dashboard_extract")
    assert_same_rows(
        pq.read_table(warehouse.path("dashboard_extract")).select(
            expected.column_names
        ),
        expected,
    )


def test_refresh_propagates_failure_and_retries_only_failed_load(
    spark, messy_dir, warehouse
):
    def get_folders():
        return {target: warehouse.table(target).folders() for target in STAGING_TABLES}

    with stopped_at("food_panel"):
        warehouse_refresh(spark, messy_dir, warehouse.root)
    actions = {
        target: warehouse.last_report(f"refresh/{target}")["action"]
        for target in STAGING_TABLES
    }
    assert actions == {
        "macro_panel": "replaced",
        "food_panel": "failed",
        "poverty_records": "replaced",
    }
    after_failure = get_folders()
    food_panel_df = warehouse.table("food_panel").read()
    assert food_panel_df.collect() == []

    assert_matches_statement(
        warehouse_refresh(spark, messy_dir, warehouse.root),
        messy_dir,
        "warehouse_refresh",
    )
    after_retry = get_folders()
    assert all(
        warehouse.table(name).read().schema == StructType.fromDDL(ddl)
        for name, ddl in STAGING_TABLES.items()
    )
    assert [
        target
        for target in STAGING_TABLES
        if after_retry[target] != after_failure[target]
    ] == ["food_panel"]

    assert_matches_statement(
        warehouse_refresh(spark, messy_dir, warehouse.root),
        messy_dir,
        "warehouse_refresh",
    )
    assert all(
        get_folders()[target] != after_retry[target] for target in STAGING_TABLES
    )
    assert_matches_statement(spark.table("master_view"), messy_dir, "master_view")


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, warehouse):
    landing, poverty_series = (
        write_landing(tmp_path, **generate_messy_tables()),
        SERIES_BY_INDICATOR["poverty_ratio"],
    )

    def refresh_and_verify() -> int:
        change_count = master_view_incremental(spark, landing, warehouse.root).count()
        assert_matches_statement(
            stored_master_view(warehouse), landing, "corrected_view"
        )
        return change_count

    with stopped_at("master_view_copy", after_commits=1):
        refresh_and_verify()
    assert refresh_and_verify() > 0
    assert refresh_and_verify() == 0
    append_to_landing(
        landing,
        "macro_revisions",
        [
            (
                9001,
                poverty_series,
                "WLD",
                "YR2016",
                77.0,
                False,
                make_timestamp(300),
                make_timestamp(3),
            )
        ],
    )
    assert refresh_and_verify() > 0
    append_to_landing(
        landing,
        "macro_records",
        [(SERIES_BY_INDICATOR["rural_population_pct"], "SIL", "YR2011", 5.0)],
    )
    assert refresh_and_verify() > 0
    append_to_landing(
        landing,
        "food_rows",
        [(9001, "X", UNDERNOURISHMENT_ITEM, "Value", "2011", "%", "12")],
    )
    body = '{"data": [{"location_code": "SIL", "mpi": 0.3, "reference_period_start": "2011"}]}'
    append_to_landing(
        landing,
        "poverty_responses",
        [(9001, make_timestamp(0).date(), "SIL", 1, make_timestamp(0), 200, body)],
    )
    assert refresh_and_verify() > 0
    landing = write_landing(
        tmp_path / "one country fewer",
        **generate_messy_tables() | {"countries": COUNTRIES[1:]},
    )
    assert refresh_and_verify() > 0


def test_published_column_stats_match_loaded_data_in_new_session(spark, messy_dir):
    loads = {
        **{name: f"{name}_load" for name in STAGING_TABLES},
        "master_view": "master_view",
    }
    expected = []
    spark_types = {
        "string": "string",
        "int32": "int",
        "int64": "bigint",
        "double": "double",
    }
    for target, load in loads.items():
        table = run_statement(messy_dir, load)
        for position, field in enumerate(table.schema, start=1):
            values, dtype = (
                table[field.name].drop_null().to_pylist(),
                spark_types[str(field.type)],
            )
            min_max = [
                float(agg(values)) if values and dtype != "string" else None
                for agg in (min, max)
            ]
            expected.append(
                (
                    target,
                    position,
                    field.name,
                    dtype,
                    len(table),
                    len(values),
                    len(set(values)),
                    *min_max,
                )
            )
    assert_same_rows(warehouse_publish(spark, messy_dir), expected)


def test_opens_multiple_warehouses_without_reading_landing_data(
    spark, tmp_path, empty_dir, warehouse
):
    landing = write_landing(tmp_path / "landing", **generate_messy_tables())
    master_view(spark, landing, warehouse.root)
    master_view(spark, empty_dir, str(tmp_path / "other"))
    new_session = spark.newSession()
    tables = open_warehouse(new_session, warehouse.root)
    open_warehouse(new_session, str(tmp_path / "other"), prefix="other_")
    assert all(
        warehouse.root in file for df in tables.values() for file in df.inputFiles()
    )
    assert_matches_statement(new_session.table("master_view"), landing, "master_view")
    assert new_session.table("other_master_view").isEmpty()

    warehouse.publish(
        "poverty_records", tables["poverty_records"].filter("mpi_score IS NULL")
    )
    assert (
        open_warehouse(new_session, warehouse.root)["master_view"]
        .filter("mpi_score IS NOT NULL")
        .isEmpty()
    )


def test_lineage_reports_source_and_year_range_of_each_value(spark, tmp_path):
    poverty_series = SERIES_BY_INDICATOR["poverty_ratio"]
    values = {2010: 40.0, 2012: None, 2015: 40.0, 2016: None}
    lines = [(7, "2012", "5"), (8, "2012", "6"), (9, "2015", "<2.5"), (10, "2011", "4")]
    record_template = (
        '{"location_code": "BBB", "mpi": %s, "reference_period_start": "2015"}'
    )
    bodies = {
        2: f"null, {record_template % 0.1}, {record_template % 0.25}",
        3: record_template % 0.25,
    }
    landing = write_landing(
        tmp_path,
        countries=COUNTRIES,
        series_catalog=CATALOG,
        macro_records=[
            (poverty_series, "BBB", f"YR{year}", value)
            for year, value in values.items()
        ],
        food_rows=[
            (line_no, "Bolan", UNDERNOURISHMENT_ITEM, "Value", year, "%", text)
            for line_no, year, text in lines
        ],
        poverty_responses=[
            (
                response_id,
                make_timestamp(0).date(),
                "BBB",
                1,
                make_timestamp(0),
                200,
                f'{{"data": [{records}]}}',
            )
            for response_id, records in bodies.items()
        ],
    )
    expected = [
        (
            "BBB",
            "poverty_ratio",
            2010,
            2012,
            0.4,
            "macro_records",
            poverty_series,
            None,
            None,
            None,
        ),
        (
            "BBB",
            "poverty_ratio",
            2015,
            2016,
            0.4,
            "macro_records",
            poverty_series,
            None,
            None,
            None,
        ),
        (
            "BBB",
            "fao_undernourishment_pct",
            2012,
            2016,
            0.05,
            "food_rows",
            None,
            7,
            None,
            None,
        ),
        ("BBB", "mpi_score", 2015, 2016, 0.25, "poverty_responses", None, None, 2, 3),
    ]
    assert_same_rows(master_view_lineage(spark, landing), expected)
