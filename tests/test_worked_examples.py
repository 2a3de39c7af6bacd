"""Test jobs on small or regular inputs whose expected results can be calculated by hand."""

import json
import math
from datetime import date

import pytest

from panelspark.domain import UNDERNOURISHMENT_ITEM
from panelspark.jobs import JOBS
from tests.messy import CATALOG, COUNTRIES, SERIES_BY_INDICATOR
from tests.support import assert_same_rows, make_timestamp, write_landing


def first_day_of_month(month_offset: int) -> date:
    return date(2020 + month_offset // 12, month_offset % 12 + 1, 1)


def quotes(*market_prices: list[float | None]) -> list[tuple]:
    """Build one maize quote per market and month from January 2020, with ID 1000 * market_id + month offset."""
    return [
        (
            1000 * market_id + month,
            "AAA",
            market_id,
            "maize",
            first_day_of_month(month),
            price,
            make_timestamp(month),
        )
        for market_id, prices in enumerate(market_prices)
        for month, price in enumerate(prices)
    ]


def make_event(
    event_id: int, month_offset: int, coordinates: tuple = (0.0, 0.0)
) -> tuple:
    return (
        event_id,
        make_timestamp(0),
        "AAA",
        first_day_of_month(month_offset),
        "riot",
        *coordinates,
        0,
    )


def make_macro_inputs(*observations: tuple) -> dict[str, list]:
    """Build the macro input tables from (indicator, country, year, value) tuples."""
    records = [
        (SERIES_BY_INDICATOR[indicator], country, f"YR{year}", value)
        for indicator, country, year, value in observations
    ]
    return {"macro_records": records, "series_catalog": CATALOG, "countries": COUNTRIES}


def make_food_lines(*rows: tuple) -> list[tuple]:
    return [
        (line_number, area, item, "Value", year, "%", raw_value)
        for line_number, (area, item, year, raw_value) in enumerate(rows, 1)
    ]


def make_response(run_day: int, *records: dict) -> tuple:
    """Build an API response for a run on the given day of January 2025. Records default to country AAA in 2015."""
    data = [
        {"location_code": "AAA", "reference_period_start": "2015", **record}
        for record in records
    ]
    return (
        run_day,
        date(2025, 1, run_day),
        "AAA",
        1,
        make_timestamp(run_day),
        200,
        json.dumps({"data": data}),
    )


def make_survey(
    mpi: object, headcount: object, intensity: object, **extra_fields: object
) -> dict:
    return {
        "mpi": mpi,
        "headcount_ratio": headcount,
        "intensity_of_deprivation": intensity,
        **extra_fields,
    }


def scale_prices(prices: list[float], factors: dict[int, float]) -> list[float]:
    return [price * factors.get(month, 1) for month, price in enumerate(prices)]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job_name: str, *args, **tables):
        return JOBS[job_name](
            spark, write_landing(tmp_path_factory.mktemp("landing"), **tables), *args
        )

    return run_job


@pytest.mark.parametrize(
    ("months", "slips"),
    [(60, {26: 10}), (60, {0: 10, 14: 0.1, 15: 0.1}), (63, {61: 10})],
)
def test_constant_price_has_no_lean_months_despite_decimal_errors(run, months, slips):
    seasonality_df = run(
        "price_seasonality", price_quotes=quotes(scale_prices([2.0] * months, slips))
    )
    assert_same_rows(
        seasonality_df.select("month", "seasonal_factor", "is_lean"),
        [(n, 1.0, False) for n in range(1, 13)],
    )


def test_recovers_known_seasonality_despite_inflation_and_decimal_errors(run):
    seasonal_factors = {7: 1.25, 8: 1.1, 11: 1 / 1.25, 12: 1 / 1.1}
    prices = [
        1.02**month * seasonal_factors.get(month % 12 + 1, 1) for month in range(60)
    ]
    seasonality_df = run(
        "price_seasonality",
        price_quotes=quotes(
            scale_prices(prices, {2: 10, 30: 0.1}), scale_prices(prices, {42: 10})
        ),
    )
    expected = [
        (month, seasonal_factors.get(month, 1.0), month in (7, 8))
        for month in range(1, 13)
    ]
    assert_same_rows(
        seasonality_df.select("month", "seasonal_factor", "is_lean"), expected
    )


def test_reports_decimal_errors_with_corrected_price_when_year_has_enough_quotes(run):
    decimal_errors_df = run(
        "price_decimal_slips",
        price_quotes=quotes([2.0, 21.0, 2.0, 0.019, 9.0], [2.0, 20.0, 2.0, 2.0]) * 2,
    )
    expected = [
        (1, 0, "maize", first_day_of_month(1), 21.0, 2.0, 2.1),
        (3, 0, "maize", first_day_of_month(3), 0.019, 2.0, 1.9),
    ]
    assert_same_rows(decimal_errors_df, expected)


@pytest.mark.parametrize("scale", [1, 1000])
def test_price_index_uses_matched_series_and_is_scale_invariant(run, scale):
    price_quotes = quotes(
        [scale * 1.0, scale * 4.0, scale * 2.0],
        [5.0, 5.0],
        [None, 70.0, None, None, 9.0],
    )
    expected = [
        (0, None, 100.0),
        (2, 2.0, 200.0),
        (1, 0.5, 100.0),
        (0, None, 100.0),
        (0, None, 100.0),
    ]
    index_df = run("food_price_index", price_quotes=price_quotes)
    assert_same_rows(
        index_df,
        [
            ("AAA", first_day_of_month(month), *row)
            for month, row in enumerate(expected)
        ],
    )


def test_premium_is_ratio_of_price_to_national_median(run):
    premiums_df = run(
        "market_price_premium", price_quotes=quotes([1.0], [2.0], [4.0], [9.0])
    )
    assert_same_rows(
        premiums_df.select("market_id", "premium"),
        [(0, 1 / 3), (1, 2 / 3), (2, 4 / 3), (3, 3.0)],
    )


def test_benchmarks_are_forward_filled_then_backfilled_over_covered_years(run):
    poverty_series = SERIES_BY_INDICATOR["poverty_ratio"]
    records = [
        (SERIES_BY_INDICATOR["total_population"], "SAS", "YR2010", 7.0),
        (poverty_series, "WLD", "YR2011", 10.00005),
        *[(poverty_series, "WLD", "YR2013", value) for value in (8.0, 9.0)],
        (poverty_series, "WLD", "YR2014", 7.0),
        (poverty_series, "SSF", "YR2014", 40.0),
        (poverty_series, "AAA", "YR2015", 1.0),
    ]
    benchmarks_df = run(
        "macro_poverty_benchmarks", macro_records=records, series_catalog=CATALOG
    )
    expected = [
        *[(year, 10.0001, 40.0, None) for year in (2010, 2011, 2013)],
        (2014, 7.0, 40.0, None),
    ]
    assert_same_rows(
        benchmarks_df.select(
            "year", "world_poverty_avg", "ssf_poverty_avg", "sas_poverty_avg"
        ),
        expected,
    )


def test_revision_history_has_one_row_per_validity_interval(run):
    key = ("IND.0", "AAA", "YR2020")
    releases = [
        (1, 5.0, False, 0),
        (2, 5.0, False, 7),
        (3, 9.0, False, 14),
        (4, 6.0, False, 14),
        (5, 6.0, True, 21),
    ]
    revisions = [
        (revision_id, *key, *state, make_timestamp(day), make_timestamp(99 - day))
        for revision_id, *state, day in releases
    ]
    history_df = run(
        "macro_revision_history",
        macro_revisions=[*revisions, (6, *key, None, False, *[make_timestamp(28)] * 2)],
    )
    intervals = [
        (make_timestamp(0), make_timestamp(14), 5.0, 1),
        (make_timestamp(14), make_timestamp(21), 6.0, 4),
        (make_timestamp(28), None, None, 6),
    ]
    assert_same_rows(history_df, [(*key, *interval) for interval in intervals])


def test_lift_compares_spike_rates_with_and_without_prior_conflict(run):
    price_quotes = quotes(scale_prices([4.0] * 18, {8: 1.25, 15: 2}))
    lift_df = run(
        "conflict_spike_lift",
        price_quotes=price_quotes,
        conflict_events=[make_event(1, 7), make_event(2, 11)],
    )
    assert_same_rows(lift_df, [("AAA", 2, 1, 10, 1, 5.0)])


def test_price_effect_keeps_sustained_increase_and_excludes_single_month_outlier(
    run, warehouse
):
    price_quotes = quotes(
        [1.0] * 12 + [5.0] * 12, scale_prices([1.0] * 24, {14: 10}), [1.0] * 24
    )
    markets = [
        (market_id, "AAA", None, 10.0 * market_id, 0.0) for market_id in range(3)
    ]
    events = [make_event(event_id, 12) for event_id in range(3)]
    effect_df = run(
        "conflict_price_effect",
        warehouse.root,
        price_quotes=price_quotes,
        markets=markets,
        conflict_events=events,
    )
    actual = dict(effect_df.select("months_after", "effect_pct").collect())
    assert actual == pytest.approx({-3: 0, -2: 0, **dict.fromkeys(range(10), 400)})
    assert warehouse.last_report("conflict_price_effect") == {"slipped_months": 1}


def test_price_integration_compares_nearby_markets_with_nonzero_variance(run):
    base_prices = [math.exp(math.sin(month)) for month in range(14)]
    price_quotes = quotes(
        base_prices,
        [price**2 for price in base_prices],
        [1 / price for price in base_prices],
        [3.0] * 14,
        base_prices,
        base_prices[:12],
    )
    longitudes = [179.9, -179.9, 179.6, 179.9, 170.0, 179.9]
    markets = [
        (market_id, "BBB", None, 0.0, longitude)
        for market_id, longitude in enumerate(longitudes)
    ]
    expected = [
        (2, 0.0, 1.0),
        (1, 1.0, 1.0),
        (1, -1.0, -1.0),
        (0, None, None),
        (0, None, None),
    ]
    result_df = run(
        "market_price_integration", price_quotes=price_quotes, markets=markets
    )
    assert_same_rows(
        result_df,
        [
            (market_id, "maize", "BBB", 13, *row)
            for market_id, row in enumerate(expected)
        ],
    )


def test_prices_lagging_conflict_by_two_months_correlate_perfectly_at_that_lag(run):
    event_months = [3, 4, 9]
    prices = [
        2.0 ** sum(month >= event_month + 2 for event_month in event_months)
        for month in range(16)
    ]
    correlations_df = run(
        "conflict_price_correlation",
        price_quotes=quotes(prices),
        conflict_events=[make_event(n, n) for n in event_months],
    )
    assert_same_rows(correlations_df.filter("correlation > 0.5"), [("AAA", 2, 15, 1.0)])


def test_prices_are_forward_filled_to_latest_month_across_all_series(run):
    filled_df = run(
        "price_forward_fill", price_quotes=quotes([2.0, 0.0], [None, 5.0, 6.0])
    )
    expected = [
        (0, 0, 2.0, 0),
        (0, 1, 2.0, 0),
        (0, 2, 2.0, 0),
        (1, 1, 5.0, 1),
        (1, 2, 6.0, 2),
    ]
    expected_rows = [
        (
            market_id,
            "maize",
            first_day_of_month(month),
            price,
            first_day_of_month(source_month),
            month - source_month,
        )
        for market_id, month, price, source_month in expected
    ]
    assert_same_rows(filled_df, expected_rows)


def test_nearby_events_are_clustered_transitively(run):
    locations = [
        (0.0, 179.95),
        (0.0, -179.97),
        (0.0, -179.89),
        (0.0, -179.7),
        (None, 0.0),
    ]
    clusters_df = run(
        "conflict_clusters",
        conflict_events=[
            make_event(event_id, 0, coordinates)
            for event_id, coordinates in enumerate(locations)
        ],
    )
    expected = [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)]
    assert_same_rows(
        clusters_df.select("event_id", "cluster_id", "cluster_size"), expected
    )


def test_duplicates_conflict_only_when_non_null_values_differ(run):
    values = [
        (2010, 1.0),
        (2011, 1.0),
        (2011, None),
        (2012, 1.0),
        (2012, 1.0),
        (2012, 3.0),
    ]
    duplicates_df = run(
        "macro_duplicate_cells",
        macro_records=[("S", "E", f"YR{year}", value) for year, value in values],
    )
    expected = [
        ("YR2011", 2, 1, 1, 1.0, 1.0, "repeat"),
        ("YR2012", 3, 0, 2, 1.0, 3.0, "conflict"),
    ]
    assert_same_rows(duplicates_df, [("S", "E", *row) for row in expected])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("indicator_now_vs_history", [(2013, 2012, 20.0, 40.0, 25.0, -20.0, "better")]),
        (
            "indicator_yearly_change",
            [
                (2010, None, 10.0, None, None, 10.0),
                (2012, 2010, 40.0, 15.0, 2.0, 25.0),
                (2013, 2012, 20.0, -20.0, 0.5, 30.0),
            ],
        ),
        (
            "indicator_interpolation",
            [
                (2010, 10.0, 2010, 2010, True),
                (2011, 25.0, 2010, 2012, False),
                (2012, 40.0, 2012, 2012, True),
                (2013, 20.0, 2013, 2013, True),
            ],
        ),
    ],
)
def test_indicator_jobs_handle_series_with_missing_year(run, name, expected):
    series_key = ("agri_employment_pct", "AAA")
    result_df = run(
        name,
        **make_macro_inputs(
            (*series_key, 2010, 10.0),
            (*series_key, 2012, 40.0),
            (*series_key, 2013, 20.0),
        ),
    )
    assert_same_rows(result_df, [(*reversed(series_key), *row) for row in expected])


def test_tied_countries_share_rank_and_out_of_range_values_are_excluded(run):
    observations = [
        ("AAA", 2010, 5.0),
        ("BBB", 2010, 9.0),
        ("CCC", 2010, 9.0),
        ("DDD", 2010, 900.0),
        ("AAA", 2011, 5.0),
    ]
    rankings_df = run(
        "indicator_rankings",
        **make_macro_inputs(
            *[("agri_employment_pct", *observation) for observation in observations]
        ),
    )
    expected = [
        ("AAA", 3, 3, None),
        ("BBB", 1, 3, None),
        ("CCC", 1, 3, None),
        ("AAA", 1, 1, 3),
    ]
    assert_same_rows(
        rankings_df.select(
            "country_code", "need_rank", "ranked_countries", "previous_rank"
        ),
        expected,
    )


def test_means_are_weighted_by_population_and_correlations_are_not(run):
    countries = [("AAA", 100.0, 30.0), ("DDD", 300.0, 10.0), ("CCC", 200.0, 20.0)]
    tables = make_macro_inputs(
        *[
            ("total_population", code, 2010, population)
            for code, population, _ in countries
        ],
        *[
            ("poverty_ratio", code, 2010, poverty_ratio)
            for code, _, poverty_ratio in countries
        ],
    )
    means_df = (
        run("weighted_group_rollup", **tables)
        .filter("region IS NULL")
        .select("income_group", "weighted_mean")
    )
    assert_same_rows(means_df, [("LIC", 15.0), ("unknown", 20.0), (None, 100 / 6)])
    assert_same_rows(
        run("indicator_correlations", **tables),
        [(2010, "poverty_ratio", "total_population", 3, -1.0)],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "food_rejected_rows",
            [(4, None, "A-b", None, "no_area"), (5, "X", "A-b", "2018-20", "bad_year")],
        ),
        (
            "food_value_cast_audit",
            [("A (b)", 3, 0, 2, 1, 0, 3.0, 10.0), ("A-b", 2, 1, 0, 0, 1, None, None)],
        ),
        ("food_first_value_conflicts", [("X", "A (b)", 2020, 3, 3, "<2.5", 3.0, True)]),
        (
            "food_item_column_names",
            [("A (b)", "a_b", 3, 2, True), ("A-b", "a_b", 2, 2, True)],
        ),
    ],
)
def test_food_jobs_report_data_quality_issues_in_bulk_file(run, name, expected):
    valid_rows = [
        ("X", "A (b)", "2018-2020", "<2.5"),
        ("X", "A (b)", "2020", " 3 "),
        ("X", "A (b)", "2020", "1e1"),
    ]
    food_rows = make_food_lines(
        *valid_rows, (None, "A-b", None, " "), ("X", "A-b", "2018-20", "1,5")
    )
    assert_same_rows(run(name, food_rows=food_rows), expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("poverty_year_collapse", [("AAA", 2015, 4, 20.0, 60.0, 70.0, False)]),
        (
            "subnational_poverty_spread",
            [("AAA", 2015, 2, 40.0, 20.0, 40.0, 60.0, "north")],
        ),
        (
            "poverty_index_consistency",
            [
                (1, 2, "AAA", 0.4, 0.3, "mismatch"),
                (1, 3, "AAA", 20.0, 0.07, "range"),
                (1, 4, "AAA", None, 0.1, "missing"),
            ],
        ),
    ],
)
def test_poverty_jobs_handle_national_and_subnational_records(run, name, expected):
    districts = [
        (0.4, "60", 50, "north"),
        (20, 10, 70, "north"),
        ("withheld", 20, 50, "south"),
    ]
    records = [
        make_survey(0.2, 40, 50),
        *[
            make_survey(*metrics, admin1_code=district)
            for *metrics, district in districts
        ],
    ]
    assert_same_rows(
        run(name, poverty_responses=[make_response(1, *records)]), expected
    )


def test_schema_drift_detects_field_renames_and_type_changes(run):
    responses = [
        make_response(1, {"mpi": 0.2, "headcount_ratio": 40}),
        make_response(8, {"score": 0.2, "headcount_ratio": "40"}),
    ]
    drift_df = (
        run("poverty_schema_drift", poverty_responses=responses)
        .filter("is_new")
        .select("field_name", "json_type")
    )
    assert_same_rows(
        drift_df,
        [("mpi", "absent"), ("score", "number"), ("headcount_ratio", "string")],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("undernourishment_source_check", [(2015, 7.0, "9.5", 9.5, 2.5)]),
        (
            "master_view_with_prices",
            [(2015, None, None, 0, None, 0, 0), (2021, 0.4, None, 1, 1.5, 1, 0)],
        ),
        (
            "source_join_coverage",
            [
                (2015, True, True, 1, "complete"),
                (2016, False, True, 0, "dropped"),
                (2021, True, False, 0, "partial"),
            ],
        ),
    ],
)
def test_cross_source_jobs_join_records_for_single_country(run, name, expected):
    result_df = run(
        name,
        **make_macro_inputs(
            ("undernourishment_prev_pct", "AAA", 2015, 7.0),
            ("poverty_ratio", "AAA", 2021, 40.0),
        ),
        food_rows=make_food_lines(
            *[
                (COUNTRIES[0][1], UNDERNOURISHMENT_ITEM, year, "9.5")
                for year in ("2015", "2016")
            ]
        ),
        poverty_responses=[make_response(1, {})],
        price_quotes=quotes([2.0] * 12 + [3.0]),
        conflict_events=[make_event(1, 0), make_event(2, 12)],
    )
    assert_same_rows(result_df, [("AAA", *row) for row in expected])
