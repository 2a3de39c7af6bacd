"""Tests for models and approximate aggregates: accuracy on held-out values and absence of data leakage."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from panelspark.crosscheck import build_sql_query
from panelspark.jobs import JOBS
from panelspark.plans.conflict.effect import conflict_price_effect
from panelspark.plans.models.imputation import indicator_imputation
from panelspark.plans.models.nowcast import score_stunting, stunting_nowcast
from panelspark.plans.models.profiles import PROFILE, country_segments, peer_countries
from panelspark.plans.models.spike_risk import SPIKE_MODEL, price_spike_risk
from panelspark.plans.models.year_effects import indicator_two_way_effects
from panelspark.plans.prices.national import approx_market_coverage
from panelspark.sinks.warehouse import Warehouse
from tests.messy import CATALOG, COUNTRIES
from tests.support import (
    assert_same_rows,
    make_timestamp,
    read_landed,
    to_sorted_rows,
    run_sql,
    run_statement,
    write_landing,
)

MACRO_INPUTS = ["macro_records", "series_catalog", "countries"]


def query(folder: str, cte_name: str, sql: str):
    return run_sql(folder, f"WITH {cte_name} AS ({build_sql_query(cte_name)}) {sql}")


def copy_with_perturbed_values(source_dir: str, target_dir, predicate) -> str:
    """Copy the macro inputs, halving the in-range values for which `predicate(indicator, year)` is true."""
    tables = {name: read_landed(source_dir, name) for name in MACRO_INPUTS}
    catalog = {
        series: (indicator, low, high)
        for series, indicator, _, low, high, _ in tables["series_catalog"]
    }

    def perturb(series: str, economy: str, label: str, value: float | None) -> tuple:
        indicator, low, high = catalog.get(series, ("", 0, 0))
        is_in_range = value is not None and low <= value <= high
        should_perturb = (
            is_in_range and label[2:].isdigit() and predicate(indicator, int(label[2:]))
        )
        return series, economy, label, value / 2 if should_perturb else value

    return write_landing(
        target_dir,
        **tables
        | {"macro_records": [perturb(*row) for row in tables["macro_records"]]},
    )


def copy_with_perturbed_future(source_dir: str, target_dir, cutoff_date: date) -> str:
    """Copy the quotes and conflict events, perturbing prices and dropping events on or after `cutoff_date`."""
    quotes = [
        (
            *row[:5],
            row[5] * (2 + row[0] % 3) if row[5] and row[4] >= cutoff_date else row[5],
            row[6],
        )
        for row in read_landed(source_dir, "price_quotes")
    ]
    events = [
        row
        for row in read_landed(source_dir, "conflict_events")
        if row[3] < cutoff_date
    ]
    return write_landing(target_dir, price_quotes=quotes, conflict_events=events)


def load_profiles(folder: str) -> pd.DataFrame:
    observations = (
        run_statement(folder, "valid_observations").to_pandas().sort_values("year")
    )
    return (
        observations.groupby(["country_code", "indicator"])["value"]
        .last()
        .unstack()[PROFILE]
        .dropna()
    )


def test_peers_match_exact_nearest_neighbors(spark, folder):
    profiles = dict(load_profiles(folder).iterrows())
    expected = [
        (code, rank, peer, distance)
        for code, profile in profiles.items()
        for rank, (distance, peer) in enumerate(
            sorted(
                (math.dist(profile, other), peer)
                for peer, other in profiles.items()
                if peer != code
            )[:5],
            start=1,
        )
    ]
    assert_same_rows(peer_countries(spark, folder), expected)


def test_segments_are_converged_ordered_and_tighter_than_quartiles(
    spark, sample_dir, tmp_path
):
    result_df = country_segments(spark, sample_dir)
    actual = result_df.toPandas().set_index("country_code").sort_index()
    points = actual[PROFILE]
    centroids = actual.groupby("segment").mean()
    assert np.array_equal(points, load_profiles(sample_dir))
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["basic_water_access_pct"].is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == actual["segment"]).mean() >= 0.99

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(actual["segment"]) < compute_inertia(
        pd.qcut(points["basic_water_access_pct"], 4, labels=False)
    )
    reordered_dir = write_landing(
        tmp_path, **{name: read_landed(sample_dir, name)[::-1] for name in MACRO_INPUTS}
    )
    assert_same_rows(country_segments(spark, reordered_dir), result_df)


def test_assigns_every_country_when_fewer_profiles_than_segments(spark, messy_dir):
    actual = country_segments(spark, messy_dir).toPandas()
    assert sorted(actual["country_code"]) == list(load_profiles(messy_dir).index)
    assert actual["segment"].between(1, 4).all()


def test_year_effects_match_dummy_variable_least_squares(spark, sample_dir):
    expected = []
    observations = (
        run_statement(sample_dir, "valid_observations")
        .to_pandas()
        .query("unit == 'percent'")
    )
    for indicator, rows in observations.groupby("indicator"):
        dummies = np.hstack(
            [
                pd.get_dummies(rows["year"], drop_first=True),
                pd.get_dummies(rows["country_code"]),
            ]
        )
        effects = [
            0.0,
            *np.linalg.lstsq(dummies.astype(float), rows["value"])[0].tolist(),
        ]
        for (year, values), effect in zip(
            rows.groupby("year")["value"], effects, strict=False
        ):
            expected.append(
                (indicator, int(year), len(values), float(values.mean()), effect)
            )
    assert_same_rows(indicator_two_way_effects(spark, sample_dir), expected)


def test_year_effect_is_null_when_disconnected_from_base_year(spark, tmp_path):
    values = {
        "AAA": {2011: 10, 2013: 13},
        "BBB": {2013: 50, 2016: 49},
        "CCC": {2012: 1, 2014: 2},
    }
    records = [
        ("IND.0", code, f"YR{year}", float(value))
        for code in values
        for year, value in values[code].items()
    ]
    landing = write_landing(
        tmp_path, countries=COUNTRIES, series_catalog=CATALOG, macro_records=records
    )
    effects = dict(
        indicator_two_way_effects(spark, landing)
        .select("year", "year_effect")
        .collect()
    )
    assert effects == pytest.approx({2011: 0, 2012: None, 2013: 3, 2014: None, 2016: 2})


def test_nowcast_beats_mean_baseline_without_target_leakage(
    spark, sample_dir, tmp_path, warehouse_dir
):
    result_df = stunting_nowcast(spark, sample_dir, warehouse_dir)
    scored = result_df.toPandas()
    observations = run_statement(sample_dir, "valid_observations").to_pandas()
    train_mean = observations.query(
        "indicator == 'child_stunting_pct' and year <= 2020"
    )["value"].mean()
    mae = (scored["predicted"] - scored["observed"]).abs().mean()
    assert (
        scored["observed"].count() >= 30
        and mae <= 0.25 * (train_mean - scored["observed"]).abs().mean()
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.last_report("stunting_nowcast")["mean_abs_error"] == pytest.approx(
        mae
    )

    unseen_country_df = spark.createDataFrame(
        [("NEW", 50.0, 55.0, 45.0, 60.0)], ["country_code", *PROFILE]
    )
    assert 25 < score_stunting(unseen_country_df, warehouse).first().predicted < 45
    perturbed_dir = copy_with_perturbed_values(
        sample_dir,
        tmp_path,
        lambda name, year: name == "child_stunting_pct" and year > 2020,
    )
    assert_same_rows(
        stunting_nowcast(spark, perturbed_dir).drop("observed"),
        result_df.drop("observed"),
    )


def test_nowcast_covers_every_recent_year_with_complete_profile(spark, folder):
    expected = query(
        folder,
        "valid_observations",
        f"""SELECT country_code, year, max(value) FILTER (indicator = 'child_stunting_pct'), true
            FROM valid_observations WHERE year > 2020
            GROUP BY ALL HAVING count(*) FILTER (indicator IN {tuple(PROFILE)}) = 4""",
    )
    actual_df = stunting_nowcast(spark, folder).selectExpr(
        "country_code", "year", "observed", "predicted BETWEEN 0 AND 100"
    )
    assert_same_rows(actual_df, expected)


def test_imputation_beats_series_mean_without_holdout_leakage(
    spark, sample_dir, tmp_path, warehouse_dir
):
    result_df = indicator_imputation(spark, sample_dir, warehouse_dir)
    means = query(
        sample_dir,
        "valid_observations",
        """SELECT country_code, indicator, avg(value) AS mean FROM valid_observations
           WHERE (year + length(indicator)) % 5 != 0 GROUP BY ALL""",
    )
    scored = result_df.toPandas().merge(means.to_pandas())
    mae = (scored["imputed"] - scored["hidden_value"]).abs().mean()
    assert mae <= 0.7 * (scored["mean"] - scored["hidden_value"]).abs().mean()
    assert Warehouse(spark, warehouse_dir).last_report("indicator_imputation")[
        "mean_abs_error"
    ] == pytest.approx(mae)
    perturbed_dir = copy_with_perturbed_values(
        sample_dir, tmp_path, lambda name, year: (year + len(name)) % 5 == 0
    )
    assert_same_rows(
        indicator_imputation(spark, perturbed_dir).drop("hidden_value"),
        result_df.drop("hidden_value"),
    )


def test_imputation_fills_every_missing_or_held_out_value_within_range(spark, folder):
    expected = query(
        folder,
        "valid_observations",
        """, visible AS (FROM valid_observations WHERE unit = 'percent' AND (year + length(indicator)) % 5 != 0)
           SELECT country_code, indicator, year, value, true
           FROM (SELECT DISTINCT country_code, indicator, unnest(generate_series(2010, 2024)) AS year FROM visible)
           ANTI JOIN visible USING (country_code, indicator, year)
           LEFT JOIN valid_observations USING (country_code, indicator, year)""",
    )
    actual_df = indicator_imputation(spark, folder)
    in_range = (
        "imputed BETWEEN IF(indicator = 'population_growth_annual_pct', -15, 0) AND 150"
    )
    assert_same_rows(actual_df.selectExpr(*actual_df.columns[:-1], in_range), expected)


def test_risk_model_ranks_spikes_higher_without_lookahead_bias(
    spark, sample_dir, tmp_path, warehouse_dir
):
    result_df = price_spike_risk(spark, sample_dir, warehouse_dir)
    scored = result_df.toPandas()
    positives, negatives = (
        scored["risk"][scored["is_spike"] == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.9
    assert scored["risk"].mean() == pytest.approx(scored["is_spike"].mean(), abs=0.03)
    assert Warehouse(spark, warehouse_dir).last_report(SPIKE_MODEL)[
        "auc"
    ] == pytest.approx(auc, abs=0.001)

    perturbed_df = price_spike_risk(
        spark, copy_with_perturbed_future(sample_dir, tmp_path, date(2024, 6, 1))
    )
    assert_same_rows(
        *[
            df.where("month_start <= '2024-06-01'").drop("is_spike")
            for df in (perturbed_df, result_df)
        ]
    )


@pytest.mark.parametrize("min_events", [1, 3])
def test_recovers_simulated_conflict_effect_despite_inflation_and_seasonality(
    spark, tmp_path, min_events
):
    rng, true_effects = Random(5), {1: 20.0, 2: 10.0}
    markets, quotes, events = [], [], []
    for market in range(120):
        country = f"C{market % 6}"
        coords = (market / 2, 30.0)
        outbreak_month = rng.randrange(8, 22) if market % 4 else None
        markets.append((market, country, None, *coords))
        for month in range(30):
            day = date(2020 + month // 12, month % 12 + 1, 1)
            lift = (
                1 + true_effects.get(month - outbreak_month, 0) / 100
                if outbreak_month
                else 1
            )
            level = math.exp(
                0.01 * (market % 6) * month
                + 0.2 * math.sin(month)
                + rng.gauss(0, 0.005)
            )
            quotes.append(
                (
                    len(quotes),
                    country,
                    market,
                    "maize",
                    day,
                    (1 + market) * level * lift,
                    make_timestamp(0),
                )
            )
            # Events in other months stay below the outbreak threshold and do not affect prices.
            for _ in range(
                min_events if month == outbreak_month else (market + month) % min_events
            ):
                events.append(
                    (
                        len(events),
                        make_timestamp(0),
                        country,
                        day + timedelta(days=20),
                        "riot",
                        *coords,
                        0,
                    )
                )
    landing = write_landing(
        tmp_path, markets=markets, price_quotes=quotes, conflict_events=events
    )
    actual = {
        row.months_after: row
        for row in conflict_price_effect(
            spark, landing, min_events=min_events
        ).collect()
    }
    assert {offset: row.effect_pct for offset, row in actual.items()} == pytest.approx(
        {offset: true_effects.get(offset, 0) for offset in [-3, -2, *range(10)]},
        abs=0.4,
    )
    assert all(
        actual[offset].is_raised and actual[offset].series_hit == 90
        for offset in true_effects
    )


@pytest.mark.parametrize(
    ("name", "used", "values"),
    [
        (
            "approx_indicator_quantiles",
            "observations",
            "indicator, year, list(value ORDER BY value)",
        ),
        (
            "approx_price_quantiles",
            "counted_quotes",
            "country_code, commodity, year(quoted_on), list(price ORDER BY price)",
        ),
    ],
)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder, name, used, values
):
    groups = {
        row[:-1]: row[-1]
        for row in to_sorted_rows(
            query(folder, used, f"SELECT {values} FROM {used} GROUP BY ALL")
        )
    }
    actual = {row[:-4]: row[-4:] for row in to_sorted_rows(JOBS[name](spark, folder))}
    assert actual.keys() == groups.keys()
    for key, (size, *quantiles) in actual.items():
        assert size == len(groups[key])
        for prob, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            low_rank = bisect_left(groups[key], value)
            high_rank = bisect_right(groups[key], value)
            assert (
                low_rank < high_rank
                and low_rank <= (prob + 0.01) * size
                and high_rank >= (prob - 0.01) * size
            )


def test_approx_market_counts_are_within_tolerance_at_all_aggregation_levels(
    spark, folder
):
    markets = defaultdict(set)
    for _, country, market, _, day, price, _ in read_landed(folder, "price_quotes"):
        if price is not None and price > 0:
            for key in [
                (code, day.strftime(fmt))
                for code in (country, None)
                for fmt in ("%Y-%m", "%Y")
            ]:
                markets[key].add(market)
    actual = {
        row[:2]: row[2] for row in to_sorted_rows(approx_market_coverage(spark, folder))
    }
    assert actual == pytest.approx(
        {key: len(ids) for key, ids in markets.items()}, rel=0.03
    )
