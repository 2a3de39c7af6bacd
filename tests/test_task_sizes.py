"""Tests that task count scales with input and task size stays bounded, even with few shuffle partitions configured."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from panelspark.jobs import JOBS
from panelspark.operators import ordering
from panelspark.operators.ordering import with_previous
from panelspark.operators.skew import HOT_GROUP_ROWS, Groups
from panelspark.session import overridden
from panelspark.sinks.scratch import materialize
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_timestamp,
    write_landing,
)

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with overridden(spark, {"spark.panelspark.taskRows": str(ROWS_PER_TASK)}):
        yield


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the intermediate DataFrames that the ordering operators materialize for skewed groups."""
    captured_dfs = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda rows: captured_dfs.append(rows) or materialize(rows),
    )
    return captured_dfs


def largest_task(rows, weight: str = "1") -> int:
    """Return the input row count of the largest task, counting each row in `rows` as `weight` input rows."""
    task_sizes_df = rows.groupBy(F.spark_partition_id()).agg(
        F.expr(f"sum({weight}) AS size")
    )
    return max(task.size for task in task_sizes_df.collect())


def make_monthly_quotes(num_markets: int, prices: list[float]) -> list[tuple]:
    """Generate the same monthly price series for every market, with each market in a separate country."""
    days = [make_timestamp(15 + 30.44 * month) for month in range(len(prices))]
    market_prices = enumerate(
        product(range(num_markets), zip(days, prices, strict=True))
    )
    return [
        (quote_id, f"C{market}", market, "rice", day.date(), price, day)
        for quote_id, (market, (day, price)) in market_prices
    ]


@pytest.mark.parametrize("economies", [250, 1000])
def test_duplicate_cell_detection_has_bounded_task_size(spark, tmp_path, economies):
    records = [
        ("S", f"E{i}", "YR2020", value)
        for i in range(economies)
        for value in (1.0, 1.0, i % 2, None)
    ]
    landing_dir = write_landing(tmp_path, macro_records=records)
    duplicates_df = JOBS["macro_duplicate_cells"](spark, landing_dir)
    assert_matches_statement(duplicates_df, landing_dir, "macro_duplicate_cells")
    assert largest_task(duplicates_df, "records") <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("markets", [50, 200])
def test_both_seasonality_medians_have_bounded_task_size(
    spark, tmp_path, capsys, markets
):
    quotes = make_monthly_quotes(markets, [2.0, 2.5, 3.0] * 8)
    landing_dir = write_landing(tmp_path, price_quotes=quotes)
    seasonality_df = JOBS["price_seasonality"](spark, landing_dir)
    seasonality_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(market_id.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    # The row count is estimated from a sample, so allow some tolerance.
    assert [len(quotes) / int(n) for n in partition_counts] == pytest.approx(
        [ROWS_PER_TASK] * 2, rel=0.2
    )
    assert_matches_statement(seasonality_df, landing_dir, "price_seasonality")


@pytest.mark.parametrize("markets", [200, 800])
def test_decimal_error_detection_has_bounded_task_size(spark, tmp_path, markets):
    landing_dir = write_landing(
        tmp_path, price_quotes=make_monthly_quotes(markets, [2.0, 2.0, 20.0, 2.0, 2.0])
    )
    decimal_errors_df = JOBS["price_decimal_slips"](spark, landing_dir)
    assert_matches_statement(decimal_errors_df, landing_dir, "price_decimal_slips")
    assert decimal_errors_df.count() == markets
    assert largest_task(decimal_errors_df, "5") <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("count", [2000, 4000])
def test_decimal_error_detection_on_skewed_series_has_bounded_task_size(
    spark, tmp_path, stored_steps, count
):
    day = make_timestamp(15)
    prices = [25.0, *(2 + i / count for i in range(count))]
    quotes = [
        (quote_id, "AAA", 1, "rice", day.date(), price, day)
        for quote_id, price in enumerate(prices)
    ]
    landing_dir = write_landing(
        tmp_path, price_quotes=quotes + quotes[::10] + quotes[:1] * 1000
    )
    with overridden(spark, {HOT_GROUP_ROWS: str(ROWS_PER_TASK)}):
        decimal_errors_df = JOBS["price_decimal_slips"](spark, landing_dir)
    assert_matches_statement(decimal_errors_df, landing_dir, "price_decimal_slips")
    assert [row.quote_id for row in decimal_errors_df.collect()] == [0]
    assert max(map(largest_task, stored_steps)) <= 2 * ROWS_PER_TASK


def test_heavily_duplicated_rows_are_not_shuffled_to_one_task(spark):
    df = spark.range(0, 4000, numPartitions=20).selectExpr(
        "'all' AS key", "IF(id % 2 = 0, id, NULL) AS value"
    )
    task_sizes = []

    def count_values(part_df):
        task_sizes.append(largest_task(part_df))
        return part_df.groupBy("key", "value").count()

    with overridden(spark, {HOT_GROUP_ROWS: str(ROWS_PER_TASK)}):
        counts_df = Groups.measure(df, ["key"]).reduce_parts(
            df, ["value"], count_values
        )
    assert_same_rows(
        counts_df,
        [("all", None, 2000), *(("all", value, 1) for value in range(0, 4000, 2))],
    )
    assert max(task_sizes) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("markets", [200, 800])
def test_price_quantiles_have_bounded_task_size(spark, tmp_path, markets):
    landing_dir = write_landing(
        tmp_path,
        price_quotes=make_monthly_quotes(markets, [1.0, 2.0, 3.0, 4.0, 5.0]) * 2,
    )
    quantiles_df = JOBS["approx_price_quantiles"](spark, landing_dir)
    assert set(quantiles_df.collect()) == {
        (f"C{market}", "rice", 2025, 5, 1.0, 3.0, 5.0) for market in range(markets)
    }
    assert largest_task(quantiles_df, "2 * quotes") <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("count", [2000, 4000])
def test_quantile_sketch_on_skewed_group_has_bounded_task_size(
    spark, tmp_path, capsys, count
):
    day = make_timestamp(15)
    quotes = [
        (i, "AAA", i, "rice", day.date(), float(i), day) for i in range(1, count + 1)
    ]
    landing_dir = write_landing(tmp_path, price_quotes=quotes * 2 + quotes[:1] * 1000)
    quantiles_df = JOBS["approx_price_quantiles"](spark, landing_dir)
    quantiles_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(.*quote_id.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert [2 * count / int(n) for n in partition_counts] == pytest.approx(
        [ROWS_PER_TASK], rel=0.2
    )
    (row,) = quantiles_df.collect()
    assert row.quotes == count
    assert [row.p10 / count, row.p50 / count, row.p90 / count] == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.01
    )


def test_group_exceeding_task_size_is_hot_regardless_of_input_fraction(spark):
    df = spark.range(100 * ROWS_PER_TASK).selectExpr(
        f"greatest(id - {3 * ROWS_PER_TASK}, 0) AS key"
    )
    hot_keys_df = Groups.measure(df, ["key"]).hot
    assert hot_keys_df is not None and hot_keys_df.collect() == [(0,)]


def test_partial_aggregates_of_skewed_cell_are_merged_across_tasks(spark, tmp_path):
    values = [*range(1000), *range(0, 1000, 3), *[7, None] * 600]
    macro_records = [("S", "E", "YR2020", value) for value in values]
    food_rows = [
        (i, "Area", "Item", "Value", "2020", "%", str(value))
        for i, value in enumerate(values)
    ]
    landing_dir = write_landing(
        tmp_path, macro_records=macro_records, food_rows=food_rows
    )
    for name in ("macro_duplicate_cells", "food_first_value_conflicts"):
        result = JOBS[name](spark, landing_dir).toArrow()
        assert len(result) == 1
        assert_matches_statement(result, landing_dir, name)


def test_with_previous_has_bounded_task_size(spark):
    df = spark.range(4000).withColumn("key", F.expr("id DIV 4"))
    lagged_df = with_previous(df, Groups.measure(df, ["key"]), ["id"], ["id"])
    consecutive_df = lagged_df.filter("previous.id = id - 1")
    assert consecutive_df.count() == 3000
    assert largest_task(consecutive_df, "4 / 3") <= 2 * ROWS_PER_TASK
