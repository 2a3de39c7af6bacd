"""Tests for skew-aware operators that split hot groups, checked against plain Python results."""

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from panelspark.operators.ordering import (
    grouped_median,
    top_per_group,
    with_median,
    with_previous,
    with_rank,
)
from panelspark.operators.skew import (
    HOT_GROUP_ROWS,
    Groups,
    TooManyRowsError,
    collect_bounded,
)
from panelspark.session import overridden
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_tasks")

_random = Random(1)
GROUPS = {
    "spread": [_random.uniform(-5, 5) for _ in range(200)],
    "long ties": [float(_random.choice([1, 2, 2, 2, 2, 2, 3])) for _ in range(301)],
    "all equal": [7.0] * 150,
    "pair": [1.0, 2.0],
    "lone": [-1.0],
}
ROWS = [
    (key, number, value)
    for key, values in GROUPS.items()
    for number, value in enumerate(values)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, number int, value double")


@pytest.fixture
def groups(rows):
    return Groups.measure(rows, ["key"])


def test_only_large_groups_are_hot(groups):
    assert {row.key for row in groups.hot.collect()} == {
        "spread",
        "long ties",
        "all equal",
    }


def test_default_threshold_flags_only_groups_that_cause_task_skew(spark):
    # Key 0 has a third of the rows; the other 40 keys have 250,000 rows each.
    df = spark.range(15_000_000).selectExpr("greatest(id % 60 - 19, 0) AS key")
    with overridden(spark, {HOT_GROUP_ROWS: ""}):
        assert Groups.measure(df, ["key"]).hot.collect() == [(0,)]
        assert Groups.measure(df, ["key"], can_spill=False).hot.count() == 41


def test_hot_group_limit_keeps_largest_groups_and_preserves_results(
    rows, groups, monkeypatch
):
    monkeypatch.setattr("panelspark.operators.skew.MAX_HOT_GROUPS", 2)
    capped_groups = Groups.measure(rows, ["key"])
    assert {row.key for row in capped_groups.hot.collect()} == {"spread", "long ties"}
    for operator in (with_rank, with_median):
        assert_same_rows(
            operator(rows, capped_groups, "value", "number"),
            operator(rows, groups, "value", "number"),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_plain_join(spark, rows, groups, how):
    labels_df = spark.createDataFrame(
        [("spread", 1), ("pair", 2), ("unused", 3)], "key string, label int"
    )
    assert_same_rows(
        groups.join(rows, labels_df, how), rows.join(labels_df, "key", how)
    )


def test_ties_share_rank_across_slices(rows, groups):
    expected = [
        (*row, 1 + sum(other < row[2] for other in GROUPS[row[0]]), len(GROUPS[row[0]]))
        for row in ROWS
    ]
    assert_same_rows(with_rank(rows, groups, "value", "number"), expected)


def test_grouped_median_ignores_duplicate_rows(rows, groups):
    duplicated_df = rows.union(rows.filter("number % 3 = 0")).withColumn(
        "half", F.col("number") % 2
    )
    medians_df = grouped_median(
        duplicated_df, groups, ["half"], "value", "number", top=F.max("value")
    )
    halves = {
        (key, half): values[half::2]
        for key, values in GROUPS.items()
        for half in (0, 1)
    }
    assert_same_rows(
        medians_df,
        [
            (*key, median(part), len(part), max(part))
            for key, part in halves.items()
            if part
        ],
    )


def test_with_median_adds_group_median_to_every_row(rows, groups):
    actual_df = with_median(rows, groups, "value", "number").select(
        *rows.columns, "median", "group_size"
    )
    assert_same_rows(
        actual_df, [(*row, median(GROUPS[row[0]]), len(GROUPS[row[0]])) for row in ROWS]
    )


def test_with_previous_lags_across_slice_boundaries(rows, groups):
    actual_df = with_previous(rows, groups, ["number"], ["value"]).select(
        "key", "number", "previous.value"
    )
    assert_same_rows(
        actual_df,
        [
            (key, number, GROUPS[key][number - 1] if number else None)
            for key, number, _ in ROWS
        ],
    )


def test_top_per_group_applies_limit_before_shuffle(rows, capsys):
    top_df = top_per_group(rows, ["key"], [F.desc("value"), "number"], 2)
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert_same_rows(
        top_df.select("key", "value"),
        [(key, val) for key in GROUPS for val in sorted(GROUPS[key])[-2:]],
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, groups):
    joined_df = groups.salted_join(
        rows, spark.createDataFrame([("spread", "label")], "key string, label string")
    )
    assert joined_df.count() == len(GROUPS["spread"])
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_collect_bounded_raises_instead_of_truncating(rows):
    with pytest.raises(TooManyRowsError, match="more than 5 things"):
        collect_bounded(rows, 5, "things")


def test_measure_each_detects_hot_groups_for_multiple_groupings(spark):
    df = spark.range(60).selectExpr(
        "greatest(id, 19) AS a", "least(id, 40) AS b", "id AS c"
    )
    by_a, by_b, by_c_and_a = Groups.measure_each(df, ["a"], ["b"], ["c", "a"])
    assert (by_a.hot.collect(), by_b.hot.collect(), by_c_and_a.hot) == (
        [(19,)],
        [(40,)],
        None,
    )
