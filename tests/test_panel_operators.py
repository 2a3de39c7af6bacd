"""Tests for the pivot, fill, source merge and versioning operators."""

import pytest

from panelspark.operators.fill import (
    carry_forward,
    fill_forward_backward,
    fill_forward,
    find_gaps,
    interpolate,
)
from panelspark.operators.fuse import aggregate_max_by_key, merge_sources
from panelspark.operators.reshape import (
    RepeatedKeyError,
    pivot_first,
    pivot_unique,
    require_unique,
)
from panelspark.operators.versions import diff_by_key, get_latest_records
from tests.support import assert_same_rows

SERIES_SCHEMA = "key string, year int, value double"


def test_pivot_unique_keeps_all_null_rows_and_nulls_out_conflicts(spark):
    rows = [
        ("a", "x", 1.0),
        ("a", "x", 1.0),
        ("a", "x", None),
        ("a", "y", 1.0),
        ("a", "y", 2.0),
        ("b", "x", None),
    ]
    long_df = spark.createDataFrame(rows, "key string, label string, value double")
    wide_df = pivot_unique(
        long_df, ["key"], "label", "value", {"x": "x", "y": "y", "never seen": "z"}
    )
    assert wide_df.columns == ["key", "x", "y", "z"]
    assert_same_rows(wide_df, [("a", 1.0, None, None), ("b", None, None, None)])
    with pytest.raises(RepeatedKeyError, match="key='a'"):
        require_unique(long_df, ["key", "label"])


def test_pivot_first_skips_nulls_and_drops_rows_without_values(spark):
    rows = [
        ("a", "x", "3", 9),
        ("a", "x", "<2.5", 5),
        ("a", "x", None, 1),
        ("b", "x", None, 2),
        ("c", "other", "1", 3),
    ]
    long_df = spark.createDataFrame(
        rows, "key string, label string, value string, line int"
    )
    assert_same_rows(
        pivot_first(long_df, ["key"], "label", "value", {"x": "x"}, "line"),
        [("a", "<2.5")],
    )


def test_fills_do_not_cross_series_boundaries(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, 5.0),
        ("a", 3, None),
        ("a", 4, 7.0),
        ("b", 5, None),
    ]
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    ffill_df = fill_forward(df, ["key"], "year", ["value"])
    assert [row.value for row in ffill_df.sort("year").collect()] == [
        None,
        5.0,
        5.0,
        7.0,
        None,
    ]
    assert_same_rows(fill_forward(ffill_df, ["key"], "year", ["value"]), ffill_df)
    ffill_bfill_df = fill_forward_backward(df, ["key"], "year", ["value"])
    assert [row.value for row in ffill_bfill_df.sort("year").collect()] == [
        5.0,
        5.0,
        5.0,
        7.0,
        None,
    ]


def test_missing_periods_are_carried_forward_interpolated_or_reported_as_gaps(spark):
    df = spark.createDataFrame([("a", 2, 1.0), ("a", 5, 7.0)], SERIES_SCHEMA)
    filled_df = carry_forward(df, ["key"], "year", "known", through=6).select(
        "year", "known", "value"
    )
    assert_same_rows(
        filled_df, [(2, 2, 1.0), (3, 2, 1.0), (4, 2, 1.0), (5, 5, 7.0), (6, 5, 7.0)]
    )
    interpolated_df = interpolate(df, ["key"], "year", "value").drop("key")
    assert_same_rows(
        interpolated_df,
        [(2, 1.0, 2, 2), (3, 3.0, 2, 5), (4, 5.0, 2, 5), (5, 7.0, 5, 5)],
    )
    gaps_df = find_gaps(
        df, spark.createDataFrame([("a",), ("b",)], "key string"), ["key"], "year", 1, 5
    )
    assert_same_rows(gaps_df, [("a", 1, 1), ("a", 3, 4), ("b", 1, 5)])


def test_merge_sources_matches_join_then_aggregate(spark):
    base_df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, None)], SERIES_SCHEMA
    )
    source_df = spark.createDataFrame(
        [("a", 1, 0.1, 60.0), ("a", 1, 0.3, 40.0), ("b", 1, 0.5, 1.0)],
        "key string, year int, score double, share double",
    )
    merged_df = merge_sources(base_df, [source_df], ["key", "year"])
    assert_same_rows(merged_df, [("a", 1, 2.0, 0.3, 60.0), ("a", 2, None, None, None)])
    assert_same_rows(
        merged_df,
        aggregate_max_by_key(
            base_df.join(source_df, ["key", "year"], "left"), ["key", "year"]
        ),
    )


def test_get_latest_records_preserves_nulls_in_latest_version(spark):
    df = spark.createDataFrame(
        [("a", None, 1.0), ("a", 2, None), ("a", 1, 9.0), ("b", None, 4.0)],
        SERIES_SCHEMA,
    )
    assert_same_rows(
        get_latest_records(df, ["key"], ["year"]), [("a", 2, None), ("b", None, 4.0)]
    )


def test_diff_by_key_is_null_safe(spark):
    before_df = spark.createDataFrame(
        [("same", None, 1.0), ("changed", 1, None), ("gone", None, None)], SERIES_SCHEMA
    )
    after_df = spark.createDataFrame(
        [("same", None, 1.0), ("changed", 2, 0.0), ("new", None, None)], SERIES_SCHEMA
    )
    changes_df = diff_by_key(before_df, after_df, ["key"]).select(
        "key", "change_kind", "changed_columns"
    )
    assert_same_rows(
        changes_df,
        [
            ("changed", "update", ["value", "year"]),
            ("gone", "delete", None),
            ("new", "insert", None),
        ],
    )
