"""Exact rank, median and lag within groups of any size.

Groups that fit in one task use a regular window. A hot group is range-partitioned into ordered slices; the
window then runs per slice, and one summary row per slice is used to correct results across slice boundaries.
Each boundary splits at most one group, so the correction rows are few enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.skew import Groups, shuffle_partitions
from panelspark.sinks.scratch import materialize


def with_rank(rows: DataFrame, groups: Groups, value: str, identity: str) -> DataFrame:
    """Add `rank` (1 plus the number of rows in the group with a smaller value) and `group_size`.

    `identity` uniquely identifies rows within a group, so even long runs of ties can be split across partitions.
    """
    if groups.hot is not None:
        # Rankings have a few similarly sized groups, so routing non-hot ones separately would only recompute the input.
        return _rank_in_slices(rows, groups.keys, value, identity, groups.tasks)
    window = Window.partitionBy(groups.keys)
    return rows.withColumns(
        {
            "rank": F.rank().over(window.orderBy(value)).cast("bigint"),
            "group_size": F.count("*").over(window),
        }
    )


def grouped_median(
    rows: DataFrame,
    groups: Groups,
    by: Sequence[str],
    value: str,
    identity: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the exact `median` of a non-null value, and the `group_size`, per group and value of `by`.

    Rows with the same `identity` are duplicates and count once. `extra_aggs` are additional aggregates that
    must be insensitive to duplicates, such as a minimum. The result is partitioned by the grouping keys, so a
    downstream window over them needs no extra shuffle.
    """
    keys = [*groups.keys, *by]

    def compute_regular_median(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(keys)
        ordered_window = window.orderBy(value, identity)
        ranked = groups.gather(regular_df).withColumns(
            {
                "rank": F.dense_rank().over(ordered_window).cast("bigint"),
                "value_before": F.lag(value).over(ordered_window),
                "is_copy": F.lag(identity)
                .over(ordered_window)
                .eqNullSafe(F.col(identity)),
            }
        )
        aggregates = {"group_size": F.max("rank"), **extra_aggs}
        with_aggs = ranked.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        median = F.expr(
            f"IF(group_size % 2 = 1, {value}, value_before / 2 + {value} / 2) AS median"
        )
        return with_aggs.filter("rank = group_size DIV 2 + 1 AND NOT is_copy").select(
            *keys, median, *aggregates
        )

    def compute_hot_median(hot_df: DataFrame) -> DataFrame:
        deduplicated = _deduplicate_hot_groups(hot_df, groups, identity)
        return groups.gather(
            _median_in_slices(
                deduplicated, keys, value, identity, groups.hot_tasks, **extra_aggs
            )
        )

    return groups.route(rows, compute_regular_median, compute_hot_median)


def with_median(
    rows: DataFrame, groups: Groups, value: str, identity: str
) -> DataFrame:
    """Deduplicate the rows and add their group's exact `median` and `group_size`."""
    window = Window.partitionBy(groups.keys)

    def add_regular_median(regular_df: DataFrame) -> DataFrame:
        rank_columns = {
            "rank": F.row_number().over(window.orderBy(value)),
            "group_size": F.count("*").over(window),
        }
        lower, upper = (middle.over(window) for middle in _middle_values(value))
        deduplicated = groups.gather(regular_df).distinct()
        return (
            deduplicated.withColumns(rank_columns)
            .withColumn("median", lower / 2 + upper / 2)
            .drop("rank")
        )

    def add_hot_median(hot_df: DataFrame) -> DataFrame:
        deduplicated = materialize(_deduplicate_hot_groups(hot_df, groups, identity))
        medians = _median_in_slices(
            deduplicated, groups.keys, value, identity, groups.hot_tasks
        )
        # Safe to broadcast: there is one median per hot group, and the number of hot groups is capped.
        return deduplicated.join(F.broadcast(medians), groups.keys)

    return groups.route(rows, add_regular_median, add_hot_median)


def with_previous(
    rows: DataFrame, groups: Groups, order: list[str], columns: list[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row in the group, or null for the first row.

    `order` must be unique within a group.
    """
    keys, payload = groups.keys, F.struct(*columns)

    def add_lag(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.withColumn(
            "previous",
            F.lag(payload).over(Window.partitionBy(*keys, *extra_keys).orderBy(order)),
        )

    def add_lag_across_slices(hot_df: DataFrame) -> DataFrame:
        sliced = materialize(
            add_lag(
                _range_partition(hot_df, [*keys, *order], groups.hot_tasks), "slice"
            )
        )
        last_rows = sliced.groupBy(*keys, "slice").agg(
            F.max_by(payload, F.struct(*order)).alias("handed_over")
        )
        group_window = Window.partitionBy(keys).orderBy("slice")
        boundaries = last_rows.withColumn(
            "handed_over", F.lag("handed_over").over(group_window)
        )
        joined = sliced.join(
            F.broadcast(boundaries.filter("handed_over IS NOT NULL")),
            [*keys, "slice"],
            "left",
        )
        return joined.withColumn(
            "previous", F.coalesce("previous", "handed_over")
        ).drop("slice", "handed_over")

    return groups.route(
        rows,
        lambda regular_df: add_lag(groups.gather(regular_df)),
        add_lag_across_slices,
    )


def top_per_group(
    rows: DataFrame, keys: list[str], order: list[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their `position`.

    Spark applies the limit in each task before the shuffle, so a hot group does not overload a single task.
    """
    position = F.row_number().over(Window.partitionBy(keys).orderBy(order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def _deduplicate_hot_groups(
    hot_df: DataFrame, groups: Groups, identity: str
) -> DataFrame:
    return groups.reduce_parts(hot_df, [identity], lambda df: df.distinct())


def _range_partition(rows: DataFrame, order: list[str], tasks: int) -> DataFrame:
    """Assign rows to balanced, ordered slices. Boundaries are non-deterministic, so materialize the result."""
    num_slices = max(tasks, shuffle_partitions(rows))
    sliced = rows.repartitionByRange(num_slices, *order).withColumn(
        "slice", F.spark_partition_id()
    )
    return sliced.repartitionById(num_slices, "slice")


def _middle_values(value: str) -> list[Column]:
    """Build aggregates for the lower and upper middle values of ranked rows, which are equal for odd group sizes."""
    return [
        F.max(F.when(F.expr(f"2 * rank <= group_size + {offset}"), F.col(value)))
        for offset in (1, 2)
    ]


def _median_in_slices(
    rows: DataFrame,
    keys: list[str],
    value: str,
    identity: str,
    tasks: int,
    **extra_aggs: Column,
) -> DataFrame:
    lower, upper = _middle_values(value)
    aggregates = {
        "median": lower / 2 + upper / 2,
        "group_size": F.max("group_size"),
        **extra_aggs,
    }
    ranked = _rank_in_slices(rows, keys, value, identity, tasks)
    return ranked.groupBy(keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )


def _rank_in_slices(
    rows: DataFrame, keys: list[str], value: str, identity: str, tasks: int
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "slice")
    local_stats = {
        "rank": F.rank().over(slice_window.orderBy(value)),
        "rows_in_slice": F.count("*").over(slice_window),
    }
    sliced = materialize(
        _range_partition(rows, [*keys, value, identity], tasks).withColumns(local_stats)
    )
    slice_stats = sliced.groupBy(*keys, "slice").agg(
        F.count("*").alias("size"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.max("rank").alias("rank_of_highest"),
    )
    group_window = Window.partitionBy(keys).orderBy("slice")
    slice_stats = slice_stats.withColumns(
        {
            "offset": F.sum("size").over(group_window) - F.col("size"),
            "group_size": F.sum("size").over(Window.partitionBy(keys)),
            "value_before": F.lag("highest").over(group_window),
        }
    )
    # A run of ties can span slices; every row in it gets the rank of the run's first row.
    run_start = F.expr("IF(highest <=> value_before, NULL, offset + rank_of_highest)")
    previous_run_start = F.max(run_start).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_rank = F.when(F.expr("lowest = value_before"), previous_run_start).otherwise(
        F.col("offset") + 1
    )
    split_group_stats = slice_stats.filter("size < group_size")
    offsets = split_group_stats.select(
        *keys, "slice", "offset", "group_size", first_rank.alias("start")
    )
    return sliced.join(F.broadcast(offsets), [*keys, "slice"], "left").select(
        *rows.columns,
        F.expr("coalesce(IF(rank = 1, start, offset + rank), rank) AS rank"),
        F.expr("coalesce(group_size, rows_in_slice) AS group_size"),
    )
