"""Detect and mitigate data skew, where a few groups hold most of the rows."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelspark.sources.literals import create_small_df

# Session config for the row count above which a group is split across tasks. If unset, a group must exceed the
# default below and also fill half a shuffle partition, since splitting it gains nothing otherwise.
# Partitions grow with the input, so exceeding the target rows per task also makes a group hot.
HOT_GROUP_ROWS = "spark.panelspark.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 100_000

# Session config for the target number of rows per task when repartitioning by the grouping keys.
TASK_ROWS = "spark.panelspark.taskRows"
_DEFAULT_TASK_ROWS = 500_000

# Expected number of sampled rows for a group at the threshold. A group twice that size is missed with
# probability below 1e-14.
_HOT_GROUP_SAMPLE_HITS = 100
# Only the largest groups are treated as hot, so their keys can always be broadcast. Any other group holds less
# than 1 / MAX_HOT_GROUPS of all rows, which is no more than a task's fair share.
MAX_HOT_GROUPS = 100_000

Step = Callable[[DataFrame], DataFrame]


class TooManyRowsError(ValueError):
    """Raised when a result expected to be small, such as a list of column names, exceeds its row limit."""


@dataclass(frozen=True)
class Groups:
    """Non-null grouping `keys` and their `hot` values: those with too many rows for a single task.

    `tasks` is the number of tasks needed for all rows, and `hot_tasks` the number needed for the hot groups.
    """

    keys: list[str]
    hot: DataFrame | None = None
    tasks: int = 1
    hot_tasks: int = 1

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: list[str],
        *,
        row_cost: float = 1.0,
        can_spill: bool = True,
    ) -> "Groups":
        """Eagerly detect hot groups by sampling only the key columns, with minimal shuffle.

        The estimate affects the execution strategy, never the result. It can therefore be computed on raw rows,
        which are cheap to scan, and reused for derived data. `row_cost` is the relative weight of each row.
        If `can_spill` is false, the size threshold alone determines whether a group is hot.
        """
        return cls.measure_each(df, keys, row_cost=row_cost, can_spill=can_spill)[0]

    @classmethod
    def measure_each(
        cls,
        df: DataFrame,
        *groupings: list[str],
        row_cost: float = 1.0,
        can_spill: bool = True,
    ) -> list["Groups"]:
        """Like `measure`, but for several groupings of the same DataFrame, using a single sample."""
        configured_threshold = df.sparkSession.conf.get(HOT_GROUP_ROWS, None)
        task_rows = (
            int(df.sparkSession.conf.get(TASK_ROWS, None) or _DEFAULT_TASK_ROWS)
            / row_cost
        )
        threshold = (
            int(configured_threshold) / row_cost
            if configured_threshold
            else min(_DEFAULT_HOT_GROUP_ROWS / row_cost, task_rows)
        )
        fraction = min(1.0, _HOT_GROUP_SAMPLE_HITS / min(threshold, task_rows))
        columns = list(dict.fromkeys(chain(*groupings)))
        grouped_sample = (
            df.select(columns)
            .sample(fraction, seed=0)
            .groupingSets([*groupings, []], *columns)
        )
        counts = grouped_sample.agg(
            F.expr("count(*) AS _hits"), F.expr("grouping_id() AS _grouping")
        )
        is_total = f"_grouping = {2 ** len(columns) - 1}"
        # The grand total sorts first: no group has a higher count or a higher grouping ID.
        largest = counts.filter(f"{is_total} OR _hits > {threshold * fraction}").sort(
            F.desc("_hits"), F.desc("_grouping")
        )
        total, *candidates = largest.limit(1 + MAX_HOT_GROUPS).collect() or [None]
        tasks = math.ceil(total["_hits"] / fraction / task_rows) if total else 1
        if candidates and can_spill and not configured_threshold:
            half_partition_hits = total["_hits"] / shuffle_partitions(df) / 2
            full_task_hits = task_rows * fraction * max(row_cost, 1)
            hit_threshold = min(half_partition_hits / max(row_cost, 1), full_task_hits)
            candidates = [
                group for group in candidates if group["_hits"] > hit_threshold
            ]

        def build_groups(keys: list[str]) -> Groups:
            grouping_id = sum(
                (name not in keys) << bit for bit, name in enumerate(reversed(columns))
            )
            if hot := [
                group for group in candidates if group["_grouping"] == grouping_id
            ]:
                hot_keys = F.broadcast(
                    create_small_df(df.sparkSession, hot, counts.schema).select(keys)
                )
                return cls(
                    keys,
                    hot_keys,
                    tasks,
                    math.ceil(
                        sum(group["_hits"] for group in hot) / fraction / task_rows
                    ),
                )
            return cls(keys, tasks=tasks)

        return list(map(build_groups, groupings))

    def within(self, df: DataFrame, keys: list[str]) -> "Groups":
        """Like `measure`, but for subgroups. Skips sampling if no parent group is hot, as no subgroup can be."""
        return (
            Groups(keys, tasks=self.tasks)
            if self.hot is None
            else Groups.measure(df, keys)
        )

    def route(self, df: DataFrame, regular_step: Step, hot_step: Step) -> DataFrame:
        """Apply `hot_step` to the rows of hot groups and `regular_step` to all others, then union the results."""
        if self.hot is None:
            return regular_step(df)
        regular_df, hot_df = (
            df.join(self.hot, self.keys, how) for how in ("left_anti", "left_semi")
        )
        return regular_step(regular_df).unionByName(hot_step(hot_df))

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the grouping keys, scaling the partition count with the number of rows.

        By default, Spark never exceeds the session's shuffle partition count, and coalesces partitions by their
        compressed size, which is far less than the rows occupy in a task's hash tables and sort buffers.
        """
        if self.tasks == 1:
            return df.repartition(*self.keys)
        return df.repartition(
            max(self.tasks, df.sparkSession.sparkContext.defaultParallelism), *self.keys
        )

    def reduce_parts(
        self, hot_df: DataFrame, by: list[str], partial_agg: Step
    ) -> DataFrame:
        """Aggregate each `by` subgroup of the hot groups, in fixed-size tasks.

        A subgroup that is itself hot, for example due to heavy duplication, is reduced map-side before the shuffle.
        """
        if self.hot_tasks == 1:
            return partial_agg(hot_df)
        keys = [*self.keys, *by]
        # The `by` columns may be null, but their hash never is.
        hashed = hot_df.withColumn("_part", F.xxhash64(*keys))
        subgroups = Groups.measure(hashed, ["_part"])
        return subgroups.route(
            hashed,
            lambda regular_df: partial_agg(
                Groups(keys, tasks=subgroups.tasks).gather(regular_df.drop("_part"))
            ),
            lambda hot_subgroup_df: partial_agg(hot_subgroup_df.drop("_part")),
        )

    def aggregate(
        self, df: DataFrame, by: list[str], partial_agg: Step, final_agg: Step
    ) -> DataFrame:
        """Run a two-stage aggregation per group, such as one over distinct values.

        `partial_agg` reduces each `by` subgroup, and `final_agg` combines the partial results.
        Regular groups are repartitioned by key first, which avoids any further shuffle. Hot groups are
        shuffled at each stage, which spreads their work over many tasks.
        """
        return self.route(
            df,
            lambda regular_df: final_agg(partial_agg(self.gather(regular_df))),
            lambda hot_df: final_agg(self.reduce_parts(hot_df, by, partial_agg)),
        )

    def annotate(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row, without shuffling the rows of hot groups."""
        window = Window.partitionBy(*self.keys)
        named_aggs = [agg.alias(name) for name, agg in aggregates.items()]
        return self.route(
            df,
            lambda regular_df: regular_df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            ),
            lambda hot_df: hot_df.join(
                F.broadcast(hot_df.groupBy(*self.keys).agg(*named_aggs)), self.keys
            ),
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table that has at most one small row per group.

        Lookup rows for hot keys are broadcast, so the rows of hot groups are not shuffled.
        """
        return self.route(
            df,
            lambda regular_df: regular_df.join(lookup_df, self.keys, how),
            lambda hot_df: hot_df.join(
                F.broadcast(lookup_df.join(self.hot, self.keys, "left_semi")),
                self.keys,
                how,
            ),
        )

    def salted_join(
        self,
        large_df: DataFrame,
        small_df: DataFrame,
        small_groups: "Groups | None" = None,
    ) -> DataFrame:
        """Run a many-to-many inner join, salting the hot keys. Neither side should contain duplicate rows.

        For a hot key, rows of `large_df` are spread over all salt buckets and rows of `small_df` are replicated to
        each. The roles are swapped for keys that are hot only in `small_groups`, the groups of `small_df`.
        """

        def join_hot(hot_df: DataFrame) -> DataFrame:
            num_salts = shuffle_partitions(hot_df)
            hashable_columns = [
                name for name, dtype in hot_df.dtypes if "map<" not in dtype
            ]
            salted = hot_df.withColumn(
                "_salt", F.pmod(F.hash(*hashable_columns), F.lit(num_salts))
            )
            all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
            replicated = small_df.join(self.hot, self.keys, "left_semi").withColumn(
                "_salt", all_salts
            )
            return salted.join(replicated.hint("merge"), [*self.keys, "_salt"]).drop(
                "_salt"
            )

        def join_regular(regular_df: DataFrame) -> DataFrame:
            return (
                small_groups.salted_join(small_df, regular_df)
                if small_groups
                else regular_df.join(small_df, self.keys)
            )

        return self.route(large_df, join_regular, join_hot)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `TooManyRowsError` rather than truncating if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"There are more than {limit} {description}.")
    return rows
