"""Gap filling for time series with at most one row per period.

A period is an integer, such as a year or a month index. The length of a series is bounded by the number of periods,
regardless of the raw row count, so its window partition always fits in one task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions.sql import quoted


def fill_forward(
    df: DataFrame, keys: list[str], period_col: str, columns: list[str]
) -> DataFrame:
    """Fill nulls with the previous non-null value in the series, with no age limit. All columns share one window."""
    running_window = _over_clause(keys, period_col, "CURRENT ROW")
    return df.withColumns(
        {
            name: F.expr(f"last({quoted(name)}) IGNORE NULLS {running_window}")
            for name in columns
        }
    )


def fill_forward_backward(
    df: DataFrame, keys: list[str], period_col: str, columns: list[str]
) -> DataFrame:
    """Forward-fill, then backfill leading nulls with the first non-null value in the series."""
    running_window = _over_clause(keys, period_col, "CURRENT ROW")
    full_window = _over_clause(keys, period_col, "UNBOUNDED FOLLOWING")

    def fill_column(name: str) -> Column:
        return F.expr(
            f"coalesce(last({name}) IGNORE NULLS {running_window}, first({name}) IGNORE NULLS {full_window})"
        )

    return df.withColumns({name: fill_column(quoted(name)) for name in columns})


def with_provenance(
    df: DataFrame, period_col: str, provenance_cols: Mapping[str, str]
) -> DataFrame:
    """For each column in `provenance_cols`, add one that holds the period wherever the column is not null.

    When forward-filled along with the values, it records the period each value came from.
    """
    return df.withColumns(
        {
            name: F.when(F.col(column).isNotNull(), F.col(period_col))
            for column, name in provenance_cols.items()
        }
    )


def carry_forward(
    df: DataFrame,
    keys: list[str],
    period_col: str,
    source_col: str,
    through: Column | int | None = None,
) -> DataFrame:
    """Repeat each row for the missing periods after it, recording its original period in `source_col`.

    A series ends at its last row, or extends to `through` if given. No row may be later than `through`.
    """
    observed_df = df.withColumnRenamed(period_col, source_col)
    end_period = F.coalesce(
        F.lead(source_col).over(_ordered_window(keys, source_col)) - 1,
        F.lit(through),
        F.col(source_col),
    )
    return observed_df.withColumn(
        period_col, F.sequence(source_col, end_period)
    ).withColumn(period_col, F.explode_outer(period_col))


def interpolate(
    df: DataFrame, keys: list[str], period_col: str, value_col: str
) -> DataFrame:
    """Add the missing periods between observations and linearly interpolate their values.

    `before` and `after` hold the nearest observed periods, and are equal if the period itself was observed.
    """
    window = _ordered_window(keys, period_col)
    intervals_df = df.select(
        *keys,
        F.col(period_col).alias("before"),
        F.col(value_col).alias("start"),
        F.lead(period_col).over(window).alias("after"),
        F.lead(value_col).over(window).alias("end"),
    )
    current = F.col(period_col)
    before = F.col("before")
    after = F.col("after")
    dense_df = intervals_df.withColumn(
        period_col, F.explode(F.sequence(before, F.coalesce(after - 1, before)))
    )
    interpolated = F.col("start") + (F.col("end") - F.col("start")) * (
        (current - before) / (after - before)
    )
    return dense_df.select(
        *keys,
        period_col,
        F.when(current == before, F.col("start"))
        .otherwise(interpolated)
        .alias(value_col),
        before,
        F.when(current == before, before).otherwise(after).alias("after"),
    )


def find_gaps(
    observed_df: DataFrame,
    expected_df: DataFrame,
    keys: list[str],
    period_col: str,
    first_period: int,
    last_period: int,
) -> DataFrame:
    """Return each maximal range of periods (`gap_start` to `gap_end`) in which an expected series has no rows."""
    periods_df = observed_df.groupBy(keys).agg(
        F.sort_array(F.collect_list(period_col)).alias("known")
    )
    # Add a sentinel just outside each end of the range, so every gap lies between two adjacent elements.
    padded_periods = F.expr(
        f"concat(array({first_period - 1}), coalesce(known, array()), array({last_period + 1}))"
    )
    padded_df = expected_df.join(periods_df, keys, "left").select(
        *keys, padded_periods.alias("posts")
    )
    gaps_df = padded_df.select(
        "*", F.posexplode_outer("posts").alias("index", "post")
    ).select(
        *keys,
        F.expr("post + 1 AS gap_start"),
        F.expr("get(posts, index + 1) - 1 AS gap_end"),
    )
    return gaps_df.filter("gap_start <= gap_end")


def _ordered_window(keys: list[str], period_col: str) -> WindowSpec:
    return Window.partitionBy(keys).orderBy(period_col)


def _over_clause(keys: list[str], period_col: str, frame_end: str) -> str:
    window_spec = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {quoted(period_col)}"
    )
    return f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
