"""Split a growing landing table into incremental batches by arrival date."""

import math
from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.periods import utc_date
from panelspark.functions.sql import quoted


def iter_pending_batches(
    df: DataFrame,
    arrival_col: str,
    processed_counts: Mapping[str, int],
    max_batches: int,
) -> Iterator[tuple[Column, dict[str, int]]]:
    """Yield filters for unprocessed rows, oldest first, in at most `max_batches` batches of whole days.

    `processed_counts` maps each processed day to its row count. Each filter is paired with the updated mapping
    that applies once its batch is written. Only days that have since gained rows are reprocessed, but in full,
    so the consumer must tolerate rows it has already seen. Only one row per calendar day is collected to the
    driver, and the filters are timestamp ranges that can be pushed down to the scan.
    """
    arrival = F.col(arrival_col)
    daily_stats = df.groupBy(utc_date(arrival).alias("day")).agg(
        F.count("*").alias("rows"),
        F.unix_micros(F.min(arrival)).alias("first"),
        F.unix_micros(F.max(arrival)).alias("last"),
    )
    days = sorted(
        daily_stats.withColumn("day", F.col("day").cast("string")).collect(),
        key=lambda day: day.first,
    )
    pending = [day for day in days if processed_counts.get(day.day) != day.rows]
    days_per_batch = max(1, math.ceil(len(pending) / max_batches))
    for start in range(0, len(pending), days_per_batch):
        batch_counts = {
            day.day: day.rows for day in pending[start : start + days_per_batch]
        }
        contiguous_runs = [
            list(run)
            for in_batch, run in groupby(days, lambda day: day.day in batch_counts)
            if in_batch
        ]
        ranges = [
            f"{quoted(arrival_col)} BETWEEN timestamp_micros({run[0].first}) AND timestamp_micros({run[-1].last})"
            for run in contiguous_runs
        ]
        processed_counts = {**processed_counts, **batch_counts}
        yield F.expr(" OR ".join(ranges)), processed_counts
