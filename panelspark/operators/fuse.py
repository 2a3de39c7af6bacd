"""Join sources onto a panel without row fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import quoted


def aggregate_max_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key with the maximum of each non-key column. The maxima may come from different rows."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    return df.groupBy(keys).agg(
        *[F.expr(f"max({name}) AS {name}") for name in value_cols]
    )


def merge_sources(
    spine: DataFrame,
    sources: list[DataFrame],
    keys: list[str],
    *,
    is_unique: bool = False,
) -> DataFrame:
    """Return one row per spine key, with the column maxima of the spine and of each source's matching rows.

    This is equivalent to left-joining all sources and then aggregating. Aggregating first avoids join fan-out
    and reduces a hot key to one row per task before the shuffle. Set `is_unique` to skip aggregating a spine
    whose keys are already unique.
    """
    merged_df = spine if is_unique else aggregate_max_by_key(spine, keys)
    for source in sources:
        merged_df = merged_df.join(aggregate_max_by_key(source, keys), keys, "left")
    return merged_df
