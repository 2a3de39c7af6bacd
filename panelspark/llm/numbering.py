"""Skew-resistant row numbering within groups, where a single group may hold most of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.skew import shuffle_partitions


def with_group_index(df: DataFrame, group_col: str, *id_cols: str) -> DataFrame:
    """Add `place`, a contiguous zero-based index within each group, ordered by a hash of the unique key `id_cols`.

    Each group is split into slices by the leading bits of that hash. Rows are numbered within their slice, then
    offset by the total size of the group's preceding slices. This keeps tasks balanced, and the index does not
    depend on the number of partitions.
    """
    slice_bits = shuffle_partitions(df).bit_length()
    sliced = df.withColumn("lot", F.xxhash64(*id_cols)).withColumn(
        "slice", F.shiftright("lot", 64 - slice_bits)
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - F.col("count")
    offsets = (
        sliced.groupBy(group_col, "slice")
        .count()
        .select(group_col, "slice", preceding_rows.alias("first"))
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(group_col, "slice").orderBy("lot", *id_cols)
        )
        - 1
    )
    return sliced.join(offsets, [group_col, "slice"]).select(
        *df.columns, (F.col("first") + local_index).alias("place")
    )
