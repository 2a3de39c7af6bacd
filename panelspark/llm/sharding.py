"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to the shard with the highest score. A score depends only on the key and that shard, so adding
a shard or increasing its weight moves rows only into that shard, and no more of them than its new share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import literal_array
from panelspark.llm.corpus import with_row_key, uniform
from panelspark.llm.numbering import with_group_index


def assign_shard(key: Column | str, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the key's shard as an index into `weights`. Shards get keys in proportion to weight, and none at 0."""
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError(
            "No shard's weight may be negative, and at least one must be positive."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            -weight / F.ln(uniform(F.xxhash64(key, F.lit(seed), shard))),
            shard.alias("shard"),
        )

    return F.array_max(F.transform(literal_array(map(float, weights)), score_shard))[
        "shard"
    ]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add `shard`, based on `doc_id`, and `slot`, a contiguous zero-based index within the shard.

    Slots follow a deterministic pseudorandom order. Text does not affect sharding. Rows with the same id, including
    null, share a shard but get distinct slots. Input columns are preserved unless named `shard` or `slot`.
    """
    sharded_df = with_row_key(docs.drop("shard", "slot")).withColumn(
        "shard", assign_shard("doc.doc_id", weights, seed)
    )
    return with_group_index(sharded_df, "shard", "row").selectExpr(
        "doc.*", "shard", "place AS slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    weights: Sequence[float],
    seed: int = 0,
    rows_per_file: int = 100_000,
) -> None:
    """Write Parquet partitioned by `shard` to the new directory `path`, with consecutive slots in each file."""
    file_idx = F.expr(f"slot DIV {rows_per_file}")
    output_df = (
        assign_shards(docs, weights, seed)
        .repartition("shard", file_idx)
        .sortWithinPartitions("shard", "slot")
    )
    output_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )
