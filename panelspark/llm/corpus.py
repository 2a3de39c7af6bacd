"""Helpers for reading a corpus, assigning unique row keys, and sampling labelled documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from panelspark.sinks.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The documents at `<corpus_dir>/documents.parquet`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{corpus_dir}/documents.parquet"
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read labels from `<corpus_dir>/labels.parquet`. Only some documents are labelled, and quality 1 means good."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{corpus_dir}/labels.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def split_lowercase_words(column: str = "text") -> Column:
    """Lowercase the text and split it into words on ASCII whitespace."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(column, F.lit(""))), r"[\x20\x09-\x0D]"), ""
    )


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `doc` struct and add a unique bigint key, `row`, that increases in document order.

    If the ids are unique and non-null they serve as the key, and checking this scans only the id column. Otherwise
    the rows are sorted, assigned surrogate keys and materialized, so that the keys are stable across task retries.
    """
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint").alias("row"), F.struct("*").alias("doc")
    )
    if keyed_df.groupBy("row").count().filter("row IS NULL OR count > 1").isEmpty():
        return keyed_df
    sortable_columns = [
        field.name
        for field in docs.schema
        if isinstance(field.dataType, StringType | NumericType)
    ]
    # Use the partition id as the final sort key to avoid skew when many rows are identical.
    sort_keys = [
        F.asc_nulls_last("row"),
        *[F.col("doc")[name] for name in sortable_columns],
        "origin",
    ]
    sorted_df = keyed_df.withColumn("origin", F.spark_partition_id()).sort(*sort_keys)
    return materialize(
        sorted_df.select(F.monotonically_increasing_id().alias("row"), "doc")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by lowest id hash, returning `lot` (the hash), `label` and `text`.

    Null ids, null labels and ids with conflicting labels are skipped. Rows that share an id are deduplicated
    by keeping the text that sorts first.
    """
    label_range_df = labels.groupBy("doc_id").agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("other")
    )
    consistent_df = label_range_df.filter("label = other").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_df = (
        consistent_df.select("doc_id", "label", F.xxhash64("doc_id").alias("lot"))
        .sort("lot")
        .limit(max_rows)
    )
    joined_df = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_df)), "doc_id"
    )
    return joined_df.groupBy("lot", "label").agg(F.min(sanitize_text()).alias("text"))
