"""Per-document reports that run each operator on a full corpus with production settings.

Each query takes a SparkSession and the directory containing `documents.parquet` and `labels.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.corpus import read_documents, read_labels
from panelspark.llm.minhash import MinHash
from panelspark.llm.mixing import compute_mixing_rates
from panelspark.llm.near_duplicates import near_duplicate_groups
from panelspark.llm.packing import pack_pieces
from panelspark.llm.quality_classifier import THRESHOLD, is_held_out, score_quality
from panelspark.llm.quality_rules import apply_quality_rules, learn_quality_rules
from panelspark.llm.recipe import (
    CONTEXT_TOKENS,
    COUNTING_VOCABULARY,
    LANGUAGE_WEIGHTS,
    MAX_EPOCHS,
    SHARDS,
    fit_language_classifier,
    fit_line_classifier,
    build_training_pieces,
)
from panelspark.llm.repeated_spans import remove_repeated_spans
from panelspark.llm.secret_scan import SHAPE_KINDS, find_secrets
from panelspark.llm.sharding import assign_shards, assign_shard
from panelspark.llm.token_counts import count_tokens
from panelspark.llm.vocabularies import open_vocabulary


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, based on two-word shingles, and whether it is the one retained."""
    return near_duplicate_groups(
        read_documents(spark, corpus_dir), MinHash(shingle_words=2)
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern-only findings (`SHAPE_KINDS`)."""
    kind_names = [kind.name for kind in SHAPE_KINDS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ],
        F.sha2(format_spans(filter_by_kind(*kind_names)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_rule_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's counts, its fixed and learned rule results, and which learned rule rejects it, if any."""
    docs = read_documents(spark, corpus_dir)
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_labels(spark, corpus_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def quality_score_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's quality score, its predicted label, and whether it was held out from training."""
    docs = read_documents(spark, corpus_dir)
    scored_df = score_quality(
        docs, fit_line_classifier(docs, read_labels(spark, corpus_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_count_report(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the model's context length."""
    counts_df = count_tokens(
        read_documents(spark, corpus_dir),
        open_vocabulary(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packing_plan(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed training sequences, with a checksum instead of token ids."""
    pieces = build_training_pieces(read_documents(spark, corpus_dir), tokenizer_dir)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's shard, slot, size and checksum, and its shard assignment if one shard were added."""
    text_expr = "binary(coalesce(text, ''))"
    docs = read_documents(spark, corpus_dir).selectExpr(
        "doc_id",
        f"length({text_expr}) + 1L AS size",
        f"crc32({text_expr}) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(docs, [1.0] * SHARDS).withColumn(
        "grown_shard", assign_shard("doc_id", [1.0] * (SHARDS + 1))
    )


def mixing_plan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's sampling rate for a corpus-sized mixture with the target language weights."""
    docs = read_documents(spark, corpus_dir)
    model = fit_language_classifier(docs, read_labels(spark, corpus_dir))
    return compute_mixing_rates(docs, model, LANGUAGE_WEIGHTS, max_rate=MAX_EPOCHS)


def repeated_span_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, with a digest of the remainder."""
    return remove_repeated_spans(read_documents(spark, corpus_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
