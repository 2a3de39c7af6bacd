"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory containing the labels. All stages
except the last preserve their input columns. Null text is treated as empty, rows with null or duplicate ids are
treated as separate documents, and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.corpus import read_documents, read_labels
from panelspark.llm.mixing import mix_domains
from panelspark.llm.near_duplicates import drop_near_duplicates
from panelspark.llm.packing import pack_pieces, build_sequences
from panelspark.llm.quality_classifier import filter_by_quality
from panelspark.llm.recipe import (
    LANGUAGE_WEIGHTS,
    fit_language_classifier,
    fit_line_classifier,
    build_training_pieces,
)
from panelspark.llm.secret_scan import mask_secrets
from panelspark.session import build_session
from panelspark.sinks.scratch import materialize, scratch_scope
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier. If no document is labelled, all are kept."""
    return filter_by_quality(
        docs, fit_line_classifier(docs, read_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`. No rows are dropped, and rows with null text keep their `n_chars`."""
    return mask_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the largest sample, without replacement, that matches the target language weights.

    If no document has both a label and a language, all are kept.
    """
    return mix_domains(
        docs,
        fit_language_classifier(docs, read_labels(spark, sf_dir)),
        LANGUAGE_WEIGHTS,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token ids and their checksum, to a training sequence."""
    return pack_pieces(
        build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", hide_secrets),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, corpus_dir: str, warehouse_dir: str
) -> DataFrame:
    """Like `run`, but checkpoint each stage to a warehouse table of the same name, with a report on its rows.

    A rerun resumes after the last checkpoint, or starts over if the documents or labels have changed. Changes to
    a stage's code or configuration are not detected and require a new warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    docs = read_documents(spark, corpus_dir)
    inputs = Landing(spark, corpus_dir).fingerprints(["documents", "labels"])
    for name, stage in STAGES:
        table = warehouse.table(name)
        if table.progress().get("inputs") != inputs:
            with scratch_scope(spark):
                warehouse.publish(name, stage(spark, docs, corpus_dir), inputs)
        docs = table.read()
        inputs = {name: table.folders()[-1]}
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into training sequences. A run that has stopped goes on when it is started again."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder for each stage's result, and for `sequences`",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    spark = build_session(args.master)
    packed_df = run_with_checkpoints(spark, args.corpus, args.warehouse)
    Warehouse(spark, args.warehouse).export("sequences", build_sequences(packed_df))


if __name__ == "__main__":
    main()
