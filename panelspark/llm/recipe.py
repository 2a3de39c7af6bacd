"""Production settings and models shared by the reports and the corpus pipeline."""

from pyspark.sql import DataFrame

from panelspark.llm.chain_crf import ChainCrf
from panelspark.llm.domains import DomainModel, fit_domain_model
from panelspark.llm.packing import tokenize_into_pieces
from panelspark.llm.quality_classifier import fit_quality_model, is_held_out
from panelspark.llm.vocabularies import open_vocabulary

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

SHARDS = 8

# Target token fraction per language, and the maximum upsampling rate allowed per document to reach it.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
MAX_EPOCHS = 4.0


def fit_line_classifier(docs: DataFrame, labels: DataFrame) -> ChainCrf:
    """Train the line quality classifier, excluding the held-out labels."""
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def fit_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainModel:
    """Train the domain classifier on the `lang` column of the documents that appear in `labels`."""
    domain_labels = docs.selectExpr("doc_id", "lang AS domain").join(
        labels, "doc_id", "left_semi"
    )
    return fit_domain_model(docs, domain_labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit in a training sequence."""
    return tokenize_into_pieces(
        docs, open_vocabulary(TRAINING_VOCABULARY, tokenizer_dir), END_OF_DOCUMENT
    )
