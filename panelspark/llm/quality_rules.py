"""Interpretable quality filters: two fixed rules and a decision list learned from labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import per_text, to_struct_array
from panelspark.llm.corpus import sample_labelled_documents, sanitize_text
from panelspark.llm.decision_list import DecisionList, learn_decision_list
from panelspark.llm.words import count_lines

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Maps each document-level count column to the line-level count that it sums.
_COUNTS = {
    "n_words": "words",
    "word_chars": "word_chars",
    "n_symbols": "symbol",
    "n_dup_lines": "dup_lines",
    "n_repeat_words": "repeat_words",
    "n_echo_words": "echo_words",
    "n_distinct_words": "new_words",
    "n_upper": "upper",
    "n_digits": "digit",
    "n_exclamations": "exclamation",
    "n_lines": "lines",
}

# Features for the learned rules, as (numerator, denominator). Ratios let the rules apply at any document length.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents with `labels.quality` of 0, training on those that pass the fixed rules.

    Uses at most `max_examples` labelled documents and collects only their statistics to the driver. Unless both
    classes are present, the decision list is empty and rejects nothing.
    """
    examples = _with_counts(
        sample_labelled_documents(docs, labels, "quality", max_examples)
    )
    ratios = [ratio.alias(name) for name, ratio in _ratios().items()]
    table = (
        examples.select("lot", "label", "base_failed", *ratios).toArrow().sort_by("lot")
    )
    table = table.filter(~table["base_failed"].to_numpy())
    return learn_decision_list(
        {name: table[name].to_numpy() for name in _RATIOS},
        table["label"].to_numpy() == 0,
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the count columns, `base_failed`, `rejected_by` (the learned rule that rejects the row) and `kept`.

    A text fails the fixed rules if it has fewer than 50 words or more than half its words are in repeated trigrams.
    Null or empty text has no words, so it fails. Rows are evaluated independently, without truncation or a shuffle,
    so ids may be null or duplicated. Input columns are preserved unless an output column has the same name.
    """
    evaluated_df = _with_counts(docs).withColumn(
        "rejected_by", rules.rejected_by(_ratios())
    )
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND rejected_by IS NULL")
    )


def _with_counts(docs: DataFrame) -> DataFrame:
    counts = per_text(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in _COUNTS)
    )(sanitize_text())
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return docs.withColumns({name: counts[name] for name in _COUNTS}).withColumn(
        "base_failed", base_failed
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    lines = count_lines(texts)
    line_counts = {**lines.counts, "lines": lines.counts["words"] > 0}
    totals = {
        name: np.bincount(lines.owner, line_counts[metric], len(texts))
        for name, metric in _COUNTS.items()
    }
    return to_struct_array(
        **{name: total.astype(np.int64) for name, total in totals.items()}
    )


def _ratios() -> dict[str, Column]:
    return {
        name: F.expr(f"{count} / greatest({total}, 1)")
        for name, (count, total) in _RATIOS.items()
    }
